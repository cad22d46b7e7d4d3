-- needs: core_ratios, prefer_consolidated, latest_price_per_stock, momentum_snapshot
WITH j AS (
    SELECT k.stock_code, k.year, k.roa, l.share_count, m.share_count_12m_ago AS s12,
           c.operating_cash_flow AS c_ocf, c.net_income AS c_ni, c.total_liabilities AS c_li,
           c.total_equity AS c_eq, c.current_assets AS c_ca, c.current_liabilities AS c_cl,
           c.gross_profit AS c_gp, c.revenue AS c_rev, c.total_assets AS c_as,
           p.stock_code IS NOT NULL AS has_prev,
           p.net_income AS p_ni, p.total_liabilities AS p_li, p.total_equity AS p_eq,
           p.current_assets AS p_ca, p.current_liabilities AS p_cl, p.gross_profit AS p_gp,
           p.revenue AS p_rev, p.total_assets AS p_as
    FROM core_ratios k
    JOIN latest_price_per_stock l USING (stock_code)
    LEFT JOIN momentum_snapshot m USING (stock_code)
    LEFT JOIN prefer_consolidated c ON c.stock_code = k.stock_code AND c.year = k.year
    LEFT JOIN prefer_consolidated p ON p.stock_code = k.stock_code AND p.year = k.year - 1
)
SELECT stock_code, year,
       CASE WHEN NOT has_prev THEN NULL ELSE CAST(
           coalesce(CAST(roa > 0 AS INTEGER), 0)
         + coalesce(CAST(c_ocf > 0 AS INTEGER), 0)
         + coalesce(CAST(roa > CASE WHEN p_as > 0 THEN p_ni / p_as * 100 END AS INTEGER), 0)
         + coalesce(CAST(c_ocf > c_ni AS INTEGER), 0)
         + coalesce(CAST(CASE WHEN c_eq > 0 THEN c_li / c_eq END
                         < CASE WHEN p_eq > 0 THEN p_li / p_eq END AS INTEGER), 0)
         + coalesce(CAST(CASE WHEN c_cl > 0 THEN c_ca / c_cl END
                         > CASE WHEN p_cl > 0 THEN p_ca / p_cl END AS INTEGER), 0)
         + coalesce(CAST(share_count <= s12 AS INTEGER), 0)
         + coalesce(CAST(CASE WHEN c_rev > 0 THEN c_gp / c_rev END
                         > CASE WHEN p_rev > 0 THEN p_gp / p_rev END AS INTEGER), 0)
         + coalesce(CAST(CASE WHEN c_as > 0 THEN c_rev / c_as END
                         > CASE WHEN p_as > 0 THEN p_rev / p_as END AS INTEGER), 0)
       AS INTEGER) END AS f_score
FROM j
