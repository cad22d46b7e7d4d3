-- needs: won_converted_fundamentals, latest_price_per_stock
WITH j AS (
    SELECT w.*, l.close_price AS p, l.share_count AS s
    FROM won_converted_fundamentals w JOIN latest_price_per_stock l USING (stock_code)
), r AS (
    SELECT *,
           CASE WHEN s <> 0 THEN net_income_krw / s END AS eps_raw,
           CASE WHEN equity_krw > 0 AND s <> 0 THEN equity_krw / s END AS bps_raw
    FROM j
)
SELECT stock_code, year, fs_div, currency, rcept_no,
       round(eps_raw, 2) AS eps,
       round(bps_raw, 2) AS bps,
       round(CASE WHEN eps_raw > 0 THEN p / eps_raw END, 2) AS per,
       round(CASE WHEN equity_krw > 0 AND bps_raw <> 0 THEN p / bps_raw END, 2) AS pbr,
       round(CASE WHEN equity_krw > 0 THEN net_income_krw / equity_krw * 100 END, 2) AS roe,
       round(CASE WHEN equity_krw > 0 THEN liabilities_krw / equity_krw * 100 END, 2) AS debt_ratio,
       round(CASE WHEN total_assets > 0 THEN net_income / total_assets * 100 END, 2) AS roa,
       net_income_krw, equity_krw
FROM r
