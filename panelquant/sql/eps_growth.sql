-- needs: core_ratios, won_converted_fundamentals, momentum_snapshot
WITH j AS (
    SELECT c.stock_code, c.year, c.eps, p.net_income_krw AS prev_ni, m.share_count_12m_ago AS s12
    FROM core_ratios c
    LEFT JOIN won_converted_fundamentals p ON p.stock_code = c.stock_code AND p.year = c.year - 1
    LEFT JOIN momentum_snapshot m ON m.stock_code = c.stock_code
), e AS (SELECT *, CASE WHEN s12 > 0 THEN prev_ni / s12 END AS prev_eps FROM j)
SELECT stock_code, year, eps, prev_eps,
       CASE WHEN prev_eps > 0 AND eps IS NOT NULL
            THEN round((eps - prev_eps) / abs(prev_eps) * 100, 2) END AS eps_growth_rate
FROM e
