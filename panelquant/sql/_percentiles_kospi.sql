-- needs: _eligible_kospi, point_in_time_ratios, momentum_point_in_time, asof_fundamentals
WITH c AS (
    SELECT e.stock_code, e.rebalance_date, p.per_t, p.pbr_t, f.debt_ratio, f.roe, f.roa,
           f.eps_growth_rate, m.momentum_t,
           count(*) OVER (PARTITION BY e.rebalance_date) AS n
    FROM _eligible_kospi e
    JOIN point_in_time_ratios p USING (stock_code, rebalance_date)
    JOIN asof_fundamentals f USING (stock_code, rebalance_date)
    LEFT JOIN momentum_point_in_time m USING (stock_code, rebalance_date)
), r AS (
    SELECT *,
        row_number() OVER (PARTITION BY rebalance_date ORDER BY per_t ASC NULLS LAST, stock_code) - 1 AS r_per,
        row_number() OVER (PARTITION BY rebalance_date ORDER BY pbr_t ASC NULLS LAST, stock_code) - 1 AS r_pbr,
        row_number() OVER (PARTITION BY rebalance_date ORDER BY debt_ratio ASC NULLS LAST, stock_code) - 1 AS r_debt,
        row_number() OVER (PARTITION BY rebalance_date ORDER BY roe DESC NULLS LAST, stock_code) - 1 AS r_roe,
        row_number() OVER (PARTITION BY rebalance_date ORDER BY roa DESC NULLS LAST, stock_code) - 1 AS r_roa,
        row_number() OVER (PARTITION BY rebalance_date ORDER BY eps_growth_rate DESC NULLS LAST, stock_code) - 1 AS r_eps,
        row_number() OVER (PARTITION BY rebalance_date ORDER BY momentum_t DESC NULLS LAST, stock_code) - 1 AS r_mom
    FROM c
)
SELECT stock_code, rebalance_date,
       CASE WHEN n <= 1 THEN 1.0 ELSE (n - 1 - r_per) / (n - 1) END AS per_pctl,
       CASE WHEN n <= 1 THEN 1.0 ELSE (n - 1 - r_pbr) / (n - 1) END AS pbr_pctl,
       CASE WHEN n <= 1 THEN 1.0 ELSE (n - 1 - r_debt) / (n - 1) END AS debt_ratio_pctl,
       CASE WHEN n <= 1 THEN 1.0 ELSE (n - 1 - r_roe) / (n - 1) END AS roe_pctl,
       CASE WHEN n <= 1 THEN 1.0 ELSE (n - 1 - r_roa) / (n - 1) END AS roa_pctl,
       CASE WHEN n <= 1 THEN 1.0 ELSE (n - 1 - r_eps) / (n - 1) END AS eps_growth_pctl,
       CASE WHEN n <= 1 THEN 1.0 ELSE (n - 1 - r_mom) / (n - 1) END AS momentum_pctl
FROM r
