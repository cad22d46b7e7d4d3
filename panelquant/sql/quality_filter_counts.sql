-- needs: asof_fundamentals, eligible_universe, land_companies
WITH latest AS (
    SELECT stock_code, induty_code FROM (
        SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY bas_dt DESC) AS rn
        FROM land_companies) WHERE rn = 1
), k AS (
    SELECT f.rebalance_date, count(*) AS known,
           count(*) FILTER (WHERE l.induty_code IS NULL) AS no_industry
    FROM asof_fundamentals f LEFT JOIN latest l USING (stock_code) GROUP BY ALL
), p AS (
    SELECT rebalance_date, count(*) AS passed,
           count(*) FILTER (WHERE substr(induty_code, 1, 2) IN ('64', '65', '66')) AS exempt
    FROM eligible_universe GROUP BY ALL
)
SELECT k.rebalance_date, k.known, coalesce(p.passed, 0) AS passed, coalesce(p.exempt, 0) AS exempt,
       k.no_industry
FROM k LEFT JOIN p USING (rebalance_date)
