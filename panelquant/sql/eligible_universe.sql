-- needs: asof_fundamentals, land_companies
WITH latest AS (
    SELECT stock_code, corp_cls, induty_code FROM (
        SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY bas_dt DESC) AS rn
        FROM land_companies) WHERE rn = 1
)
SELECT f.stock_code, f.rebalance_date, l.corp_cls, l.induty_code, f.f_score
FROM asof_fundamentals f JOIN latest l USING (stock_code)
WHERE l.induty_code IS NOT NULL
  AND (substr(l.induty_code, 1, 2) IN ('64', '65', '66') OR f.f_score >= 6)
