-- needs: asof_fundamentals, land_companies
WITH snaps AS (SELECT DISTINCT bas_dt, CAST(strptime(bas_dt, '%Y%m%d') AS DATE) AS snap FROM land_companies),
dates AS (SELECT DISTINCT rebalance_date FROM asof_fundamentals),
inforce AS (
    SELECT d.rebalance_date,
           coalesce((SELECT max(bas_dt) FROM snaps WHERE snap <= d.rebalance_date),
                    (SELECT min(bas_dt) FROM snaps)) AS bas_dt
    FROM dates d
)
SELECT f.stock_code, f.rebalance_date, c.corp_cls, c.induty_code, f.f_score
FROM asof_fundamentals f JOIN inforce i USING (rebalance_date)
JOIN land_companies c ON c.bas_dt = i.bas_dt AND c.stock_code = f.stock_code
WHERE c.induty_code IS NOT NULL
  AND (substr(c.induty_code, 1, 2) IN ('64', '65', '66') OR f.f_score >= 6)
