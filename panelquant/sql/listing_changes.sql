-- needs: land_companies
WITH snaps AS (
    SELECT bas_dt, lag(bas_dt) OVER (ORDER BY bas_dt) AS prev_dt
    FROM (SELECT DISTINCT bas_dt FROM land_companies)
), pairs AS (SELECT * FROM snaps WHERE prev_dt IS NOT NULL),
cur AS (SELECT p.bas_dt, c.stock_code, c.corp_cls FROM pairs p JOIN land_companies c ON c.bas_dt = p.bas_dt),
prev AS (SELECT p.bas_dt, c.stock_code, c.corp_cls FROM pairs p JOIN land_companies c ON c.bas_dt = p.prev_dt),
j AS (
    SELECT coalesce(n.bas_dt, o.bas_dt) AS bas_dt, coalesce(n.stock_code, o.stock_code) AS stock_code,
           o.corp_cls AS old_cls, n.corp_cls AS new_cls
    FROM cur n FULL OUTER JOIN prev o ON n.bas_dt = o.bas_dt AND n.stock_code = o.stock_code
)
SELECT bas_dt, stock_code,
       CASE WHEN old_cls IS NULL THEN 'added' WHEN new_cls IS NULL THEN 'removed' ELSE 'moved' END AS change,
       old_cls, new_cls
FROM j WHERE old_cls IS NULL OR new_cls IS NULL OR old_cls <> new_cls
