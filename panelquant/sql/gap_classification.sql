-- needs: land_daily_prices
WITH cal AS (SELECT DISTINCT bas_dt FROM land_daily_prices),
s AS (SELECT stock_code, min(bas_dt) AS first_dt, count(*) AS landed FROM land_daily_prices GROUP BY stock_code),
miss AS (
    SELECT s.stock_code, c.bas_dt, s.first_dt FROM s CROSS JOIN cal c
    WHERE NOT EXISTS (SELECT 1 FROM land_daily_prices p
                      WHERE p.stock_code = s.stock_code AND p.bas_dt = c.bas_dt)
)
SELECT s.stock_code, s.landed,
       (SELECT count(*) FROM miss m WHERE m.stock_code = s.stock_code AND m.bas_dt < s.first_dt) AS before_first,
       (SELECT count(*) FROM miss m WHERE m.stock_code = s.stock_code AND m.bas_dt > s.first_dt) AS after_first
FROM s
