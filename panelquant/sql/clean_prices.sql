-- needs: land_daily_prices
WITH cal AS (SELECT DISTINCT bas_dt FROM land_daily_prices),
first_day AS (SELECT stock_code, min(bas_dt) AS first_dt FROM land_daily_prices GROUP BY stock_code),
grid AS (
    SELECT f.stock_code, c.bas_dt FROM first_day f JOIN cal c ON c.bas_dt >= f.first_dt
), joined AS (
    SELECT g.stock_code, g.bas_dt, p.close_price AS landed_close, p.fluctuation_rate AS landed_rate,
           last_value(p.close_price IGNORE NULLS) OVER w AS close_price,
           last_value(p.open_price IGNORE NULLS) OVER w AS open_price,
           last_value(p.listed_share_count IGNORE NULLS) OVER w AS listed_share_count,
           last_value(p.market_cap IGNORE NULLS) OVER w AS market_cap
    FROM grid g LEFT JOIN land_daily_prices p ON g.stock_code = p.stock_code AND g.bas_dt = p.bas_dt
    WINDOW w AS (PARTITION BY g.stock_code ORDER BY g.bas_dt
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), kept AS (
    SELECT stock_code, bas_dt, close_price, open_price,
           CASE WHEN landed_close IS NULL THEN 0.0 ELSE landed_rate END AS fluctuation_rate,
           listed_share_count, market_cap, CAST(year(bas_dt) AS INTEGER) AS year,
           landed_close IS NULL AS is_interpolated
    FROM joined WHERE close_price IS NOT NULL
), flagged AS (
    SELECT *, lag(close_price) OVER (PARTITION BY stock_code ORDER BY bas_dt) AS prev
    FROM kept
)
SELECT stock_code, bas_dt, close_price, open_price, fluctuation_rate, listed_share_count,
       market_cap, year, is_interpolated,
       CASE WHEN prev IS NULL OR prev = 0 THEN false
            ELSE ((close_price - prev) / prev <= -0.40 OR (close_price - prev) / prev >= 0.67) END
           AS split_suspected
FROM flagged
