-- needs: land_daily_prices
SELECT bas_dt, count(DISTINCT stock_code) AS stocks FROM land_daily_prices GROUP BY bas_dt
