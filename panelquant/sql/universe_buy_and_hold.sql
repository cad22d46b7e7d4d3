-- needs: clean_prices
WITH s AS (
    SELECT stock_code, arg_min(close_price, bas_dt) AS first_close,
           arg_max(close_price, bas_dt) AS last_close
    FROM clean_prices GROUP BY stock_code
), r AS (
    SELECT *, (last_close - first_close) / first_close AS stock_return FROM s WHERE first_close > 0
)
SELECT stock_code, first_close, last_close, stock_return,
       avg(stock_return) OVER () AS mean_return, median(stock_return) OVER () AS median_return
FROM r
