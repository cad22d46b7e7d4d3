-- needs: clean_prices
SELECT stock_code, bas_dt, prev_close, close_price,
       (close_price - prev_close) / prev_close * 100 AS change_pct
FROM (SELECT *, lag(close_price) OVER (PARTITION BY stock_code ORDER BY bas_dt) AS prev_close
      FROM clean_prices)
WHERE split_suspected
