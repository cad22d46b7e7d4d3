-- needs: clean_prices
SELECT stock_code, bas_dt, close_price, listed_share_count AS share_count
FROM (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY bas_dt DESC) AS rn
      FROM clean_prices)
WHERE rn = 1
