-- needs: clean_prices
SELECT stock_code, count(*) AS rows, count(*) FILTER (WHERE is_interpolated) AS interpolated_days,
       count(*) FILTER (WHERE split_suspected) AS suspect_days,
       count(*) FILTER (WHERE open_price IS NULL) AS null_open,
       count(*) FILTER (WHERE listed_share_count IS NULL) AS null_shares,
       count(*) FILTER (WHERE market_cap IS NULL) AS null_cap,
       min(bas_dt) AS first_date, max(bas_dt) AS last_date
FROM clean_prices GROUP BY stock_code
