-- needs: clean_prices
WITH dates AS (SELECT CAST(last_day(make_date(CAST(y AS INTEGER), CAST(mo AS INTEGER), 1)) AS DATE) AS rebalance_date FROM range(2020, 2024) t(y), range(1, 13) u(mo)),
j AS (
    SELECT c.stock_code, d.rebalance_date, c.bas_dt, c.close_price, c.listed_share_count,
           row_number() OVER (PARTITION BY c.stock_code, d.rebalance_date ORDER BY c.bas_dt DESC) AS rn
    FROM clean_prices c JOIN dates d ON c.bas_dt <= d.rebalance_date
)
SELECT stock_code, rebalance_date, bas_dt AS price_date, close_price AS price,
       listed_share_count AS share_count_t
FROM j WHERE rn = 1
