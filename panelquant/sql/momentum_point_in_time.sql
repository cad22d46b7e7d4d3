-- needs: clean_prices
WITH dates AS (SELECT CAST(last_day(make_date(CAST(y AS INTEGER), CAST(mo AS INTEGER), 1)) AS DATE) AS rebalance_date FROM range(2020, 2024) t(y), range(1, 13) u(mo)),
req AS (
    SELECT s.stock_code, d.rebalance_date,
           CAST(d.rebalance_date - INTERVAL 1 MONTH AS DATE) AS t1,
           CAST(d.rebalance_date - INTERVAL 12 MONTH AS DATE) AS t12
    FROM (SELECT stock_code, min(bas_dt) AS first_dt FROM clean_prices GROUP BY stock_code) s
    JOIN dates d ON s.first_dt <= d.rebalance_date
), p1 AS (
    SELECT r.stock_code, r.rebalance_date, arg_max(c.close_price, c.bas_dt) AS price_1m_ago
    FROM req r JOIN clean_prices c ON c.stock_code = r.stock_code AND c.bas_dt <= r.t1
    GROUP BY ALL
), p12 AS (
    SELECT r.stock_code, r.rebalance_date, arg_max(c.close_price, c.bas_dt) AS price_12m_ago
    FROM req r JOIN clean_prices c ON c.stock_code = r.stock_code AND c.bas_dt <= r.t12
    GROUP BY ALL
)
SELECT r.stock_code, r.rebalance_date, p1.price_1m_ago, p12.price_12m_ago,
       CASE WHEN p12.price_12m_ago > 0 AND p1.price_1m_ago IS NOT NULL
            THEN round((p1.price_1m_ago - p12.price_12m_ago) / p12.price_12m_ago * 100, 2) END AS momentum_t
FROM req r LEFT JOIN p1 USING (stock_code, rebalance_date) LEFT JOIN p12 USING (stock_code, rebalance_date)
