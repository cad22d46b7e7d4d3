-- needs: clean_prices
WITH d AS (SELECT max(bas_dt) AS base FROM clean_prices),
targets AS (
    SELECT 'current' AS snapshot_type, base AS target_date FROM d
    UNION ALL SELECT '1m_ago', CAST(base - INTERVAL 1 MONTH AS DATE) FROM d
    UNION ALL SELECT '12m_ago', CAST(base - INTERVAL 12 MONTH AS DATE) FROM d
), days AS (SELECT DISTINCT bas_dt FROM clean_prices),
snap AS (
    SELECT t.snapshot_type, t.target_date, max(days.bas_dt) AS bas_dt
    FROM targets t JOIN days ON days.bas_dt BETWEEN t.target_date - 9 AND t.target_date
    GROUP BY ALL
)
SELECT s.snapshot_type, s.target_date, c.stock_code, c.bas_dt, c.close_price, c.listed_share_count
FROM snap s JOIN clean_prices c ON c.bas_dt = s.bas_dt
