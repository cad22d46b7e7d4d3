-- needs: clean_prices
WITH dates AS (
    SELECT CAST(last_day(make_date(CAST(y AS INTEGER), CAST(mo AS INTEGER), 1)) AS DATE) AS rebalance_date
    FROM range(2020, 2024) t(y), range(1, 13) u(mo)
), h AS (
    SELECT rebalance_date, 't' AS horizon, rebalance_date AS target FROM dates
    UNION ALL SELECT rebalance_date, '1m', CAST(rebalance_date - INTERVAL 1 MONTH AS DATE) FROM dates
    UNION ALL SELECT rebalance_date, '12m', CAST(rebalance_date - INTERVAL 12 MONTH AS DATE) FROM dates
)
SELECT rebalance_date, horizon, target,
       (SELECT max(bas_dt) FROM clean_prices WHERE bas_dt <= target) AS covered_date,
       (SELECT max(bas_dt) FROM clean_prices WHERE bas_dt <= target) IS NOT NULL AS covered
FROM h
