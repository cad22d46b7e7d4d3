-- needs: trading_calendar
WITH m AS (
    SELECT CAST(last_day(make_date(CAST(y AS INTEGER), CAST(mo AS INTEGER), 1)) AS DATE) AS d, mo
    FROM range(2020, 2024) t(y), range(1, 13) u(mo)
), dates AS (
    SELECT 'monthly' AS rebalance, d FROM m
    UNION ALL SELECT 'quarterly', d FROM m WHERE mo % 3 = 0
), periods AS (
    SELECT rebalance, d AS period_start,
           lead(d) OVER (PARTITION BY rebalance ORDER BY d) AS period_end
    FROM dates
)
SELECT rebalance, period_start, period_end,
       (SELECT max(bas_dt) FROM trading_calendar WHERE bas_dt <= period_start) AS start_trading_day,
       (SELECT max(bas_dt) FROM trading_calendar WHERE bas_dt <= period_end) AS end_trading_day
FROM periods WHERE period_end IS NOT NULL
