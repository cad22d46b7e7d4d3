-- needs: condition_size_table, threshold_grid_period_returns
WITH best AS (
    SELECT condition FROM condition_size_table
    WHERE rebalance = 'monthly' AND n10 IS NOT NULL
    ORDER BY round(n10, 12) DESC, condition LIMIT 5
), p AS (
    SELECT regexp_extract(name, '^(.+)_(monthly|quarterly)_n([0-9]+)$', 1) AS condition,
           regexp_extract(name, '^(.+)_(monthly|quarterly)_n([0-9]+)$', 2) AS rebalance,
           CAST(regexp_extract(name, '^(.+)_(monthly|quarterly)_n([0-9]+)$', 3) AS INTEGER) AS portfolio_size,
           period_start, period_return
    FROM threshold_grid_period_returns
), m AS (
    SELECT condition, portfolio_size, period_start, avg(period_return) AS mean_return
    FROM p WHERE rebalance = 'monthly' AND condition IN (SELECT condition FROM best) GROUP BY ALL
)
SELECT condition, portfolio_size, period_start, mean_return,
       product(1 + mean_return) OVER (PARTITION BY condition, portfolio_size ORDER BY period_start
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS cum_return
FROM m
