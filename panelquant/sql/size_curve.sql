-- needs: score_grid_period_returns, score_strategy_grid
WITH m AS (
    SELECT g.portfolio_size, r.period_start, avg(r.period_return) AS mean_return
    FROM score_grid_period_returns r JOIN score_strategy_grid g USING (name)
    WHERE g.rebalance = 'monthly' GROUP BY ALL
)
SELECT portfolio_size, period_start, mean_return,
       product(1 + mean_return) OVER (PARTITION BY portfolio_size ORDER BY period_start
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS cum_return,
       period_start = max(period_start) OVER (PARTITION BY portfolio_size) AS is_last
FROM m
