-- needs: score_grid_period_returns
SELECT period_start, period_end, period_return, held_count,
       product(1 + period_return) OVER (ORDER BY period_start
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS cum_return
FROM score_grid_period_returns WHERE name = 'w1093_monthly_n30'
