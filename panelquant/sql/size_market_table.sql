-- needs: market_comparison, backtest_score_grid, _summary_kospi, score_strategy_grid
WITH sizes AS (SELECT DISTINCT portfolio_size FROM score_strategy_grid),
a AS (SELECT g.portfolio_size, avg(s.final_cum_return) AS all_avg
      FROM backtest_score_grid s JOIN score_strategy_grid g USING (name) GROUP BY ALL),
k AS (SELECT g.portfolio_size, avg(s.final_cum_return) AS kospi_avg
      FROM _summary_kospi s JOIN score_strategy_grid g USING (name) GROUP BY ALL),
w AS (SELECT g.portfolio_size, count(*) FILTER (WHERE c.kospi_better) AS kospi_wins
      FROM market_comparison c JOIN score_strategy_grid g USING (name) GROUP BY ALL)
SELECT portfolio_size, a.all_avg, k.kospi_avg, coalesce(w.kospi_wins, 0) AS kospi_wins
FROM sizes LEFT JOIN a USING (portfolio_size) LEFT JOIN k USING (portfolio_size)
LEFT JOIN w USING (portfolio_size)
