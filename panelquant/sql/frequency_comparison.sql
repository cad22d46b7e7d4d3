-- needs: backtest_score_grid, score_strategy_grid
SELECT g.rebalance, avg(s.final_cum_return) AS avg_final_return, avg(s.mdd) AS avg_mdd,
       avg(s.sharpe_ratio) AS avg_sharpe, count(*) AS strategy_count
FROM backtest_score_grid s JOIN score_strategy_grid g USING (name)
GROUP BY g.rebalance
