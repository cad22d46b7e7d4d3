-- needs: backtest_score_grid, score_strategy_grid
WITH g AS (
    SELECT substr(name, 1, 5) AS preset, avg(final_cum_return) AS avg_final_return,
           avg(sharpe_ratio) AS avg_sharpe, count(*) AS strategy_count
    FROM backtest_score_grid GROUP BY ALL
), w AS (
    SELECT DISTINCT substr(name, 1, 5) AS preset, weight_per, weight_pbr, weight_roe, weight_roa,
           weight_debt_ratio, weight_eps_growth, weight_momentum
    FROM score_strategy_grid
)
SELECT g.preset, g.avg_final_return, g.avg_sharpe, g.strategy_count, w.weight_per, w.weight_pbr,
       w.weight_roe, w.weight_roa, w.weight_debt_ratio, w.weight_eps_growth, w.weight_momentum,
       g.avg_final_return - (SELECT max(avg_final_return) FROM g WHERE preset = 'w1093') AS diff_from_baseline
FROM g LEFT JOIN w USING (preset)
