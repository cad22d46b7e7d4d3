-- needs: score_strategy_grid, backtest_score_grid
WITH v AS (SELECT * FROM score_strategy_grid g LEFT JOIN backtest_score_grid s USING (name)
           WHERE name = 'w0682_monthly_n10'),
b AS (SELECT * FROM score_strategy_grid g LEFT JOIN backtest_score_grid s USING (name)
      WHERE name = 'w1093' || substr('w0682_monthly_n10', 6)),
items(item, ord) AS (VALUES ('per', 0), ('pbr', 1), ('roe', 2), ('roa', 3), ('debt_ratio', 4),
    ('eps_growth', 5), ('momentum', 6), ('final_cum_return', 7), ('mdd', 8),
    ('avg_period_return', 9), ('stddev_period_return', 10), ('sharpe_ratio', 11)),
vals AS (
    SELECT i.item,
        (SELECT CASE i.item WHEN 'per' THEN weight_per WHEN 'pbr' THEN weight_pbr WHEN 'roe' THEN weight_roe
            WHEN 'roa' THEN weight_roa WHEN 'debt_ratio' THEN weight_debt_ratio
            WHEN 'eps_growth' THEN weight_eps_growth WHEN 'momentum' THEN weight_momentum
            WHEN 'final_cum_return' THEN final_cum_return WHEN 'mdd' THEN mdd
            WHEN 'avg_period_return' THEN avg_period_return WHEN 'stddev_period_return' THEN stddev_period_return
            ELSE sharpe_ratio END FROM v) AS value,
        (SELECT CASE i.item WHEN 'per' THEN weight_per WHEN 'pbr' THEN weight_pbr WHEN 'roe' THEN weight_roe
            WHEN 'roa' THEN weight_roa WHEN 'debt_ratio' THEN weight_debt_ratio
            WHEN 'eps_growth' THEN weight_eps_growth WHEN 'momentum' THEN weight_momentum
            WHEN 'final_cum_return' THEN final_cum_return WHEN 'mdd' THEN mdd
            WHEN 'avg_period_return' THEN avg_period_return WHEN 'stddev_period_return' THEN stddev_period_return
            ELSE sharpe_ratio END FROM b) AS baseline
    FROM items i
)
SELECT item, value, baseline, value - baseline AS diff FROM vals
