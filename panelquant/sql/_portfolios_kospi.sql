-- needs: _percentiles_kospi, score_strategy_grid, rebalance_calendar
WITH buys AS (SELECT DISTINCT rebalance, period_start AS rebalance_date FROM rebalance_calendar),
scored AS (
    SELECT g.name, g.portfolio_size, f.rebalance_date, f.stock_code,
           f.per_pctl * g.weight_per + f.pbr_pctl * g.weight_pbr + f.roe_pctl * g.weight_roe
           + f.roa_pctl * g.weight_roa + f.debt_ratio_pctl * g.weight_debt_ratio
           + f.eps_growth_pctl * g.weight_eps_growth + f.momentum_pctl * g.weight_momentum AS value_score
    FROM score_strategy_grid g JOIN buys b USING (rebalance)
    JOIN _percentiles_kospi f USING (rebalance_date)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY name, rebalance_date
                                 ORDER BY value_score DESC, stock_code) AS rk
    FROM scored
)
SELECT name, rebalance_date, stock_code, value_score, CAST(rk AS INTEGER) AS rank, portfolio_size
FROM ranked WHERE rk <= portfolio_size
