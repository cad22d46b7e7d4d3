-- needs: point_in_time_ratios, threshold_strategy_grid, rebalance_calendar
WITH buys AS (SELECT DISTINCT rebalance, period_start AS rebalance_date FROM rebalance_calendar),
c AS (
    SELECT g.name, g.portfolio_size, p.rebalance_date, p.stock_code, p.per_t
    FROM threshold_strategy_grid g JOIN buys b USING (rebalance)
    JOIN point_in_time_ratios p USING (rebalance_date)
    WHERE p.per_t > 0 AND p.per_t <= g.per_max AND p.pbr_t > 0 AND p.pbr_t <= g.pbr_max
      AND (g.dividend_yield_min IS NULL
           OR (p.dividend_yield_t IS NOT NULL AND p.dividend_yield_t >= g.dividend_yield_min))
), r AS (
    SELECT *, row_number() OVER (PARTITION BY name, rebalance_date ORDER BY per_t, stock_code) AS rk
    FROM c
)
SELECT name, rebalance_date, stock_code, per_t, CAST(rk AS INTEGER) AS rank, portfolio_size
FROM r WHERE rk <= portfolio_size
