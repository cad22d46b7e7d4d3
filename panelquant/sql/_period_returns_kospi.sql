-- needs: _portfolios_kospi, score_strategy_grid, rebalance_calendar, asof_prices, clean_prices
WITH h AS (
    SELECT p.name, p.stock_code, c.period_start, c.period_end
    FROM _portfolios_kospi p JOIN score_strategy_grid g USING (name)
    JOIN rebalance_calendar c ON c.rebalance = g.rebalance AND c.period_start = p.rebalance_date
), x AS (
    SELECT h.*, b.price AS buy, s.price AS sell
    FROM h JOIN asof_prices b ON b.stock_code = h.stock_code AND b.rebalance_date = h.period_start
    JOIN asof_prices s ON s.stock_code = h.stock_code AND s.rebalance_date = h.period_end
)
SELECT name, period_start, period_end, avg((sell - buy) / buy) AS period_return,
       count(*) AS held_count
FROM x WHERE NOT EXISTS (
    SELECT 1 FROM clean_prices c
    WHERE c.stock_code = x.stock_code AND c.split_suspected
      AND c.bas_dt > x.period_start AND c.bas_dt <= x.period_end)
GROUP BY name, period_start, period_end
