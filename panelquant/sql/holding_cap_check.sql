-- needs: score_portfolios, threshold_portfolios
WITH u AS (
    SELECT name, rebalance_date, portfolio_size FROM score_portfolios
    UNION ALL SELECT name, rebalance_date, portfolio_size FROM threshold_portfolios
)
SELECT name, rebalance_date, count(*) AS held, max(portfolio_size) AS portfolio_size
FROM u GROUP BY name, rebalance_date HAVING count(*) > max(portfolio_size)
