-- needs: asof_fundamentals, asof_prices
WITH j AS (
    SELECT f.stock_code, f.rebalance_date, p.price AS p, p.share_count_t AS s,
           f.net_income_krw AS ni, f.equity_krw AS eq, f.dividend_amount AS dv
    FROM asof_fundamentals f JOIN asof_prices p USING (stock_code, rebalance_date)
), r AS (
    SELECT *, CASE WHEN s <> 0 THEN ni / s END AS eps_t,
              CASE WHEN eq > 0 AND s <> 0 THEN eq / s END AS bps_t,
              CASE WHEN p > 0 THEN dv / p * 100 END AS dy
    FROM j
)
SELECT stock_code, rebalance_date, eps_t, bps_t,
       CASE WHEN eps_t > 0 THEN p / eps_t END AS per_t,
       CASE WHEN eq > 0 AND bps_t <> 0 THEN p / bps_t END AS pbr_t,
       CASE WHEN dy > 100 THEN NULL ELSE dy END AS dividend_yield_t
FROM r
