-- needs: rebalance_calendar
WITH per(i, v) AS (VALUES (0, 15), (1, 25), (2, 35)),
pbr(i, v) AS (VALUES (0, 5), (1, 15), (2, 25)),
roe(i, v) AS (VALUES (0, 10), (1, 20), (2, 30)),
roa(i, v) AS (VALUES (0, 0), (1, 10), (2, 20)),
debt(i, v) AS (VALUES (0, 5), (1, 15), (2, 25)),
eg(i, v) AS (VALUES (0, 3), (1, 5), (2, 7)),
mom(i, v) AS (VALUES (0, 0), (1, 10), (2, 20)),
presets AS (
    SELECT per.i * 729 + pbr.i * 243 + roe.i * 81 + roa.i * 27 + debt.i * 9 + eg.i * 3 + mom.i AS idx,
           per.v AS w_per, pbr.v AS w_pbr, roe.v AS w_roe, roa.v AS w_roa, debt.v AS w_debt,
           eg.v AS w_eg, mom.v AS w_mom,
           CAST(per.v + pbr.v + roe.v + roa.v + debt.v + eg.v + mom.v AS DOUBLE) AS total
    FROM per, pbr, roe, roa, debt, eg, mom
), counts AS (
    SELECT rebalance, count(*) FILTER (WHERE start_trading_day IS NOT NULL
                                       AND end_trading_day IS NOT NULL) AS periods
    FROM rebalance_calendar GROUP BY rebalance
)
SELECT 'w' || lpad(CAST(idx AS VARCHAR), 4, '0') || '_' || r.rebalance || '_n' || CAST(s.size AS VARCHAR) AS name,
       r.rebalance, CAST(s.size AS INTEGER) AS portfolio_size,
       w_per / total * 100 AS weight_per, w_pbr / total * 100 AS weight_pbr,
       w_roe / total * 100 AS weight_roe, w_roa / total * 100 AS weight_roa,
       w_debt / total * 100 AS weight_debt_ratio, w_eg / total * 100 AS weight_eps_growth,
       w_mom / total * 100 AS weight_momentum, coalesce(c.periods, 0) AS periods
FROM presets, (VALUES ('monthly'), ('quarterly')) r(rebalance), (VALUES (3), (10), (30), (50), (100)) s(size)
LEFT JOIN counts c ON c.rebalance = r.rebalance
