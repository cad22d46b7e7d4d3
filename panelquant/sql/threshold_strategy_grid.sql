-- needs: rebalance_calendar
WITH counts AS (
    SELECT rebalance, count(*) FILTER (WHERE start_trading_day IS NOT NULL
                                       AND end_trading_day IS NOT NULL) AS periods
    FROM rebalance_calendar GROUP BY rebalance
)
SELECT 'per' || CAST(p.v AS VARCHAR) || '_pbr' || printf('%.1f', b.v) || '_dy'
       || CASE WHEN d.v IS NULL THEN 'none' ELSE printf('%.1f', d.v) END
       || '_' || r.rebalance || '_n' || CAST(s.size AS VARCHAR) AS name,
       CAST(p.v AS INTEGER) AS per_max, CAST(b.v AS DOUBLE) AS pbr_max,
       CAST(d.v AS DOUBLE) AS dividend_yield_min, r.rebalance,
       CAST(s.size AS INTEGER) AS portfolio_size, coalesce(c.periods, 0) AS periods
FROM (VALUES (8), (10), (12), (15), (20)) p(v),
     (VALUES (0.8), (1.0), (1.2), (1.5), (2.0)) b(v),
     (VALUES (NULL), (1.0), (2.0), (3.0)) d(v),
     (VALUES ('monthly'), ('quarterly')) r(rebalance),
     (VALUES (10), (30), (50), (100), (300)) s(size)
LEFT JOIN counts c ON c.rebalance = r.rebalance
