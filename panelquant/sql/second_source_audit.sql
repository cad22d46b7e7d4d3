-- needs: build_indicators
WITH rates AS (
    SELECT coalesce(a.stock_code, b.stock_code) AS stock_code, coalesce(a.year, b.year) AS year, a, b,
           list_sort([coalesce(b.eps / nullif(a.eps, 0), 1), coalesce(b.bps / nullif(a.bps, 0), 1), 1])[2] AS r
    FROM build_indicators a FULL JOIN external_indicators b ON a.stock_code = b.stock_code AND a.year = b.year
),
factors AS (
    SELECT *, list_sort([coalesce(b.per / nullif(a.per, 0) * r, 1), coalesce(b.pbr / nullif(a.pbr, 0) * r, 1),
                         coalesce(a.dividend_yield / nullif(b.dividend_yield, 0), 1)])[2] AS p
    FROM rates
),
metrics AS (
    SELECT stock_code, year, r, p, a.stock_code IS NOT NULL AS own, b.stock_code IS NOT NULL AS other,
           unnest([{'i': 1, 'm': 'eps', 'x': a.eps * r, 'y': b.eps},
                   {'i': 2, 'm': 'bps', 'x': a.bps * r, 'y': b.bps},
                   {'i': 3, 'm': 'per', 'x': a.per * (p / nullif(r, 0)), 'y': b.per},
                   {'i': 4, 'm': 'pbr', 'x': a.pbr * (p / nullif(r, 0)), 'y': b.pbr},
                   {'i': 5, 'm': 'roe', 'x': a.roe, 'y': b.roe},
                   {'i': 6, 'm': 'debt_ratio', 'x': a.debt_ratio, 'y': b.debt_ratio},
                   {'i': 7, 'm': 'roa', 'x': a.roa, 'y': b.roa},
                   {'i': 8, 'm': 'dividend_yield', 'x': a.dividend_yield * (1 / nullif(p, 0)), 'y': b.dividend_yield}]) AS v
    FROM factors
),
listed AS (
    SELECT stock_code, year, r, p, own, other,
           coalesce(string_agg(v.m, ',' ORDER BY v.i) FILTER (WHERE (v.x IS NULL) <> (v.y IS NULL)), '') AS missing,
           coalesce(string_agg(v.m, ',' ORDER BY v.i)
                    FILTER (WHERE abs(v.y - v.x) > 0.01 * abs(v.x) + 0.05), '') AS unexplained
    FROM metrics GROUP BY ALL
)
SELECT stock_code, year,
       CASE WHEN NOT other THEN 'only_own' WHEN NOT own THEN 'only_other'
            WHEN missing <> '' OR unexplained <> '' THEN 'differs'
            WHEN abs(r - 1) > 0.01 OR abs(p - 1) > 0.01 THEN 'explained' ELSE 'agrees' END AS status,
       CASE WHEN own AND other THEN r END AS rate_factor, CASE WHEN own AND other THEN p END AS price_factor,
       CASE WHEN own AND other THEN missing END AS missing, CASE WHEN own AND other THEN unexplained END AS unexplained
FROM listed
