-- needs: build_indicators
WITH l AS (
    SELECT b.year, m.col, m.v FROM build_indicators b,
    LATERAL (VALUES ('eps', b.eps), ('bps', b.bps), ('per', b.per), ('pbr', b.pbr), ('roe', b.roe),
                    ('debt_ratio', b.debt_ratio), ('dividend_yield', b.dividend_yield), ('roa', b.roa),
                    ('momentum', b.momentum), ('f_score', CAST(b.f_score AS DOUBLE)),
                    ('eps_growth_rate', b.eps_growth_rate)) m(col, v)
)
SELECT year, col AS "column", count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v IS NULL) / count(*) * 100 AS null_pct
FROM l GROUP BY year, col
