-- needs: build_indicators
WITH a AS (SELECT * FROM build_indicators WHERE year = 2022),
l AS (
    SELECT a.stock_code, m.k, m.va, m.vb FROM a JOIN a AS b USING (stock_code),
    LATERAL (VALUES ('eps', a.eps, b.eps), ('bps', a.bps, b.bps), ('per', a.per, b.per),
                    ('pbr', a.pbr, b.pbr), ('roe', a.roe, b.roe), ('debt_ratio', a.debt_ratio, b.debt_ratio),
                    ('roa', a.roa, b.roa), ('dividend_yield', a.dividend_yield, b.dividend_yield)) m(k, va, vb)
)
SELECT stock_code, max(abs(va - vb)) AS max_abs_diff,
       CAST(count(*) FILTER (WHERE abs(va - vb) > 0.05 OR ((va IS NULL) <> (vb IS NULL))) AS INTEGER) AS mismatches,
       count(*) FILTER (WHERE abs(va - vb) > 0.05 OR ((va IS NULL) <> (vb IS NULL))) = 0 AS agrees
FROM l GROUP BY stock_code
