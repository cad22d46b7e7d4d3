-- needs: land_dividends, latest_price_per_stock
WITH d AS (
    SELECT stock_code, year,
           CASE WHEN thstrm IS NULL OR trim(thstrm) IN ('', '-') THEN NULL
                ELSE CAST(round(TRY_CAST(regexp_replace(thstrm, '[,\s]', '', 'g') AS DECIMAL(38, 6)), 0) AS BIGINT)
           END AS amt
    FROM land_dividends WHERE se = '주당 현금배당금(원)' AND stock_knd = '보통주'
), g AS (SELECT stock_code, year, max(amt) AS dividend_amount FROM d GROUP BY ALL),
y AS (
    SELECT g.*, CASE WHEN l.close_price > 0 AND g.dividend_amount IS NOT NULL
                     THEN round(g.dividend_amount / l.close_price * 100, 2) END AS dy
    FROM g LEFT JOIN latest_price_per_stock l USING (stock_code)
)
SELECT stock_code, year, dividend_amount, CASE WHEN dy > 100 THEN NULL ELSE dy END AS dividend_yield
FROM y
