-- needs: land_dividends
SELECT stock_code, year, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(trim(thstrm), '') NOT IN ('', '-')) AS valued_rows,
       count(DISTINCT CASE WHEN coalesce(trim(thstrm), '') NOT IN ('', '-') THEN trim(thstrm) END) AS distinct_values
FROM land_dividends WHERE se = '주당 현금배당금(원)' AND stock_knd = '보통주'
GROUP BY stock_code, year HAVING count(*) > 1
