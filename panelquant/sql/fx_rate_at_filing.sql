-- needs: prefer_consolidated, land_fx_rates
WITH p AS (
    SELECT stock_code, year, currency,
           CAST(try_strptime(substr(rcept_no, 1, 8), '%Y%m%d') AS DATE) AS d,
           CASE currency WHEN 'USD' THEN 'USD' WHEN 'CNY' THEN 'CNH'
                         WHEN 'JPY' THEN 'JPY' WHEN 'IDR' THEN 'IDR' END AS fx_cur
    FROM prefer_consolidated
), days AS (SELECT DISTINCT rate_date FROM land_fx_rates),
rd AS (
    SELECT p.stock_code, p.year, max(days.rate_date) AS rate_day
    FROM p JOIN days ON days.rate_date BETWEEN p.d - 9 AND p.d GROUP BY ALL
), r AS (
    SELECT p.*, f.rate_to_krw, f.rate_date
    FROM p LEFT JOIN rd USING (stock_code, year)
    LEFT JOIN land_fx_rates f ON f.currency = p.fx_cur AND f.rate_date = rd.rate_day
)
SELECT stock_code, year, currency, CASE WHEN rate_to_krw IS NOT NULL THEN rate_date END AS rate_date,
       coalesce(rate_to_krw, 1.0) AS fx_rate
FROM r
