-- needs: land_statements
SELECT stock_code, fs_div, year, count(DISTINCT currency) AS currencies,
       count(DISTINCT rcept_no) AS filings,
       string_agg(DISTINCT currency, ',' ORDER BY currency) AS currency_list
FROM land_statements GROUP BY stock_code, fs_div, year
HAVING count(DISTINCT currency) > 1
