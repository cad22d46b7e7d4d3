SELECT DISTINCT trim(rcept_no) AS rcept_no, trim(corp_code) AS corp_code,
       trim(stock_code) AS stock_code, trim(bsns_year) AS bsns_year, trim(fs_div) AS fs_div,
       trim(sj_div) AS sj_div, trim(account_id) AS account_id, trim(account_nm) AS account_nm,
       trim(thstrm_amount) AS thstrm_amount, trim(frmtrm_amount) AS frmtrm_amount,
       trim(bfefrmtrm_amount) AS bfefrmtrm_amount, trim(currency) AS currency,
       TRY_CAST(trim(bsns_year) AS INTEGER) AS year,
       CAST(try_strptime(substr(trim(rcept_no), 1, 8), '%Y%m%d') AS DATE) AS known_date
FROM statement_lines
WHERE coalesce(trim(rcept_no), '') <> '' AND coalesce(trim(stock_code), '') <> ''
  AND coalesce(trim(bsns_year), '') <> ''
