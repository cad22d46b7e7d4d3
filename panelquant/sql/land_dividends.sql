SELECT rcept_no, corp_code, stock_code, se, stock_knd, thstrm, stlm_dt,
       TRY_CAST(bsns_year AS INTEGER) AS year
FROM (
  SELECT DISTINCT trim(rcept_no) AS rcept_no, trim(corp_code) AS corp_code,
         trim(stock_code) AS stock_code, trim(bsns_year) AS bsns_year, trim(se) AS se,
         trim(stock_knd) AS stock_knd, trim(thstrm) AS thstrm, trim(frmtrm) AS frmtrm,
         trim(lwfr) AS lwfr, trim(stlm_dt) AS stlm_dt
  FROM dividend_lines)
