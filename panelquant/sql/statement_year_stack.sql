-- needs: land_statements
WITH s AS (
    SELECT rcept_no, stock_code, fs_div, sj_div, account_id, account_nm, currency,
           year + o.k AS year,
           CASE o.k WHEN 0 THEN thstrm_amount WHEN -1 THEN frmtrm_amount ELSE bfefrmtrm_amount END AS txt
    FROM land_statements, (VALUES (0), (-1), (-2)) o(k)
)
SELECT rcept_no, stock_code, fs_div, sj_div, account_id, account_nm, currency,
       CAST(year AS INTEGER) AS year,
       CASE WHEN txt IS NULL OR trim(txt) IN ('', '-') THEN CAST(0 AS BIGINT)
            ELSE CAST(round(TRY_CAST(regexp_replace(txt, '[,\s]', '', 'g') AS DECIMAL(38, 6)), 0) AS BIGINT)
       END AS amount
FROM s
