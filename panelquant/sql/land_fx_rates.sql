WITH t AS (
    SELECT CASE WHEN trim(cur_unit) LIKE '%(100)' THEN replace(trim(cur_unit), '(100)', '')
                ELSE trim(cur_unit) END AS currency,
           CAST(try_strptime(trim(search_date), '%Y%m%d') AS DATE) AS rate_date,
           CASE WHEN trim(cur_unit) LIKE '%(100)' THEN 100 ELSE 1 END AS unit,
           TRY_CAST(replace(trim(deal_bas_r), ',', '') AS DOUBLE) AS rate
    FROM fx_quotes
)
SELECT DISTINCT currency, rate_date, CAST(unit AS INTEGER) AS unit, rate / unit AS rate_to_krw
FROM t WHERE rate IS NOT NULL AND rate > 0 AND rate_date IS NOT NULL
