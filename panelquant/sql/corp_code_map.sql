WITH listed AS (
    SELECT DISTINCT regexp_replace(trim(srtn_cd), '^A', '') AS stock_code
    FROM listing_raw
    WHERE trim(mrkt_ctg) IN ('KOSPI', 'KOSDAQ')
      AND NOT coalesce(trim(itms_nm) LIKE '%리츠' OR trim(itms_nm) LIKE '%스팩%'
                       OR trim(itms_nm) LIKE '%기업인수목적%', false)
), reg AS (
    SELECT trim(stock_code) AS stock_code, trim(corp_code) AS corp_code,
           trim(modify_date) AS modify_date
    FROM corp_codes WHERE trim(stock_code) <> ''
), ranked AS (
    SELECT stock_code, corp_code,
           row_number() OVER (PARTITION BY stock_code ORDER BY modify_date DESC, corp_code DESC) AS rn,
           count(*) OVER (PARTITION BY stock_code) AS candidates
    FROM reg
)
SELECT r.stock_code, r.corp_code, r.candidates
FROM ranked r JOIN listed l ON r.stock_code = l.stock_code
WHERE r.rn = 1 AND l.stock_code <> ''
