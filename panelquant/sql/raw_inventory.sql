SELECT 'quotes' AS source, CAST(substr(trim(bas_dt), 1, 4) AS INTEGER) AS year,
       coalesce(mrkt_ctg, '') AS category, count(*) AS rows, count(DISTINCT trim(srtn_cd)) AS stocks
FROM daily_quotes GROUP BY ALL
UNION ALL
SELECT 'statements', TRY_CAST(trim(bsns_year) AS INTEGER), coalesce(fs_div || '/' || currency, ''),
       count(*), count(DISTINCT trim(stock_code))
FROM statement_lines GROUP BY ALL
UNION ALL
SELECT 'dividends', TRY_CAST(trim(bsns_year) AS INTEGER), coalesce(se || '/' || coalesce(stock_knd, ''), ''),
       count(*), count(DISTINCT trim(stock_code))
FROM dividend_lines GROUP BY ALL
UNION ALL
SELECT 'listing', CAST(substr(trim(bas_dt), 1, 4) AS INTEGER), coalesce(mrkt_ctg, ''),
       count(*), count(DISTINCT regexp_replace(trim(srtn_cd), '^A', ''))
FROM listing_raw GROUP BY ALL
