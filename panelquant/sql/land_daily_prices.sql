-- needs: land_companies
WITH q AS (
    SELECT DISTINCT trim(srtn_cd) AS stock_code,
           CAST(try_strptime(trim(bas_dt), '%Y%m%d') AS DATE) AS bas_dt,
           CAST(round(TRY_CAST(replace(trim(clpr), ',', '') AS DECIMAL(38, 6)), 0) AS BIGINT) AS close_price,
           CAST(round(TRY_CAST(replace(trim(mkp), ',', '') AS DECIMAL(38, 6)), 0) AS BIGINT) AS open_price,
           TRY_CAST(replace(trim(flt_rt), ',', '') AS DOUBLE) AS fluctuation_rate,
           CAST(round(TRY_CAST(replace(trim(lstg_st_cnt), ',', '') AS DECIMAL(38, 6)), 0) AS BIGINT) AS listed_share_count,
           CAST(round(TRY_CAST(replace(trim(mrkt_tot_amt), ',', '') AS DECIMAL(38, 6)), 0) AS BIGINT) AS market_cap,
           fetched_at
    FROM daily_quotes
    WHERE trim(srtn_cd) IN (SELECT stock_code FROM land_companies)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code, bas_dt
                                 ORDER BY fetched_at DESC, close_price DESC NULLS LAST,
                                          open_price DESC NULLS LAST,
                                          listed_share_count DESC NULLS LAST,
                                          market_cap DESC NULLS LAST,
                                          fluctuation_rate DESC NULLS LAST) AS rn
    FROM q WHERE bas_dt IS NOT NULL
)
SELECT stock_code, bas_dt, close_price, open_price, fluctuation_rate, listed_share_count,
       market_cap, CAST(year(bas_dt) AS INTEGER) AS year
FROM ranked WHERE rn = 1
