-- needs: clean_prices
WITH p0 AS (
    SELECT stock_code, arg_max(close_price, bas_dt) AS p0 FROM clean_prices
    WHERE bas_dt <= DATE '2023-09-30' GROUP BY stock_code
), p1 AS (
    SELECT stock_code, arg_max(close_price, bas_dt) AS p1 FROM clean_prices
    WHERE bas_dt <= DATE '2023-10-31' GROUP BY stock_code
), f AS (
    SELECT stock_code, bool_or(split_suspected) AS flagged FROM clean_prices
    WHERE bas_dt > DATE '2023-09-30' AND bas_dt <= DATE '2023-10-31' GROUP BY stock_code
), r AS (
    SELECT p0.stock_code, p0.p0, p1.p1, (p1.p1 - p0.p0) / p0.p0 AS stock_return,
           coalesce(f.flagged, false) AS flagged
    FROM p0 JOIN p1 USING (stock_code) LEFT JOIN f USING (stock_code) WHERE p0.p0 > 0
)
SELECT CAST(row_number() OVER (ORDER BY stock_return DESC, stock_code) AS INTEGER) AS position,
       stock_code, p0, p1, stock_return, flagged
FROM r QUALIFY position <= 15
