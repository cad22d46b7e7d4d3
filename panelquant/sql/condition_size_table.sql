-- needs: backtest_threshold_grid
WITH p AS (
    SELECT name, final_cum_return,
           regexp_extract(name, '^(.+)_(monthly|quarterly)_n([0-9]+)$', 1) AS condition,
           regexp_extract(name, '^(.+)_(monthly|quarterly)_n([0-9]+)$', 2) AS rebalance,
           regexp_extract(name, '^(.+)_(monthly|quarterly)_n([0-9]+)$', 3) AS size
    FROM backtest_threshold_grid
)
SELECT condition, rebalance,
       max(final_cum_return) FILTER (WHERE size = '10') AS n10,
       max(final_cum_return) FILTER (WHERE size = '30') AS n30,
       max(final_cum_return) FILTER (WHERE size = '50') AS n50,
       max(final_cum_return) FILTER (WHERE size = '100') AS n100,
       max(final_cum_return) FILTER (WHERE size = '300') AS n300,
       (SELECT count(*) FROM p WHERE condition = '') AS unparsed_count
FROM p WHERE condition <> '' GROUP BY condition, rebalance
