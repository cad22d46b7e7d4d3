-- needs: split_excluded_period_returns, plain_period_returns
SELECT coalesce(a.name, b.name) AS name, coalesce(a.period_start, b.period_start) AS period_start,
       CASE WHEN b.name IS NULL THEN 'only_a' WHEN a.name IS NULL THEN 'only_b' ELSE 'diff' END AS status,
       a.period_return AS a_return, b.period_return AS b_return,
       a.held_count AS a_held, b.held_count AS b_held
FROM split_excluded_period_returns a
FULL OUTER JOIN plain_period_returns b ON a.name = b.name AND a.period_start = b.period_start
WHERE a.name IS NULL OR b.name IS NULL
   OR a.held_count IS DISTINCT FROM b.held_count
   OR (a.period_return IS NULL) <> (b.period_return IS NULL)
   OR abs(a.period_return - b.period_return) > 1e-9
