-- needs: plain_period_returns, split_excluded_period_returns
SELECT p.name, p.period_start, p.period_return AS raw_return, p.held_count AS raw_count,
       e.period_return AS filtered_return, coalesce(e.held_count, 0) AS filtered_count,
       p.held_count - coalesce(e.held_count, 0) AS excluded_count
FROM plain_period_returns p
LEFT JOIN split_excluded_period_returns e USING (name, period_start)
