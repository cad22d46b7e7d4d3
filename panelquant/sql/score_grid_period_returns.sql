-- needs: split_excluded_period_returns
SELECT * FROM split_excluded_period_returns
