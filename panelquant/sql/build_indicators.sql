-- needs: core_ratios, dividend_yield_by_year, momentum_snapshot, piotroski_f_score, eps_growth
SELECT c.stock_code, c.year, c.fs_div, c.currency, c.rcept_no, c.eps, c.bps, c.per, c.pbr, c.roe,
       c.debt_ratio, d.dividend_yield, c.roa, m.momentum, f.f_score, e.eps_growth_rate,
       c.net_income_krw, c.equity_krw, d.dividend_amount
FROM core_ratios c
LEFT JOIN dividend_yield_by_year d USING (stock_code, year)
LEFT JOIN momentum_snapshot m USING (stock_code)
LEFT JOIN piotroski_f_score f USING (stock_code, year)
LEFT JOIN eps_growth e USING (stock_code, year)
