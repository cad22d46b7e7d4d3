-- needs: fundamentals_by_year
SELECT stock_code, year, fs_div, rcept_no, currency, revenue, gross_profit, operating_income,
       net_income, total_assets, total_liabilities, total_equity, current_assets,
       current_liabilities, operating_cash_flow
FROM (SELECT *, row_number() OVER (PARTITION BY stock_code, year
                                   ORDER BY CASE WHEN fs_div = 'CFS' THEN 0 ELSE 1 END) AS rn
      FROM fundamentals_by_year)
WHERE rn = 1
