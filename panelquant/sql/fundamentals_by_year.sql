-- needs: statement_year_stack
WITH m(field, kind, key, sj) AS (VALUES
    ('revenue', 'id', 'ifrs-full_Revenue', 'IS'), ('revenue', 'id', 'ifrs-full_Revenue', 'CIS'),
    ('revenue', 'id', 'ifrs-full_InsuranceRevenue', 'IS'), ('revenue', 'id', 'ifrs-full_InsuranceRevenue', 'CIS'),
    ('revenue', 'nm', '매출액', 'IS'), ('revenue', 'nm', '매출액', 'CIS'),
    ('revenue', 'nm', '영업수익', 'IS'), ('revenue', 'nm', '영업수익', 'CIS'),
    ('revenue', 'nm', '영업수익(손실)', 'IS'), ('revenue', 'nm', '영업수익(손실)', 'CIS'),
    ('revenue', 'nm', '수익(매출액)', 'IS'), ('revenue', 'nm', '수익(매출액)', 'CIS'),
    ('operating_income', 'id', 'dart_OperatingIncomeLoss', 'IS'), ('operating_income', 'id', 'dart_OperatingIncomeLoss', 'CIS'),
    ('operating_income', 'id', 'ifrs-full_ProfitLossFromOperatingActivities', 'IS'),
    ('operating_income', 'id', 'ifrs-full_ProfitLossFromOperatingActivities', 'CIS'),
    ('operating_income', 'nm', '영업이익', 'IS'), ('operating_income', 'nm', '영업이익', 'CIS'),
    ('operating_income', 'nm', '영업이익(손실)', 'IS'), ('operating_income', 'nm', '영업이익(손실)', 'CIS'),
    ('net_income', 'id', 'ifrs-full_ProfitLoss', 'IS'), ('net_income', 'id', 'ifrs-full_ProfitLoss', 'CIS'),
    ('net_income', 'nm', '당기순이익(손실)', 'IS'), ('net_income', 'nm', '당기순이익(손실)', 'CIS'),
    ('net_income', 'nm', '당기순이익', 'IS'), ('net_income', 'nm', '당기순이익', 'CIS'),
    ('net_income', 'nm', '당기순손익', 'IS'), ('net_income', 'nm', '당기순손익', 'CIS'),
    ('gross_profit', 'id', 'ifrs-full_GrossProfit', 'IS'), ('gross_profit', 'id', 'ifrs-full_GrossProfit', 'CIS'),
    ('gross_profit', 'nm', '매출총이익', 'IS'), ('gross_profit', 'nm', '매출총이익', 'CIS'),
    ('gross_profit', 'nm', '매출총이익(손실)', 'IS'), ('gross_profit', 'nm', '매출총이익(손실)', 'CIS'),
    ('total_assets', 'id', 'ifrs-full_Assets', 'BS'), ('total_assets', 'nm', '자산총계', 'BS'),
    ('total_liabilities', 'id', 'ifrs-full_Liabilities', 'BS'), ('total_liabilities', 'nm', '부채총계', 'BS'),
    ('total_equity', 'id', 'ifrs-full_Equity', 'BS'), ('total_equity', 'nm', '자본총계', 'BS'),
    ('current_assets', 'id', 'ifrs-full_CurrentAssets', 'BS'), ('current_assets', 'nm', '유동자산', 'BS'),
    ('current_liabilities', 'id', 'ifrs-full_CurrentLiabilities', 'BS'), ('current_liabilities', 'nm', '유동부채', 'BS'),
    ('operating_cash_flow', 'id', 'ifrs-full_CashFlowsFromUsedInOperatingActivities', 'CF'),
    ('operating_cash_flow', 'nm', '영업활동현금흐름', 'CF'),
    ('operating_cash_flow', 'nm', '영업활동으로 인한 현금흐름', 'CF')
), rows_ AS (
    SELECT * FROM statement_year_stack WHERE amount IS NOT NULL
), grp AS (
    SELECT stock_code, fs_div, year, min(rcept_no) AS rcept_no FROM rows_ GROUP BY ALL
), cur AS (
    SELECT g.stock_code, g.fs_div, g.year, g.rcept_no, min(r.currency) AS currency
    FROM grp g JOIN rows_ r USING (stock_code, fs_div, year, rcept_no) GROUP BY ALL
), hits AS (
    SELECT r.stock_code, r.fs_div, r.year, m.field, m.kind, r.rcept_no, r.amount
    FROM rows_ r JOIN m ON r.sj_div = m.sj
        AND ((m.kind = 'id' AND r.account_id = m.key) OR (m.kind = 'nm' AND r.account_nm = m.key))
), use_kind AS (
    SELECT stock_code, fs_div, year, field, min(kind) AS kind FROM hits GROUP BY ALL
), use_rows AS (
    SELECT h.* FROM hits h JOIN use_kind u USING (stock_code, fs_div, year, field, kind)
), first_filing AS (
    SELECT stock_code, fs_div, year, field, min(rcept_no) AS rcept_no FROM use_rows GROUP BY ALL
), val AS (
    SELECT stock_code, fs_div, year, field,
           arg_max(amount, abs(amount)) AS amount
    FROM use_rows JOIN first_filing USING (stock_code, fs_div, year, field, rcept_no)
    GROUP BY ALL
), wide AS (
    SELECT stock_code, fs_div, year,
           max(amount) FILTER (WHERE field = 'revenue') AS revenue,
           max(amount) FILTER (WHERE field = 'gross_profit') AS gross_profit,
           max(amount) FILTER (WHERE field = 'operating_income') AS operating_income,
           max(amount) FILTER (WHERE field = 'net_income') AS net_income,
           max(amount) FILTER (WHERE field = 'total_assets') AS total_assets,
           max(amount) FILTER (WHERE field = 'total_liabilities') AS total_liabilities,
           max(amount) FILTER (WHERE field = 'total_equity') AS total_equity,
           max(amount) FILTER (WHERE field = 'current_assets') AS current_assets,
           max(amount) FILTER (WHERE field = 'current_liabilities') AS current_liabilities,
           max(amount) FILTER (WHERE field = 'operating_cash_flow') AS operating_cash_flow
    FROM val GROUP BY ALL
)
SELECT c.stock_code, c.fs_div, c.year, c.rcept_no, c.currency,
       coalesce(w.revenue, 0) AS revenue, coalesce(w.gross_profit, 0) AS gross_profit,
       coalesce(w.operating_income, 0) AS operating_income, coalesce(w.net_income, 0) AS net_income,
       coalesce(w.total_assets, 0) AS total_assets, coalesce(w.total_liabilities, 0) AS total_liabilities,
       coalesce(w.total_equity, 0) AS total_equity, coalesce(w.current_assets, 0) AS current_assets,
       coalesce(w.current_liabilities, 0) AS current_liabilities,
       coalesce(w.operating_cash_flow, 0) AS operating_cash_flow
FROM cur c LEFT JOIN wide w USING (stock_code, fs_div, year)
