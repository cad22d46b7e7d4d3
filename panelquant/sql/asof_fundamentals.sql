-- needs: build_indicators
WITH dates AS (SELECT CAST(last_day(make_date(CAST(y AS INTEGER), CAST(mo AS INTEGER), 1)) AS DATE) AS rebalance_date FROM range(2020, 2024) t(y), range(1, 13) u(mo)),
ind AS (
    SELECT *, CAST(try_strptime(substr(rcept_no, 1, 8), '%Y%m%d') AS DATE) AS known_date
    FROM build_indicators
), j AS (
    SELECT i.*, d.rebalance_date,
           row_number() OVER (PARTITION BY i.stock_code, d.rebalance_date
                              ORDER BY i.rcept_no DESC, i.year DESC) AS rn
    FROM ind i JOIN dates d ON i.known_date < d.rebalance_date
)
SELECT stock_code, rebalance_date, year, rcept_no, net_income_krw, equity_krw, dividend_amount,
       roe, roa, debt_ratio, eps_growth_rate, f_score
FROM j WHERE rn = 1
