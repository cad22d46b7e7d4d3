-- needs: prefer_consolidated, land_fx_rates, clean_prices
WITH d AS (SELECT max(bas_dt) AS base FROM clean_prices),
rate_day AS (
    SELECT max(rate_date) AS rd FROM land_fx_rates, d
    WHERE rate_date BETWEEN base - 9 AND base
), mapped AS (
    SELECT p.*, CASE p.currency WHEN 'USD' THEN 'USD' WHEN 'CNY' THEN 'CNH'
                                WHEN 'JPY' THEN 'JPY' WHEN 'IDR' THEN 'IDR' END AS fx_cur
    FROM prefer_consolidated p
), rated AS (
    SELECT m.*, coalesce(f.rate_to_krw, 1.0) AS fx_rate
    FROM mapped m LEFT JOIN (SELECT f.* FROM land_fx_rates f, rate_day WHERE f.rate_date = rate_day.rd) f
        ON f.currency = m.fx_cur
)
SELECT stock_code, year, fs_div, rcept_no, currency, fx_rate,
       CAST(round(net_income * fx_rate) AS BIGINT) AS net_income_krw,
       CAST(round(total_equity * fx_rate) AS BIGINT) AS equity_krw,
       CAST(round(total_liabilities * fx_rate) AS BIGINT) AS liabilities_krw,
       revenue, net_income, total_assets, total_liabilities, total_equity
FROM rated
