"""Named queries over a data folder: each takes (spark, data_dir) → DataFrame.

``data_dir`` holds the raw feed tables (listing_raw, corp_codes,
daily_quotes, statement_lines, dividend_lines, fx_quotes) as Parquet. Every
query reads them and derives its result with the operators of this package;
results are lazy DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelquant.functions.dates import DEFAULT_YEARS
from panelquant.functions.tables import literal_table
from panelquant.operators import landing, quality, returns, statements, trading
from panelquant.operators.grid import BASELINE_PRESET, FACTORS, preset_of
from panelquant.operators.ratios import INDICATOR_COLUMNS
from panelquant.plans.lake import ValueLake
from panelquant.sources.raw import table_path

DEFAULT_REPLAY_STRATEGY = "w1093_monthly_n10"
DEFAULT_REPLAY_DATE = "2022-06-30"
DEFAULT_CURVE_STRATEGY = "w1093_monthly_n30"
DEFAULT_COMPARE_STRATEGY = "w0682_monthly_n10"
DEFAULT_ATTRIBUTION = ("2023-09-30", "2023-10-31")
DEFAULT_DIFF_YEAR = 2022


def lake(spark: SparkSession, data_dir: str, **kw) -> ValueLake:
    return ValueLake(spark, data_dir, **kw)


# ---- landing ---------------------------------------------------------------

def land_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed KOSPI/KOSDAQ companies per snapshot with registry codes."""
    return lake(spark, data_dir).companies


def land_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily prices of listed stocks, latest delivery per stock and day."""
    return lake(spark, data_dir).prices


def land_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed statement lines with the filing's knowledge date."""
    return lake(spark, data_dir).statements


def land_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed dividend rows keyed by company and business year."""
    return lake(spark, data_dir).dividends


def land_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won per one unit of each currency per day."""
    return lake(spark, data_dir).fx


def corp_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed stock code → one registry code, with the number of candidates."""
    lk = lake(spark, data_dir)
    listed = lk.companies.select("stock_code").distinct()
    return (landing.corp_code_map(lk.raw.corp_codes).join(listed, "stock_code", "left_semi")
            .select("stock_code", "corp_code", "candidates"))


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days with the number of stocks quoted."""
    return lake(spark, data_dir).calendar


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocks added, removed or moved between consecutive listing snapshots."""
    return quality.listing_changes(lake(spark, data_dir).companies)


# ---- price panel -----------------------------------------------------------

def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled daily panel with interpolation and split-suspect flags."""
    return lake(spark, data_dir).clean


def latest_price_per_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cleaned close and share count per stock."""
    return lake(spark, data_dir).latest_price


def price_snapshots_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices on the latest trading day before the current, 1m and 12m targets."""
    return lake(spark, data_dir).snapshots


def momentum_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """12-1 month momentum per stock from the snapshots."""
    return lake(spark, data_dir).momentum


# ---- statements and indicators --------------------------------------------

def statement_year_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement lines unpivoted to one row per reported year."""
    return lake(spark, data_dir).stack


def fundamentals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten standard accounts per stock, statement basis and year."""
    return lake(spark, data_dir).fundamentals


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key figure that a later filing changed, and the day the change became known."""
    return statements.restatements(lake(spark, data_dir).statements)


def prefer_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """One statement basis per stock and year, consolidated first."""
    return lake(spark, data_dir).preferred


def won_converted_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fundamentals with net income, equity and liabilities in won."""
    return lake(spark, data_dir).won.select(
        "stock_code", "year", "fs_div", "rcept_no", "currency", "fx_rate", "net_income_krw",
        "equity_krw", "liabilities_krw", "revenue", "net_income", "total_assets",
        "total_liabilities", "total_equity")


def fx_rate_at_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won rate of each stock-year as of its filing date."""
    from panelquant.operators.statements import fx_rate_at_filing as op

    lk = lake(spark, data_dir)
    return op(lk.preferred, lk.fx)


def core_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """EPS, BPS, PER, PBR, ROE, debt ratio and ROA per stock and year."""
    from panelquant.operators.ratios import CORE_COLUMNS

    return lake(spark, data_dir).core.select(*CORE_COLUMNS)


def dividend_yield_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash dividend per common share and yield per stock and year."""
    return lake(spark, data_dir).dividend_yield


def eps_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year EPS growth per stock and year."""
    return lake(spark, data_dir).scored.select("stock_code", "year", "eps", "prev_eps",
                                               "eps_growth_rate")


def piotroski_f_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine-test F-score per stock and year."""
    return lake(spark, data_dir).scored.select("stock_code", "year", "f_score")


def build_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly indicator table: ratios, yield, momentum, F-score, EPS growth."""
    return lake(spark, data_dir).indicators.select(*INDICATOR_COLUMNS)


# ---- point in time ---------------------------------------------------------

def rebalance_calendar(spark: SparkSession, data_dir: str, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Holding periods of both frequencies with resolved trading days."""
    return lake(spark, data_dir, years=years).rebalance_calendar


def asof_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock's latest clean price on or before every month end."""
    return lake(spark, data_dir).asof_prices


def asof_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator row of the latest filing known before each month end."""
    return lake(spark, data_dir).fund_t


def point_in_time_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded valuation ratios at each month end."""
    return lake(spark, data_dir).pit


def momentum_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """12-1 month momentum at each month end."""
    return lake(spark, data_dir).momentum_t


def eligible_universe(spark: SparkSession, data_dir: str, market: str = "ALL") -> DataFrame:
    """Stocks of a market (ALL, KOSPI or KOSDAQ) passing the quality filter at each month end."""
    return lake(spark, data_dir, market=market).eligible


def survivorship_aware_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible stocks using the company snapshot in force at each date."""
    return lake(spark, data_dir).listed_eligible


def quality_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month end: known, passing, exempt and unclassified stocks."""
    lk = lake(spark, data_dir)
    return quality.quality_filter_counts(lk.fund_t, lk.eligible, lk.companies_latest)


def factor_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile fraction of seven factors among eligible stocks per date."""
    return lake(spark, data_dir).percentiles.select(
        "stock_code", "rebalance_date", "per_pctl", "pbr_pctl", "debt_ratio_pctl", "roe_pctl",
        "roa_pctl", "eps_growth_pctl", "momentum_pctl")


# ---- grids and back-tests --------------------------------------------------

def score_strategy_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21,870 weighted-score strategies with their period counts."""
    return lake(spark, data_dir).score_strategies.drop("preset_idx")


def threshold_strategy_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 threshold strategies with their period counts."""
    return lake(spark, data_dir).threshold_strategies.drop("condition")


def score_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings of every score strategy at each buy date."""
    return lake(spark, data_dir).score_portfolios()


def threshold_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings of every threshold strategy at each buy date."""
    return lake(spark, data_dir).threshold_portfolios()


def split_excluded_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score-grid period returns without holdings that had a split inside the period."""
    return lake(spark, data_dir).score_period_returns


def score_grid_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period returns of the whole score grid, both frequencies."""
    return lake(spark, data_dir).score_period_returns


def threshold_grid_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period returns of the whole threshold grid, both frequencies."""
    return lake(spark, data_dir).threshold_period_returns


def plain_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score-grid period returns with no split exclusion."""
    return returns.plain_returns(lake(spark, data_dir).score_period_rows)


def split_exclusion_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per strategy and period: returns with and without split exclusion."""
    return returns.split_exclusion_comparison(lake(spark, data_dir).score_period_rows)


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative return, MDD, mean, deviation and Sharpe of every score strategy."""
    return lake(spark, data_dir).score_summary


def backtest_score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every weighted-score strategy (market ALL, 2020-2023)."""
    return lake(spark, data_dir).score_summary


def backtest_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every threshold strategy (2020-2023)."""
    return lake(spark, data_dir).threshold_summary


#: Strategies back-tested where the caller brings none: the baseline weights, a value and a quality tilt.
OWN_STRATEGIES = [("own_base", "monthly", 100, 25.0, 15.0, 20.0, 10.0, 15.0, 5.0, 10.0),
                  ("own_value", "quarterly", 5, 45.0, 35.0, 0.0, 0.0, 20.0, 0.0, 0.0),
                  ("own_quality", "monthly", 150, 0.0, 0.0, 40.0, 30.0, 20.0, 10.0, 0.0)]
STRATEGY_SCHEMA = "name string, rebalance string, portfolio_size int, " + ", ".join(f"weight_{f} double" for f in FACTORS)


def holdings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score strategy's holdings at every buy date with prices and returns, from the stored table."""
    from panelquant.plans import holdings
    from panelquant.session import new_work_path

    out = new_work_path(spark, "holdings")
    holdings.write_holdings(lake(spark, data_dir), out)
    return holdings.read_holdings(spark, out)


def turnover_by_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of holdings replaced at each rebalance of every strategy."""
    return lake(spark, data_dir).turnover


def backtest_net_of_costs(spark: SparkSession, data_dir: str, cost_rate: float = trading.COST_RATE) -> DataFrame:
    """Performance of every score and threshold strategy after trading costs."""
    lk = lake(spark, data_dir)
    both = lk.stage(lk.score_period_returns.unionByName(lk.threshold_period_returns))
    return trading.net_of_costs(both, lk.stage(lk.turnover), cost_rate)


def walk_forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best 20 strategies of past years, measured on each next year."""
    lk = lake(spark, data_dir)
    return trading.walk_forward(lk.score_period_returns, lk.years[1:])


def strategy_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score and threshold strategy against the value-weighted market."""
    lk = lake(spark, data_dir)
    return trading.versus_market(lk.score_period_returns.unionByName(lk.threshold_period_returns), lk.market_returns)


def factor_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a factor predicts returns by itself: its best to worst fifth of stocks."""
    lk = lake(spark, data_dir)
    return trading.quintile_returns(lk.priced_candidates, lk.periods)


def overfitting_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the best monthly score strategy is luck: chosen on half of the span, ranked on the other."""
    lk = lake(spark, data_dir)
    return trading.overfitting(lk.score_period_returns, lk.periods)


# ---- analysis --------------------------------------------------------------


def _market_runs(spark: SparkSession, data_dir: str):
    both = lake(spark, data_dir)
    return both, both.for_market("KOSPI")


# ---- quality and audits ----------------------------------------------------

def price_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock: interpolated and suspect days, null counts, date range."""
    return quality.price_quality_profile(lake(spark, data_dir).clean)


def split_suspect_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every suspected split day with the day-over-day change."""
    return quality.split_suspect_list(lake(spark, data_dir).clean)


def indicator_null_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share of each indicator per year."""
    return quality.indicator_null_ratio(lake(spark, data_dir).indicators)


def indicator_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, quartiles, median and max of each indicator per year."""
    return quality.indicator_quantile_profile(lake(spark, data_dir).indicators)


def gap_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing stock-days before and after each stock's first quote."""
    return quality.gap_classification(lake(spark, data_dir).prices)


def asof_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading-day coverage of every month end and its look-backs."""
    lk = lake(spark, data_dir)
    return quality.asof_coverage_audit(lk.clean, lk.dates)


def raw_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw row counts and stock coverage by source, year and category."""
    raw = lake(spark, data_dir).raw
    return quality.raw_inventory(raw.daily_quotes, raw.statement_lines, raw.dividend_lines,
                                 raw.listing_raw)


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between split-excluded and plain score-grid period returns."""
    lk = lake(spark, data_dir)
    return quality.run_reconciliation(lk.score_period_returns,
                                      returns.plain_returns(lk.score_period_rows))


def metric_diff_report(spark: SparkSession, data_dir: str, year: int = DEFAULT_DIFF_YEAR,
                       other: DataFrame | None = None) -> DataFrame:
    """Indicator metrics of one year compared with a second table of the same metrics (itself if not given)."""
    ind = lake(spark, data_dir).indicators.filter(F.col("year") == year)
    return quality.metric_diff_report(ind, ind if other is None else other.filter(F.col("year") == year))


def second_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators of every year against the table ``external_indicators`` of an independent system."""
    other = spark.read.parquet(table_path(data_dir, "external_indicators"))
    return quality.second_source_audit(lake(spark, data_dir).indicators, other)


def currency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-years reported in more than one currency."""
    return quality.currency_audit(lake(spark, data_dir).statements)


def dividend_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividend keys with several common-share cash dividend rows."""
    return quality.dividend_fanout_audit(lake(spark, data_dir).dividends)


# ---- sinks -----------------------------------------------------------------
