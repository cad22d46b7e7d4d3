"""The derived tables of one data folder, built lazily and shared.

``ValueLake`` wires the operators into the chain

    raw feeds → landed tables → clean prices → indicators
              → point-in-time panel → screens → period returns → summaries

Each property builds its DataFrame once per lake. A logical plan is a tree,
so a stage used by several later stages would be re-expanded in each of
them; the stage tables (clean panel, preferred fundamentals, indicators,
price states, as-of fundamentals, screen candidates) are therefore
written as Parquet under the session's checkpoint folder when first used and
read back. Later plans start from them, and a lost executor re-reads them
instead of recomputing the chain. ``materialize=False`` keeps everything
lazy (one plan per query).
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelquant.functions.dates import DEFAULT_YEARS, holding_periods, rebalance_dates
from panelquant.operators import grid, landing, panel, ratios, returns, screen, statements, trading
from panelquant.operators.asof import asof_join
from panelquant.operators.performance import performance_summary
from panelquant.functions.parse import filing_date
from panelquant.session import cut_lineage
from panelquant.sources.raw import RawFeeds


class ValueLake:
    """Derived tables over the raw feeds in ``data_dir``.

    ``presets``: weight presets to rank for the score tables, all if not given;
    ``years``: rebalance years of the back-test; ``market``: ALL, KOSPI or
    KOSDAQ universe for the score screen; ``materialize``: checkpoint the
    screen candidates before they meet the strategy grid.
    """

    def __init__(self, spark: SparkSession, data_dir: str, years: Sequence[int] = DEFAULT_YEARS,
                 market: str = "ALL", materialize: bool = True, presets: Sequence[int] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.years = tuple(years)
        self.market = market.upper()
        self.presets = presets
        self.materialize = materialize
        self.raw = RawFeeds(spark, data_dir)

    def for_market(self, market: str) -> ValueLake:
        """The same data for another market's universe.

        Only eligibility, and what is ranked from it, depends on the market; all
        tables before that are shared.
        """
        if market.upper() == self.market:
            return self
        self.fund_t, self.pit, self.momentum_t, self.stock_returns, self.companies_latest  # built once, for both
        other = copy(self)
        other.market = market.upper()
        for name in ("eligible", "candidates", "percentiles", "priced_candidates", "score_ranked", "threshold_ranked", "score_period_rows",
                     "threshold_period_rows", "turnover", "score_period_returns", "threshold_period_returns", "score_summary",
                     "threshold_summary"):
            other.__dict__.pop(name, None)
        return other

    def beside(self, other: ValueLake) -> ValueLake:
        """This lake, on the price tables and filed amounts of ``other``.

        For two lakes over the same feeds and years that differ only in what they
        make of the accounts: both then read the feeds once.
        """
        other.amounts = other.stage(other.amounts)
        for name in ("clean", "states", "amounts"):
            setattr(self, name, getattr(other, name))
        return self

    def stage(self, df: DataFrame) -> DataFrame:
        return cut_lineage(df) if self.materialize else df

    # ---- landing -------------------------------------------------------
    @cached_property
    def companies(self) -> DataFrame:
        return landing.land_companies(self.raw.listing_raw, self.raw.corp_codes)

    @cached_property
    def companies_latest(self) -> DataFrame:
        return landing.latest_company_attributes(self.companies)

    @cached_property
    def prices(self) -> DataFrame:
        return landing.land_daily_prices(self.raw.daily_quotes, self.companies)

    @cached_property
    def statements(self) -> DataFrame:
        return landing.land_statements(self.raw.statement_lines)

    @cached_property
    def dividends(self) -> DataFrame:
        return landing.land_dividends(self.raw.dividend_lines)

    @cached_property
    def fx(self) -> DataFrame:
        return landing.land_fx_rates(self.raw.fx_quotes)

    # ---- price panel ---------------------------------------------------
    @cached_property
    def calendar(self) -> DataFrame:
        return panel.trading_calendar(self.prices)

    @cached_property
    def clean(self) -> DataFrame:
        return self.stage(panel.clean_prices(self.prices))

    @cached_property
    def latest_price(self) -> DataFrame:
        return panel.latest_price_per_stock(self.clean)

    @cached_property
    def snapshots(self) -> DataFrame:
        return panel.price_snapshots_asof(self.clean)

    @cached_property
    def momentum(self) -> DataFrame:
        return panel.momentum_snapshot(self.snapshots)

    # ---- statements and indicators ------------------------------------
    @cached_property
    def stack(self) -> DataFrame:
        return statements.statement_year_stack(self.statements)

    @cached_property
    def statement_rows(self) -> DataFrame:
        """Statement lines, repeated ones included."""
        return landing.land_statements(self.raw.statement_lines, True)

    @cached_property
    def amounts(self) -> DataFrame:
        # Repeated lines don't change a largest amount, so the lines are summed up where they are read, not shuffled.
        return statements.amounts_by_filing(statements.statement_year_stack(self.statement_rows))

    @cached_property
    def fundamentals(self) -> DataFrame:
        return statements.fundamentals_of(self.amounts)

    @cached_property
    def preferred(self) -> DataFrame:
        return self.stage(statements.prefer_consolidated(self.fundamentals))

    @cached_property
    def won(self) -> DataFrame:
        return statements.won_converted_fundamentals(
            self.preferred, self.fx, panel.latest_price_date(self.clean))

    @cached_property
    def core(self) -> DataFrame:
        return ratios.core_ratios(self.won, self.latest_price)

    @cached_property
    def dividend_yield(self) -> DataFrame:
        return ratios.dividend_yield_by_year(self.dividends, self.latest_price)

    @cached_property
    def scored(self) -> DataFrame:
        return ratios.indicators_with_scores(self.core, self.won, self.preferred, self.momentum)

    @cached_property
    def indicators(self) -> DataFrame:
        return self.stage(ratios.build_indicators(self.scored, self.dividend_yield))

    # ---- point in time -------------------------------------------------
    @cached_property
    def dates(self) -> DataFrame:
        return rebalance_dates(self.spark, self.years)

    @cached_property
    def periods(self) -> DataFrame:
        return holding_periods(self.dates)

    @cached_property
    def rebalance_calendar(self) -> DataFrame:
        """Holding periods with the latest trading day on or before each end."""
        days = self.calendar.select("bas_dt")
        p = self.periods
        ends = (p.select(F.col("period_start").alias("d"))
                .union(p.select(F.col("period_end").alias("d"))).distinct())
        resolved = (F.broadcast(ends).join(days, F.col("bas_dt") <= F.col("d"), "left")
                    .groupBy("d").agg(F.max("bas_dt").alias("td")))
        r = F.broadcast(resolved)
        s = r.select(F.col("d").alias("period_start"), F.col("td").alias("start_trading_day"))
        e = r.select(F.col("d").alias("period_end"), F.col("td").alias("end_trading_day"))
        return (p.join(s, "period_start", "left").join(e, "period_end", "left")
                .select("rebalance", "period_start", "period_end", "start_trading_day",
                        "end_trading_day"))

    @cached_property
    def states(self) -> DataFrame:
        return self.stage(returns.price_states(self.clean, self.dates))

    @cached_property
    def asof_prices(self) -> DataFrame:
        return returns.asof_prices(self.states)

    @cached_property
    def momentum_t(self) -> DataFrame:
        return returns.momentum_point_in_time(self.states)

    @cached_property
    def stock_returns(self) -> DataFrame:
        return returns.stock_period_returns(self.states)

    @cached_property
    def fund_t(self) -> DataFrame:
        """Indicator row of the latest filing known strictly before each date."""
        ind = self.indicators.withColumn("known_date", filing_date("rcept_no")).filter(
            F.col("known_date").isNotNull())
        stocks = ind.select("stock_code").distinct()
        requests = stocks.crossJoin(F.broadcast(self.dates.select("rebalance_date")))
        values = ["year", "rcept_no", "net_income_krw", "equity_krw", "dividend_amount", "roe",
                  "roa", "debt_ratio", "eps_growth_rate", "f_score"]
        a = asof_join(requests, ind, ["stock_code"], "rebalance_date", "known_date", values,
                      strict=True, event_order=["rcept_no", "year"], prefix="f_")
        return self.stage(
            a.filter(F.col("f_known_date").isNotNull())
            .select("stock_code", "rebalance_date", *[F.col("f_" + v).alias(v) for v in values]))

    @cached_property
    def pit(self) -> DataFrame:
        return ratios.point_in_time_ratios(self.fund_t, self.asof_prices)

    @cached_property
    def eligible(self) -> DataFrame:
        return ratios.eligibility_filter(self.fund_t, self.companies_latest, self.market)

    @cached_property
    def listed_eligible(self) -> DataFrame:
        """Eligible stocks by the company list in force at each date."""
        return ratios.eligible_as_listed(self.fund_t, self.companies, self.dates)

    @cached_property
    def candidates(self) -> DataFrame:
        return screen.screen_candidates(self.eligible, self.pit, self.fund_t, self.momentum_t)

    @cached_property
    def percentiles(self) -> DataFrame:
        return screen.factor_percentiles(self.candidates)

    # ---- grids ---------------------------------------------------------
    @cached_property
    def score_strategies(self) -> DataFrame:
        return grid.with_period_counts(grid.score_strategies(self.spark), self.rebalance_calendar)

    @cached_property
    def threshold_strategies(self) -> DataFrame:
        return grid.with_period_counts(grid.threshold_strategies(self.spark), self.rebalance_calendar)

    def _buy_dates(self) -> DataFrame:
        return self.periods.select(F.col("period_start").alias("rebalance_date")).distinct()

    @cached_property
    def priced_candidates(self) -> DataFrame:
        """Candidates of every buy date with percentiles and the returns of the next periods."""
        pct = self.percentiles.join(F.broadcast(self._buy_dates()), "rebalance_date", "left_semi")
        return self.stage(pct.join(self.stock_returns, ["stock_code", "rebalance_date"], "left"))

    def strategy_returns(self, strategies: DataFrame) -> DataFrame:
        """Period returns of any weighted-score strategies, see ``screen.rank_by_strategies``."""
        return returns.strategy_period_returns(
            screen.rank_by_strategies(self.priced_candidates, strategies, self.periods))

    @cached_property
    def score_ranked(self) -> DataFrame:
        """Top 100 per (preset, buy date) with stock returns attached."""
        presets = grid.weight_presets(self.spark)
        if self.presets is not None:
            presets = presets.filter(F.col("preset_idx").isin(list(self.presets)))
        return screen.rank_by_presets(self.priced_candidates, presets)

    @cached_property
    def threshold_ranked(self) -> DataFrame:
        keys = ["stock_code", "rebalance_date"]
        pit = self.pit
        if self.market != "ALL":
            pit = pit.join(ratios.restrict_market(self.companies_latest, self.market)
                           .select("stock_code"), "stock_code", "left_semi")
        pit = pit.join(F.broadcast(self._buy_dates()), "rebalance_date", "left_semi")
        cand = pit.join(self.stock_returns, keys, "left")
        cand = self.stage(cand)
        return screen.rank_by_conditions(cand, grid.threshold_conditions(self.spark))

    @staticmethod
    def _score_name() -> Column:
        return F.format_string("w%04d_%s_n%d", "preset_idx", "rebalance", "portfolio_size")

    @staticmethod
    def _threshold_name() -> Column:
        return F.concat(F.col("condition"), F.lit("_"), F.col("rebalance"), F.lit("_n"),
                        F.col("portfolio_size").cast("string"))

    @cached_property
    def turnover(self) -> DataFrame:
        """Turnover of all score and threshold strategies."""
        return trading.turnover(self.score_ranked, "preset_idx", grid.SCORE_SIZES, self.periods,
                                self._score_name).unionByName(
            trading.turnover(self.threshold_ranked, "condition", grid.THRESHOLD_SIZES, self.periods,
                             self._threshold_name))

    @cached_property
    def score_period_rows(self) -> DataFrame:
        return self.stage(returns.portfolio_period_returns(
            self.score_ranked, "preset_idx", grid.SCORE_SIZES, self.periods, self._score_name,
            with_plain=True))

    @cached_property
    def threshold_period_rows(self) -> DataFrame:
        return returns.portfolio_period_returns(self.threshold_ranked, "condition",
                                                grid.THRESHOLD_SIZES, self.periods, self._threshold_name)

    @cached_property
    def market_returns(self) -> DataFrame:
        """Value-weighted return of all stocks over each holding period."""
        return self.stage(trading.market_returns(self.stock_returns, self.asof_prices, self.periods))

    @cached_property
    def score_period_returns(self) -> DataFrame:
        return returns.split_excluded(self.score_period_rows)

    @cached_property
    def threshold_period_returns(self) -> DataFrame:
        return returns.split_excluded(self.threshold_period_rows)

    @cached_property
    def score_summary(self) -> DataFrame:
        return performance_summary(self.score_period_returns)

    @cached_property
    def threshold_summary(self) -> DataFrame:
        return performance_summary(self.threshold_period_returns)

    def score_portfolios(self) -> DataFrame:
        """Holdings of every score strategy at each of its buy dates."""
        r = self.score_ranked
        strat = F.broadcast(grid.score_strategies(self.spark).select(
            "name", "preset_idx", "rebalance", "portfolio_size"))
        buys = F.broadcast(self.periods.select("rebalance", F.col("period_start").alias("rebalance_date")))
        holdings = (r.select("preset_idx", "rebalance_date", "stock_code", "value_score", "rank")
                    .join(buys, "rebalance_date")
                    .join(strat, ["preset_idx", "rebalance"])
                    .filter(F.col("rank") <= F.col("portfolio_size")))
        return holdings.select("name", "rebalance_date", "stock_code", "value_score",
                               F.col("rank").cast("int").alias("rank"), "portfolio_size")

    def threshold_portfolios(self) -> DataFrame:
        r = self.threshold_ranked
        strat = F.broadcast(grid.threshold_strategies(self.spark).select(
            "name", "condition", "rebalance", "portfolio_size"))
        buys = F.broadcast(self.periods.select("rebalance", F.col("period_start").alias("rebalance_date")))
        holdings = (r.select("condition", "rebalance_date", "stock_code", "per_t", "rank")
                    .join(buys, "rebalance_date")
                    .join(strat, ["condition", "rebalance"])
                    .filter(F.col("rank") <= F.col("portfolio_size")))
        return holdings.select("name", "rebalance_date", "stock_code", "per_t",
                               F.col("rank").cast("int").alias("rank"), "portfolio_size")


class SmoothedLake(ValueLake):
    """A lake whose ratios, growth and scores rest on three-year average profits."""

    @cached_property
    def preferred(self) -> DataFrame:
        return self.stage(statements.smoothed_profits(statements.prefer_consolidated(self.fundamentals)))
