"""Back-tests without hindsight: indicators from what was known at each buy date.

The usual indicator table is built once, with the latest prices, share counts
and exchange rates, and from filings of the whole span. ``KnownLake`` gives every
rebalance date the indicators that a full build on that date would have given.
Two clocks matter: filings change a company's accounts, days change its price,
share count and exchange rates. Accounts are resolved once per filing date of a
company, attached to the dates they were the latest for, and only then valued.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelquant.functions.dates import months_ago
from panelquant.functions.parse import filing_date
from panelquant.operators import ratios, statements
from panelquant.operators.asof import asof_join
from panelquant.operators.panel import SNAPSHOT_LOOKBACK_DAYS
from panelquant.operators.statements import FIELDS, FX_LOOKBACK_DAYS
from panelquant.plans.lake import ValueLake


def accounts_by_vintage(amounts: DataFrame) -> DataFrame:
    """Accounts of every company as known after each of its filing dates.

    Lines are first resolved within their filing, so only a few short rows per
    filing meet the company's later filing dates. ``amounts`` is the result of
    ``statements.amounts_by_filing``. Columns as ``fundamentals_by_year``, and
    ``vintage``, the filing date.
    """
    filings = statements.fields_by_filing(amounts).withColumn("filed", filing_date("rcept_no")).where("filed IS NOT NULL")
    vintages = filings.select("stock_code", F.col("filed").alias("vintage")).distinct()
    known = filings.join(vintages, "stock_code").where(F.col("filed") <= F.col("vintage"))

    def earliest(column: str) -> F.Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("rcept_no")))

    return known.groupBy("stock_code", "vintage", "fs_div", "year").agg(
        F.min_by("currency", "rcept_no").alias("currency"), F.min("rcept_no").alias("rcept_no"),
        *[F.coalesce(earliest(f"{f}_by_id"), earliest(f"{f}_by_name"), F.lit(0).cast("bigint")).alias(f) for f in FIELDS])


def latest_within(dates: DataFrame, at: str, days: DataFrame, lookback: int | None, name: str) -> DataFrame:
    """Add ``name``: the latest of ``days`` up to column ``at``, at most ``lookback`` days before it.

    Both tables are bounded by the calendar.
    """
    d = days.toDF("_day")
    near = F.col("_day") <= F.col(at)
    if lookback is not None:
        near &= F.col("_day") >= F.date_sub(at, lookback)
    found = dates.join(F.broadcast(d), near, "left")
    return found.groupBy(*dates.columns).agg(F.max("_day").alias(name))


class KnownLake(ValueLake):
    """A ``ValueLake`` whose screens use only what was known at each date."""

    @cached_property
    def clock(self) -> DataFrame:
        """Per rebalance date: the last trading day, the one a year before it, and the day of the exchange rates."""
        days = self.clean.select("bas_dt").distinct()
        clock = latest_within(self.dates.select("rebalance_date"), "rebalance_date", days, None, "base_date")
        clock = clock.withColumn("_year_ago", months_ago(F.col("base_date"), 12))
        clock = latest_within(clock, "_year_ago", days, SNAPSHOT_LOOKBACK_DAYS, "year_ago").drop("_year_ago")
        return self.stage(latest_within(clock, "base_date", self.fx.select("rate_date").distinct(), FX_LOOKBACK_DAYS,
                                        "rate_date"))

    @cached_property
    def accounts(self) -> DataFrame:
        """Accounts of the latest reported year and the year before it, per stock and rebalance date.

        ``stock_code`` is joined with the date, so the operators on yearly
        tables serve here too; ``latest`` is the latest reported year.
        """
        vintages = self.stage(accounts_by_vintage(self.amounts))
        events = vintages.select("stock_code", "vintage").distinct().withColumn("v", F.col("vintage"))
        requests = events.select("stock_code").distinct().crossJoin(F.broadcast(self.dates.select("rebalance_date")))
        in_force = asof_join(requests, events, ["stock_code"], "rebalance_date", "vintage", ["v"], strict=True)
        rows = vintages.join(in_force.select("stock_code", "rebalance_date", F.col("v").alias("vintage")),
                             ["stock_code", "vintage"])
        keyed = rows.withColumn("stock_code", F.concat_ws("@", "stock_code", "rebalance_date"))
        chosen = statements.prefer_consolidated(keyed)
        latest = chosen.groupBy("stock_code").agg(F.max(F.struct("rcept_no", "year"))["year"].alias("latest"))
        return self.stage(chosen.join(latest, "stock_code").where(F.col("year").between(F.col("latest") - 1, F.col("latest"))))

    def _keyed(self, frame: DataFrame) -> DataFrame:
        return frame.withColumn("stock_code", F.concat_ws("@", "stock_code", "rebalance_date"))

    @cached_property
    def fund_t(self) -> DataFrame:
        """Indicators of the latest filing known before each date, as a build on that date would have them."""
        date = F.to_date(F.substring_index("stock_code", "@", -1)).alias("rebalance_date")
        rates = self.fx.join(F.broadcast(self.clock.select("rebalance_date", "rate_date")), "rate_date").select(
            "rebalance_date", F.col("currency").alias("_fx_cur"), F.col("rate_to_krw").alias("_rate"))
        dated = self.accounts.drop("latest").select("*", date).withColumn(
            "_fx_cur", statements.fx_currency(F.col("currency")))
        won = self.stage(statements.in_won(dated.join(rates, ["rebalance_date", "_fx_cur"], "left")))
        prices = self._keyed(self.asof_prices.select("stock_code", "rebalance_date", F.col("price").alias("close_price"),
                                                     F.col("share_count_t").alias("share_count")))
        year_ago = self._keyed(self.clean.join(
            F.broadcast(self.clock.select("rebalance_date", F.col("year_ago").alias("bas_dt"))), "bas_dt").select(
                "stock_code", "rebalance_date", F.col("listed_share_count").alias("share_count_12m_ago")))
        scored = ratios.indicators_with_scores(
            ratios.core_ratios(won, prices), won, self.accounts,
            year_ago.withColumn("momentum", F.lit(None).cast("double")))
        latest = scored.join(self.accounts.select("stock_code", F.col("latest").alias("year")).distinct(),
                             ["stock_code", "year"])
        at = latest.select("*", date).withColumn("stock_code", F.substring_index("stock_code", "@", 1))

        paid = ratios.dividend_amounts(self.dividends.withColumn("filed", filing_date("rcept_no")), "filed")
        amounts = at.select("stock_code", "year", "rebalance_date").join(paid, ["stock_code", "year"]).where(
            F.col("filed") < F.col("rebalance_date")).groupBy("stock_code", "year", "rebalance_date").agg(
                F.max("dividend_amount").alias("dividend_amount"))
        return self.stage(at.join(amounts, ["stock_code", "year", "rebalance_date"], "left").select(
            "stock_code", "rebalance_date", "year", "rcept_no", "net_income_krw", "equity_krw", "dividend_amount",
            "roe", "roa", "debt_ratio", "eps_growth_rate", "f_score"))

    @cached_property
    def eligible(self) -> DataFrame:
        return self.listed_eligible
