"""Daily price panel: trading calendar, gap filling, split flags, snapshots.

All per-stock work runs in windows partitioned by stock and ordered by date.
After landing there is one row per stock and trading day, so a stock's
partition is bounded by the number of trading days in the span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelquant.functions.dates import months_ago

FILL_COLUMNS = ["close_price", "open_price", "listed_share_count", "market_cap"]
SPLIT_DOWN = -0.40  # day change at or below this is a suspected split
SPLIT_UP = 0.67     # day change at or above this is a suspected reverse split / merge
SNAPSHOT_LOOKBACK_DAYS = 9

CLEAN_COLUMNS = ["stock_code", "bas_dt", "close_price", "open_price", "fluctuation_rate",
                 "listed_share_count", "market_cap", "year", "is_interpolated", "split_suspected"]


def trading_calendar(prices: DataFrame) -> DataFrame:
    """Distinct trading days with the number of stocks quoted that day.

    ``prices`` has one row per (stock_code, bas_dt), so a plain count is the
    distinct stock count and aggregates partially before the shuffle.
    """
    return prices.groupBy("bas_dt").agg(F.count(F.lit(1)).alias("stocks"))


def fill_calendar_gaps(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per stock and calendar date from the stock's first landed date.

    Values carry the latest non-null earlier value of each column;
    ``is_interpolated`` marks dates without a landed close. Rows whose close is
    still null (nothing to carry) are dropped.

    The calendar is the set of trading days of the span (at most one row per
    day), so it is broadcast. Instead of a left join, landed rows and grid rows
    are unioned into one per-stock stream: one shuffle by stock serves both the
    fill and the later split flag window.
    """
    first = prices.groupBy("stock_code").agg(F.min("bas_dt").alias("_first"))
    cal = F.broadcast(calendar.select(F.col("bas_dt").alias("_cal")))
    grid = (first.join(cal, F.col("_cal") >= F.col("_first"))
            .select("stock_code", F.col("_cal").alias("bas_dt"), F.lit(1).alias("_k")))
    for c, t in [("close_price", "bigint"), ("open_price", "bigint"),
                 ("fluctuation_rate", "double"), ("listed_share_count", "bigint"),
                 ("market_cap", "bigint")]:
        grid = grid.withColumn(c, F.lit(None).cast(t))
    landed = prices.select("stock_code", "bas_dt", F.lit(0).alias("_k"), "close_price",
                           "open_price", "fluctuation_rate", "listed_share_count", "market_cap")
    both = landed.unionByName(grid)
    order = Window.partitionBy("stock_code").orderBy("bas_dt", "_k")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = F.lag("bas_dt").over(order) == F.col("bas_dt")
    landed_close = F.when(same_day, F.lag("close_price").over(order))
    landed_rate = F.when(same_day, F.lag("fluctuation_rate").over(order))
    filled = both.select(
        "stock_code", "bas_dt", "_k",
        *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in FILL_COLUMNS],
        landed_close.alias("_landed_close"), landed_rate.alias("_landed_rate"))
    out = filled.filter(F.col("_k") == 1).select(
        "stock_code", "bas_dt", "close_price", "open_price",
        F.when(F.col("_landed_close").isNull(), F.lit(0.0))
         .otherwise(F.col("_landed_rate")).alias("fluctuation_rate"),
        "listed_share_count", "market_cap",
        F.year("bas_dt").alias("year"),
        F.col("_landed_close").isNull().alias("is_interpolated"))
    return out.filter(F.col("close_price").isNotNull())


def flag_split_suspects(panel: DataFrame) -> DataFrame:
    """Add ``split_suspected``: day change vs the previous row ≤ -40 % or ≥ +67 %.

    False on a stock's first row and when the previous close is 0. Prices are
    flagged, never adjusted.
    """
    w = Window.partitionBy("stock_code").orderBy("bas_dt")
    prev = F.lag("close_price").over(w)
    change = (F.col("close_price") - prev) / prev
    flag = F.when(prev.isNull() | (prev == 0), F.lit(False)).otherwise(
        (change <= SPLIT_DOWN) | (change >= SPLIT_UP))
    return panel.withColumn("split_suspected", F.coalesce(flag, F.lit(False)))


def clean_prices(prices: DataFrame) -> DataFrame:
    """Gap-filled, split-flagged daily panel of landed prices."""
    cal = trading_calendar(prices).select("bas_dt")
    return flag_split_suspects(fill_calendar_gaps(prices, cal)).select(*CLEAN_COLUMNS)


def year_end_values(prices: DataFrame, year: int) -> DataFrame:
    """Each stock's last known value of every filled column at the end of ``year``.

    ``prices`` are the landed rows of the year and, through ``carried_rows``,
    the values of the year before.
    """
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("bas_dt"))).alias(c) for c in FILL_COLUMNS]
    return prices.groupBy("stock_code").agg(*last).withColumn("year", F.lit(year))


def carried_rows(year_end: DataFrame) -> DataFrame:
    """Year-end values as landed rows of 31 December, to start the next year from."""
    return year_end.select("stock_code", F.make_date("year", F.lit(12), F.lit(31)).alias("bas_dt"), "close_price",
                           "open_price", F.lit(0.0).alias("fluctuation_rate"), "listed_share_count", "market_cap",
                           "year")


def clean_year(prices: DataFrame, year: int) -> DataFrame:
    """The clean panel of one year, from ``prices`` as in ``year_end_values``.

    Equals that year of ``clean_prices`` over the whole history.
    """
    return clean_prices(prices).filter(F.col("year") == year)


def latest_price_per_stock(clean: DataFrame) -> DataFrame:
    """Latest cleaned close and share count of every stock (interpolated rows count)."""
    last = F.max_by(F.struct("bas_dt", "close_price", "listed_share_count"), F.col("bas_dt"))
    return (clean.groupBy("stock_code").agg(last.alias("l"))
            .select("stock_code", F.col("l.bas_dt").alias("bas_dt"),
                    F.col("l.close_price").alias("close_price"),
                    F.col("l.listed_share_count").alias("share_count")))


def latest_price_date(clean: DataFrame) -> DataFrame:
    """One-row frame with the latest bas_dt of the panel as ``base_date``."""
    return clean.agg(F.max("bas_dt").alias("base_date"))


def price_snapshots_asof(clean: DataFrame) -> DataFrame:
    """Close and share count on the latest trading day on or before each target.

    Targets: D (latest date), D minus one month and D minus twelve months. The
    snapshot day is the latest trading day within nine days before the
    target; a target without one gives no rows.
    """
    base = latest_price_date(clean)
    targets = base.select(F.explode(F.array(
        F.struct(F.lit("current").alias("snapshot_type"), F.col("base_date").alias("target_date")),
        F.struct(F.lit("1m_ago").alias("snapshot_type"),
                 months_ago(F.col("base_date"), 1).alias("target_date")),
        F.struct(F.lit("12m_ago").alias("snapshot_type"),
                 months_ago(F.col("base_date"), 12).alias("target_date")))).alias("t")).select("t.*")
    days = clean.select("bas_dt").distinct()
    snap_day = (F.broadcast(targets).join(
        days, (F.col("bas_dt") <= F.col("target_date"))
        & (F.col("bas_dt") >= F.date_sub("target_date", SNAPSHOT_LOOKBACK_DAYS)))
        .groupBy("snapshot_type", "target_date").agg(F.max("bas_dt").alias("bas_dt")))
    return (clean.join(F.broadcast(snap_day), "bas_dt")
            .select("snapshot_type", "target_date", "stock_code", "bas_dt", "close_price",
                    "listed_share_count"))


def momentum_snapshot(snapshots: DataFrame) -> DataFrame:
    """12-1 month momentum from the one- and twelve-month-ago snapshots."""
    s = snapshots.filter(F.col("snapshot_type").isin("1m_ago", "12m_ago"))
    one = F.col("snapshot_type") == "1m_ago"
    twelve = F.col("snapshot_type") == "12m_ago"
    g = s.groupBy("stock_code").agg(
        F.max(F.when(one, F.col("close_price"))).alias("price_1m_ago"),
        F.max(F.when(twelve, F.col("close_price"))).alias("price_12m_ago"),
        F.max(F.when(twelve, F.col("listed_share_count"))).alias("share_count_12m_ago"))
    return g.withColumn("momentum", momentum_expr("price_1m_ago", "price_12m_ago"))


def momentum_expr(p1: str, p12: str) -> F.Column:
    """round((p1 - p12) / p12 * 100, 2) when p12 > 0 and p1 exists."""
    return F.when((F.col(p12) > 0) & F.col(p1).isNotNull(),
                  F.round((F.col(p1) - F.col(p12)) / F.col(p12) * 100, 2))
