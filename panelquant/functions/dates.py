"""Date arithmetic used by rebalance calendars and look-backs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MONTHLY = "monthly"
QUARTERLY = "quarterly"
FREQUENCIES = (MONTHLY, QUARTERLY)
DEFAULT_YEARS = (2020, 2021, 2022, 2023)


def months_ago(c: Column, n: int) -> Column:
    """``c`` minus ``n`` months, the day clamped to the target month's length."""
    return F.add_months(c, -n)


def rebalance_dates(spark: SparkSession, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """All month-end dates of ``years`` with their frequency membership.

    Columns: rebalance_date, month_index (0-based, consecutive), is_quarter_end.
    A bounded table (12 rows per year), safe to broadcast.
    """
    years = sorted(set(int(y) for y in years))
    first, last = years[0], years[-1]
    months = spark.range(0, (last - first + 1) * 12).select(
        (F.lit(first) + (F.col("id") / 12).cast("int")).alias("y"),
        (F.col("id") % 12 + 1).cast("int").alias("m"))
    months = months.filter(F.col("y").isin(years))
    # consecutive index over the chosen months (years need not be contiguous)
    year_pos = F.array_position(F.array(*[F.lit(y) for y in years]), F.col("y")) - 1
    return months.select(
        F.last_day(F.make_date("y", "m", F.lit(1))).alias("rebalance_date"),
        (year_pos * 12 + F.col("m") - 1).cast("int").alias("month_index"),
        (F.col("m") % 3 == 0).alias("is_quarter_end"))


def holding_periods(dates: DataFrame) -> DataFrame:
    """Holding periods of both frequencies from ``rebalance_dates`` output.

    One row per (rebalance, period_start) with the next date of the same
    frequency as period_end; the last date of each frequency is sell-only.
    """
    from pyspark.sql import Window

    monthly = dates.select(F.lit(MONTHLY).alias("rebalance"), "rebalance_date")
    quarterly = dates.filter("is_quarter_end").select(
        F.lit(QUARTERLY).alias("rebalance"), "rebalance_date")
    both = monthly.unionByName(quarterly)
    w = Window.partitionBy("rebalance").orderBy("rebalance_date")
    return (both.select("rebalance", F.col("rebalance_date").alias("period_start"),
                        F.lead("rebalance_date").over(w).alias("period_end"))
            .filter(F.col("period_end").isNotNull()))
