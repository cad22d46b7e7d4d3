"""Strategy grids generated in Spark.

Score strategies: every combination of seven raw factor weights (three
candidates each, 2,187 presets) × two rebalance frequencies × five portfolio
sizes. Threshold strategies: PER, PBR and minimum dividend-yield limits × two
frequencies × five sizes. Both tables have a fixed size (21,870 and 1,000
rows) independent of the data, so they are safe to broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelquant.functions.dates import FREQUENCIES
from panelquant.functions.tables import literal_table

FACTORS = ["per", "pbr", "roe", "roa", "debt_ratio", "eps_growth", "momentum"]
# Raw weight candidates per factor, in enumeration order (first factor varies slowest).
WEIGHT_CANDIDATES = {
    "per": [15, 25, 35],
    "pbr": [5, 15, 25],
    "roe": [10, 20, 30],
    "roa": [0, 10, 20],
    "debt_ratio": [5, 15, 25],
    "eps_growth": [3, 5, 7],
    "momentum": [0, 10, 20],
}
SCORE_SIZES = [3, 10, 30, 50, 100]
BASELINE_PRESET = 1093  # raw weights 25/15/20/10/15/5/10, the middle candidate of every factor

PER_MAX = [8, 10, 12, 15, 20]
PBR_MAX = [0.8, 1.0, 1.2, 1.5, 2.0]
DIVIDEND_YIELD_MIN = [None, 1.0, 2.0, 3.0]
THRESHOLD_SIZES = [10, 30, 50, 100, 300]


def weight_presets(spark: SparkSession) -> DataFrame:
    """The 2,187 weight presets: preset_idx, preset, weight_<factor> (sum 100)."""
    n = len(FACTORS)
    raw: list[Column] = []
    for pos, f in enumerate(FACTORS):
        digit = (F.col("id") / (3 ** (n - 1 - pos))).cast("bigint") % 3
        cands = F.array(*[F.lit(float(v)) for v in WEIGHT_CANDIDATES[f]])
        raw.append(F.element_at(cands, (digit + 1).cast("int")).alias(f"raw_{f}"))
    df = spark.range(0, 3 ** n).select(F.col("id").cast("int").alias("preset_idx"), *raw)
    total = reduce(lambda a, b: a + b, [F.col(f"raw_{f}") for f in FACTORS])
    return df.select(
        "preset_idx", F.format_string("w%04d", F.col("preset_idx")).alias("preset"),
        *[(F.col(f"raw_{f}") / total * 100).alias(f"weight_{f}") for f in FACTORS])


def _frequencies_and_sizes(spark: SparkSession, sizes: list[int]) -> DataFrame:
    rows = [(f, s) for f in FREQUENCIES for s in sizes]
    return literal_table(spark, rows, "rebalance string, portfolio_size int")


def score_strategies(spark: SparkSession) -> DataFrame:
    """All 21,870 score strategies with name w<idx>_<rebalance>_n<size>."""
    grid = weight_presets(spark).crossJoin(_frequencies_and_sizes(spark, SCORE_SIZES))
    name = F.format_string("w%04d_%s_n%d", "preset_idx", "rebalance", "portfolio_size")
    return grid.select(name.alias("name"), "preset_idx", "rebalance", "portfolio_size",
                       *[f"weight_{f}" for f in FACTORS])


def threshold_conditions(spark: SparkSession) -> DataFrame:
    """The 100 (PER, PBR, minimum yield) conditions with their name prefix."""
    rows = [(p, b, d) for p in PER_MAX for b in PBR_MAX for d in DIVIDEND_YIELD_MIN]
    g = literal_table(spark, rows, "per_max int, pbr_max double, dividend_yield_min double")
    dy_txt = F.when(F.col("dividend_yield_min").isNull(), F.lit("none")).otherwise(
        F.format_string("%.1f", F.col("dividend_yield_min")))
    cond = F.concat(F.lit("per"), F.col("per_max").cast("string"), F.lit("_pbr"),
                    F.format_string("%.1f", F.col("pbr_max")), F.lit("_dy"), dy_txt)
    return g.select(cond.alias("condition"), "per_max", "pbr_max", "dividend_yield_min")


def threshold_strategies(spark: SparkSession) -> DataFrame:
    """All 1,000 threshold strategies with name <condition>_<rebalance>_n<size>."""
    g = threshold_conditions(spark).crossJoin(_frequencies_and_sizes(spark, THRESHOLD_SIZES))
    name = F.concat_ws("_", F.col("condition"), F.col("rebalance"),
                       F.concat(F.lit("n"), F.col("portfolio_size").cast("string")))
    return g.select(name.alias("name"), "condition", "per_max", "pbr_max", "dividend_yield_min",
                    "rebalance", "portfolio_size")


def with_period_counts(strategies: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``periods``: calendar rows of the strategy's rebalance with both
    trading days known (0 if none). ``calendar`` is the rebalance calendar."""
    counts = (calendar.filter(F.col("start_trading_day").isNotNull()
                              & F.col("end_trading_day").isNotNull())
              .groupBy("rebalance").agg(F.count(F.lit(1)).alias("periods")))
    return (strategies.join(F.broadcast(counts), "rebalance", "left")
            .withColumn("periods", F.coalesce(F.col("periods"), F.lit(0)).cast("bigint")))


def preset_of(name: str) -> int:
    """Weight preset of a score strategy such as ``w1093_monthly_n10``."""
    return int(name[1:5])
