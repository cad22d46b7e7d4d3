"""Stored holdings: every strategy's picks with prices, returns and the factors behind them.

Screening the grid is the expensive part of a back-test. ``write_holdings`` does
it once; replays and attributions then read the stored picks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelquant.operators import grid, returns
from panelquant.plans.lake import ValueLake
from panelquant.sources.writers import overwrite_partitions, read_table

HOLDINGS = ("name string, stock_code string, period_end date, rank int, value_score double, buy_price bigint, "
            "sell_price bigint, stock_return double, split_excluded boolean, rebalance_date date")
HOLDING_COLUMNS = ["name", "rebalance_date", "stock_code", "period_end", "rank", "value_score", "buy_price",
                   "sell_price", "stock_return", "split_excluded"]
FACTORS = ("stock_code string, per_t double, pbr_t double, roe double, roa double, debt_ratio double, "
           "eps_growth_rate double, momentum_t double, "
           + ", ".join(f"{f}_pctl double" for f in grid.FACTORS) + ", rebalance_date date")


def score_holdings(lake: ValueLake) -> DataFrame:
    """Holdings of all score strategies with what became of them.

    Prices and returns are attached to the presets' lists, before those fan out
    to portfolio sizes.
    """
    facts = returns.holding_facts(lake.states, lake.periods)
    picks = lake.score_ranked.select("preset_idx", "rebalance_date", "stock_code", "value_score", "rank")
    picks = picks.join(facts, ["rebalance_date", "stock_code"])
    strategies = F.broadcast(grid.score_strategies(lake.spark).select("name", "preset_idx", "rebalance", "portfolio_size"))
    return (picks.join(strategies, ["preset_idx", "rebalance"]).where(F.col("rank") <= F.col("portfolio_size"))
            .select(*HOLDING_COLUMNS))


def write_holdings(lake: ValueLake, out_dir: str) -> None:
    """Store holdings and factor values by buy date; a rerun replaces the dates it writes."""
    names = [f.name for f in T._parse_datatype_string(FACTORS)]
    overwrite_partitions(lake.percentiles.select(*names), f"{out_dir}/factors", ["rebalance_date"])
    overwrite_partitions(score_holdings(lake), f"{out_dir}/holdings", ["rebalance_date"])


def read_holdings(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table(spark, f"{out_dir}/holdings", T._parse_datatype_string(HOLDINGS)).select(*HOLDING_COLUMNS)


def replay(spark: SparkSession, out_dir: str, name: str, rebalance_date: str) -> DataFrame:
    """A strategy's stored picks of one date with the factor values and percentiles behind them."""
    day = F.col("rebalance_date") == F.to_date(F.lit(rebalance_date))
    factors = read_table(spark, f"{out_dir}/factors", T._parse_datatype_string(FACTORS)).where(day)
    picks = read_holdings(spark, out_dir).where(day & (F.col("name") == name))
    return picks.select("stock_code", "rank", "value_score").join(factors, "stock_code", "left").drop("rebalance_date")


def attribution(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """What each stored pick of a strategy added to its period's return.

    Picks without a return, or left out for a suspected split, added nothing
    (null). The contributions of a period add up to its return.
    """
    picks = read_holdings(spark, out_dir).where(F.col("name") == name)
    counted = F.col("stock_return").isNotNull() & ~F.col("split_excluded")
    held = picks.where(counted).groupBy("rebalance_date").agg(F.count("*").alias("held_count"))
    return picks.join(held, "rebalance_date", "left").select(
        "rebalance_date", "period_end", "stock_code", "rank", "stock_return", "split_excluded",
        F.when(counted, F.col("stock_return") / F.col("held_count")).alias("contribution"))


def best_strategy_case(lake: ValueLake) -> DataFrame | None:
    """The stocks behind the best period of a market's best strategy, with their profits around it.

    Best are the highest final and period return, equal to 10 decimals; ties go
    to the first name and the earliest period. ``net_income_after`` is hindsight:
    with ``net_income_before`` it shows whether a one-off profit put the stock
    there. None if no strategy has a return.
    """
    best = lake.score_summary.orderBy(F.round("final_cum_return", 10).desc_nulls_last(), "name").select("name").first()
    if best is None:
        return None
    name = best["name"]
    start, end = lake.score_period_returns.where(F.col("name") == name).orderBy(
        F.round("period_return", 10).desc(), "period_start").select("period_start", "period_end").first()
    size, day = int(name.rsplit("_n", 1)[1]), F.col("rebalance_date") == F.lit(start)
    picks = lake.score_ranked.where((F.col("preset_idx") == grid.preset_of(name)) & day & (F.col("rank") <= size))
    facts = returns.holding_facts(lake.states, lake.periods).where(day & (F.col("period_end") == F.lit(end)))
    profit = lake.indicators.select("stock_code", "year", "net_income_krw")

    def of_year(shift: int, column: str) -> DataFrame:
        return profit.select("stock_code", (F.col("year") + shift).alias("year"), F.col("net_income_krw").alias(column))

    return (picks.select("stock_code", F.col("rank").cast("int").alias("rank"))
            .join(facts.select("stock_code", "stock_return"), "stock_code", "left")
            .join(lake.pit.where(day).select("stock_code", "per_t", "pbr_t"), "stock_code", "left")
            .join(lake.fund_t.where(day).select("stock_code", "year", "roe", "eps_growth_rate", "net_income_krw"),
                  "stock_code", "left")
            .join(of_year(1, "net_income_before"), ["stock_code", "year"], "left")
            .join(of_year(-1, "net_income_after"), ["stock_code", "year"], "left")
            .select(F.lit(lake.market).alias("market"), "stock_code", F.lit(name).alias("name"),
                    F.lit(start).alias("period_start"), F.lit(end).alias("period_end"), "rank", "stock_return", "per_t",
                    "pbr_t", "year", "roe", "eps_growth_rate", "net_income_before", "net_income_krw", "net_income_after"))


CASE = ("market string, stock_code string, name string, period_start date, period_end date, rank int, "
        "stock_return double, per_t double, pbr_t double, year int, roe double, eps_growth_rate double, "
        "net_income_before bigint, net_income_krw bigint, net_income_after bigint")


def best_strategy_cases(lake: ValueLake, markets: Sequence[str]) -> DataFrame:
    """``best_strategy_case`` of several markets; a market without returns has no rows."""
    cases = [best_strategy_case(lake.for_market(m)) for m in markets]
    return reduce(DataFrame.unionByName, [c for c in cases if c is not None], lake.spark.createDataFrame([], CASE))
