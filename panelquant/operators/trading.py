"""What trading a strategy means: turnover, costs, and picking one on past results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelquant.functions.dates import MONTHLY
from panelquant.operators.grid import FACTORS
from panelquant.operators.performance import SUMMARY_COLUMNS, performance_summary

COST_RATE = 0.003  # cost of replacing a whole portfolio once
SELECTED = 20
BLOCKS = 8         # parts of the time span that are dealt to choosing and testing
RANK_DIGITS = 10   # returns that differ less are equal


def turnover(ranked: DataFrame, key: str, sizes: Sequence[int], periods: DataFrame,
             name: Callable[[], Column]) -> DataFrame:
    """Share of every strategy's holdings replaced at each buy date but the first.

    ``ranked``: key, rebalance_date, stock_code and rank, one list per key and
    date. A portfolio is the head of its list, so two lists tell the turnover of
    all sizes at once: a stock is kept at size n if it stands among the first n
    of both. Each list counts as the current one of its date and as the previous
    one of the next.
    """
    w = Window.partitionBy("rebalance").orderBy("period_start")
    dates = periods.select("rebalance", F.col("period_start").alias("rebalance_date"),
                           F.lead("period_start").over(w).alias("_next"), F.lag("period_start").over(w).alias("_last"))
    seen = ranked.select(key, "rebalance_date", "stock_code", "rank").join(F.broadcast(dates), "rebalance_date")
    null = F.lit(None).cast("int")
    both = seen.select(key, "rebalance", "stock_code", F.inline(F.array(
        F.struct(F.when(F.col("_last").isNotNull(), F.col("rebalance_date")).alias("at"), F.col("rank").alias("now"),
                 null.alias("before")),
        F.struct(F.col("_next").alias("at"), null.alias("now"), F.col("rank").alias("before"))))).where("at IS NOT NULL")
    stocks = both.groupBy(key, "rebalance", "at", "stock_code").agg(F.max("now").alias("now"),
                                                                    F.max("before").alias("before"))
    counts = [F.struct(F.lit(n).alias("portfolio_size"), F.count_if(F.col("before") <= n).alias("previous_count"),
                       F.count_if(F.col("now") <= n).alias("current_count"),
                       F.count_if((F.col("now") <= n) & (F.col("before") <= n)).alias("kept_count")) for n in sizes]
    sized = stocks.groupBy(key, "rebalance", "at").agg(F.array(*counts).alias("sized"))
    out = sized.select(key, "rebalance", F.col("at").alias("rebalance_date"), F.inline("sized"))
    return out.select(name().alias("name"), "rebalance_date", "previous_count", "current_count", "kept_count",
                      (1 - F.col("kept_count") / F.greatest("previous_count", "current_count")).alias("turnover"))


def net_of_costs(period_returns: DataFrame, turnovers: DataFrame, cost_rate: float = COST_RATE) -> DataFrame:
    """Performance after trading costs, beside the return before costs.

    A period costs ``cost_rate`` times the share of the portfolio replaced at
    its start; the first purchase replaces everything.
    """
    share = turnovers.select("name", F.col("rebalance_date").alias("period_start"), "turnover")
    j = period_returns.join(share, ["name", "period_start"], "left").withColumn(
        "turnover", F.coalesce("turnover", F.lit(1.0)))
    net = j.withColumn("period_return", (1 + F.col("period_return")) * (1 - cost_rate * F.col("turnover")) - 1)
    gross = performance_summary(period_returns).select("name", F.col("final_cum_return").alias("gross_cum_return"))
    return (performance_summary(net).join(gross, "name")
            .join(j.groupBy("name").agg(F.avg("turnover").alias("avg_turnover")), "name")
            .select("name", "gross_cum_return", *SUMMARY_COLUMNS[1:], "avg_turnover"))


def walk_forward(period_returns: DataFrame, test_years: Sequence[int], k: int = SELECTED) -> DataFrame:
    """The ``k`` best strategies of all years before each test year, and how they did in it.

    Windows go over one test year's strategies, a number that the grid fixes.
    """
    growth, year = 1 + F.col("period_return"), F.year("period_start")
    # a period that ends in the test year would tell about it
    known = F.year("period_end")
    splits = period_returns.groupBy("name").agg(F.array(*[F.struct(
        F.lit(y).alias("test_year"), (F.product(F.when(known < y, growth)) - 1).alias("train_return"),
        (F.product(F.when(year == y, growth)) - 1).alias("test_return")) for y in test_years]).alias("s"))
    both = splits.select("name", F.inline("s")).where("train_return IS NOT NULL AND test_return IS NOT NULL")
    per_year = Window.partitionBy("test_year")
    train, test = (F.round(c, RANK_DIGITS).desc() for c in ("train_return", "test_return"))
    ranked = both.select(
        "test_year", F.row_number().over(per_year.orderBy(train, "name")).alias("train_rank"), "name", "train_return",
        "test_return", F.rank().over(per_year.orderBy(test)).cast("bigint").alias("test_rank"),
        F.count("*").over(per_year).alias("compared"), F.median("test_return").over(per_year).alias("median_test_return"))
    return ranked.where(F.col("train_rank") <= k)


def market_returns(stock_returns: DataFrame, asof_prices: DataFrame, periods: DataFrame) -> DataFrame:
    """Return of the whole market over every holding period, stocks weighted by their value at its start.

    Stocks with a split inside the period are left out, as they are in portfolios.
    """
    value = (F.col("price").cast("double") * F.col("share_count_t")).alias("value")
    worth = asof_prices.select("stock_code", "rebalance_date", value).where("value > 0")
    j = stock_returns.join(worth, ["stock_code", "rebalance_date"]).join(
        F.broadcast(periods.withColumnRenamed("period_start", "rebalance_date")), "rebalance_date")
    monthly = F.col("rebalance") == MONTHLY
    gain = F.when(monthly, F.when(F.col("kept_monthly"), F.col("ret_monthly"))).otherwise(
        F.when(F.col("kept_quarterly"), F.col("ret_quarterly")))
    return (j.withColumn("gain", gain).where("gain IS NOT NULL")
            .groupBy(F.col("rebalance_date").alias("period_start"), "period_end")
            .agg((F.sum(F.col("gain") * F.col("value")) / F.sum("value")).alias("market_return")))


def versus_market(period_returns: DataFrame, market: DataFrame) -> DataFrame:
    """Excess return, tracking error, information ratio and beta of every strategy.

    ``market`` has a row for each holding period, so it is small and broadcast.
    """
    r, m = F.col("period_return"), F.col("market_return")
    j = period_returns.join(F.broadcast(market), ["period_start", "period_end"]).withColumn("excess", F.round(r - m, RANK_DIGITS))
    g = j.groupBy("name").agg(
        F.count("*").alias("periods"), (F.product(1 + r) - 1).alias("final_cum_return"),
        (F.product(1 + m) - 1).alias("market_cum_return"), F.avg("excess").alias("avg_excess_return"),
        F.stddev_samp("excess").alias("tracking_error"), F.count_if(F.col("excess") > 0).alias("periods_above"),
        F.covar_samp(r, m).alias("_both"), F.var_samp(m).alias("_market"))
    return g.select("name", "periods", "final_cum_return", "market_cum_return", "avg_excess_return", "tracking_error",
                    F.try_divide("avg_excess_return", "tracking_error").alias("information_ratio"), "periods_above",
                    F.try_divide("_both", "_market").alias("beta"))


def quintile_returns(candidates: DataFrame, periods: DataFrame) -> DataFrame:
    """Performance of the best to the worst fifth of stocks by each factor, bought monthly.

    ``candidates``: percentiles and stock returns of every buy date. A percentile
    already tells a stock's position among a date's candidates, so nothing is
    ranked again.
    """
    buys = F.broadcast(periods.where(F.col("rebalance") == MONTHLY).select(
        F.col("period_start").alias("rebalance_date"), "period_end"))
    counts = F.broadcast(candidates.groupBy("rebalance_date").agg(F.count("*").alias("n")))
    fifths = [F.struct(F.lit(f).alias("factor"), (F.floor(
        5 * F.round((1 - F.col(f"{f}_pctl")) * (F.col("n") - 1)) / F.col("n")) + 1).cast("int").alias("quintile")) for f in FACTORS]
    held = candidates.where("kept_monthly AND ret_monthly IS NOT NULL").join(buys, "rebalance_date").join(
        counts, "rebalance_date").select("rebalance_date", "ret_monthly", F.inline(F.array(*fifths)))
    returns = held.groupBy("factor", "quintile", F.col("rebalance_date").alias("period_start")).agg(
        F.avg("ret_monthly").alias("period_return")).withColumn("name", F.concat_ws(" ", "factor", "quintile"))
    sizes = returns.groupBy("name", "factor", "quintile").agg(F.count("*").alias("periods"))
    rows = sizes.join(performance_summary(returns), "name")
    best, worst = (F.max(F.when(F.col("quintile") == q, F.col("avg_period_return"))).over(Window.partitionBy("factor"))
                   for q in (1, 5))
    return rows.select("factor", "quintile", "periods", *SUMMARY_COLUMNS[1:], (best - worst).alias("return_spread"))


def overfitting(period_returns: DataFrame, periods: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """How the best strategy of one half of the time span does in the other, for every choice of halves.

    The holding periods of monthly strategies form ``blocks`` equal parts, and
    each choice of half of them is one row. A missing period counts as return 0.
    Each strategy is cut down to one growth factor per block before the choices
    fan out; windows go over the strategies of one choice, a number that the grid fixes.
    """
    monthly = periods.where(F.col("rebalance") == MONTHLY).select("period_start", "period_end")
    k = F.row_number().over(Window.orderBy("period_start")) - 1
    dated = monthly.select("*", (F.floor(blocks * k / F.lit(monthly.count())) + 1).alias("block"))
    growth = period_returns.join(F.broadcast(dated), ["period_start", "period_end"]).groupBy("name").agg(*[
        F.coalesce(F.product(F.when(F.col("block") == b, 1 + F.col("period_return"))), F.lit(1.0)).alias(f"b{b}")
        for b in range(1, blocks + 1)])

    def gain(chosen):
        out = F.lit(1.0)
        for b in chosen:
            out = out * F.col(f"b{b}")
        return out - 1

    every = range(1, blocks + 1)
    halves = [F.struct(F.lit(",".join(map(str, half))).alias("train_blocks"), gain(half).alias("train_return"),
                       gain(b for b in every if b not in half).alias("test_return"))
              for half in combinations(every, blocks // 2)]
    choice = Window.partitionBy("train_blocks")
    train, test = (F.round(c, RANK_DIGITS).desc() for c in ("train_return", "test_return"))
    ranked = growth.select("name", F.inline(F.array(*halves))).select(
        "train_blocks", "name", "train_return", "test_return", F.row_number().over(choice.orderBy(train, "name")).alias("_best"),
        F.rank().over(choice.orderBy(test)).cast("bigint").alias("test_rank"),
        F.median("test_return").over(choice).alias("median_test_return"))
    below = F.round("test_return", RANK_DIGITS) < F.round("median_test_return", RANK_DIGITS)
    chosen = ranked.where("_best = 1").drop("_best").withColumn("below_median", below)
    share = F.avg(F.col("below_median").cast("double")).over(Window.partitionBy(F.lit(0)))  # one row per choice
    return chosen.withColumn("overfit_probability", share)
