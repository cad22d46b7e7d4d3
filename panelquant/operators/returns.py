"""Prices at rebalance dates, stock holding-period returns, portfolio returns.

One as-of pass per stock answers every rebalance date and its one- and
twelve-month look-backs. The same per-stock partitioning then gives each
stock's return over the next monthly and quarterly period and whether a split
flag falls inside it (cumulative flag count at the end minus at the start), so
there is no range join and no join after the strategy grid fans out: stock
returns ride along with the candidates into the ranking.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelquant.functions.dates import MONTHLY, QUARTERLY, months_ago
from panelquant.operators.asof import asof_join
from panelquant.operators.panel import momentum_expr

# Months from a buy date to the sell date of each frequency.
PERIOD_MONTHS = {MONTHLY: 1, QUARTERLY: 3}


def with_flag_counts(clean: DataFrame) -> DataFrame:
    """Add ``flags_to_date``: split flags of the stock up to and including each row."""
    w = (Window.partitionBy("stock_code").orderBy("bas_dt")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return clean.withColumn("flags_to_date",
                            F.sum(F.col("split_suspected").cast("int")).over(w))


def price_states(clean: DataFrame, dates: DataFrame) -> DataFrame:
    """Per (stock, rebalance_date): as-of price at t, t-1m and t-12m.

    ``dates`` is ``rebalance_dates`` output (bounded, broadcast). Every stock of
    the panel gets a row per date; ``price_date`` is null when the stock has no
    row on or before t. Columns: stock_code, rebalance_date, month_index,
    is_quarter_end, price_date, price, share_count_t, flags_t, price_1m_ago,
    price_12m_ago.
    """
    events = with_flag_counts(clean).select(
        "stock_code", "bas_dt", "close_price", "listed_share_count", "flags_to_date")
    stocks = clean.select("stock_code").distinct()
    d = F.broadcast(dates.select("rebalance_date", "month_index", "is_quarter_end"))
    horizons = F.explode(F.array(
        F.struct(F.lit("t").alias("horizon"), F.col("rebalance_date").alias("target")),
        F.struct(F.lit("1m").alias("horizon"), months_ago(F.col("rebalance_date"), 1).alias("target")),
        F.struct(F.lit("12m").alias("horizon"), months_ago(F.col("rebalance_date"), 12).alias("target"))))
    requests = (stocks.crossJoin(d)
                .select("stock_code", "rebalance_date", "month_index", "is_quarter_end",
                        horizons.alias("h"))
                .select("stock_code", "rebalance_date", "month_index", "is_quarter_end",
                        "h.horizon", "h.target"))
    a = asof_join(requests, events, ["stock_code"], "target", "bas_dt",
                  ["close_price", "listed_share_count", "flags_to_date"], prefix="a_")

    def at(h: str, c: str) -> Column:
        return F.max(F.when(F.col("horizon") == h, F.col(c)))

    return a.groupBy("stock_code", "rebalance_date", "month_index", "is_quarter_end").agg(
        at("t", "a_bas_dt").alias("price_date"), at("t", "a_close_price").alias("price"),
        at("t", "a_listed_share_count").alias("share_count_t"),
        at("t", "a_flags_to_date").alias("flags_t"),
        at("1m", "a_close_price").alias("price_1m_ago"),
        at("12m", "a_close_price").alias("price_12m_ago"))


def asof_prices(states: DataFrame) -> DataFrame:
    """Close and share count of each stock's latest clean row on or before t."""
    return (states.filter(F.col("price_date").isNotNull())
            .select("stock_code", "rebalance_date", "price_date", "price", "share_count_t"))


def momentum_point_in_time(states: DataFrame) -> DataFrame:
    """12-1 month momentum at each date for stocks priced on or before it."""
    return (states.filter(F.col("price_date").isNotNull())
            .select("stock_code", "rebalance_date", "price_1m_ago", "price_12m_ago",
                    momentum_expr("price_1m_ago", "price_12m_ago").alias("momentum_t")))


def stock_period_returns(states: DataFrame) -> DataFrame:
    """Each stock's return from t to the next monthly and quarterly date.

    ret_<freq> is null without a buy or sell price (or a zero buy price);
    kept_<freq> is false when a split flag falls in (start, end]. Quarterly
    values exist only on quarter-end dates.
    """
    w = Window.partitionBy("stock_code").orderBy("month_index")
    out = states
    for freq, months in PERIOD_MONTHS.items():
        ahead = w.rangeBetween(months, months)
        sell = F.first("price").over(ahead)
        flags_end = F.first("flags_t").over(ahead)
        valid = F.col("price").isNotNull() & (F.col("price") != 0) & sell.isNotNull()
        if freq == QUARTERLY:
            valid = valid & F.col("is_quarter_end")
        ret = F.when(valid, (sell - F.col("price")) / F.col("price"))
        out = out.withColumn(f"ret_{freq}", ret).withColumn(
            f"kept_{freq}", F.coalesce(flags_end == F.col("flags_t"), F.lit(False)))
    return out.select("stock_code", "rebalance_date", *[f"{p}_{f}" for f in PERIOD_MONTHS
                                                        for p in ("ret", "kept")])


def portfolio_period_returns(ranked: DataFrame, key: str, sizes: Sequence[int], periods: DataFrame,
                             name: Callable[[], Column], with_plain: bool = False) -> DataFrame:
    """Equal-weight period return of every (key, size, frequency) strategy.

    ``ranked`` has key, rebalance_date, rank and the stock return payload. A
    holding counts when its rank is within the size and it has a return; the
    split-excluded variant also needs ``kept``. One grouped aggregation per
    (key, date) computes all sizes and frequencies, then rows are fanned out
    and matched to the holding periods (broadcast, bounded by the calendar).
    ``name`` builds the strategy name from key, rebalance and portfolio_size.
    """
    aggs, entries = [], []
    for freq in PERIOD_MONTHS:
        r, k = F.col(f"ret_{freq}"), F.col(f"kept_{freq}")
        for s in sizes:
            plain = (F.col("rank") <= s) & r.isNotNull()
            kept = plain & k
            tag = f"{freq}_{s}"
            aggs += [F.sum(F.when(kept, r)).alias(f"s_{tag}"), F.count_if(kept).alias(f"n_{tag}")]
            fields = [F.lit(freq).alias("rebalance"), F.lit(s).alias("portfolio_size"),
                      F.col(f"s_{tag}").alias("sum_kept"), F.col(f"n_{tag}").alias("n_kept")]
            if with_plain:
                aggs += [F.sum(F.when(plain, r)).alias(f"ps_{tag}"),
                         F.count_if(plain).alias(f"pn_{tag}")]
                fields += [F.col(f"ps_{tag}").alias("sum_plain"), F.col(f"pn_{tag}").alias("n_plain")]
            entries.append(F.struct(*fields))
    # a slice column of the ranking (see screen.rank_by_presets) is a function
    # of the key; grouping by it too keeps the ranking's partitioning
    slice_ = ["_slice"] if "_slice" in ranked.columns else []
    g = ranked.groupBy(*slice_, key, "rebalance_date").agg(*aggs)
    e = g.select(key, "rebalance_date", F.explode(F.array(*entries)).alias("e")).select(
        key, F.col("rebalance_date").alias("period_start"), "e.*")
    e = e.join(F.broadcast(periods.select("rebalance", "period_start", "period_end")),
               ["rebalance", "period_start"])
    cols = [name().alias("name"), key, "rebalance", "portfolio_size", "period_start", "period_end",
            F.when(F.col("n_kept") > 0, F.col("sum_kept") / F.col("n_kept")).alias("period_return"),
            F.col("n_kept").alias("held_count")]
    if with_plain:
        cols += [F.when(F.col("n_plain") > 0, F.col("sum_plain") / F.col("n_plain")).alias("raw_return"),
                 F.col("n_plain").alias("raw_count")]
    return e.select(*cols)


def strategy_period_returns(holdings: DataFrame) -> DataFrame:
    """Equal-weight, split-excluded period returns of ``rank_by_strategies`` holdings."""
    value = F.when(F.col("rebalance") == QUARTERLY, F.col(f"ret_{QUARTERLY}")).otherwise(F.col(f"ret_{MONTHLY}"))
    kept = F.when(F.col("rebalance") == QUARTERLY, F.col(f"kept_{QUARTERLY}")).otherwise(F.col(f"kept_{MONTHLY}"))
    g = holdings.where(value.isNotNull() & kept).groupBy(
        "name", F.col("rebalance_date").alias("period_start"), "period_end").agg(
            (F.sum(value) / F.count("*")).alias("period_return"), F.count("*").alias("held_count"))
    return g.select(*PERIOD_RETURN_COLUMNS)


def holding_facts(states: DataFrame, periods: DataFrame) -> DataFrame:
    """What happens to each stock over each holding period, whoever holds it.

    Columns: stock_code, rebalance, rebalance_date, period_end, buy_price,
    sell_price, stock_return, split_excluded (a split flag after the buy date,
    up to the sell date).
    """
    buy = states.select("stock_code", "rebalance_date", F.col("price").alias("buy_price"), F.col("flags_t").alias("_f0"))
    sell = states.select("stock_code", F.col("rebalance_date").alias("period_end"), F.col("price").alias("sell_price"),
                         F.col("flags_t").alias("_f1"))
    j = (buy.join(F.broadcast(periods.withColumnRenamed("period_start", "rebalance_date")), "rebalance_date")
         .join(sell, ["stock_code", "period_end"], "left"))
    gain = F.when(F.col("buy_price") != 0, (F.col("sell_price") - F.col("buy_price")) / F.col("buy_price"))
    split = F.coalesce(F.col("_f1"), F.lit(0)) > F.coalesce(F.col("_f0"), F.lit(0))
    return j.select("stock_code", "rebalance", "rebalance_date", "period_end", "buy_price", "sell_price",
                    gain.alias("stock_return"), split.alias("split_excluded"))


PERIOD_RETURN_COLUMNS = ["name", "period_start", "period_end", "period_return", "held_count"]


def split_excluded(period_rows: DataFrame) -> DataFrame:
    """Rows with at least one kept holding, in the period-returns layout."""
    return period_rows.filter(F.col("held_count") > 0).select(*PERIOD_RETURN_COLUMNS)


def plain_returns(period_rows: DataFrame) -> DataFrame:
    """Returns without split exclusion (rows with at least one priced holding)."""
    return (period_rows.filter(F.col("raw_count") > 0)
            .select("name", "period_start", "period_end",
                    F.col("raw_return").alias("period_return"),
                    F.col("raw_count").alias("held_count")))


def split_exclusion_comparison(period_rows: DataFrame) -> DataFrame:
    """Per strategy and period: returns and counts with and without exclusion."""
    return (period_rows.filter(F.col("raw_count") > 0)
            .select("name", "period_start", "raw_return", "raw_count",
                    F.when(F.col("held_count") > 0, F.col("period_return")).alias("filtered_return"),
                    F.col("held_count").alias("filtered_count"),
                    (F.col("raw_count") - F.col("held_count")).alias("excluded_count")))
