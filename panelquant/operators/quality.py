"""Data-quality profiles, audits and run reconciliation.

All checks are grouped aggregations or joins; none collects rows to the
driver. A correct pipeline returns empty results from the "violation" audits
(holding caps, fan-out), so they can gate a scheduled run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelquant.functions.dates import months_ago
from panelquant.functions.parse import is_blank_or_dash
from panelquant.operators.ratios import CASH_DIVIDEND_ITEM, COMMON_SHARE, FINANCIAL_INDUSTRY_PREFIXES

NULL_RATIO_COLUMNS = ["eps", "bps", "per", "pbr", "roe", "debt_ratio", "dividend_yield", "roa",
                      "momentum", "f_score", "eps_growth_rate"]
QUANTILE_COLUMNS = ["eps", "bps", "per", "pbr", "roe", "debt_ratio", "dividend_yield", "roa",
                    "momentum", "eps_growth_rate"]
QUANTILE_ACCURACY = 10000  # relative error 1/10000, well inside a 1 % rank tolerance


def price_quality_profile(clean: DataFrame) -> DataFrame:
    """Per stock: rows, interpolated and suspect days, null counts, date range."""
    return clean.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_interpolated").alias("interpolated_days"),
        F.count_if("split_suspected").alias("suspect_days"),
        F.count_if(F.col("open_price").isNull()).alias("null_open"),
        F.count_if(F.col("listed_share_count").isNull()).alias("null_shares"),
        F.count_if(F.col("market_cap").isNull()).alias("null_cap"),
        F.min("bas_dt").alias("first_date"), F.max("bas_dt").alias("last_date"))


def split_suspect_list(clean: DataFrame) -> DataFrame:
    """Every suspected split day with the previous close and the change in percent."""
    w = Window.partitionBy("stock_code").orderBy("bas_dt")
    c = clean.withColumn("prev_close", F.lag("close_price").over(w))
    return (c.filter("split_suspected")
            .select("stock_code", "bas_dt", "prev_close", "close_price",
                    ((F.col("close_price") - F.col("prev_close")) / F.col("prev_close") * 100)
                    .alias("change_pct")))


def _long(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                           F.col(c).cast("double").alias("value")) for c in cols]))
    return df.select(*keys, entries.alias("e")).select(*keys, "e.column", "e.value")


def indicator_null_ratio(indicators: DataFrame) -> DataFrame:
    """Share of null values of each indicator column per year."""
    long = _long(indicators, ["year"], NULL_RATIO_COLUMNS)
    g = long.groupBy("year", "column").agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_if(F.col("value").isNull()).alias("nulls"))
    return g.withColumn("null_pct", F.col("nulls") / F.col("rows") * 100)


def indicator_quantile_profile(indicators: DataFrame) -> DataFrame:
    """Exact min, max and count; approximate quartiles and median per year."""
    long = _long(indicators, ["year"], QUANTILE_COLUMNS).filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    g = long.groupBy("year", "column").agg(F.count(F.lit(1)).alias("count"),
                                           F.min("value").alias("min"), q.alias("_q"),
                                           F.max("value").alias("max"))
    return g.select("year", "column", "count", "min", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")


def gap_classification(prices: DataFrame) -> DataFrame:
    """Missing stock-days before and after each stock's first landed quote.

    Counted arithmetically from the calendar rank of the first and last landed
    dates, so no stock × calendar grid is built.
    """
    cal = prices.select("bas_dt").distinct()
    ranked = cal.withColumn("_i", F.row_number().over(Window.orderBy("bas_dt")))
    total = cal.agg(F.count(F.lit(1)).alias("_total"))
    firsts = prices.groupBy("stock_code").agg(F.min("bas_dt").alias("_first"),
                                              F.count(F.lit(1)).alias("landed"))
    j = (firsts.join(F.broadcast(ranked), F.col("_first") == F.col("bas_dt"))
         .crossJoin(F.broadcast(total)))
    before = F.col("_i") - 1
    after = F.col("_total") - F.col("_i") - (F.col("landed") - 1)
    return j.select("stock_code", "landed", before.cast("bigint").alias("before_first"),
                    after.cast("bigint").alias("after_first"))


def asof_coverage_audit(clean: DataFrame, dates: DataFrame) -> DataFrame:
    """Latest trading day on or before each date and its 1- and 12-month look-backs."""
    t = dates.select("rebalance_date")
    targets = t.select("rebalance_date", F.explode(F.array(
        F.struct(F.lit("t").alias("horizon"), F.col("rebalance_date").alias("target")),
        F.struct(F.lit("1m").alias("horizon"), months_ago(F.col("rebalance_date"), 1).alias("target")),
        F.struct(F.lit("12m").alias("horizon"), months_ago(F.col("rebalance_date"), 12).alias("target"))
    )).alias("h")).select("rebalance_date", "h.horizon", "h.target")
    days = clean.select("bas_dt").distinct()
    j = (F.broadcast(targets).join(days, F.col("bas_dt") <= F.col("target"), "left")
         .groupBy("rebalance_date", "horizon", "target").agg(F.max("bas_dt").alias("covered_date")))
    return j.withColumn("covered", F.col("covered_date").isNotNull())


def raw_inventory(quotes: DataFrame, statements: DataFrame, dividends: DataFrame,
                  listing: DataFrame) -> DataFrame:
    """Raw row counts and distinct stocks by source, year and category."""
    def part(df, source, year, category, stock):
        return df.select(F.lit(source).alias("source"), year.alias("year"),
                         F.coalesce(category, F.lit("")).alias("category"), stock.alias("_s"))

    q = part(quotes, "quotes", F.substring("bas_dt", 1, 4).try_cast("int"), F.col("mrkt_ctg"),
             F.trim("srtn_cd"))
    s = part(statements, "statements", F.col("bsns_year").try_cast("int"),
             F.concat("fs_div", F.lit("/"), "currency"),
             F.trim("stock_code"))
    d = part(dividends, "dividends", F.col("bsns_year").try_cast("int"),
             F.concat("se", F.lit("/"), F.coalesce("stock_knd", F.lit(""))),
             F.trim("stock_code"))
    lst = part(listing, "listing", F.substring("bas_dt", 1, 4).try_cast("int"), F.col("mrkt_ctg"),
               F.regexp_replace(F.trim("srtn_cd"), "^A", ""))
    u = q.unionByName(s).unionByName(d).unionByName(lst)
    return u.groupBy("source", "year", "category").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_s").alias("stocks"))


def run_reconciliation(a: DataFrame, b: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Keys of two period-return runs that are missing on one side or differ."""
    keys = ["name", "period_start"]
    x = a.select(*keys, F.col("period_return").alias("a_return"), F.col("held_count").alias("a_held"),
                 F.lit(True).alias("_a"))
    y = b.select(*keys, F.col("period_return").alias("b_return"), F.col("held_count").alias("b_held"),
                 F.lit(True).alias("_b"))
    j = x.join(y, keys, "full_outer")
    both_null = F.col("a_return").isNull() & F.col("b_return").isNull()
    one_null = F.col("a_return").isNull() != F.col("b_return").isNull()
    value_diff = ~both_null & (one_null | (F.abs(F.col("a_return") - F.col("b_return")) > tolerance))
    held_diff = ~F.col("a_held").eqNullSafe(F.col("b_held"))
    status = (F.when(F.col("_b").isNull(), "only_a").when(F.col("_a").isNull(), "only_b")
              .when(value_diff | held_diff, "diff"))
    return (j.withColumn("status", status).filter(F.col("status").isNotNull())
            .select(*keys, "status", "a_return", "b_return", "a_held", "b_held"))


METRICS = ["eps", "bps", "per", "pbr", "roe", "debt_ratio", "roa", "dividend_yield"]


def metric_diff_report(a: DataFrame, b: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Per stock: largest metric difference and the number of mismatches."""
    x = a.select("stock_code", *[F.col(m).alias("a_" + m) for m in METRICS])
    y = b.select("stock_code", *[F.col(m).alias("b_" + m) for m in METRICS])
    j = x.join(y, "stock_code")
    diffs = [F.abs(F.col("a_" + m) - F.col("b_" + m)) for m in METRICS]
    mism = [F.when(((F.col("a_" + m).isNull() != F.col("b_" + m).isNull()))
                   | (F.abs(F.col("a_" + m) - F.col("b_" + m)) > tolerance), 1).otherwise(0)
            for m in METRICS]
    out = j.select("stock_code", F.greatest(*diffs).alias("max_abs_diff"),
                   sum(mism, F.lit(0)).cast("int").alias("mismatches"))
    return out.withColumn("agrees", F.col("mismatches") == 0)


def second_source_audit(own: DataFrame, other: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per stock and year, whether another source's metrics agree and why they differ.

    Another exchange rate moves both per-share figures by one factor; the price
    of another day moves both price ratios by one factor and the dividend yield
    by its inverse. Each factor is the middle one of three values, so a single
    wrong ratio does not pass for it. ``missing`` lists metrics that only one source
    has, ``unexplained`` those that still differ by more than ``tolerance``.
    """
    keys = ["stock_code", "year"]
    both = own.select(*keys, F.struct(*METRICS).alias("a")).join(
        other.select(*keys, F.struct(*METRICS).alias("b")), keys, "full_outer")

    def middle(*values: Column) -> Column:
        return F.array_sort(F.array(*[F.coalesce(v, F.lit(1.0)) for v in values]))[1]

    def moved(metric: str) -> Column:
        return F.try_divide(F.col(f"b.{metric}"), F.col(f"a.{metric}"))

    rate, price = F.col("rate_factor"), F.col("price_factor")
    both = both.withColumn("rate_factor", middle(moved("eps"), moved("bps"), F.lit(1.0)))
    both = both.withColumn("price_factor", middle(moved("per") * rate, moved("pbr") * rate,
                                                  F.try_divide(F.col("a.dividend_yield"), F.col("b.dividend_yield"))))
    factors = {"eps": rate, "bps": rate, "per": F.try_divide(price, rate), "pbr": F.try_divide(price, rate),
               "dividend_yield": F.try_divide(F.lit(1.0), price)}
    missing, unexplained = [], []
    for m in METRICS:
        a, b = F.col(f"a.{m}"), F.col(f"b.{m}")
        expected = a * factors.get(m, F.lit(1.0))
        missing.append(F.when(a.isNull() != b.isNull(), m))
        unexplained.append(F.when(F.abs(b - expected) > tolerance * F.abs(expected) + 0.05, m))
    in_both = F.col("a").isNotNull() & F.col("b").isNotNull()
    status = (F.when(F.col("b").isNull(), "only_own").when(F.col("a").isNull(), "only_other")
              .when((F.col("missing") != "") | (F.col("unexplained") != ""), "differs")
              .when((F.abs(rate - 1) > tolerance) | (F.abs(price - 1) > tolerance), "explained").otherwise("agrees"))
    return both.withColumns({
        "missing": F.when(in_both, F.concat_ws(",", *missing)),
        "unexplained": F.when(in_both, F.concat_ws(",", *unexplained))}).select(
        *keys, status.alias("status"), F.when(in_both, rate).alias("rate_factor"),
        F.when(in_both, price).alias("price_factor"), "missing", "unexplained")


def currency_audit(statements: DataFrame) -> DataFrame:
    """Stock-years reported in more than one currency."""
    g = statements.groupBy("stock_code", "fs_div", "year").agg(
        F.count_distinct("currency").alias("currencies"),
        F.count_distinct("rcept_no").alias("filings"),
        F.array_join(F.array_sort(F.collect_set("currency")), ",").alias("currency_list"))
    return g.filter(F.col("currencies") > 1)


def dividend_fanout_audit(dividends: DataFrame) -> DataFrame:
    """Dividend keys with several common-share cash dividend rows."""
    d = dividends.filter((F.col("se") == CASH_DIVIDEND_ITEM) & (F.col("stock_knd") == COMMON_SHARE))
    valued = ~is_blank_or_dash("thstrm")
    g = d.groupBy("stock_code", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(valued).alias("valued_rows"),
        F.count_distinct(F.when(valued, F.trim("thstrm"))).alias("distinct_values"))
    return g.filter(F.col("rows") > 1)


def quality_filter_counts(fund_t: DataFrame, eligible: DataFrame,
                          companies_latest: DataFrame) -> DataFrame:
    """Per date: known stocks, passing stocks, financial exemptions, unknown industry."""
    comp = companies_latest.select("stock_code", "induty_code")
    known = (fund_t.select("stock_code", "rebalance_date").join(comp, "stock_code", "left")
             .groupBy("rebalance_date").agg(
                 F.count(F.lit(1)).alias("known"),
                 F.count_if(F.col("induty_code").isNull()).alias("no_industry")))
    financial = F.substring("induty_code", 1, 2).isin(*FINANCIAL_INDUSTRY_PREFIXES)
    passed = eligible.groupBy("rebalance_date").agg(F.count(F.lit(1)).alias("passed"),
                                                   F.count_if(financial).alias("exempt"))
    return (known.join(passed, "rebalance_date", "left")
            .select("rebalance_date", "known",
                    F.coalesce("passed", F.lit(0)).cast("bigint").alias("passed"),
                    F.coalesce("exempt", F.lit(0)).cast("bigint").alias("exempt"),
                    "no_industry"))


def listing_changes(companies: DataFrame) -> DataFrame:
    """Added, removed and market-moved stocks between consecutive snapshots."""
    snaps = companies.select("bas_dt").distinct()
    order = snaps.withColumn("_i", F.row_number().over(Window.orderBy("bas_dt")))
    prev = order.select(F.col("bas_dt").alias("prev_dt"), (F.col("_i") + 1).alias("_i"))
    pairs = F.broadcast(order.join(prev, "_i").select("bas_dt", "prev_dt"))
    cur = companies.select("bas_dt", "stock_code", F.col("corp_cls").alias("new_cls")).join(
        pairs, "bas_dt")
    old = companies.select(F.col("bas_dt").alias("prev_dt"), "stock_code",
                           F.col("corp_cls").alias("old_cls")).join(pairs, "prev_dt")
    j = cur.join(old, ["bas_dt", "prev_dt", "stock_code"], "full_outer")
    change = (F.when(F.col("old_cls").isNull(), "added").when(F.col("new_cls").isNull(), "removed")
              .when(F.col("old_cls") != F.col("new_cls"), "moved"))
    return (j.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("bas_dt", "stock_code", "change", "old_cls", "new_cls"))


def landed_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and non-null values of every stock in each landed table."""
    parts = []
    for feed, table in tables.items():
        filled = sum((F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in table.columns), F.lit(0).cast("bigint"))
        parts.append(table.groupBy("stock_code").agg(
            F.count("*").alias("landed_rows"), F.sum(filled).alias("filled_values")).select(
                F.lit(feed).alias("feed"), "stock_code", "landed_rows", "filled_values"))
    return reduce(DataFrame.unionByName, parts)
