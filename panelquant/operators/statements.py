"""Annual statements: year unpivot, account resolution, basis choice, FX.

Statement lines arrive long: one row per (filing, statement, account) with
three year columns side by side. They are unpivoted to one row per year,
then ten standard accounts are resolved per (stock, basis, year) in a single
grouped aggregation over a small broadcast account map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelquant.functions.parse import filing_date, is_blank_or_dash, parse_amount
from panelquant.functions.tables import literal_table

# Standard fields: (field, taxonomy ids, account names, allowed statement types).
# Lines are matched by id first; only when no line of a field matches by id
# are names used.
FIELD_ACCOUNTS: list[tuple[str, list[str], list[str], list[str]]] = [
    ("revenue", ["ifrs-full_Revenue", "ifrs-full_InsuranceRevenue"],
     ["매출액", "영업수익", "영업수익(손실)", "수익(매출액)"], ["IS", "CIS"]),
    ("operating_income", ["dart_OperatingIncomeLoss", "ifrs-full_ProfitLossFromOperatingActivities"],
     ["영업이익", "영업이익(손실)"], ["IS", "CIS"]),
    ("net_income", ["ifrs-full_ProfitLoss"],
     ["당기순이익(손실)", "당기순이익", "당기순손익"], ["IS", "CIS"]),
    ("gross_profit", ["ifrs-full_GrossProfit"], ["매출총이익", "매출총이익(손실)"], ["IS", "CIS"]),
    ("total_assets", ["ifrs-full_Assets"], ["자산총계"], ["BS"]),
    ("total_liabilities", ["ifrs-full_Liabilities"], ["부채총계"], ["BS"]),
    ("total_equity", ["ifrs-full_Equity"], ["자본총계"], ["BS"]),
    ("current_assets", ["ifrs-full_CurrentAssets"], ["유동자산"], ["BS"]),
    ("current_liabilities", ["ifrs-full_CurrentLiabilities"], ["유동부채"], ["BS"]),
    ("operating_cash_flow", ["ifrs-full_CashFlowsFromUsedInOperatingActivities"],
     ["영업활동현금흐름", "영업활동으로 인한 현금흐름"], ["CF"]),
]
FIELDS = ["revenue", "gross_profit", "operating_income", "net_income", "total_assets",
          "total_liabilities", "total_equity", "current_assets", "current_liabilities",
          "operating_cash_flow"]

# Statement currency → FX table currency. Won needs no rate; anything else
# not listed converts at 1.0.
FX_CURRENCY_MAP = {"KRW": None, "USD": "USD", "CNY": "CNH", "JPY": "JPY", "IDR": "IDR"}
FX_LOOKBACK_DAYS = 9


def statement_year_stack(statements: DataFrame, blank_is_zero: bool = True) -> DataFrame:
    """One row per reported year of each landed statement line.

    year = bsns_year with the current amount, bsns_year-1 with the prior
    amount, bsns_year-2 with the one before; amounts parsed by ``parse_amount``.
    Blank amounts and dashes are zero, or null if ``blank_is_zero`` is false.
    """
    def stated(text: str) -> F.Column:
        amount = parse_amount(text)
        return (amount if blank_is_zero else F.when(~is_blank_or_dash(text), amount)).alias("amount")

    y = F.col("bsns_year").try_cast("int")
    # Amounts are parsed before the rows are multiplied: a later filter on them would parse each text again.
    years = F.array(F.struct(y.alias("year"), stated("thstrm_amount")),
                    F.struct((y - 1).alias("year"), stated("frmtrm_amount")),
                    F.struct((y - 2).alias("year"), stated("bfefrmtrm_amount")))
    return statements.select("rcept_no", "stock_code", "fs_div", "sj_div", "account_id", "account_nm", "currency",
                             F.inline(years))


def account_map(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """(id map, name map): (key, sj_div, field) rows; about 40 rows in total."""
    id_rows, name_rows = [], []
    for field, ids, names, types in FIELD_ACCOUNTS:
        for t in types:
            id_rows += [(i, t, field) for i in ids]
            name_rows += [(n, t, field) for n in names]
    ids = literal_table(spark, id_rows, "account_id string, sj_div string, field_by_id string")
    names = literal_table(spark, name_rows, "account_nm string, sj_div string, field_by_name string")
    return ids, names


def amounts_by_filing(stack: DataFrame) -> DataFrame:
    """The largest absolute amount of every field per filing, basis, year and currency.

    Per field two columns, ``<field>_by_id`` and ``<field>_by_name``, null without
    such a line; of two opposite amounts the positive one counts. Only numbers are
    aggregated, so the many lines are hashed, not sorted.
    """
    ids, names = account_map(stack.sparkSession)
    lines = (stack.filter(F.col("amount").isNotNull())
             .join(F.broadcast(ids), ["account_id", "sj_div"], "left")
             .join(F.broadcast(names), ["account_nm", "sj_div"], "left"))
    keys = ["stock_code", "fs_div", "year", "rcept_no", "currency"]
    columns = [(f, how) for f in FIELDS for how in ("by_id", "by_name")]
    ends = lines.groupBy(*keys).agg(*[
        end(F.when(F.col(f"field_{how}") == f, F.col("amount"))).alias(f"{name}_{f}_{how}")
        for f, how in columns for end, name in ((F.max, "_max"), (F.min, "_min"))])
    return ends.select(*keys, *[
        F.when(F.col(f"_max_{f}_{how}") >= -F.col(f"_min_{f}_{how}"), F.col(f"_max_{f}_{how}"))
        .otherwise(F.col(f"_min_{f}_{how}")).alias(f"{f}_{how}") for f, how in columns])


def _size(column: str) -> list[F.Column]:
    return [-F.abs(F.col(column)), -F.col(column)]


def fundamentals_by_year(stack: DataFrame) -> DataFrame:
    """Ten standard accounts per (stock_code, fs_div, year).

    Per field, lines matching by id are used when any exist, else lines
    matching by name; the value comes from the earliest filing among them and,
    within it, the largest absolute amount. A field without candidates is 0.
    rcept_no is the group's earliest filing and currency that filing's
    smallest currency. Lines are first summed up within their filing, so only
    a few rows per filing are compared.
    """
    return fundamentals_of(amounts_by_filing(stack))


def fundamentals_of(amounts: DataFrame) -> DataFrame:
    """``fundamentals_by_year`` from the result of ``amounts_by_filing``."""
    def earliest(column: str) -> F.Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.struct("rcept_no", *_size(column))))

    return amounts.groupBy("stock_code", "fs_div", "year").agg(
        F.min("rcept_no").alias("rcept_no"), F.min_by("currency", F.struct("rcept_no", "currency")).alias("currency"),
        *[F.coalesce(earliest(f"{f}_by_id"), earliest(f"{f}_by_name"), F.lit(0).cast("bigint")).alias(f) for f in FIELDS])


def fields_by_filing(amounts: DataFrame) -> DataFrame:
    """The ten accounts as each filing alone states them, for every year it reports on.

    ``amounts`` is the result of ``amounts_by_filing``.
    Per field two columns: the largest absolute amount among lines that match by
    id, and among those that match by name; null without such a line.
    """
    picks = [F.min_by(c, F.when(F.col(c).isNotNull(), F.struct(*_size(c)))).alias(c)
             for c in (f"{f}_{how}" for f in FIELDS for how in ("by_id", "by_name"))]
    return amounts.groupBy("stock_code", "fs_div", "year", "rcept_no").agg(
        F.min("currency").alias("currency"), *picks)


def restatements(statements: DataFrame) -> DataFrame:
    """Every key figure that a filing states otherwise than the last filing before it.

    A filing counts for a figure if it states an amount; blank fields and dashes
    say nothing. Repeated lines change nothing. Filings of one stock, basis and
    year are few, so one ordered pass over them compares all ten figures.
    """
    filings = fields_by_filing(amounts_by_filing(statement_year_stack(statements, blank_is_zero=False)))
    keys = ["stock_code", "fs_div", "year"]
    earlier = Window.partitionBy(*keys).orderBy("rcept_no").rowsBetween(Window.unboundedPreceding, -1)
    figures = []
    for f in FIELDS:
        amount = F.coalesce(f"{f}_by_id", f"{f}_by_name")
        stated = F.when(amount.isNotNull(), F.struct("rcept_no", amount.alias("amount"), "currency"))
        figures.append(F.struct(F.lit(f).alias("field"), stated.alias("now"),
                                F.last(stated, ignorenulls=True).over(earlier).alias("before")))
    changed = filings.select(*keys, F.array(*figures).alias("figures")).select(*keys, F.inline("figures")).where(
        "now IS NOT NULL AND before IS NOT NULL AND (now.amount <> before.amount OR NOT now.currency <=> before.currency)")
    return changed.select(
        *keys, "field", "now.rcept_no", filing_date("now.rcept_no").alias("known_date"),
        F.col("before.rcept_no").alias("previous_rcept_no"), F.col("before.amount").alias("previous_amount"), "now.amount",
        F.col("before.currency").alias("previous_currency"), "now.currency")


def smoothed_profits(preferred: DataFrame, years: int = 3) -> DataFrame:
    """``preferred`` with each net income replaced by the mean of this and the years before.

    Only years on the same statement basis and in the same currency count. The
    mean is rounded half away from zero.
    """
    w = Window.partitionBy("stock_code", "fs_div", "currency").orderBy("year").rangeBetween(1 - years, 0)
    profit = F.col("net_income").cast("decimal(30,0)")
    mean = F.round(F.sum(profit).over(w) / F.count(profit).over(w), 0).cast("bigint")
    return preferred.withColumn("net_income", mean)


def prefer_consolidated(fundamentals: DataFrame) -> DataFrame:
    """One row per (stock_code, year): the CFS row when present, else OFS."""
    w = Window.partitionBy("stock_code", "year").orderBy(
        F.when(F.col("fs_div") == "CFS", 0).when(F.col("fs_div") == "OFS", 1).otherwise(2),
        F.col("fs_div"))
    return (fundamentals.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("stock_code", "year", "fs_div", "rcept_no", "currency", *FIELDS))


def fx_currency(currency: F.Column) -> F.Column:
    expr = None
    for src, dst in FX_CURRENCY_MAP.items():
        if dst is None:
            continue
        expr = (F.when(currency == src, F.lit(dst)) if expr is None
                else expr.when(currency == src, F.lit(dst)))
    return expr


def rates_on_latest_day(fx: DataFrame, base_date: DataFrame) -> DataFrame:
    """Rates of the latest rate day within nine days up to ``base_date``.

    ``base_date`` is a one-row frame (column ``base_date``). Output: currency,
    rate_to_krw, rate_date. The FX table does not grow with the panel.
    """
    in_window = fx.join(F.broadcast(base_date),
                        (F.col("rate_date") <= F.col("base_date"))
                        & (F.col("rate_date") >= F.date_sub("base_date", FX_LOOKBACK_DAYS)))
    day = in_window.agg(F.max("rate_date").alias("_day"))
    return (fx.join(F.broadcast(day), F.col("rate_date") == F.col("_day"))
            .select("currency", "rate_to_krw", "rate_date"))


def won_converted_fundamentals(preferred: DataFrame, fx: DataFrame,
                               base_date: DataFrame) -> DataFrame:
    """Net income, equity and liabilities in won at the rate of ``base_date``."""
    rates = rates_on_latest_day(fx, base_date).select(
        F.col("currency").alias("_fx_cur"), F.col("rate_to_krw").alias("_rate"))
    j = (preferred.withColumn("_fx_cur", fx_currency(F.col("currency")))
         .join(F.broadcast(rates), "_fx_cur", "left"))
    return in_won(j)


def in_won(fundamentals: DataFrame) -> DataFrame:
    """Convert with each row's ``_rate``; without one, amounts stay as they are."""
    j = fundamentals.withColumn("fx_rate", F.coalesce(F.col("_rate"), F.lit(1.0)))

    def won(c: str) -> F.Column:
        return F.round(F.col(c) * F.col("fx_rate"), 0).cast("bigint")

    return j.select(
        "stock_code", "year", "fs_div", "rcept_no", "currency", "fx_rate",
        won("net_income").alias("net_income_krw"), won("total_equity").alias("equity_krw"),
        won("total_liabilities").alias("liabilities_krw"),
        *FIELDS)


def fx_rate_at_filing(preferred: DataFrame, fx: DataFrame) -> DataFrame:
    """Won rate of each stock-year as of its own filing date.

    The rate day is the latest rate date within nine days up to the filing
    date. Implemented as an as-of over the small, fixed-size FX table: filing
    dates are distinct per (date, currency) before the range lookup.
    """
    p = preferred.select("stock_code", "year", "currency",
                         filing_date("rcept_no").alias("_d"),
                         fx_currency(F.col("currency")).alias("_fx_cur"))
    keys = p.select("_d").distinct()
    days = fx.select(F.col("rate_date").alias("_rd")).distinct()
    rate_day = (keys.join(F.broadcast(days),
                          (F.col("_rd") <= F.col("_d"))
                          & (F.col("_rd") >= F.date_sub("_d", FX_LOOKBACK_DAYS)))
                .groupBy("_d").agg(F.max("_rd").alias("_rd")))
    rates = fx.select(F.col("currency").alias("_fx_cur"), F.col("rate_date").alias("_rd"),
                      F.col("rate_to_krw").alias("_rate"))
    j = (p.join(rate_day, "_d", "left").join(rates, ["_fx_cur", "_rd"], "left"))
    return j.select("stock_code", "year", "currency",
                    F.when(F.col("_rate").isNotNull(), F.col("_rd")).alias("rate_date"),
                    F.coalesce(F.col("_rate"), F.lit(1.0)).alias("fx_rate"))
