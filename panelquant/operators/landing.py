"""Landing: raw feed rows → typed, de-duplicated tables.

Each function takes raw DataFrames and returns the landed table; writers in
``panelquant.sources.writers`` store them. Repeated deliveries are resolved
with deterministic orderings so reruns give identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelquant.functions.parse import (filing_date, parse_double, parse_whole,
                                        parse_yyyymmdd)

# Name markers of listings that are not operating companies: REITs end with
# the first marker, SPACs contain one of the other two.
REIT_SUFFIX = "리츠"
SPAC_MARKERS = ("스팩", "기업인수목적")
LISTED_MARKETS = {"KOSPI": "Y", "KOSDAQ": "K"}


def _trim_all(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    return df.select([
        F.trim(F.col(f.name)).alias(f.name)
        if f.dataType.simpleString() == "string" and f.name not in exclude else F.col(f.name)
        for f in df.schema.fields])


def corp_code_map(corp_codes: DataFrame) -> DataFrame:
    """One registry row per trimmed stock code.

    Registry rows with a blank stock code (unlisted companies) are ignored.
    Among several rows for one code the latest ``modify_date`` wins, then the
    larger ``corp_code``. Columns: stock_code, corp_code, induty_code, candidates.
    """
    reg = corp_codes.select(
        F.trim("stock_code").alias("stock_code"),
        F.trim("corp_code").alias("corp_code"),
        F.trim("modify_date").alias("modify_date"),
        F.trim("induty_code").alias("induty_code"))
    reg = reg.filter(F.col("stock_code").isNotNull() & (F.col("stock_code") != ""))
    best = F.max_by(F.struct("corp_code", "induty_code"), F.struct("modify_date", "corp_code"))
    return (reg.groupBy("stock_code")
            .agg(best.alias("b"), F.count(F.lit(1)).alias("candidates"))
            .select("stock_code", F.col("b.corp_code").alias("corp_code"),
                    F.col("b.induty_code").alias("induty_code"), "candidates"))


def listed_snapshots(listing_raw: DataFrame) -> DataFrame:
    """Listing rows after the market and name rules, one per (bas_dt, stock_code)."""
    t = _trim_all(listing_raw)
    name = F.col("itms_nm")
    not_fund = ~(name.endswith(REIT_SUFFIX) | name.contains(SPAC_MARKERS[0])
                 | name.contains(SPAC_MARKERS[1]))
    t = t.filter(F.col("mrkt_ctg").isin(*LISTED_MARKETS) & F.coalesce(not_fund, F.lit(True)))
    cls = F.when(F.col("mrkt_ctg") == "KOSPI", "Y").otherwise("K")
    t = t.select(
        "bas_dt",
        F.regexp_replace("srtn_cd", "^A", "").alias("stock_code"),
        F.col("itms_nm").alias("corp_name"),
        cls.alias("corp_cls"))
    t = t.filter(F.col("stock_code").isNotNull() & (F.col("stock_code") != ""))
    return one_listing(t)


def one_listing(listings: DataFrame) -> DataFrame:
    """One row per snapshot and stock: the smallest name and class, a deterministic pick."""
    return (listings.groupBy("bas_dt", "stock_code")
            .agg(F.min(F.struct("corp_name", "corp_cls")).alias("v"))
            .select("bas_dt", "stock_code", "v.corp_name", "v.corp_cls"))


def registry_rows(corp_codes: DataFrame) -> DataFrame:
    """Trimmed registry rows of listed companies."""
    t = _trim_all(corp_codes.select("stock_code", "corp_code", "induty_code", "modify_date"))
    return t.filter(F.col("stock_code").isNotNull() & (F.col("stock_code") != ""))


def latest_registry_row(registry: DataFrame) -> DataFrame:
    """One registry row per stock code: the latest change, then the larger company code."""
    best = F.max(F.struct("modify_date", "corp_code", "induty_code"))
    return registry.groupBy("stock_code").agg(best.alias("b")).select(
        "stock_code", "b.corp_code", "b.induty_code", "b.modify_date")


def attach_registry(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Listing snapshots with each company's registry and industry code."""
    return (snapshots.join(registry.select("stock_code", "corp_code", "induty_code"), "stock_code", "left")
            .select("stock_code", "corp_name", "corp_cls", "corp_code", "induty_code", "bas_dt"))


def land_companies(listing_raw: DataFrame, corp_codes: DataFrame) -> DataFrame:
    """Listed-company table: KOSPI/KOSDAQ companies with registry codes attached."""
    return attach_registry(listed_snapshots(listing_raw), corp_code_map(corp_codes))


def latest_company_attributes(companies: DataFrame) -> DataFrame:
    """Each stock's row of its latest snapshot."""
    latest = F.max_by(F.struct("corp_name", "corp_cls", "corp_code", "induty_code", "bas_dt"),
                      F.col("bas_dt"))
    return (companies.groupBy("stock_code").agg(latest.alias("c"))
            .select("stock_code", "c.corp_name", "c.corp_cls", "c.corp_code",
                    "c.induty_code", F.col("c.bas_dt").alias("snapshot_dt")))


def typed_quotes(daily_quotes: DataFrame) -> DataFrame:
    """Quote rows with parsed numbers, before de-duplication (fetched_at kept)."""
    return daily_quotes.select(
        F.trim("srtn_cd").alias("stock_code"),
        parse_yyyymmdd("bas_dt").alias("bas_dt"),
        parse_whole("clpr").alias("close_price"),
        parse_whole("mkp").alias("open_price"),
        parse_double("flt_rt").alias("fluctuation_rate"),
        parse_whole("lstg_st_cnt").alias("listed_share_count"),
        parse_whole("mrkt_tot_amt").alias("market_cap"),
        "fetched_at")


def dated_quotes(daily_quotes: DataFrame) -> DataFrame:
    """Typed quotes of a known day, with the year."""
    return typed_quotes(daily_quotes).where(F.col("bas_dt").isNotNull()).withColumn("year", F.year("bas_dt"))


PRICE_COLUMNS = ["stock_code", "bas_dt", "close_price", "open_price", "fluctuation_rate",
                 "listed_share_count", "market_cap", "year"]


def latest_delivery(quotes: DataFrame) -> DataFrame:
    """One row per (stock_code, bas_dt): latest fetched_at, then larger close.

    ``row_number() == 1`` lets Spark cut each key's repeats before the
    shuffle, so a heavily re-delivered key does not reach one task whole.
    """
    w = Window.partitionBy("stock_code", "bas_dt").orderBy(
        F.col("fetched_at").desc(), F.col("close_price").desc_nulls_last(),
        F.col("open_price").desc_nulls_last(), F.col("listed_share_count").desc_nulls_last(),
        F.col("market_cap").desc_nulls_last(), F.col("fluctuation_rate").desc_nulls_last())
    return (quotes.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn"))


def land_daily_prices(daily_quotes: DataFrame, listed_codes: DataFrame,
                      keep_fetched_at: bool = False) -> DataFrame:
    """Typed daily prices of listed stocks, latest delivery wins.

    ``listed_codes`` has a ``stock_code`` column (all snapshots of the listed
    companies); quotes of other codes (KONEX, REITs, SPACs) are dropped by a
    semi join, which adaptive execution broadcasts when the code list is small.
    """
    q = typed_quotes(daily_quotes).filter(F.col("bas_dt").isNotNull())
    q = q.join(listed_codes.select("stock_code").distinct(), "stock_code", "left_semi")
    out = latest_delivery(q).withColumn("year", F.year("bas_dt"))
    cols = PRICE_COLUMNS + (["fetched_at"] if keep_fetched_at else [])
    return out.select(*cols)


STATEMENT_COLUMNS = ["rcept_no", "corp_code", "stock_code", "bsns_year", "fs_div", "sj_div",
                     "account_id", "account_nm", "thstrm_amount", "frmtrm_amount",
                     "bfefrmtrm_amount", "currency"]


def _statement_key_ok() -> F.Column:
    ok = F.lit(True)
    for c in ("rcept_no", "stock_code", "bsns_year"):
        ok = ok & F.col(c).isNotNull() & (F.col(c) != "")
    return ok


def land_statements(statement_lines: DataFrame, keep_repeated: bool = False) -> DataFrame:
    """Distinct trimmed statement lines with year and filing knowledge date.

    The lines of a filing stay together, so later steps can sum them up without
    another shuffle. With ``keep_repeated`` lines are neither compared nor
    shuffled; that is enough for sums to which a repeated line adds nothing.
    """
    t = _trim_all(statement_lines.select(*STATEMENT_COLUMNS)).filter(_statement_key_ok())
    if not keep_repeated:
        t = t.repartition("rcept_no", "stock_code").distinct()
    return t.select(*STATEMENT_COLUMNS,
                    F.col("bsns_year").try_cast("int").alias("year"),
                    filing_date("rcept_no").alias("known_date"))


def quarantined_statements(statement_lines: DataFrame) -> DataFrame:
    """Statement lines that cannot be keyed (no filing id, stock code or year)."""
    t = _trim_all(statement_lines.select(*STATEMENT_COLUMNS))
    return t.filter(~_statement_key_ok())


DIVIDEND_COLUMNS = ["rcept_no", "corp_code", "stock_code", "se", "stock_knd", "thstrm", "stlm_dt"]


def dividend_rows(dividend_lines: DataFrame) -> DataFrame:
    """Distinct trimmed dividend rows with all delivered columns and the year."""
    t = _trim_all(dividend_lines.select(*DIVIDEND_COLUMNS, "frmtrm", "lwfr", "bsns_year")).distinct()
    return t.withColumn("year", F.col("bsns_year").try_cast("int"))


def land_dividends(dividend_lines: DataFrame) -> DataFrame:
    """Trimmed dividend rows, one per distinct delivered row, keyed by company and business year."""
    return dividend_rows(dividend_lines).select(*DIVIDEND_COLUMNS, "year")


def land_fx_rates(fx_quotes: DataFrame) -> DataFrame:
    """Dated won rates per one unit of each currency.

    'X(100)' quotes 100 units of X; its rate is divided by 100. Rows whose rate
    is missing, unparseable or not above zero are dropped.
    """
    unit_txt = F.trim("cur_unit")
    per_100 = unit_txt.endswith("(100)")
    currency = F.when(per_100, F.regexp_replace(unit_txt, r"\(100\)$", "")).otherwise(unit_txt)
    unit = F.when(per_100, F.lit(100)).otherwise(F.lit(1))
    rate = parse_double("deal_bas_r")
    t = fx_quotes.select(currency.alias("currency"), parse_yyyymmdd("search_date").alias("rate_date"),
                         unit.alias("unit"), (rate / unit).alias("rate_to_krw"))
    t = t.filter(F.col("rate_to_krw").isNotNull() & (F.col("rate_to_krw") > 0)
                 & F.col("rate_date").isNotNull())
    return one_rate(t)


def one_rate(rates: DataFrame) -> DataFrame:
    """One rate per currency and day: the smallest unit, then the smallest rate."""
    pick = F.min(F.struct("unit", "rate_to_krw"))
    return (rates.groupBy("currency", "rate_date").agg(pick.alias("v"))
            .select("currency", "rate_date", F.col("v.unit").cast("int").alias("unit"),
                    F.col("v.rate_to_krw").alias("rate_to_krw")))
