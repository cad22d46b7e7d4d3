"""Value ratios: yearly indicators and point-in-time ratios.

Every guard is an explicit condition; a failed condition gives null, never a
division error (ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelquant.functions.parse import is_blank_or_dash, parse_amount, parse_yyyymmdd

CASH_DIVIDEND_ITEM = "주당 현금배당금(원)"  # cash dividend per share (won)
COMMON_SHARE = "보통주"                    # common share class
YIELD_CAP = 100.0
FINANCIAL_INDUSTRY_PREFIXES = ("64", "65", "66")
MIN_F_SCORE = 6


def c(name: str) -> Column:
    return F.col(name)


def r2(x: Column) -> Column:
    """Round to 2 decimals, half away from zero."""
    return F.round(x, 2)


def core_ratios(won: DataFrame, latest_price: DataFrame) -> DataFrame:
    """EPS, BPS, PER, PBR, ROE, debt ratio and ROA per stock and year."""
    j = won.join(latest_price.select("stock_code", "close_price", "share_count"), "stock_code")
    p, s = c("close_price"), c("share_count")
    ni, eq, li = c("net_income_krw"), c("equity_krw"), c("liabilities_krw")
    eps = F.when(s != 0, ni / s)
    bps = F.when((eq > 0) & (s != 0), eq / s)
    j = j.select("*", eps.alias("_eps"), bps.alias("_bps"))
    per = F.when(c("_eps") > 0, p / c("_eps"))
    pbr = F.when((eq > 0) & (c("_bps") != 0), p / c("_bps"))
    roe = F.when(eq > 0, ni / eq * 100)
    debt = F.when(eq > 0, li / eq * 100)
    roa = F.when(c("total_assets") > 0, c("net_income") / c("total_assets") * 100)
    return j.select(
        "stock_code", "year", "fs_div", "currency", "rcept_no",
        r2(c("_eps")).alias("eps"), r2(c("_bps")).alias("bps"), r2(per).alias("per"),
        r2(pbr).alias("pbr"), r2(roe).alias("roe"), r2(debt).alias("debt_ratio"),
        r2(roa).alias("roa"), "net_income_krw", "equity_krw",
        # carried for the F-score share test and EPS growth
        "share_count")


CORE_COLUMNS = ["stock_code", "year", "fs_div", "currency", "rcept_no", "eps", "bps", "per",
                "pbr", "roe", "debt_ratio", "roa", "net_income_krw", "equity_krw"]


def dividend_amounts(dividends: DataFrame, *more: str) -> DataFrame:
    """Cash dividend per common share per (stock_code, year, *more), largest parsed value."""
    d = dividends.filter((c("se") == CASH_DIVIDEND_ITEM) & (c("stock_knd") == COMMON_SHARE))
    amount = F.when(~is_blank_or_dash("thstrm"), parse_amount("thstrm"))
    return d.groupBy("stock_code", "year", *more).agg(F.max(amount).alias("dividend_amount"))


def dividend_yield_by_year(dividends: DataFrame, latest_price: DataFrame) -> DataFrame:
    """Dividend amount and yield (2 decimals, null above 100 %) per stock and year."""
    amounts = dividend_amounts(dividends)
    j = amounts.join(latest_price.select("stock_code", "close_price"), "stock_code", "left")
    y = F.round(F.col("dividend_amount") / F.col("close_price") * 100, 2)
    ok = F.col("dividend_amount").isNotNull() & F.col("close_price").isNotNull() & (F.col("close_price") > 0)
    yld = F.when(ok & (y <= YIELD_CAP), y)
    return j.select("stock_code", "year", "dividend_amount", yld.alias("dividend_yield"))


def _prior(df: DataFrame, cols: list[str], prefix: str) -> DataFrame:
    """Rows of (stock_code, year) re-keyed to year+1, for an exact prior-year join."""
    return df.select("stock_code", (c("year") + 1).alias("year"),
                     *[c(x).alias(prefix + x) for x in cols])


def indicators_with_scores(core: DataFrame, won: DataFrame, preferred: DataFrame,
                           momentum: DataFrame) -> DataFrame:
    """Core ratios plus EPS growth and Piotroski F-score columns.

    Prior-year data is joined on (stock, year - 1) exactly, not on the nearest
    earlier year, so a missing year gives a null score.
    """
    prev_ni = _prior(won, ["net_income_krw"], "p_")
    pf = _prior(preferred, ["net_income", "total_assets", "total_liabilities", "total_equity",
                            "current_assets", "current_liabilities", "gross_profit", "revenue"], "p_")
    cur = preferred.select("stock_code", "year",
                           *[c(x).alias("c_" + x) for x in [
                               "operating_cash_flow", "net_income", "total_assets",
                               "total_liabilities", "total_equity", "current_assets",
                               "current_liabilities", "gross_profit", "revenue"]])
    mom = momentum.select("stock_code", "momentum", "share_count_12m_ago")
    j = (core.join(prev_ni, ["stock_code", "year"], "left")
         .join(pf.withColumn("_has_prev", F.lit(True)), ["stock_code", "year"], "left")
         .join(cur, ["stock_code", "year"], "left")
         .join(mom, "stock_code", "left"))

    s12 = c("share_count_12m_ago")
    prev_eps = F.when(s12 > 0, c("p_net_income_krw") / s12)
    j = j.withColumn("prev_eps", prev_eps)
    growth = F.when((c("prev_eps") > 0) & c("eps").isNotNull(),
                    r2((c("eps") - c("prev_eps")) / F.abs(c("prev_eps")) * 100))

    def ratio(num: str, den: str) -> Column:
        return F.when(c(den) > 0, c(num) / c(den))

    tests = [
        c("roa") > 0,
        c("c_operating_cash_flow") > 0,
        c("roa") > F.when(c("p_total_assets") > 0, c("p_net_income") / c("p_total_assets") * 100),
        c("c_operating_cash_flow") > c("c_net_income"),
        ratio("c_total_liabilities", "c_total_equity") < ratio("p_total_liabilities", "p_total_equity"),
        ratio("c_current_assets", "c_current_liabilities")
        > ratio("p_current_assets", "p_current_liabilities"),
        c("share_count") <= s12,
        ratio("c_gross_profit", "c_revenue") > ratio("p_gross_profit", "p_revenue"),
        ratio("c_revenue", "c_total_assets") > ratio("p_revenue", "p_total_assets"),
    ]
    score = sum((F.when(t, 1).otherwise(0) for t in tests), F.lit(0))
    f_score = F.when(c("_has_prev"), score).cast("int")
    return j.select(*CORE_COLUMNS, "momentum", "prev_eps",
                    growth.alias("eps_growth_rate"), f_score.alias("f_score"))


INDICATOR_COLUMNS = ["stock_code", "year", "fs_div", "currency", "rcept_no", "eps", "bps", "per",
                     "pbr", "roe", "debt_ratio", "dividend_yield", "roa", "momentum", "f_score",
                     "eps_growth_rate", "net_income_krw", "equity_krw", "dividend_amount"]


def build_indicators(scored: DataFrame, dividend_yield: DataFrame) -> DataFrame:
    """Join dividend amount and yield onto the scored core ratios."""
    return scored.join(dividend_yield, ["stock_code", "year"], "left").select(*INDICATOR_COLUMNS)


def point_in_time_ratios(fundamentals_t: DataFrame, prices_t: DataFrame) -> DataFrame:
    """Valuation ratios at each rebalance date, unrounded.

    ``fundamentals_t``: as-of indicator rows (stock_code, rebalance_date, ...);
    ``prices_t``: as-of prices (stock_code, rebalance_date, price, share_count_t).
    """
    j = fundamentals_t.join(prices_t.select("stock_code", "rebalance_date", "price", "share_count_t"),
                            ["stock_code", "rebalance_date"])
    p, s, ni, eq = c("price"), c("share_count_t"), c("net_income_krw"), c("equity_krw")
    j = j.select("*", F.when(s != 0, ni / s).alias("eps_t"),
                 F.when((eq > 0) & (s != 0), eq / s).alias("bps_t"))
    per = F.when(c("eps_t") > 0, p / c("eps_t"))
    pbr = F.when((eq > 0) & (c("bps_t") != 0), p / c("bps_t"))
    dy = F.when(p > 0, c("dividend_amount") / p * 100)
    dy = F.when(dy <= YIELD_CAP, dy)
    return j.select("stock_code", "rebalance_date", "eps_t", "bps_t", per.alias("per_t"),
                    pbr.alias("pbr_t"), dy.alias("dividend_yield_t"))


def eligibility_filter(fund_t: DataFrame, companies_latest: DataFrame, market: str = "ALL") -> DataFrame:
    """Stocks with a known industry code and F-score ≥ 6; financials exempt.

    ``market``: ALL, KOSPI (corp_cls Y) or KOSDAQ (corp_cls K).
    """
    comp = companies_latest.select("stock_code", "corp_cls", "induty_code")
    comp = restrict_market(comp, market)
    j = fund_t.select("stock_code", "rebalance_date", "f_score").join(comp, "stock_code")
    financial = F.substring("induty_code", 1, 2).isin(*FINANCIAL_INDUSTRY_PREFIXES)
    ok = c("induty_code").isNotNull() & (financial | (c("f_score").isNotNull() & (c("f_score") >= MIN_F_SCORE)))
    return j.filter(ok).select("stock_code", "rebalance_date", "corp_cls", "induty_code", "f_score")


def eligible_as_listed(fund_t: DataFrame, companies: DataFrame, dates: DataFrame) -> DataFrame:
    """``eligibility_filter`` with the company snapshot in force at each date.

    That is the latest snapshot on or before the date, else the earliest one.
    """
    comp = companies.withColumn("snap_date", parse_yyyymmdd("bas_dt"))
    snaps = comp.select("snap_date").distinct()
    in_force = (F.broadcast(dates.select("rebalance_date")).join(snaps, c("snap_date") <= c("rebalance_date"), "left")
                .groupBy("rebalance_date").agg(F.max("snap_date").alias("snap_date")))
    earliest = snaps.agg(F.min("snap_date").alias("_first"))
    in_force = (in_force.crossJoin(F.broadcast(earliest))
                .select("rebalance_date", F.coalesce("snap_date", "_first").alias("snap_date")))
    comp_t = comp.join(F.broadcast(in_force), "snap_date").select(
        "stock_code", "rebalance_date", "corp_cls", "induty_code")
    financial = F.substring("induty_code", 1, 2).isin(*FINANCIAL_INDUSTRY_PREFIXES)
    ok = c("induty_code").isNotNull() & (financial | (c("f_score") >= MIN_F_SCORE))
    return fund_t.join(comp_t, ["stock_code", "rebalance_date"]).filter(ok).select(
        "stock_code", "rebalance_date", "corp_cls", "induty_code", "f_score")


MARKET_CLASSES = {"ALL": None, "KOSPI": "Y", "KOSDAQ": "K"}


def restrict_market(companies: DataFrame, market: str) -> DataFrame:
    cls = MARKET_CLASSES[market.upper()]
    return companies if cls is None else companies.filter(c("corp_cls") == cls)
