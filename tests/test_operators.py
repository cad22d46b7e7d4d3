"""Operator tests on small frames built here, with hand-computed results.

Rows include the awkward cases: dirty number text, missing days, null
closes, exact split thresholds, a previous close of 0, ties, nulls in factor
values and a -100 % period.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from panelquant.functions.dates import holding_periods, months_ago, rebalance_dates
from panelquant.functions.parse import parse_amount, parse_double, parse_whole
from panelquant.functions.tables import literal_table
from panelquant.operators import panel, quality
from panelquant.operators.asof import asof_join

D = dt.date


def test_number_parsing(spark):
    rows = [("1,234",), (" 12.5 ",), ("-12.5",), ("",), ("-",), ("N/A",), (None,), ("1 000",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(parse_whole("t").alias("w"), parse_amount("t").alias("a"),
                    parse_double("t").alias("d")).collect()
    assert [r.w for r in got] == [1234, 13, -13, None, None, None, None, None]
    # statement amounts: blank and dash mean zero, spaces inside are removed
    assert [r.a for r in got] == [1234, 13, -13, 0, 0, None, 0, 1000]
    assert [r.d for r in got] == [1234.0, 12.5, -12.5, None, None, None, None, None]


def test_literal_table_is_one_partition(spark):
    t = literal_table(spark, [(1, "a"), (2, None)], "k int, v string")
    assert t.rdd.getNumPartitions() == 1
    assert [tuple(r) for r in t.collect()] == [(1, "a"), (2, None)]
    assert literal_table(spark, [], "k int").count() == 0


def test_months_ago_clamps_to_month_length(spark):
    df = spark.createDataFrame([(D(2020, 3, 31),), (D(2020, 2, 29),), (D(2021, 2, 28),)], "d date")
    got = df.select(months_ago(F.col("d"), 1).alias("m1"), months_ago(F.col("d"), 12).alias("m12"))
    assert [tuple(r) for r in got.collect()] == [
        (D(2020, 2, 29), D(2019, 3, 31)), (D(2020, 1, 29), D(2019, 2, 28)),
        (D(2021, 1, 28), D(2020, 2, 28))]


def test_rebalance_dates_and_periods(spark):
    dates = rebalance_dates(spark, [2020, 2021])
    assert dates.count() == 24
    p = holding_periods(dates)
    counts = {r.rebalance: r["count"] for r in p.groupBy("rebalance").count().collect()}
    assert counts == {"monthly": 23, "quarterly": 7}
    first = p.filter("rebalance = 'quarterly'").orderBy("period_start").first()
    assert (first.period_start, first.period_end) == (D(2020, 3, 31), D(2020, 6, 30))


def _prices(spark, rows):
    return spark.createDataFrame(rows, "stock_code string, bas_dt date, close_price bigint, "
                                       "open_price bigint, fluctuation_rate double, "
                                       "listed_share_count bigint, market_cap bigint, year int")


def test_clean_prices_fills_gaps_and_flags_splits(spark):
    rows = [
        # stock A: day 3 missing, day 4 has a null close, day 5 falls exactly 40 %
        ("A", D(2021, 1, 1), 100, 99, 1.0, 10, 1000, 2021),
        ("A", D(2021, 1, 2), 100, None, 0.0, 10, 1000, 2021),
        ("A", D(2021, 1, 4), None, 98, 5.0, 11, None, 2021),
        ("A", D(2021, 1, 5), 60, 60, -40.0, 11, 660, 2021),
        # stock B starts on day 2 with a close of 0, then +67 %
        ("B", D(2021, 1, 2), 0, 0, 0.0, 5, 0, 2021),
        ("B", D(2021, 1, 3), 0, 0, 0.0, 5, 0, 2021),
        ("B", D(2021, 1, 4), 3, 3, 0.0, 5, 15, 2021),
        ("C", D(2021, 1, 1), 30, 30, 0.0, 1, 30, 2021),
        ("C", D(2021, 1, 3), 51, 51, 70.0, 1, 51, 2021),
    ]
    out = panel.clean_prices(_prices(spark, rows))
    got = {(r.stock_code, r.bas_dt.day): r for r in out.collect()}
    # calendar = days 1..5; A is filled on day 3 and day 4 (null close)
    assert sorted(k for k in got if k[0] == "A") == [("A", d) for d in range(1, 6)]
    a3, a4 = got[("A", 3)], got[("A", 4)]
    assert a3.is_interpolated and a3.close_price == 100 and a3.fluctuation_rate == 0.0
    assert a3.open_price == 99  # the latest non-null open
    assert a4.is_interpolated and a4.close_price == 100 and a4.open_price == 98
    assert a4.listed_share_count == 11 and a4.market_cap == 1000
    assert got[("A", 5)].split_suspected  # exactly -40 %
    assert not any(got[("A", d)].split_suspected for d in range(1, 5))
    # B: no row before its first day; previous close 0 never flags
    assert ("B", 1) not in got
    assert not got[("B", 3)].split_suspected and not got[("B", 4)].split_suspected
    assert got[("B", 5)].is_interpolated
    # C: 30 -> 51 is +70 %, flagged against the previous kept (filled) row
    assert got[("C", 2)].is_interpolated and got[("C", 3)].split_suspected


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(7)
    events = [(s, D(2021, 1, 1) + dt.timedelta(days=rng.randrange(60)), rng.randrange(1000))
              for s in "ABC" for _ in range(25)]
    events = list({(s, d): (s, d, v) for s, d, v in events}.values())
    requests = [(s, D(2021, 1, 1) + dt.timedelta(days=k)) for s in "ABCD" for k in range(0, 70, 5)]
    ev = spark.createDataFrame(events, "k string, t date, v int")
    rq = spark.createDataFrame(requests, "k string, at date")
    for strict in (False, True):
        got = {(r.k, r.at): (r.t, r.v) for r in
               asof_join(rq, ev, ["k"], "at", "t", ["v"], strict=strict).collect()}
        assert len(got) == len(requests)
        for k, at in requests:
            ok = [(t, v) for s, t, v in events if s == k and (t < at if strict else t <= at)]
            want = max(ok) if ok else (None, None)
            assert got[(k, at)] == want


def test_statement_lines_are_hashed_not_sorted(spark):
    from panelquant.operators import landing, statements
    from panelquant.sources.raw import RAW_SCHEMAS

    def line(filing, amount, prior, currency="KRW"):
        return (filing, "90", "000001", "2020", "CFS", "BS", "ifrs-full_Assets", "x", amount, prior, "-", currency)

    raw = spark.createDataFrame([line("20210301000001", "-7", "1,000.5"), line("20210301000001", "7", "12 34", "USD"),
                                 line("20210401000001", "900", "x")], RAW_SCHEMAS["statement_lines"])
    years = statements.fundamentals_by_year(statements.statement_year_stack(landing.land_statements(raw)))
    # sorting is left to the few rows per filing; its lines meet once, when they land
    assert "HashAggregate(keys=[stock_code" in years._jdf.queryExecution().executedPlan().toString()
    got = {r.year: (r.total_assets, r.currency, r.rcept_no) for r in years.collect()}
    assert got == {2020: (7, "KRW", "20210301000001"), 2019: (1234, "KRW", "20210301000001"),
                   2018: (0, "KRW", "20210301000001")}


def test_indicator_quantiles_against_sorted_values(spark, tiny_dir):
    import math

    import panelquant.queries as q

    cols = ["eps", "bps", "per", "pbr", "roe", "debt_ratio", "dividend_yield", "roa", "momentum",
            "eps_growth_rate"]
    rows = q.build_indicators(spark, tiny_dir).collect()
    prof = {(r.year, r.column): r for r in q.indicator_quantile_profile(spark, tiny_dir).collect()}
    want_keys = set()
    for year in {r.year for r in rows}:
        for c in cols:
            vals = sorted(r[c] for r in rows if r.year == year and r[c] is not None)
            if not vals:
                continue
            want_keys.add((year, c))
            p = prof[(year, c)]
            assert (p["count"], p["min"], p["max"]) == (len(vals), vals[0], vals[-1])
            slack = max(1, 0.01 * len(vals))
            for frac, got in ((0.25, p.p25), (0.5, p.p50), (0.75, p.p75)):
                exact = max(0, math.ceil(frac * len(vals)) - 1)
                ranks = [i for i, v in enumerate(vals) if v == got]
                assert ranks, f"{year} {c} {frac}: {got} is not an input value"
                assert min(abs(i - exact) for i in ranks) <= slack
    assert set(prof) == want_keys


def test_parse_double_keeps_all_digits(spark):
    from panelquant.functions.parse import parse_double

    texts = ["1,234.123456789", "0.00000004", "-", "", None, "NaN", "abc"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r["v"] for r in rows.orderBy("i").select(parse_double("t").alias("v")).collect()]
    assert found == [1234.123456789, 0.00000004, None, None, None, None, None]


def test_second_source_differences_are_explained(spark):
    schema = "stock_code string, year bigint, " + ", ".join(f"{m} double" for m in quality.METRICS)
    own = (100.0, 1000.0, 20.0, 2.0, 10.0, 50.0, 5.0, 3.0)
    other = {
        "same": own,
        "rate": (110.0, 1100.0, 20 / 1.1, 2 / 1.1, 10.0, 50.0, 5.0, 3.0),
        "price": (100.0, 1000.0, 24.0, 2.4, 10.0, 50.0, 5.0, 2.5),
        "both": (110.0, 1100.0, 24 / 1.1, 2.4 / 1.1, 10.0, 50.0, 5.0, 2.5),
        "wrong": (100.0, 1000.0, 200.0, 2.0, 10.0, 50.0, 5.0, 3.0),
        "absent": (100.0, 1000.0, 20.0, 2.0, None, 50.0, 5.0, 3.0),
        "new": own,
    }
    a = spark.createDataFrame([(c, 2022, *own) for c in [*other, "gone"] if c != "new"], schema)
    b = spark.createDataFrame([(c, 2022, *v) for c, v in other.items()], schema)
    found = {r.stock_code: r for r in quality.second_source_audit(a, b).collect()}
    assert {c: r.status for c, r in found.items()} == {
        "same": "agrees", "rate": "explained", "price": "explained", "both": "explained", "wrong": "differs",
        "absent": "differs", "new": "only_other", "gone": "only_own"}
    assert (round(found["both"].rate_factor, 6), round(found["both"].price_factor, 6)) == (1.1, 1.2)
    assert (found["wrong"].unexplained, found["absent"].missing) == ("per", "roe")
