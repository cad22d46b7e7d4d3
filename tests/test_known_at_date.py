"""Indicators as known at a date equal a full build over the rows known then."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from panelquant.plans.known import KnownLake
from panelquant.plans.lake import ValueLake

COLUMNS = ["stock_code", "year", "rcept_no", "net_income_krw", "equity_krw", "dividend_amount", "roe", "roa",
           "debt_ratio", "eps_growth_rate", "f_score"]


def _built_on(spark, data_dir, day):
    """The usual build, from feeds that end the day before (filings) or on the day (prices, rates)."""
    lake, text = ValueLake(spark, data_dir), day.replace("-", "")
    raw = lake.raw

    def filed(rows):
        return rows.where(F.substring("rcept_no", 1, 8) < text)

    lake.raw = SimpleNamespace(
        listing_raw=raw.listing_raw, corp_codes=raw.corp_codes, fx_quotes=raw.fx_quotes.where(F.col("search_date") <= text),
        statement_lines=filed(raw.statement_lines), dividend_lines=filed(raw.dividend_lines),
        daily_quotes=raw.daily_quotes.where(F.col("bas_dt") <= text))
    return lake.fund_t.where(F.col("rebalance_date") == F.lit(day).cast("date")).select(*COLUMNS)


@pytest.mark.parametrize("folder, days", [("odd_dir", ["2021-03-31", "2022-12-31"])])
def test_equals_a_build_on_that_day(spark, request, folder, days):
    data_dir = request.getfixturevalue(folder)
    known = KnownLake(spark, data_dir).fund_t
    for day in days:
        got = known.where(F.col("rebalance_date") == F.lit(day).cast("date")).select(*COLUMNS)
        want = _built_on(spark, data_dir, day)
        assert want.count() > 2
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
