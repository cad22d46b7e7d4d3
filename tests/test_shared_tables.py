"""Two lakes over the same feeds read them once."""

from __future__ import annotations

import pytest

from panelquant.operators import landing, statements
from panelquant.plans.known import KnownLake
from panelquant.plans.lake import SmoothedLake, ValueLake

from .panel_data import write_panel


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    return write_panel(spark, str(tmp_path_factory.mktemp("market")))


@pytest.mark.parametrize("kind", [KnownLake, SmoothedLake])
def test_feeds_are_landed_once(spark, market, monkeypatch, kind):
    landed = []
    for name in ("land_daily_prices", "land_statements"):
        land = getattr(landing, name)
        monkeypatch.setattr(landing, name, lambda *a, land=land, name=name: landed.append(name) or land(*a))
    usual = ValueLake(spark, market)
    for lake in (kind(spark, market).beside(usual), usual):
        assert lake.states.columns and lake.fundamentals.columns
    assert sorted(landed) == ["land_daily_prices", "land_statements"]


def test_shared_tables_change_no_row(spark, market):
    alone, shared = SmoothedLake(spark, market), SmoothedLake(spark, market).beside(ValueLake(spark, market))
    for name in ("preferred", "asof_prices"):
        rows = sorted(map(str, getattr(shared, name).collect()))
        assert rows and rows == sorted(map(str, getattr(alone, name).collect()))


def test_statement_lines_are_summed_up_before_they_are_shuffled(spark, market):
    lake = ValueLake(spark, market)
    plan = lake.amounts._jdf.queryExecution().executedPlan().toString()
    first_sum = plan.rpartition("HashAggregate(")[2]  # a plan lists its first step last
    assert "FileScan" in first_sum and "Exchange hashpartitioning" not in first_sum
    lines = lake.raw.statement_lines
    twice = statements.amounts_by_filing(statements.statement_year_stack(landing.land_statements(lines.unionAll(lines), True)))
    once = statements.amounts_by_filing(lake.stack)
    assert sorted(map(str, twice.collect())) == sorted(map(str, once.collect()))
