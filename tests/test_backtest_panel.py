"""Holdings, returns, turnover and selection on a market of 120 stocks, against plain Python."""

from __future__ import annotations

import calendar
import datetime
from itertools import combinations
from math import prod
from statistics import correlation, mean, median, stdev

import pytest
from pyspark.sql import functions as F

from panelquant.functions.tables import literal_table
from panelquant.operators import trading
from panelquant.operators.grid import FACTORS
from panelquant.plans import holdings
from panelquant.plans.lake import ValueLake
from panelquant.queries import OWN_STRATEGIES, STRATEGY_SCHEMA

from .panel_data import DAYS, closes, write_panel

YEARS = (2021, 2022)
MONTHS = [datetime.date(y, m, calendar.monthrange(y, m)[1]) for y in YEARS for m in range(1, 13)]
PERIODS = {"monthly": list(zip(MONTHS, MONTHS[1:])),
           "quarterly": list(zip(MONTHS[2::3], MONTHS[5::3]))}


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    return ValueLake(spark, write_panel(spark, str(tmp_path_factory.mktemp("panel"))), years=YEARS, presets=[5, 1093])


@pytest.fixture(scope="module")
def scores(lake):
    """Percentiles by date and stock."""
    out = {}
    for r in lake.percentiles.collect():
        out.setdefault(r["rebalance_date"], {})[r["stock_code"]] = [r[f"{f}_pctl"] for f in FACTORS]
    return out


def _text(day):
    return day.strftime("%Y%m%d")


def _stock(prices, start, end):
    """Price at both dates and whether it looks split in between."""
    upto = [[d for d in prices if d <= _text(t)] for t in (start, end)]
    within = [d for d in upto[1] if d > _text(start)]
    split = any((change := prices[d] / prices[before] - 1) <= -0.4 or change >= 0.67
                for before, d in zip(upto[1], upto[1][1:]) if d in within)
    return *(prices[days[-1]] if days else None for days in upto), split


def _picks(scores, day, weights, size):
    total = sum(weights)
    value = {c: round(sum(p * w / total * 100 for p, w in zip(pct, weights)), 9) for c, pct in scores[day].items()}
    return sorted(value, key=lambda c: (-value[c], c))[:size]


def _returns(scores, rebalance, weights, size):
    out, prices = {}, closes()
    for start, end in PERIODS[rebalance]:
        facts = [_stock(prices[c], start, end) for c in _picks(scores, start, weights, size)]
        kept = [sell / buy - 1 for buy, sell, split in facts if not split]
        if kept:
            out[start] = (round(sum(kept) / len(kept), 9), len(kept))
    return out


def test_the_panel_is_worth_testing(scores):
    assert min(map(len, scores.values())) >= 118 and len(DAYS) > 60


def test_own_strategies(spark, lake, scores):
    doubled = [("doubled", "monthly", 100, *[2 * w for w in OWN_STRATEGIES[0][3:]]), ("one", "quarterly", 1, *[1.0] * 7)]
    rows = [*OWN_STRATEGIES, *doubled]
    got = {}
    for r in lake.strategy_returns(literal_table(spark, rows, STRATEGY_SCHEMA)).collect():
        got.setdefault(r["name"], {})[r["period_start"]] = (round(r["period_return"], 9), r["held_count"])
    assert got == {name: _returns(scores, rebalance, weights, size) for name, rebalance, size, *weights in rows}
    assert got["doubled"] == got["own_base"]
    assert any(n < 100 for _, n in got["own_base"].values()), "splits take holdings out"
    grid = {r["period_start"]: (round(r["period_return"], 9), r["held_count"]) for r in
            lake.score_period_returns.where("name = 'w1093_monthly_n100'").collect()}
    assert grid == got["own_base"]


def test_turnover_and_costs(lake, scores):
    base = OWN_STRATEGIES[0][3:]
    got = {(r["name"], r["rebalance_date"]): (r["previous_count"], r["current_count"], r["kept_count"], round(r["turnover"], 9))
           for r in lake.turnover.where("name LIKE 'w1093%'").collect()}
    want = {}
    for rebalance, periods in PERIODS.items():
        for size in (3, 10, 30, 50, 100):
            for (before, _), (now, _) in zip(periods, periods[1:]):
                a, b = (set(_picks(scores, day, base, size)) for day in (before, now))
                want[f"w1093_{rebalance}_n{size}", now] = (len(a), len(b), len(a & b), round(1 - len(a & b) / size, 9))
    assert got == want

    free = trading.net_of_costs(lake.score_period_returns, lake.turnover, 0.0)
    same = free.join(lake.score_summary.withColumnRenamed("final_cum_return", "r"), "name")
    assert same.count() == 20 and same.where("abs(final_cum_return - r) > 1e-12 OR gross_cum_return <> r").isEmpty()
    name = "w1093_quarterly_n10"
    paid = trading.net_of_costs(lake.score_period_returns, lake.turnover, 0.01).where(f"name = '{name}'").first()
    shares = [1.0] + [want[name, start][3] for start, _ in PERIODS["quarterly"][1:]]
    gross = [r for r, _ in _returns(scores, "quarterly", base, 10).values()]
    assert paid["final_cum_return"] == pytest.approx(prod((1 + r) * (1 - 0.01 * t) for r, t in zip(gross, shares)) - 1)
    assert paid["avg_turnover"] == pytest.approx(sum(shares) / len(shares))


def test_walk_forward_uses_no_period_that_reaches_the_test_year(lake):
    got = trading.walk_forward(lake.score_period_returns, [2022], 5).orderBy("train_rank").collect()
    returns = {}
    for r in lake.score_period_returns.collect():
        returns.setdefault(r["name"], []).append((r["period_start"], r["period_end"], 1 + r["period_return"]))
    train = {n: prod(g for _, end, g in rows if end.year < 2022) - 1 for n, rows in returns.items()}
    test = {n: prod(g for start, _, g in rows if start.year == 2022) - 1 for n, rows in returns.items()}
    best = sorted(train, key=lambda n: (-round(train[n], 10), n))[:5]
    assert [r["name"] for r in got] == best
    for r in got:
        assert (r["train_return"], r["test_return"]) == (pytest.approx(train[r["name"]]), pytest.approx(test[r["name"]]))
        assert r["test_rank"] == 1 + sum(round(v, 10) > round(test[r["name"]], 10) for v in test.values())
        assert r["compared"] == 20 and r["median_test_return"] == pytest.approx(median(test.values()))


def test_markets_share_their_tables(lake):
    kospi = lake.for_market("KOSPI")
    assert kospi.fund_t is lake.fund_t and kospi.stock_returns is lake.stock_returns
    alone = ValueLake(lake.spark, lake.data_dir, years=YEARS, presets=[1093], market="KOSPI")
    a, b = (k.score_period_returns.where("name LIKE 'w1093%'").select("name", "period_start", F.round("period_return", 9), "held_count")
            for k in (kospi, alone))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert {r["stock_code"] for r in kospi.percentiles.select("stock_code").distinct().collect()} < {
        r["stock_code"] for r in lake.percentiles.select("stock_code").distinct().collect()}


def test_best_strategy_case(lake):
    rows = holdings.best_strategy_cases(lake, ["ALL", "KOSPI"]).collect()
    prices, profit = closes(), {(r["stock_code"], r["year"]): r["net_income_krw"] for r in lake.indicators.collect()}
    for market in ("ALL", "KOSPI"):
        run, case = lake.for_market(market), [r for r in rows if r["market"] == market]
        final = {r["name"]: r["final_cum_return"] for r in run.score_summary.collect()}
        name = min(final, key=lambda n: (-round(final[n], 10), n))
        periods = {r["period_start"]: r["period_return"] for r in run.score_period_returns.where(f"name = '{name}'").collect()}
        start = min(periods, key=lambda d: (-round(periods[d], 10), d))
        picks = run.score_portfolios().where((F.col("name") == name) & (F.col("rebalance_date") == F.lit(start)))
        assert {(r["name"], r["period_start"]) for r in case} == {(name, start)}
        assert {(r["stock_code"], r["rank"]) for r in case} == {(r["stock_code"], r["rank"]) for r in picks.collect()}
        for r in case:
            buy, sell, _ = _stock(prices[r["stock_code"]], start, r["period_end"])
            assert r["stock_return"] == pytest.approx(sell / buy - 1)
            assert [r["net_income_before"], r["net_income_krw"], r["net_income_after"]] == [
                profit.get((r["stock_code"], r["year"] + n)) for n in (-1, 0, 1)]


def test_strategies_against_the_market(lake):
    prices, market = closes(), {}
    for periods in PERIODS.values():
        for start, end in periods:
            facts = [f for f in (_stock(p, start, end) for p in prices.values()) if f[0] and f[1] and not f[2]]
            market[start, end] = sum(sell - buy for buy, sell, _ in facts) / sum(buy for buy, _, _ in facts)
    got = {(r["period_start"], r["period_end"]): r["market_return"] for r in lake.market_returns.collect()}
    assert got == {k: pytest.approx(v) for k, v in market.items()}
    both = lake.score_period_returns.unionByName(lake.threshold_period_returns)
    returns = {}
    for r in both.collect():
        returns.setdefault(r["name"], []).append((r["period_return"], market[r["period_start"], r["period_end"]]))
    rows = trading.versus_market(both, lake.market_returns).collect()
    assert {r["name"] for r in rows} == set(returns)
    for r in rows:
        own, other = zip(*returns[r["name"]])
        excess = [a - b for a, b in zip(own, other)]
        assert (r["periods"], r["periods_above"]) == (len(own), sum(e > 5e-11 for e in excess))
        assert r["market_cum_return"] == pytest.approx(prod(1 + m for m in other) - 1)
        assert r["avg_excess_return"] == pytest.approx(mean(excess), abs=1e-9)
        if len(own) > 2:
            assert r["information_ratio"] == pytest.approx(mean(excess) / stdev(excess), abs=1e-6)
            assert r["beta"] == pytest.approx(correlation(own, other) * stdev(own) / stdev(other), abs=1e-9)


def test_fifths_of_every_factor(lake, scores):
    rows = {(r["factor"], r["quintile"]): r for r in trading.quintile_returns(lake.priced_candidates, lake.periods).collect()}
    assert set(rows) == {(f, q) for f in FACTORS for q in range(1, 6)}
    prices = closes()
    for i, factor in enumerate(FACTORS):
        series = {q: [] for q in range(1, 6)}
        for start, end in PERIODS["monthly"]:
            order = sorted(scores[start], key=lambda c: -scores[start][c][i])
            fifths = {q: [] for q in series}
            for at, code in enumerate(order):
                buy, sell, split = _stock(prices[code], start, end)
                if not split:
                    fifths[5 * at // len(order) + 1].append(sell / buy - 1)
            for q, values in fifths.items():
                series[q].append(mean(values))
        for q, values in series.items():
            row = rows[factor, q]
            assert (row["periods"], row["avg_period_return"]) == (len(values), pytest.approx(mean(values)))
            assert row["final_cum_return"] == pytest.approx(prod(1 + v for v in values) - 1)
            assert row["return_spread"] == pytest.approx(mean(series[1]) - mean(series[5]))


def test_luck_of_the_best_strategy(lake):
    starts = [start for start, _ in PERIODS["monthly"]]
    growth = {}
    for r in lake.score_period_returns.where("name LIKE '%monthly%'").collect():
        blocks = growth.setdefault(r["name"], [1.0] * 8)
        blocks[8 * starts.index(r["period_start"]) // len(starts)] *= 1 + r["period_return"]
    got = {r["train_blocks"]: r for r in trading.overfitting(lake.score_period_returns, lake.periods).collect()}
    assert len(got) == 70
    below = 0
    for half in combinations(range(8), 4):
        train = {n: round(prod(b[i] for i in half) - 1, 10) for n, b in growth.items()}
        test = {n: prod(b[i] for i in range(8) if i not in half) - 1 for n, b in growth.items()}
        best, middle = min(train, key=lambda n: (-train[n], n)), median(test.values())
        row = got[",".join(str(i + 1) for i in half)]
        assert (row["name"], row["test_return"], row["median_test_return"]) == (
            best, pytest.approx(test[best]), pytest.approx(middle))
        assert row["test_rank"] == 1 + sum(round(v, 10) > round(test[best], 10) for v in test.values())
        below += row["below_median"]
    assert all(r["overfit_probability"] == pytest.approx(below / 70) for r in got.values())
