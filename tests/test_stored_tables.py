"""Partial deliveries leave the tables that one full run would write."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from panelquant.sources import writers
from panelquant.sources.raw import read_raw

#: The column whose value says in which delivery a row comes.
DELIVERED = {"daily_quotes": "bas_dt", "listing_raw": "bas_dt", "corp_codes": "corp_code", "fx_quotes": "search_date",
             "statement_lines": "rcept_no", "dividend_lines": "rcept_no"}


def _deliver(spark, data_dir, path, part, parts, tables):
    """Write one of ``parts`` slices of the feeds, cut by a hash of the delivery column."""
    for name in tables:
        rows = read_raw(spark, data_dir, name)
        rows.where(F.pmod(F.xxhash64(DELIVERED[name]), F.lit(parts)) == part).coalesce(1).write.parquet(
            f"{path}/{name}.parquet")
    return str(path)


def _same(a, b):
    a = a.select(*b.columns)
    assert a.dtypes == b.dtypes
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_rows_of_a_new_table_are_staged_once(spark, tmp_path, monkeypatch):
    staged, stage = [], writers.cut_lineage
    monkeypatch.setattr(writers, "cut_lineage", lambda df, name: staged.append(name) or stage(df, name))
    rows = spark.createDataFrame([(1, 2020), (1, 2020), (2, 2021), (3, None)], "id int, year int")
    path = str(tmp_path / "table")
    assert set(writers.merge_rows(rows, path, DataFrame.distinct, "year")) == {2020, 2021, None}
    assert staged == ["delivery"]
    assert writers.merge_rows(rows, path, DataFrame.distinct, "year") == []
    assert spark.read.parquet(path).count() == 3


def test_cleaning_a_year_reads_no_other_year(spark, tmp_path):
    from panelquant.operators import panel

    schema = ("stock_code string, bas_dt date, close_price bigint, open_price bigint, fluctuation_rate double, "
              "listed_share_count bigint, market_cap bigint, year int")
    rows = [("A", "2020-12-30", 100, 99, 1.0, 10, None), ("B", "2020-12-30", None, 5, 0.0, None, 7),
            ("C", "2020-12-29", 50, 50, 0.0, 1, 50), ("A", "2021-01-04", None, None, None, None, 5),
            ("B", "2021-01-05", 8, 8, 0.0, 1, 8), ("C", "2021-01-05", 20, 20, 0.0, 1, 20),
            ("D", "2021-01-05", 1, 1, 0.0, 1, 1)]
    prices = spark.createDataFrame(rows, "stock_code string, d string, c bigint, o bigint, f double, s bigint, m bigint") \
        .select("stock_code", F.to_date("d"), "c", "o", "f", "s", "m", F.year(F.to_date("d"))).toDF(
            *[p.split()[0] for p in schema.split(", ")])
    first, second = (prices.where(F.col("year") == y) for y in (2020, 2021))
    carried = panel.carried_rows(panel.year_end_values(first, 2020))
    got = panel.clean_year(second.unionByName(carried), 2021)
    want = panel.clean_prices(prices).where("year = 2021")
    _same(got, want)
    assert got.where("split_suspected").select("stock_code").collect() == [("C",)], "a split over the turn of the year"
