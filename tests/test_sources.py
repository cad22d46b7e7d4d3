"""Writers and JDBC: partition-scoped overwrite, keyed append reruns, round trip."""

from __future__ import annotations

import os
import tempfile

from panelquant.sources import writers


def test_overwrite_replaces_only_written_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="writers-"), "t")
    first = spark.createDataFrame([(2020, "a", 1), (2021, "b", 2)], "year int, k string, v int")
    writers.overwrite_partitions(first, path, ["year"])
    writers.overwrite_partitions(
        spark.createDataFrame([(2021, "c", 3)], "year int, k string, v int"), path, ["year"])
    got = sorted((r.year, r.k, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(2020, "a", 1), (2021, "c", 3)]


def test_keyed_append_rerun_adds_nothing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="writers-"), "t")
    df = spark.createDataFrame([("s1", 2020, 1), ("s1", 2021, 2), ("s2", 2020, 3)],
                               "stock_code string, year int, v int")
    writers.append_new_keys(df.filter("year = 2020"), path, ["stock_code", "year"], ["year"])
    writers.append_new_keys(df, path, ["stock_code", "year"], ["year"])  # resumed run
    writers.append_new_keys(df, path, ["stock_code", "year"], ["year"])  # repeated run
    got = sorted((r.stock_code, r.year, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("s1", 2020, 1), ("s1", 2021, 2), ("s2", 2020, 3)]


def test_partial_feed_keeps_stored_days_and_later_delivery_wins(spark, tmp_path):
    from panelquant.sources.writers import upsert_latest

    path, schema = str(tmp_path / "prices"), "stock_code string, bas_dt string, close_price int, fetched_at int, year int"

    def deliver(*rows):
        upsert_latest(spark.createDataFrame(rows, schema), path, ["stock_code", "bas_dt"], ["fetched_at"], ["year"])
        return sorted((r["bas_dt"], r["close_price"]) for r in spark.read.parquet(path).collect())

    assert deliver(("A", "0102", 10, 1, 2023), ("A", "0103", 11, 1, 2023)) == [("0102", 10), ("0103", 11)]
    assert deliver(("A", "0104", 12, 2, 2023), ("A", "0102", 20, 2, 2023)) == [("0102", 20), ("0103", 11), ("0104", 12)]
    assert deliver(("A", "0102", 10, 1, 2023)) == [("0102", 20), ("0103", 11), ("0104", 12)]
