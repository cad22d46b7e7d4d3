"""Quote batches: repeated, late, interrupted ones leave the table of one full landing."""

from __future__ import annotations

import datetime

import pytest

from panelquant.operators.landing import land_daily_prices
from panelquant.sources.raw import RAW_SCHEMAS
from panelquant.streaming import quotes

DAY = datetime.datetime(2023, 1, 2)


def _quotes(spark, *rows):
    """Raw quotes from (day, code, close, hour of delivery)."""
    return spark.createDataFrame([(day, code, None, None, close, None, "0", "1", None, DAY + datetime.timedelta(hours=h))
                                  for day, code, close, h in rows], RAW_SCHEMAS["daily_quotes"])


@pytest.fixture
def batches(spark):
    return [_quotes(spark, ("20221229", "A", "1,000", 1), ("20230102", "A", "10", 1), ("20230102", "LATER", "7", 1)),
            _quotes(spark, ("20230103", "A", "11", 2), ("20221229", "A", "999", 5), ("bad", "A", "1", 2)),
            _quotes(spark, ("20221229", "A", "-", 3), ("20230103", "B", "12", 3))]


def _same(spark, store, batches, codes):
    listed = spark.createDataFrame([(c,) for c in codes], "stock_code string")
    whole = batches[0]
    for b in batches[1:]:
        whole = whole.unionAll(b)
    got, want = quotes.stored_prices(spark, store, listed), land_daily_prices(whole, listed)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_order_and_repetition_do_not_matter(spark, batches, tmp_path):
    store = str(tmp_path)
    for n in (2, 0, 1):
        assert quotes.store_batch(batches[n], store, f"b{n}")
    assert not quotes.store_batch(batches[0], store, "b0")
    assert quotes.store_batch(batches[0], store, "sent-again")
    _same(spark, store, batches, ["A", "B"])
    _same(spark, store, batches, ["A", "B", "LATER"])  # listed after its quotes came


def test_a_stopped_batch_counts_whole_or_not_at_all(spark, batches, tmp_path, monkeypatch):
    store, write = str(tmp_path), quotes.overwrite_partitions
    quotes.store_batch(batches[0], store, "b0")

    def stop_at(target):
        def broken(df, path, by):
            if target in path:
                # the first of two years gets through
                write(df.where("year = 2022"), path, by)
                raise RuntimeError("stopped")
            write(df, path, by)
        monkeypatch.setattr(quotes, "overwrite_partitions", broken)
        with pytest.raises(RuntimeError):
            quotes.store_batch(batches[1], store, "b1")
        monkeypatch.setattr(quotes, "overwrite_partitions", write)

    stop_at("/aside/")
    _same(spark, store, batches[:1], ["A"])
    stop_at("/quotes")
    _same(spark, store, batches[:2], ["A"])
    assert not quotes.store_batch(batches[1], store, "b1")
    assert quotes.store_batch(batches[2], store, "b2")
    _same(spark, store, batches, ["A", "B"])


def test_stream_resumes_where_it_stopped(spark, batches, tmp_path):
    files, store, checkpoint = (str(tmp_path / n) for n in ("files", "store", "checkpoint"))
    for n in range(3):
        batches[n].coalesce(1).write.mode("append").parquet(files)
        if n:
            quotes.run_quote_ingest(spark, files, store, checkpoint)
    quotes.run_quote_ingest(spark, files, store, checkpoint)
    assert quotes._batches(spark, store).where("replaced").count() == 3
    _same(spark, store, batches, ["A", "B"])


def test_many_waiting_files_take_few_batches(spark, batches, tmp_path):
    files, store, checkpoint = (str(tmp_path / n) for n in ("files", "store", "checkpoint"))
    for _ in range(3):
        for n in range(3):
            batches[n].coalesce(1).write.mode("append").parquet(files)
    quotes.run_quote_ingest(spark, files, store, checkpoint)
    assert quotes._batches(spark, store).where("replaced").count() <= quotes.MOST_BATCHES
    _same(spark, store, batches, ["A", "B"])
