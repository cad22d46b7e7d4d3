"""Incremental landing of quote deliveries with Structured Streaming.

Delivery files dropped into a folder are read as a file stream. Each micro-batch
is merged into a table with one row per stock and day, in which the latest
delivery wins; only the years that it touches are rewritten. Quotes of codes
that are not listed yet are kept too, so a later listing finds them.

A batch becomes part of the table in one step. Its merged years are first
written aside, then one row in the table of batches makes them count, then they
replace the stored years. Readers take years that were not replaced yet from
aside, and the next run finishes the replacement. A batch that the stream runs
again is recognised by its id and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelquant.functions.tables import literal_table
from panelquant.operators.landing import PRICE_COLUMNS, dated_quotes, latest_delivery
from panelquant.sources.raw import RAW_SCHEMAS
from panelquant.sources.writers import among, merged_partitions, overwrite_partitions, read_table

BATCHES = "batch_id string, aside string, replaced boolean"
QUOTES = ("stock_code string, bas_dt date, close_price bigint, open_price bigint, fluctuation_rate double, "
          "listed_share_count bigint, market_cap bigint, fetched_at timestamp_ntz, year int")


#: Batches that one run takes at most. Each rewrites the years it touches, so more of them would repeat more work.
MOST_BATCHES = 4


def _batches(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_table(spark, f"{store_dir}/batches", T._parse_datatype_string(BATCHES))


def _log(spark: SparkSession, store_dir: str, *row) -> None:
    literal_table(spark, [row], BATCHES).write.mode("append").parquet(f"{store_dir}/batches")


def _unfinished(spark: SparkSession, store_dir: str) -> tuple[str, str] | None:
    """Id and folder of the batch that counts but has not replaced the stored years, if any."""
    open_ = _batches(spark, store_dir).groupBy("batch_id", "aside").agg(F.max("replaced").alias("done")).where("not done")
    return next(((r["batch_id"], r["aside"]) for r in open_.collect()), None)


def _replace_years(spark: SparkSession, store_dir: str, batch_id: str, aside: str) -> None:
    overwrite_partitions(read_table(spark, aside, T._parse_datatype_string(QUOTES)), f"{store_dir}/quotes", ["year"])
    _log(spark, store_dir, batch_id, aside, True)


def store_batch(quotes: DataFrame, store_dir: str, batch_id: str) -> bool:
    """Merge a batch of raw quotes into the store; False if it is stored already."""
    spark = quotes.sparkSession
    unfinished = _unfinished(spark, store_dir)
    if unfinished:
        _replace_years(spark, store_dir, *unfinished)
    if not _batches(spark, store_dir).where(F.col("batch_id") == batch_id).isEmpty():
        return False
    merged = merged_partitions(dated_quotes(quotes), f"{store_dir}/quotes", latest_delivery, "year")
    if merged is None:
        return False
    aside = f"{store_dir}/aside/{batch_id}"
    overwrite_partitions(merged, aside, ["year"])
    _log(spark, store_dir, batch_id, aside, False)
    _replace_years(spark, store_dir, batch_id, aside)
    return True


def stored_quotes(spark: SparkSession, store_dir: str) -> DataFrame:
    """All stored quotes, one row per stock and day, with whole batches only."""
    schema = T._parse_datatype_string(QUOTES)
    table, unfinished = read_table(spark, f"{store_dir}/quotes", schema), _unfinished(spark, store_dir)
    if not unfinished:
        return table
    aside = read_table(spark, unfinished[1], schema)
    years = [r[0] for r in aside.select("year").distinct().collect()]
    return table.where(~among("year", years)).unionByName(aside)


def stored_prices(spark: SparkSession, store_dir: str, listed_codes: DataFrame) -> DataFrame:
    """The stored quotes of listed stocks, with the columns of the landed price table."""
    listed = listed_codes.select("stock_code").distinct()
    return stored_quotes(spark, store_dir).join(listed, "stock_code", "left_semi").select(*PRICE_COLUMNS)


def run_quote_ingest(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str,
                     files_per_batch: int = 1) -> None:
    """Process every delivery file that no earlier run with this checkpoint has stored, then return.

    A batch takes ``files_per_batch`` files, or more where many wait, see ``MOST_BATCHES``.
    """
    files = len(spark.read.schema(RAW_SCHEMAS["daily_quotes"]).parquet(landing_dir).inputFiles())
    files_per_batch = max(files_per_batch, -(-files // MOST_BATCHES))
    stream = (spark.readStream.schema(RAW_SCHEMAS["daily_quotes"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))

    def store(batch: DataFrame, number: int) -> None:
        # numbers start anew with every checkpoint, whose own id tells them apart
        stream_id = batch.sparkSession.read.json(f"{checkpoint_dir}/metadata").first()["id"]
        store_batch(batch, store_dir, f"{stream_id}-{number}")

    (stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())
