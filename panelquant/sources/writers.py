"""Table writers: partitioned overwrite, keyed incremental append, upsert, merge.

Partitioned tables are overwritten dynamically: only partitions present in
the written frame are replaced, others stay. Incremental loads compare
incoming keys with stored keys through anti joins (distributed, no driver
sets), so reruns add nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelquant.session import cut_lineage, new_work_path


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds data files; an empty first load leaves none."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        if not files.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, without rows when nothing was written yet."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    # partition folders come back last and as text-like values: fix order and types
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def among(column: str, values: Sequence) -> Column:
    """Whether a column holds one of ``values``, which may include null."""
    known = F.coalesce(F.col(column).isin([v for v in values if v is not None]), F.lit(False))
    return known | F.col(column).isNull() if None in values else known


def replace_changed(df: DataFrame, path: str, partition_by: str | None = None) -> list:
    """Write the partitions of ``df`` whose rows differ from the stored ones.

    Partitions that ``df`` has no rows of stay. Returns the values of
    ``partition_by`` that were written, or ``[None]`` for a changed table
    without partitions. ``df`` may read from ``path``.
    """
    spark = df.sparkSession
    if not table_exists(spark, path):  # nothing to compare with, so the rows are written once
        if not partition_by:
            overwrite_table(df, path)
            return [] if spark.read.parquet(path).isEmpty() else [None]
        overwrite_partitions(df, path, [partition_by])
        return [r[0] for r in read_table(spark, path, df.schema).select(partition_by).distinct().collect()]
    staged = cut_lineage(df, "merge")
    key = F.col(partition_by) if partition_by else F.lit(None).cast("string")

    def sums(table: DataFrame, tag: str) -> DataFrame:
        # a multiset checksum: equal rows add up, whatever their order
        row = F.xxhash64(*sorted(table.columns)).cast("decimal(20,0)")
        return table.groupBy(key.alias(f"key_{tag}")).agg(F.struct(F.count("*"), F.sum(row)).alias(f"rows_{tag}"))

    new, old = sums(staged, "new"), sums(read_table(spark, path, staged.schema), "old")
    changed = [r[0] for r in new.join(old, F.col("key_new").eqNullSafe(F.col("key_old")), "left")
               .where(~F.col("rows_new").eqNullSafe(F.col("rows_old"))).select("key_new").collect()]
    if changed and partition_by:
        overwrite_partitions(staged.where(among(partition_by, changed)), path, [partition_by])
    elif changed:
        overwrite_table(staged, path)
    return changed


def merged_partitions(df: DataFrame, path: str, resolve: Callable[[DataFrame], DataFrame],
                      partition_by: str | None = None) -> DataFrame | None:
    """Delivered rows merged with those partitions at ``path`` that they touch.

    ``resolve`` picks the rows that count among all rows of the same keys. Its
    result may depend only on the set of rows, so the order, the repetition and
    the cut of deliveries don't matter. None if nothing was delivered.
    """
    incoming = cut_lineage(resolve(df), "delivery")
    if incoming.isEmpty():
        return None
    stored = read_table(df.sparkSession, path, incoming.schema)
    if partition_by:
        touched = [r[0] for r in incoming.select(partition_by).distinct().collect()]
        stored = stored.where(among(partition_by, touched))
    if stored.isEmpty():
        return incoming
    return resolve(stored.unionByName(incoming))


def merge_rows(df: DataFrame, path: str, resolve: Callable[[DataFrame], DataFrame],
               partition_by: str | None = None) -> list:
    """Merge delivered rows into the table at ``path``, as ``merged_partitions`` says.

    Reads and writes only partitions that the delivery touches; returns those
    that changed.
    """
    merged = merged_partitions(df, path, resolve, partition_by)
    return [] if merged is None else replace_changed(merged, path, partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only its partitions."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned result table."""
    df.write.mode("overwrite").parquet(path)


def append_new_keys(df: DataFrame, path: str, keys: Sequence[str],
                    partition_by: Sequence[str] = ()) -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` are not stored yet.

    Returns the appended rows (lazy). Keys already stored — for example a
    (stock_code, year) of statements landed by an earlier run — are skipped
    as a whole, so an interrupted rerun completes what was missing without
    duplicating what was written.
    """
    spark = df.sparkSession
    new = df
    if table_exists(spark, path):
        stored = spark.read.parquet(path).select(*keys).distinct()
        new = df.join(stored, list(keys), "left_anti")
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return new


def upsert_latest(df: DataFrame, path: str, keys: Sequence[str], order: Sequence[str],
                  partition_by: Sequence[str]) -> None:
    """Merge ``df`` into the table at ``path``: per key the row with the greatest
    ``order`` wins; only partitions touched by ``df`` are rewritten.

    Incoming rows that are not newer than the stored row are dropped first, so
    a rerun of an already stored delivery touches nothing. The merged
    partitions are staged in the working folder, then swapped in with a
    dynamic partition overwrite.
    """
    spark = df.sparkSession
    if not table_exists(spark, path):
        overwrite_partitions(_latest(df, keys, order), path, partition_by)
        return
    stored = spark.read.parquet(path)
    cols = stored.columns
    incoming = _latest(df.select(*cols), keys, order)
    stored_keys = stored.select(*keys, *[F.col(o).alias(f"_s_{o}") for o in order])
    newer = F.lit(False)
    for i, o in enumerate(order):
        tie = F.lit(True)
        for prev in order[:i]:
            tie = tie & (F.col(prev) == F.col(f"_s_{prev}"))
        newer = newer | (tie & (F.col(o) > F.col(f"_s_{o}")))
    fresh = (incoming.join(stored_keys, list(keys), "left")
             .filter(F.col(f"_s_{order[0]}").isNull() | newer).select(*cols))
    touched = fresh.select(*partition_by).distinct()
    keep = stored.join(F.broadcast(touched), list(partition_by), "left_semi").join(
        fresh.select(*keys), list(keys), "left_anti")
    staging = new_work_path(spark, "upsert-stage")
    keep.select(*cols).unionByName(fresh).write.mode("overwrite").parquet(staging)
    overwrite_partitions(spark.read.parquet(staging), path, partition_by)


def _latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*[F.col(o).desc() for o in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
