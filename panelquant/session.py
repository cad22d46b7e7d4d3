"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

#: Whether a finished query's shuffle files are deleted at once instead of when the JVM collects garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "panelquant", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC dates.

    On a cluster leave ``master`` unset so spark-submit decides; the shuffle
    partition count is a starting point that adaptive execution coalesces.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Folder for stage tables, stream checkpoints and embedded databases.

    Uses the session's ``spark.checkpoint.dir`` (a shared folder on a cluster).
    Only when it is unset, as in local runs and tests, a fresh local folder is
    created and registered as the checkpoint folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
        else:
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelquant-"))
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A path under the working folder that no earlier run used."""
    import uuid

    base = work_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the working folder and read it back.

    Used for stage tables that later plans share and before a plan fans out
    (for example candidates before they meet the strategy grid): a lost
    executor re-reads the stored table instead of recomputing the whole
    upstream chain, and the plans built on it start from a scan. Parquet is
    columnar and compressed, so this is cheaper than a row checkpoint. The
    written table takes the place of the shuffles that led to it, so their files
    are dropped with the write and don't pile up over a job's stages.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.parquet(path)
