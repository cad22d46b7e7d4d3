"""Small fixed tables built from literals inside the plan.

Parameter tables (frequencies, portfolio sizes, threshold limits, account
mappings) have a handful of rows. Building them as literal arrays expanded
with ``inline`` keeps them on the JVM side in a single partition: joining or
crossing them costs one tiny task instead of a Cartesian product of many
Python-fed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fields(schema: str) -> list[tuple[str, str]]:
    out = []
    for part in schema.split(","):
        name, dtype = part.strip().split(None, 1)
        out.append((name, dtype.strip()))
    return out


def literal_table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """A one-partition DataFrame of ``rows`` with ``schema`` like ``"a int, b string"``."""
    fields = _fields(schema)
    if not rows:
        return spark.range(0, 0, 1, 1).select(
            *[F.lit(None).cast(t).alias(n) for n, t in fields])
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, fields)])
               for row in rows]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))
