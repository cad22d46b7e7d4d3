"""Arrow batch helpers shared by the text operators.

Operators that work on text in Python receive Arrow batches. A batch of a
fixed number of rows can hold very long texts, so ``by_bytes`` cuts batches
into slices of similar size in bytes before any text becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20


def by_bytes(batches: Iterable[pa.RecordBatch], column: str,
             limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``limit`` bytes of ``column`` each, or of one longer row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts of a batch as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def id_and_text(docs: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    """Only the columns an operator reads, under fixed names ``id`` and ``text``.

    Other columns of the input, whatever their names, never reach the operator.
    """
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"),
                       *[F.col(f"`{c}`") for c in more])


def type_of(frame: DataFrame, column: str) -> str:
    return frame.schema[column].dataType.simpleString()
