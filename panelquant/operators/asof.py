"""As-of joins: attach to each request the latest event at or before its time.

Spark has no native as-of join. The range-join form (every event paired with
every later request, then a max) grows as events × requests. Here requests and
events are unioned into one stream per entity, sorted by time, and each request
takes the last non-null event value seen so far. That is one shuffle by entity
and linear in the input; per-entity partitions are bounded by the entity's
event count plus its requests (for prices: one row per trading day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(requests: DataFrame, events: DataFrame, by: Sequence[str], request_time: str,
              event_time: str, values: Sequence[str], *, strict: bool = False,
              event_order: Sequence[str] = (), prefix: str = "") -> DataFrame:
    """For each request row, the event row with the greatest ``event_time``
    that is ``<=`` (or ``<`` when ``strict``) its ``request_time``.

    ``event_order`` breaks ties among events at the same time (the last in
    ascending order wins). The event time is returned as ``prefix+event_time``
    and the values as ``prefix+value``; they are null when no event qualifies.
    Every request row is returned once.
    """
    by = list(by)
    values = list(values)
    req_cols = [c for c in requests.columns if c not in by]
    ev_struct = F.struct(*[F.col(c) for c in [event_time, *values]])
    # At equal time a strict join sorts requests first, a non-strict one last.
    req_kind, ev_kind = (0, 1) if strict else (1, 0)
    ev = events.select(
        *[F.col(c) for c in by],
        F.col(event_time).alias("_t"),
        F.lit(ev_kind).alias("_k"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(event_order)],
        ev_struct.alias("_v"),
        F.lit(None).cast(requests.select(F.struct(*req_cols)).schema[0].dataType).alias("_r"))
    rq = requests.select(
        *[F.col(c) for c in by],
        F.col(request_time).alias("_t"),
        F.lit(req_kind).alias("_k"),
        *[F.lit(None).cast(events.schema[c].dataType).alias(f"_o{i}")
          for i, c in enumerate(event_order)],
        F.lit(None).cast(ev.schema["_v"].dataType).alias("_v"),
        F.struct(*req_cols).alias("_r"))
    both = ev.unionByName(rq)
    order = [F.col("_t"), F.col("_k")] + [F.col(f"_o{i}").asc_nulls_first()
                                          for i in range(len(event_order))]
    w = (Window.partitionBy(*by).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = F.last("_v", ignorenulls=True).over(w)
    out = both.select(*by, "_k", "_r", found.alias("_f")).filter(F.col("_k") == req_kind)
    return out.select(
        *by, *[F.col(f"_r.{c}").alias(c) for c in req_cols],
        *[F.col(f"_f.{c}").alias(prefix + c) for c in [event_time, *values]])
