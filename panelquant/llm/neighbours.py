"""Near-duplicate embeddings by NN-descent.

Every vector keeps a short list of its nearest neighbours. The lists start from
vectors that lie next to each other in the order of random projections, and
improve round by round: vectors that share a neighbour are compared with each
other. Pairs above the threshold become links.

A list full of links may miss more of them. A quarter of the vectors with full
lists is searched again by itself, so that each list reaches four times as far,
and so on until no list is full. The links of a whole group are then counted
without writing out its pairs: vectors within half the threshold angle of the
group's centre are all linked to each other, which a count covers; only the
others are compared, in blocks, with the group.

Recall is audited in two ways. Probes, copies of sampled vectors turned by an
angle that still makes a link, take part in the search and must be found; they
measure it even where the table has no links, and are left out of the result.
The links of sampled vectors are also counted by brute force. While either
audit falls short, further projections follow. Vectors of different lengths are
searched apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count as numbers

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelquant.llm.components import connected_components
from panelquant.session import cut_lineage

PROJECTIONS = 12
BLOCK = 128
#: Vectors whose links are counted by brute force, and vectors copied as probes.
AUDITED, PROBES = 1000, 500
#: One of so many vectors with full lists is searched again.
THINNING = 4
EXACT_BLOCK = 1024
_PAIRS = "node bigint, other bigint, cosine double"


def _rows(column: pa.Array) -> np.ndarray:
    """A list column of equal-length vectors as a matrix of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distinct_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Usable vectors without copies: ``node``, ``vector``, ``first_id`` and ``weight`` (copies)."""
    frame = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    usable = frame.where("vector is not null").where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    return cut_lineage(usable.groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("weight"))
                       .withColumn("node", F.monotonically_increasing_id()), "vectors")


def _first_lists(nodes: DataFrame, count: int, dimensions: int, length: int, seed: tuple[int, int]) -> DataFrame:
    """Pairs of vectors that are close in the order of some random projection code.

    Twice the vectors need one more bit to fill blocks of the same size. Vectors at
    a cosine of 0.9 agree in a bit with a chance of 0.86, or 2 to the power of
    -0.22, so the number of projections grows to make up for it.
    """
    bits = max(16, math.ceil(math.log2(max(count, 1) / BLOCK)))
    projections = math.ceil(PROJECTIONS * max(1, count / 50_000) ** 0.22)
    planes = np.random.default_rng(seed).normal(size=(projections, bits, dimensions))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = 1 << np.arange(bits - 1, -1, -1)
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch.column("vector"))
                codes = [((x @ p.T > 0) @ places) + (i << bits) for i, p in enumerate(planes)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), batch.column("vector"), pa.array(list(np.stack(codes, axis=1)))],
                    ["node", "vector", "codes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                yield _nearest(part.column("node").to_numpy(), _unit(_rows(part.column("vector"))), length)

    coded = nodes.select("node", "vector").mapInArrow(encode, "node bigint, vector array<double>, codes array<bigint>")
    return (coded.select("node", "vector", F.explode("codes").alias("code")).repartitionByRange("code", "node")
            .sortWithinPartitions("code", "node").select("node", "vector").mapInArrow(compare, _PAIRS))


def _nearest(nodes: np.ndarray, x: np.ndarray, length: int) -> pa.RecordBatch:
    """Up to ``length`` nearest others of each vector in a block."""
    cosines = x @ x.T
    np.fill_diagonal(cosines, -2)
    length = min(length, len(nodes) - 1)
    best = np.argpartition(-cosines, max(length - 1, 0), axis=1)[:, :length]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(nodes, length)), pa.array(nodes[best].ravel()),
         pa.array(np.take_along_axis(cosines, best, axis=1).ravel())], ["node", "other", "cosine"])


def _shorten(pairs: DataFrame, length: int) -> DataFrame:
    """The best ``length`` distinct neighbours of every node; a block may have held a vector twice."""
    once = pairs.where("node <> other").groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
    order = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    return cut_lineage(once.withColumn("place", F.row_number().over(order)).where(F.col("place") <= length)
                       .drop("place"), "neighbours")


def _improve(lists: DataFrame, nodes: DataFrame, length: int) -> DataFrame:
    """Compare all neighbours of each node with one another, and keep what is nearer."""
    worst = lists.groupBy("node").agg(F.when(F.count("*") >= length, F.min("cosine")).otherwise(-2.0).alias("worst"))
    known = nodes.select("node", "vector").join(worst, "node")
    members = lists.select("node", "other").unionAll(worst.select("node", F.col("node").alias("other")))
    groups = members.join(known.withColumnRenamed("node", "other"), "other").groupBy("node").agg(
        F.collect_list(F.struct("other", "worst", "vector")).alias("members")).select(
        F.col("members.other").alias("others"), F.col("members.worst").alias("worst"),
        F.col("members.vector").alias("vectors"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, 10_000 // length)
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                others, worst = (part.column(c).flatten().to_numpy() for c in ("others", "worst"))
                x = _unit(_rows(part.column("vectors").flatten()))
                sizes = part.column("others").value_lengths().to_numpy()
                first = np.cumsum(sizes) - sizes
                place = np.arange(sizes.max())
                there = place < sizes[:, None]
                at = np.where(there, first[:, None] + place, 0)
                cosines = x[at] @ x[at].transpose(0, 2, 1)
                nearer = (cosines > worst[at][:, :, None]) & there[:, :, None] & there[:, None, :] & ~np.eye(len(place), dtype=bool)
                group, i, j = np.nonzero(nearer)
                yield pa.RecordBatch.from_arrays([pa.array(others[at[group, i]]), pa.array(others[at[group, j]]),
                                                  pa.array(cosines[group, i, j])], ["node", "other", "cosine"])

    return _shorten(lists.unionAll(groups.mapInArrow(compare, _PAIRS)), length)


def _centres(members: DataFrame) -> DataFrame:
    """Mean direction of every group: ``component`` and ``centre``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                group, at = np.unique(batch.column("component").to_numpy(), return_inverse=True)
                sums = np.zeros((len(group), len(batch.column("vector")[0])))
                np.add.at(sums, at, _unit(_rows(batch.column("vector"))))
                yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(list(sums), pa.list_(pa.float64()))],
                                                 ["component", "sums"])

    parts = members.select("component", "vector").mapInArrow(add, "component bigint, sums array<double>")
    return (parts.select("component", F.posexplode("sums")).groupBy("component", "pos").agg(F.sum("col").alias("x"))
            .groupBy("component").agg(F.array_sort(F.collect_list(F.struct("pos", "x"))).alias("c"))
            .select("component", F.col("c.x").alias("centre")))


def _count_in_groups(members: DataFrame, threshold: float) -> DataFrame:
    """Exact links of all members of dense groups: ``node``, ``links`` (copies counted) and ``others`` (not counted)."""
    half = math.acos(threshold) / 2 - 1e-7

    @F.pandas_udf("boolean")
    def is_core(vector, centre):
        x, c = (_unit(np.stack(v.to_numpy())) if len(v) else np.zeros((0, 1)) for v in (vector, centre))
        return _series(np.arccos(np.clip((x * c).sum(axis=1), -1, 1)) <= half)

    members = cut_lineage(members.join(_centres(members), "component").withColumn("core", is_core("vector", "centre"))
                          .drop("centre"), "dense-groups")
    sizes = members.groupBy("component").agg(
        F.sum(F.when(F.col("core"), F.col("weight")).otherwise(0)).alias("core_weight"),
        F.count("*").alias("n"), F.count_if("core").alias("n_core"), F.count_if(~F.col("core")).alias("n_rim"))
    members = members.join(sizes, "component")
    # Only members away from the centre are compared, each block of them with each block of the group.
    rim = members.where("n_rim > 0")

    def blocks(rows: DataFrame, count: str, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("node"), F.ceil(F.col(count) / BLOCK))
        return rows.groupBy("component", block.alias(f"{name}_block")).agg(
            F.collect_list(F.struct("node", "weight", "core", "vector")).alias(name))

    pairs = blocks(rim.where("not core"), "n_rim", "a").join(blocks(rim, "n", "b"), "component").select("a", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                a, b = (batch.column(c)[i].values for c in ("a", "b"))
                linked = _unit(_rows(a.field("vector"))) @ _unit(_rows(b.field("vector"))).T >= threshold
                core = b.field("core").to_numpy(zero_copy_only=False).astype(bool)
                nodes = np.concatenate([a.field("node").to_numpy(), b.field("node").to_numpy()[core]])
                links = np.concatenate([linked @ b.field("weight").to_numpy(),
                                        a.field("weight").to_numpy() @ linked[:, core]])
                others = np.concatenate([linked.sum(axis=1), linked[:, core].sum(axis=0)])
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links.astype(np.int64)), pa.array(others)],
                                                 ["node", "links", "others"])

    compared = pairs.mapInArrow(compare, "node bigint, links bigint, others bigint")
    central = members.where("core").select("node", F.col("core_weight").alias("links"), F.col("n_core").alias("others"))
    return central.unionAll(compared).groupBy("node").agg((F.sum("links") - 1).alias("links"),
                                                          (F.sum("others") - 1).alias("others"))


def _series(values: np.ndarray):
    import pandas as pd

    return pd.Series(values)


def _true_links(nodes: DataFrame, sample: list, threshold: float) -> DataFrame:
    """``truth``, the number of other vectors linked to a ``node``, for those of the sample that have any."""
    queries = nodes.sparkSession.sparkContext.broadcast(
        (np.array([r["node"] for r in sample]), _unit(np.array([r["vector"] for r in sample]))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, x = queries.value
        total = np.zeros(len(names), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, EXACT_BLOCK):
                total += (x @ _unit(_rows(batch.slice(start, EXACT_BLOCK).column("vector"))).T >= threshold).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(total)], ["node", "truth"])

    return cut_lineage(nodes.select("vector").mapInArrow(compare, "node bigint, truth bigint").groupBy("node").agg(
        (F.sum("truth") - 1).alias("truth")).where("truth > 0"), "true-links")


def turned(x: np.ndarray, cosines: np.ndarray, seed: int = 5) -> np.ndarray:
    """Unit vectors at the given cosines to the rows of ``x``, each turned in a random direction."""
    x = _unit(x)
    aside = np.random.default_rng(seed).normal(size=x.shape)
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    return cosines[:, None] * x + np.sqrt(1 - cosines ** 2)[:, None] * aside


def _plant(nodes: DataFrame, sample: list, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The vectors with probes among them, and which ``node`` is the probe of which ``other``.

    Probes have negative names. Their cosines run from the threshold half-way to 1.
    """
    x = turned(np.array([r["vector"] for r in sample]), np.linspace(threshold + 1e-9, (1 + threshold) / 2, len(sample)))
    names = [-1 - i for i in range(len(sample))]
    spark = nodes.sparkSession
    probes = spark.createDataFrame(list(zip(names, x.tolist())), "node bigint, vector array<double>")
    origins = spark.createDataFrame(list(zip(names, [r["node"] for r in sample])), "node bigint, other bigint")
    return cut_lineage(nodes.select("node", "vector").unionAll(probes), "searched-vectors"), origins


def _recall(truth: DataFrame, totals: DataFrame) -> float:
    """Share of the true links to other vectors that were found, averaged over the audited vectors; 1 without any."""
    found = truth.join(totals, "node").agg(F.avg(F.least(F.lit(1.0), F.col("others") / F.col("truth")))).first()[0]
    return 1.0 if found is None else found


def _link_counts(nodes: DataFrame, links: DataFrame, groups: DataFrame, full: DataFrame, threshold: float) -> DataFrame:
    """``links`` (copies counted) and ``others`` (not counted) of every node; groups with full lists are counted whole."""
    dense = full.join(groups, "node").select("component").distinct()
    known = nodes.select("node", "weight", "vector").join(groups, "node")
    counted = _count_in_groups(known.join(dense, "component", "left_semi"), threshold)
    weights = nodes.select(F.col("node").alias("other"), F.col("weight").alias("w"))
    listed = links.join(weights, "other").groupBy("node").agg(F.sum("w").alias("listed"), F.count("*").alias("n_listed"))
    copies = F.col("weight") - 1
    return cut_lineage(nodes.select("node", "weight").join(counted, "node", "left").join(listed, "node", "left").select(
        "node", F.coalesce("links", F.col("listed") + copies, copies).alias("links"),
        F.coalesce("others", "n_listed", F.lit(0)).alias("others")), "link-counts")


def _search(nodes: DataFrame, count: int, dimensions: int, threshold: float, length: int, rounds: int,
            least_recall: float) -> tuple[DataFrame, DataFrame]:
    """Components and link counts of vectors of one length."""
    sample = nodes.orderBy(F.xxhash64("node")).limit(AUDITED).select("node", "vector").collect()
    searched, origins = _plant(nodes, sample[:PROBES], threshold)
    truth = _true_links(nodes, sample, threshold)
    lists = links = None
    for attempt in numbers():
        part, size = searched, count
        for level in numbers():
            found = _first_lists(part, size, dimensions, length, (attempt, level))
            found = _shorten(found if level or lists is None else lists.unionAll(found), length)
            for _ in range(rounds):
                found = _improve(found, part, length)
            near = found.where(F.col("cosine") >= threshold)
            links = near.select("node", "other") if links is None else links.unionAll(near.select("node", "other"))
            full = near.groupBy("node").count().where(F.col("count") >= length).select("node")
            if not level:
                lists, all_full = found, full
            part = cut_lineage(part.join(full, "node", "left_semi").where(
                F.pmod(F.xxhash64("node", F.lit(level)), F.lit(THINNING)) == 0), "full-lists")
            size = part.count()
            if not size:
                break
        links = cut_lineage(links.unionAll(links.select("other", "node")).distinct(), "vector-links")
        # What a full list leaves out is found with its group.
        probes = links.join(origins, ["node", "other"]).select("node").unionAll(all_full.where("node < 0")).distinct().count()
        if probes < least_recall * min(PROBES, len(sample)):
            continue
        real = links.where("node >= 0 and other >= 0")
        groups = connected_components(real)
        totals = _link_counts(nodes, real, groups, all_full, threshold)
        if _recall(truth, totals) >= least_recall:
            return groups, totals
        length *= 2


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9,
                    length: int = 10, rounds: int = 2, least_recall: float = 0.95) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``threshold`` (above 0).

    Returns one row per input row: ``id``, ``n_links`` (other rows linked
    directly), ``component`` (smallest id that links reach, its own included).
    Vectors that are null or zero or hold null or non-finite components link with
    nothing, and vectors of different lengths don't link with each other. Copies
    of a vector do. An empty table gives an empty result.
    """
    nodes = distinct_vectors(vectors, id_col, vector_col)
    groups = totals = None
    for size in nodes.groupBy(F.size("vector").alias("n")).count().where("count > 1").orderBy("n").collect():
        same = nodes.where(F.size("vector") == size["n"])
        more = _search(same, size["count"], size["n"], threshold, length, rounds, least_recall)
        groups, totals = more if groups is None else (groups.unionAll(more[0]), totals.unionAll(more[1]))
    placed = nodes.withColumns({"component": F.col("node"), "links": F.col("weight") - 1})
    if groups is not None:
        placed = nodes.join(groups, "node", "left").join(totals.select("node", "links"), "node", "left").withColumns({
            "component": F.coalesce("component", "node"), "links": F.coalesce("links", F.col("weight") - 1)})
    first = placed.groupBy("component").agg(F.min("first_id").alias("first"))
    found = placed.join(first, "component").select("vector", "links", "first")
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    return rows.join(found, "vector", "left").select(
        "id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("first", "id").alias("component"))
