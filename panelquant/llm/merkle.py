"""Merkle manifest of a dataset: one digest that vouches for every row.

Rows are leaves of one hash tree per group, for example per source; the trees'
roots are the leaves of a last tree. A parent is the SHA-256 of its children's
digests as hex text and keeps the hash state before each child. To see what a
changed row does to the root, hashing resumes from the state before the row's
slot with the new digest and the siblings to its right; those to its left are
not hashed again.

Leaves are numbered by a distributed sort, and every node has at most
``FAN_OUT`` children, so a group that holds most rows is spread like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelquant.llm import midstates
from panelquant.llm.batches import type_of
from panelquant.session import cut_lineage

FAN_OUT = 16
RUNS_AT_ONCE = 256
PLACE = pa.struct([("slot", pa.int32()), ("siblings", pa.int32())])


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a record, as bytes: each value as ``length:text``, null as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                     for t in texts]), 256))


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``pos``, the place of a node in its tree from 0, and ``width``, the tree's nodes."""
    rows = cut_lineage(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                       .withColumn("row", F.monotonically_increasing_id()), "nodes")
    part = F.shiftright("row", 33)  # the sorted partition of the row
    runs = rows.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("n").over(tree).alias("width"))
    return (rows.withColumn("part", part).join(runs, ["tree", "part"])
            .withColumn("pos", F.col("row") + F.col("shift")).drop("row", "part", "shift"))


def _hash_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nested = batch.column("members")
        counts = nested.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        flat = nested.flatten().field("digest").to_pylist()
        digests = midstates.words(b"".join(flat))
        begin, state = np.cumsum(counts) - counts, np.repeat(midstates.START[None, :], len(counts), axis=0)
        kept = np.zeros((len(digests), 8), np.uint32)
        for slot in range(int(counts.max(initial=0))):
            more = np.flatnonzero(counts > slot)
            kept[begin[more] + slot] = state[more]
            state[more] = midstates.add_digest(state[more], digests[begin[more] + slot])
        parents = midstates.finish(state, counts)
        # the only node of a tree is its root as it is
        alone = batch.column("width").to_numpy(zero_copy_only=False) == 1
        parents[alone] = digests[begin[alone]]
        spans = list(zip(begin.tolist(), (begin + counts).tolist()))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([b"".join(flat[a:b]) for a, b in spans], pa.binary()),
             pa.array([midstates.stored(kept[a:b]) for a, b in spans], pa.binary()),
             pa.array([midstates.stored(p) for p in parents], pa.binary())],
            [*batch.schema.names, "children", "states", "digest"])


def _parents(nodes: DataFrame, *payload: str) -> DataFrame:
    """One row for every ``FAN_OUT`` consecutive nodes of a tree, with their digests and hash states."""
    runs = nodes.groupBy("tree", F.expr(f"pos div {FAN_OUT}").alias("pos"), "width").agg(
        F.sort_array(F.collect_list(F.struct(F.col("pos").alias("at"), "digest", *payload))).alias("members"))
    schema = T.StructType([*runs.schema, *(T.StructField(c, T.BinaryType()) for c in ("children", "states", "digest"))])
    hashed = runs.mapInArrow(_hash_children, schema)
    # ``alone``: the node is no parent but the tree's only node itself
    return cut_lineage(hashed.withColumn("alone", F.col("width") == 1)
                       .withColumn("width", F.expr(f"(width + {FAN_OUT - 1}) div {FAN_OUT}")), "parents")


def _grow(nodes: DataFrame, *payload: str) -> list[DataFrame]:
    """Levels of parents over the nodes, until every tree has one."""
    levels = [_parents(nodes, *payload)]
    while levels[-1].where("width > 1").limit(1).count():
        levels.append(_parents(levels[-1].where("width > 1").select("tree", "pos", "width", "digest")))
    return levels


def _step() -> Column:
    """How to get from the child at ``slot`` to its parent: state before it, and its siblings."""
    at = F.col("slot") * 32
    rest = F.substring(F.col("children"), at + 33, F.octet_length("children"))
    return F.struct(F.col("slot"), F.substring(F.col("states"), at + 1, F.lit(32)).alias("state"),
                    F.concat(F.substring(F.col("children"), F.lit(1), at), rest).alias("siblings"))


def _descend(level: DataFrame) -> DataFrame:
    """Paths of all children of a level's nodes, from the paths of the nodes."""
    slots = F.sequence(F.lit(0), (F.octet_length("children") / 32).cast("int") - 1)
    path = F.when(F.col("alone"), F.col("path")).otherwise(F.concat(F.array(_step()), F.col("path")))
    return level.withColumn("slot", F.explode(slots)).select(
        "tree", (F.col("pos") * FAN_OUT + F.col("slot")).alias("pos"), "subroot", "root", path.alias("path"))


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level with the path from each node to the last root.

    ``tops`` has the path of every tree's own root.
    """
    down = None
    for level in reversed(levels):
        paths = level.where("width = 1").select("tree", "pos").join(tops, "tree")
        paths = paths if down is None else paths.unionByName(down)
        level = level.join(paths, ["tree", "pos"])
        down = _descend(level)
    return level


def _fold(value: np.ndarray, state: np.ndarray, right: np.ndarray, begin: np.ndarray, count: np.ndarray,
          children: np.ndarray) -> np.ndarray:
    """Parents' digests with ``value`` in the slot that ``state`` stands before."""
    state = midstates.add_digest(state, value)
    for n in range(int(count.max(initial=0))):
        more = np.flatnonzero(count > n)
        state[more] = midstates.add_digest(state[more], right[begin[more] + n])
    return midstates.finish(state, children)


def _prove_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, RUNS_AT_ONCE):
            batch = whole.slice(start, RUNS_AT_ONCE)
            members = batch.column("members")
            counts = members.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            run, end = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts)
            slot = np.arange(len(run)) - (end - counts)[run]
            rows, children = members.flatten(), batch.column("children").to_pylist()
            leaves, claims = rows.field("digest").to_pylist(), rows.field("claim").to_pylist()
            digests = midstates.words(b"".join(children))
            value = midstates.words(b"".join([c or leaf for c, leaf in zip(claims, leaves)]))

            states = midstates.words(b"".join(batch.column("states").to_pylist()))
            inner = np.flatnonzero(~batch.column("alone").to_numpy(zero_copy_only=False)[run])
            value[inner] = _fold(value[inner], states[inner], digests, inner + 1, (counts[run] - slot - 1)[inner],
                                 counts[run][inner])
            paths = batch.column("path").to_pylist()
            for height in range(max(map(len, paths))):
                has = np.array([len(p) > height for p in paths])
                steps = [p[height] for p in paths if len(p) > height]
                sizes = np.array([len(s["siblings"]) // 32 for s in steps])
                at = np.array([s["slot"] for s in steps])
                of = (np.cumsum(has) - 1)[run[has[run]]]
                value[has[run]] = _fold(value[has[run]], midstates.words(b"".join([s["state"] for s in steps]))[of],
                                        midstates.words(b"".join([s["siblings"] for s in steps])),
                                        (np.cumsum(sizes) - sizes + at)[of], (sizes - at)[of], sizes[of] + 1)
            above = [b"".join([s["siblings"] for s in p]) for p in paths]
            proofs = [children[r][:32 * s] + children[r][32 * s + 32:] + above[r]
                      for r, s in zip(run.tolist(), slot.tolist())]
            places = [[(s["slot"], len(s["siblings"]) // 32) for s in p] for p in paths]
            alone = batch.column("alone").to_pylist()
            take = pa.array(run)
            yield pa.RecordBatch.from_arrays(
                [rows.field("id"), rows.field("digest"), batch.column("subroot").take(take),
                 batch.column("root").take(take), pa.array(proofs, pa.binary()),
                 pa.array([places[r] if alone[r] else [(s, int(counts[r]) - 1), *places[r]]
                           for r, s in zip(run.tolist(), slot.tolist())], pa.list_(PLACE)),
                 pa.array([midstates.stored(v) for v in value], pa.binary())],
                ["id", "leaf", "subroot", "root", "proof", "places", "folded_root"])


def prove(docs: DataFrame, columns: Sequence[Column], claimed: Sequence[Column] | None = None,
          id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """Manifest of a dataset with a proof for every row.

    ``columns`` are the values that a leaf vouches for. ``claimed``, if given,
    are the values that someone holds for the same row now, for example in a
    mirror. Trees order their leaves by id, then by digest; the last tree orders
    the groups as text, null first.

    Returns per row ``id``, ``leaf``, ``subroot`` (of its group), ``root``,
    ``proof`` (digests of the siblings on the way to the root, one behind the
    other), ``places`` (on each level of the way, the slot and the number of
    siblings) and ``folded_root``: the root that follows from the claimed values and the
    proof. It equals ``root`` exactly if the claim is right. All digests are
    bytes.

    Nulls and empty texts are values like others. A row that occurs twice has
    two leaves. The only row of a group is its subroot, and the only group's
    subroot the root. An empty table gives an empty result.
    """
    leaf = record_digest(*columns)
    claim = record_digest(*claimed) if claimed is not None else F.lit(None).cast("binary")
    group = F.col(f"`{group_col}`").cast("string")
    nodes = docs.select(F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
                        F.col(f"`{id_col}`").alias("id"), leaf.alias("digest"), claim.alias("claim"))
    nodes = nodes.withColumn("claim", F.when(F.col("claim") != F.col("digest"), F.col("claim")))
    levels = _grow(_numbered(nodes, "id", "digest"), "id", "claim")

    subroots = levels[0].where("width = 1").select("tree", "digest")
    for level in levels[1:]:
        subroots = subroots.unionAll(level.where("width = 1").select("tree", "digest"))
    groups = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name")
    upper = _grow(groups, "name")
    root = upper[-1].select("tree", F.col("digest").alias("root"))
    empty = F.array().cast("array<struct<slot:int,state:binary,siblings:binary>>")
    tops = root.withColumn("path", empty).withColumn("subroot", F.lit(None).cast("binary"))
    paths = _descend(_with_paths(upper, tops)).select("pos", "root", "path")
    names = groups.select("pos", F.col("name").alias("tree"), F.col("digest").alias("subroot"))
    runs = _with_paths(levels, cut_lineage(names.join(paths, "pos").drop("pos"), "groups"))
    return runs.select("members", "children", "states", "alone", "path", "subroot", "root").mapInArrow(
        _prove_runs, f"id {type_of(nodes, 'id')}, leaf binary, subroot binary, root binary, proof binary, "
                     "places array<struct<slot: int, siblings: int>>, folded_root binary")


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 of a proof's digests as hex text."""
    return F.sha2(F.lower(F.hex(proof)), 256)


def root_from_proof(leaf: bytes, proof: bytes, places: Sequence[tuple[int, int]]) -> bytes:
    """The root that follows from one leaf and its proof; needs neither Spark nor the dataset."""
    for slot, size in places:
        siblings, proof = [proof[n:n + 32] for n in range(0, 32 * size, 32)], proof[32 * size:]
        siblings.insert(slot, leaf)
        leaf = hashlib.sha256(b"".join(siblings).hex().encode()).digest()
    return leaf
