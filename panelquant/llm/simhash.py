"""SimHash fingerprints of documents and groups of near-equal fingerprints.

Fingerprints that differ in few bits are found by pigeonring filtering. The 64
bits form a ring of ``2 d + 1`` segments for a distance of ``d``. If two
fingerprints differ in at most ``d`` bits, some chain of consecutive segments
keeps within a proportional budget at every length: ``l`` segments differ in at
most ``l d / (2 d + 1)`` bits. The first two segments of such a chain are then
equal, which makes a join key of about 26 bits; the longer chains discard most
of the remaining candidates before the whole fingerprints are compared.

Documents are reduced to distinct fingerprints first, so copies never form
pairs. Where many distinct fingerprints share a key, they are linked through
the values half-way between them, of which each fingerprint has a fixed number:
every link is still found, and the work stays in proportion to the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelquant.llm.batches import by_bytes, id_and_text, type_of, utf8
from panelquant.llm.components import connected_components
from panelquant.session import cut_lineage

SEED = 42
CROWD = 64
_LANES = np.uint64(0x0101010101010101)


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits set in over half of them."""
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return out
    starts = np.concatenate([[0], np.cumsum(counts[some])[:-1]])
    # Blocks of up to 255 hashes are summed in byte-wide lanes, eight bits at a time.
    blocks = -(-counts[some] // 255)
    first = np.concatenate([[0], np.cumsum(blocks)[:-1]])
    within = np.arange(blocks.sum()) - np.repeat(first, blocks)
    cuts = np.repeat(starts, blocks) + within * 255
    for k in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & _LANES, cuts)
        sums = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        ahead = 2 * sums > counts[some][:, None]
        for lane in range(8):
            out[some] |= ahead[:, lane].astype(np.uint64) << np.uint64(8 * lane + k)
    return out


def text_fingerprints(texts: list[bytes], width: int) -> np.ndarray:
    """SimHash of each text over its word shingles, A-Z lower-cased, repeats counted."""
    counts, hashes = np.zeros(len(texts), np.int64), []
    digest = xxhash.xxh64_intdigest
    for i, text in enumerate(texts):
        words = text.lower().split()
        if not words:
            continue
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate([[0], ends[:-1]])
        n = max(1, len(words) - width + 1)
        line = b" ".join(words)
        stops = ends[min(width, len(words)) - 1:] - 1
        hashes.append(np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts[:n].tolist(), stops.tolist())),
                                  np.uint64, n))
        counts[i] = n
    return _majority(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), counts)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """``id`` and the signed 64-bit ``fingerprint`` of every row; texts without words have 0."""
    frame = id_and_text(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            prints = text_fingerprints(utf8(batch, "text"), width)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))],
                                             ["id", "fingerprint"])

    return frame.mapInArrow(run, f"id {type_of(frame, 'id')}, fingerprint bigint")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _ring(distance: int) -> list[list[int]]:
    """``masks[i][l - 1]`` covers the ``l`` consecutive segments from segment ``i`` on."""
    m = 2 * distance + 1
    cuts = [64 * i // m for i in range(m + 1)]
    segments = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(m)]
    masks = []
    for i in range(m):
        chain = [segments[i]]
        for step in range(1, m):
            chain.append(chain[-1] | segments[(i + step) % m])
        masks.append(chain)
    return masks


def _within_budgets(distance: int, masks: list[list[int]]) -> F.Column:
    """Every chain from the key's segment on differs in no more than its share of bits."""
    differing = F.col("x").bitwiseXOR(F.col("y"))
    out = F.lit(False)
    for i, chain in enumerate(masks):
        fits = F.col("segment") == i
        for length in range(3, len(chain) + 1):
            budget = length * distance // len(chain)
            fits = fits & (F.bit_count(differing.bitwiseAND(F.lit(_signed(chain[length - 1])))) <= budget)
        out = out | fits
    return out


def _halfway_links(values: DataFrame, distance: int) -> DataFrame:
    """Links among ``fingerprint`` values through the values between them.

    Two values differ in at most ``d`` bits exactly if some value lies within
    ``d // 2`` bits of one and ``d - d // 2`` bits of the other. All values near
    such a point are linked to the smallest of those within the shorter reach.
    """
    def flips(most: int) -> list[int]:
        return [_signed(sum(1 << b for b in bits)) for n in range(most + 1) for bits in combinations(range(64), n)]

    inner, outer = distance // 2, distance - distance // 2
    near = values.select("fingerprint", F.explode(F.lit(flips(outer))).alias("flip"))
    points = near.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"),
                         (F.bit_count("flip") <= inner).alias("inner"))
    met = points.groupBy("point").agg(F.min(F.when(F.col("inner"), F.col("fingerprint"))).alias("x"),
                                      F.collect_list("fingerprint").alias("ys"))
    return (met.where(F.col("x").isNotNull() & (F.size("ys") > 1)).select("x", F.explode("ys").alias("y"))
            .where("x <> y").distinct())


def fingerprint_links(values: DataFrame, distance: int, crowd: int = CROWD) -> DataFrame:
    """Links ``x``, ``y`` that connect all distinct ``fingerprint`` values within ``distance`` bits.

    Keys that more than ``crowd`` values share are resolved through half-way
    points; there, a chain of links stands for some direct ones.
    """
    if distance < 1:
        return values.select(F.col("fingerprint").alias("x"), F.col("fingerprint").alias("y")).limit(0)
    masks = _ring(distance)
    keys = values.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(_signed(chain[1]))) for chain in masks])).alias("segment", "bits"))
    shared = keys.groupBy("segment", "bits").agg(F.count("*").alias("n")).where("n > 1")
    keys = cut_lineage(keys.join(shared, ["segment", "bits"]), "ring-keys")
    few = keys.where(F.col("n") <= crowd)
    pairs = (few.select("segment", "bits", F.col("fingerprint").alias("x"))
             .join(few.select("segment", "bits", F.col("fingerprint").alias("y")), ["segment", "bits"])
             .where("x < y").where(_within_budgets(distance, masks)).select("x", "y"))
    many = keys.where(F.col("n") > crowd).select("fingerprint").distinct()
    return pairs.unionAll(_halfway_links(many, distance))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                    distance: int = 2, crowd: int = CROWD) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per input row: ``id``, ``fingerprint`` (signed 64 bits) and
    ``component``, the smallest id of the group. Null and empty texts have
    fingerprint 0 and form groups like any other. Rows that repeat an id are
    judged by their own texts. A group without any id has a null component. An
    empty table gives an empty result.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, width), "fingerprints")
    values = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(fingerprint_links(values.select("fingerprint"), distance, crowd))
    linked = values.join(groups.select(F.col("node").alias("fingerprint"), F.col("component").alias("root")),
                         "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    linked = cut_lineage(linked, "fingerprint-groups")
    first = linked.groupBy("root").agg(F.min("first_id").alias("component"))
    return prints.join(linked.join(first, "root").select("fingerprint", "component"), "fingerprint").select(
        "id", "fingerprint", "component")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
               distance: int = 2) -> DataFrame:
    """The documents without near duplicates: of each group, one row with the smallest id stays.

    Rows are told apart by a key of their own, so repeated rows, rows without an
    id and different texts under one id are each judged by themselves. A row
    without an id stays only if no row of its group has one.
    """
    key = "_row"
    while key in docs.columns:
        key += "_"
    keyed = cut_lineage(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    row_id = F.col(f"`{id_col}`")
    places = keyed.select(F.struct(row_id.isNull().alias("unnamed"), row_id.alias("id"), F.col(key).alias("row"))
                          .alias("place"), F.col(f"`{text_col}`").alias("text"))
    groups = near_duplicates(places, "place", "text", width, distance)
    dropped = groups.where("id.row <> component.row").select(F.col("id.row").alias(key))
    return keyed.join(dropped, key, "left_anti").select(*[f"`{c}`" for c in docs.columns])
