"""Pack tokenised documents into training sequences of a fixed length.

Best-fit decreasing: documents longer than a window are first cut into full
windows; what remains of them, and the shorter documents, is placed from the
longest to the shortest, each into the open window whose free space fits it
most tightly. A segment tree over the possible free spaces finds that window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from panelquant.llm.batches import by_bytes, id_and_text, type_of
from panelquant.llm.tokens import load_model, worker_encoder

BLOCK_TOKENS = 16 << 20


class OpenWindows:
    """Open windows by free space; finds the tightest that still fits."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: dict[int, list[int]] = defaultdict(list)

    def _add(self, free: int, change: int) -> None:
        node = self.leaves + free
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, sequence: int, free: int) -> None:
        if free:
            self.at[free].append(sequence)
            self._add(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Sequence and free space of the open window with the least space of at least ``need``."""
        node = self.leaves + need
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._add(free, -1)
        return self.at[free].pop(), free


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece (at most ``window`` long), and the number of sequences."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_windows, used = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = open_windows.take(need) if need < window else None
        if found is None:
            found, used = (used, window), used + 1
        sequence, free = found
        sequences[i], offsets[i] = sequence, window - free
        open_windows.put(sequence, free - need)
    return sequences, offsets, used


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document into sequences of at most ``window`` tokens.

    Returns one row per piece: ``id``, ``start`` (tokens of the document before
    it), ``length``, ``ids`` (the tokens as little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Every document ends with ``end_id``, so null and empty texts give a piece of
    one token; repeated rows are packed each by itself; an empty table gives an
    empty result.

    Each task packs its own rows, in blocks of some 16 million tokens, which
    bounds its memory; a block leaves at most a few windows part-filled. The
    same rows in a task always give the same sequences, so a repeated task
    replaces its rows exactly.
    """
    frame = id_and_text(docs, id_col, text_col)
    name, model = load_model(tokenizer)
    shared = frame.sparkSession.sparkContext.broadcast(model)
    columns = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(name, shared.value, True)
        next_id = TaskContext.get().partitionId() << 33
        owners: list[pa.Array] = []
        pieces: list[tuple[int, int, int, bytes, int]] = []
        rows = held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            row, start, length, ids, total = zip(*pieces)
            sequences, offsets, used = best_fit(np.array(length), window)
            ids_of = pa.concat_arrays(owners)
            order = np.argsort(sequences * (window + 1) + offsets)
            for part in np.array_split(order, max(1, len(order) // 4096)):
                take = part.tolist()
                yield pa.RecordBatch.from_arrays(
                    [ids_of.take(pa.array([row[i] for i in take], pa.int64())),
                     pa.array([start[i] for i in take], pa.int64()), pa.array([length[i] for i in take], pa.int64()),
                     pa.array([ids[i] for i in take], pa.binary()), pa.array([total[i] for i in take], pa.int64()),
                     pa.array(sequences[part] + next_id), pa.array(offsets[part])], columns)
            next_id += used

        for batch in by_bytes(batches, "text"):
            counts, ids = encoder.tokens(batch.column("text").to_pylist())
            owners.append(batch.column("id"))
            first = 0
            for count in counts.tolist():
                tokens = np.append(ids[first:first + count], np.uint32(end_id)).astype("<u4")
                first += count
                for start in range(0, count + 1, window):
                    piece = tokens[start:start + window]
                    pieces.append((rows, start, len(piece), piece.tobytes(), count + 1))
                rows += 1
            held += len(ids) + len(counts)
            if held >= BLOCK_TOKENS:
                yield from packed()
                owners, pieces, rows, held = [], [], 0, 0
        if pieces:
            yield from packed()

    return frame.mapInArrow(run, f"id {type_of(frame, 'id')}, start bigint, length bigint, ids binary, "
                                 "doc_tokens bigint, sequence_id bigint, offset bigint")
