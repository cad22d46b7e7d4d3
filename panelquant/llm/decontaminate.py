"""Find and remove benchmark passages in training documents.

Each task indexes its own documents with an FM-index and searches all test
phrases in it at once: windows of ten consecutive words of a benchmark item, or
the whole item where it is shorter. Only stretches of words whose neighbours
are also neighbours in some phrase enter the index; every other place cannot
hold a phrase. Found places are merged into spans.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z lower-cased.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelquant.llm.batches import by_bytes, id_and_text, type_of, utf8
from panelquant.llm.fm_index import FMIndex

#: Makes every byte outside words a space and lower-cases A-Z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
BLOCK_BYTES = 8 << 20
SEARCHED_BYTES = 16 << 20
_PAIR_BITS = 24


def split_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def _hash_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + b.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
            >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)


class Phrases:
    """The windows of a block of benchmark items, as numbers of words."""

    def __init__(self, items: list[tuple[str, str]], width: int) -> None:
        self.numbers: dict[bytes, int] = {}
        self.names = sorted({name for name, _ in items})
        name_number = {name: i for i, name in enumerate(self.names)}
        windows: dict[int, dict[tuple[int, ...], set[int]]] = {}
        for name, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in split_words(text.encode())]
            size = min(width, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                windows.setdefault(size, {}).setdefault(tuple(words[i:i + size]), set()).add(name_number[name])
        self.windows = {size: (np.array(list(found), np.int64), [sorted(s) for s in found.values()])
                        for size, found in windows.items()}
        self.shortest = min(windows, default=0)
        self.pairs = np.zeros(1 << _PAIR_BITS, bool)
        for patterns, _ in self.windows.values():
            if patterns.shape[1] > 1:
                self.pairs[_hash_pairs(patterns[:, :-1], patterns[:, 1:]).ravel()] = True

    def _stretches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text to index, stretches apart by zeros, and each symbol's place in ``words``."""
        joined = (words[:-1] > 0) & (words[1:] > 0) & self.pairs[_hash_pairs(words[:-1], words[1:])]
        starts = np.flatnonzero((words > 0) & ~np.concatenate([[False], joined]))
        stops = np.flatnonzero((words > 0) & ~np.concatenate([joined, [False]])) + 1
        long = stops - starts >= self.shortest
        starts, sizes = starts[long], (stops - starts)[long] + 1
        places = np.repeat(starts - 1 - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        text = np.where(places >= 0, words[places], 0)
        text[np.cumsum(sizes) - sizes] = 0
        return text, places

    def search(self, texts: list[bytes]) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[list[str]]]:
        """Words, merged spans of hit words (start, end) and item names of each text."""
        counts, numbers, get = np.zeros(len(texts), np.int64), [], self.numbers.get
        for i, text in enumerate(texts):
            words = split_words(text)
            counts[i] = len(words)
            numbers.append(np.fromiter(map(get, words, repeat(0)), np.int64, len(words)))
            numbers.append(np.zeros(1, np.int64))  # no phrase runs on into the next text
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        names: list[list[str]] = [[] for _ in texts]
        if not texts or not self.shortest:
            return counts, spans, names
        words = np.concatenate(numbers)
        text, places = self._stretches(words)
        if not len(text):
            return counts, spans, names
        index = FMIndex(text)
        firsts = np.concatenate([[0], np.cumsum(counts + 1)])
        change = np.zeros(len(words) + 1, np.int64)
        found: dict[int, set[int]] = {}
        for size, (patterns, owners) in self.windows.items():
            pattern, at = index.occurrences(patterns)
            at = places[at]
            np.add.at(change, at, 1)
            np.add.at(change, at + size, -1)
            owner = np.searchsorted(firsts, at, side="right") - 1
            for doc, p in np.unique(np.stack([owner, pattern]), axis=1).T.tolist():
                found.setdefault(doc, set()).update(owners[p])
        hit = np.diff(np.concatenate([[0], (np.cumsum(change) > 0).astype(np.int8)]))
        for start, stop in zip(np.flatnonzero(hit == 1).tolist(), np.flatnonzero(hit == -1).tolist()):
            doc = int(np.searchsorted(firsts, start, side="right")) - 1
            spans[doc].append((start - int(firsts[doc]), stop - int(firsts[doc])))
        for doc, items in found.items():
            names[doc] = [self.names[i] for i in sorted(items)]
        return counts, spans, names


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items in blocks of bounded size; items without id or text are left out."""
    rows = benchmark.select(F.col(f"`{item_col}`").cast("string").alias("item"),
                            F.col(f"`{text_col}`").cast("string").alias("text")).dropna()
    block, held = [], 0
    for row in rows.toLocalIterator():
        block.append((row["item"], row["text"]))
        held += len(row["text"])
        if held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
    if block:
        yield block


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", width: int = 10) -> DataFrame:
    """Benchmark passages of every document.

    Returns one row per input row: ``id``, ``text``, ``n_words``, ``spans``
    (start and end in words of each merged stretch) and ``items`` (sorted ids, as
    strings, of the items with a phrase in the text). Null and empty texts have
    no words. An item of fewer than ``width`` words counts as one phrase; an item
    without id or words never occurs. The benchmark is searched in blocks of
    bounded size, each in its own pass, so it may be of any size.
    """
    frame = id_and_text(docs, id_col, text_col)
    spark = frame.sparkSession
    columns = ["id", "text", "n_words", "spans", "items"]
    kinds = (f"id {type_of(frame, 'id')}, text string, n_words bigint, "
             "spans array<struct<start:bigint,stop:bigint>>, items array<string>")
    found = frame.selectExpr("id", "text", "0L n_words", "cast(array() as array<struct<start:bigint,stop:bigint>>) spans",
                             "cast(array() as array<string>) items")
    for block in _blocks(benchmark, item_col, item_text_col):
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            phrases = Phrases(shared.value, width)
            for batch in by_bytes(batches, "text", SEARCHED_BYTES):
                counts, spans, items = phrases.search(utf8(batch, "text"))
                before = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
                for i, (old_spans, old_items) in enumerate(before):
                    if old_items:
                        spans[i] = _merged(spans[i] + [(s["start"], s["stop"]) for s in old_spans])
                        items[i] = sorted({*items[i], *old_items})
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("text"), pa.array(counts),
                     pa.array([[{"start": a, "stop": b} for a, b in s] for s in spans],
                              pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                     pa.array(items, pa.list_(pa.string()))], columns)

        found = found.mapInArrow(run, kinds)
    return found


def _cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, stop in spans:
        kept.append(text[at:places[start][0]])
        at = places[stop - 1][1]
    return b"".join([*kept, text[at:]])


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text", width: int = 10) -> DataFrame:
    """The documents, all columns, with every benchmark passage cut out of their texts.

    Texts without a passage stay as they are, null included. A text is searched
    again after a cut, until no phrase is left. Documents of which no word is
    left are dropped.
    """
    spark = docs.sparkSession
    at = docs.columns.index(text_col)
    for block in _blocks(benchmark, item_col, item_text_col):
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            phrases = Phrases(shared.value, width)
            for batch in by_bytes(batches, text_col, SEARCHED_BYTES):
                texts = batch.column(at).cast(pa.binary()).to_pylist()
                todo, kept = list(range(len(texts))), np.ones(len(texts), bool)
                while todo:
                    _, spans, _ = phrases.search([texts[i] or b"" for i in todo])
                    todo = [(i, s) for i, s in zip(todo, spans) if s]
                    for i, s in todo:
                        texts[i] = _cut(texts[i], s)
                        kept[i] = bool(split_words(texts[i]))
                    todo = [i for i, _ in todo]
                columns = [*batch.columns]
                columns[at] = pa.array(texts, pa.binary()).cast(batch.schema.field(at).type)
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(pa.array(kept))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
