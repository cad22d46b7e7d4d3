"""Align the tokens of two tokenizers over the same texts, by the bytes they cover.

Both libraries report which characters of a text each token covers. These spans
cut the text coarsely. Where several tokens share a character, or a token stands
for a single byte, the span says too little, and the token's own decoded bytes
place the cut.

A text is first cut into chunks before every single space between two
characters that are no white space. Both kinds of tokenizer end a token there,
so chunks can be aligned one by one; each distinct chunk is aligned once per
worker.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelquant.llm.batches import by_bytes, id_and_text, type_of
from panelquant.llm.tokens import _byte_letters, _Numbered, load_model
from panelquant.session import cut_lineage

_SAFE = re.compile(r"(?<=\S) (?=\S)")
_SINGLE_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
REMEMBERED_CHUNKS = 240_000
FREQUENT_USES = 3
READ_TOGETHER = 64
SLICE_BYTES = 1 << 20
BROADCAST_PAIRS = 1 << 19


def ends_from_spans(start: np.ndarray, stop: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Byte offset at which each of many tokens ends.

    ``start`` and ``stop`` are the spans that a library reports, as byte
    offsets; ``first`` marks the first token of each chunk; ``lengths`` are the
    tokens' own decoded bytes. A span says where its token ends if it holds
    anything and the next token starts behind it. The tokens in between are
    placed by their lengths, from the last such cut on.
    """
    following = np.append(start[1:], stop[-1:])
    exact = (start < stop) & ((following >= stop) | np.append(first[1:], True))
    total = np.cumsum(lengths)
    at = np.maximum.accumulate(np.where(exact, np.arange(len(stop)), -1))
    known = np.where(at < 0, 0, stop[at]), np.where(at < 0, 0, total[at])
    return known[0] + total - known[1]


class ChunkAligner:
    """Alignments of text chunks, remembered by the worker process."""

    def __init__(self, model_a: bytes, model_b: bytes) -> None:
        import sentencepiece
        import tokenizers

        self.a = tokenizers.Tokenizer.from_buffer(model_a)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        byte_of = {letter: byte for byte, letter in _byte_letters().items()}
        byte_of |= {chr(b): b for b in range(256) if b not in _byte_letters()}
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for name, number in self.a.get_vocab(with_added_tokens=False).items():
            self.bytes_a[number] = bytes(byte_of.get(c, 0) for c in name)
        pieces = [self.b.id_to_piece(n) for n in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(_SINGLE_BYTE.fullmatch(p)[1], 16)]) if self.b.is_byte(n)
                        else p.replace("▁", " ").encode() for n, p in enumerate(pieces)]
        self.lengths_a, self.lengths_b = (np.array([*map(len, names)]) for names in (self.bytes_a, self.bytes_b))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 5), np.int64)  # tokens of a, tokens of b, groups, whether the bytes agree, links
        self.begin, self.pairs = np.zeros(0, np.int64), np.zeros(0, np.int64)  # each chunk's links
        self.pair_numbers = _Numbered()
        self.uses = np.zeros(0, np.int64)

    def _keep_frequent(self) -> None:
        """Forget chunks that were rarely used, to bound the memory."""
        kept = np.flatnonzero(self.uses >= FREQUENT_USES)
        if len(kept) > REMEMBERED_CHUNKS // 2:
            return self.forget()
        names = list(self.known)
        self.known = {names[n]: place for place, n in enumerate(kept.tolist())}
        self.groups = [self.groups[n] for n in kept.tolist()]
        where, lengths = self._links_of(kept)
        self.pairs, self.begin = self.pairs[where], np.cumsum(lengths) - lengths
        self.sizes, self.uses = self.sizes[kept], np.zeros(len(kept), np.int64)

    def _links_of(self, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the chunks' links in ``pairs``, and the number of links of each chunk."""
        lengths = self.sizes[chunk, 4]
        return np.repeat(self.begin[chunk] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum()), lengths

    def _learn(self, chunks: list[str]) -> None:
        """Align new chunks. Most are read many at a time, as one text with spaces in between."""
        first = len(self.groups)
        self.groups += [""] * len(chunks)
        self.sizes = np.concatenate([self.sizes, np.zeros((len(chunks), 5), np.int64)])
        self.begin = np.concatenate([self.begin, np.zeros(len(chunks), np.int64)])
        plain = [n for n, c in enumerate(chunks) if not (c[0].isspace() or c[-1].isspace())]
        together = [plain[n:n + READ_TOGETHER] for n in range(0, len(plain), READ_TOGETHER)]
        alone = set(range(len(chunks))).difference(plain)
        # where a text is not spelled by its tokens, find out which of its chunks are
        alone.update(chain.from_iterable(self._learn_texts(chunks, together, first)))
        self._learn_texts(chunks, [[n] for n in sorted(alone)], first)

    def _learn_texts(self, chunks: list[str], members: list[list[int]], first: int) -> list[list[int]]:
        """Align texts made of some chunks each; returns those that their tokens do not spell."""
        if not members:
            return []
        texts = [" ".join([chunks[n] for n in m]) for m in members]
        found_a = [(e.ids, e.offsets) for e in self.a.encode_batch([" " + t for t in texts], add_special_tokens=False)]
        found_b = [(m["ids"], m["offsets"]) for m in self.b.encode(texts, return_type="offset_mapping", num_threads=1)]
        raw = [b" " + t.encode() for t in texts]
        agree = self._spell(found_a, self.bytes_a, raw) & self._spell(found_b, self.bytes_b, raw)
        failed = [m for m, ok in zip(members, agree) if not ok]
        if failed:
            found_a, found_b, raw, members = ([v for v, ok in zip(values, agree) if ok]
                                              for values in (found_a, found_b, raw, members))
        if members:
            number = np.fromiter(chain.from_iterable(members), np.int64)
            base = np.cumsum([0, *(len(chunks[n].encode()) + 1 for n in number.tolist())])
            sizes, groups, pairs = self._cut(found_a, found_b, raw, base)
            number += first
            self.sizes[number], self.begin[number] = sizes, len(self.pairs) + np.cumsum(sizes[:, 4]) - sizes[:, 4]
            for n, text in zip(number.tolist(), groups):
                self.groups[n] = text
            self.pairs = np.concatenate([self.pairs, pairs])
        return failed

    @staticmethod
    def _spell(found: list, bytes_of: list[bytes], raw: list[bytes]) -> np.ndarray:
        """Which chunks the decoded bytes of their tokens spell exactly."""
        spelled = [b"".join([bytes_of[i] for i in ids]) for ids, _ in found]
        return np.ones(len(raw), bool) if spelled == raw else np.array([s == r for s, r in zip(spelled, raw)])

    @staticmethod
    def _flat(found: list, lengths: np.ndarray, at: np.ndarray, char_at: np.ndarray,
              spaced: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all tokens, and the byte at which each ends."""
        sizes = np.array([len(ids) for ids, _ in found])
        ids = np.fromiter(chain.from_iterable([ids for ids, _ in found]), np.int64, sizes.sum())
        span = np.fromiter(chain.from_iterable(chain.from_iterable([spans for _, spans in found])), np.int64,
                           2 * len(ids)).reshape(-1, 2)
        first = np.zeros(len(ids), bool)
        first[np.cumsum(sizes) - sizes] = True
        start, stop = span[:, 0], span[:, 1]
        if not spaced:  # sentencepiece adds the leading space itself: its spans start behind it
            start, stop = start + ~first, stop + 1
        shift = np.repeat(np.searchsorted(char_at, at), sizes)
        return ids, ends_from_spans(char_at[start + shift], char_at[stop + shift], first, lengths[ids])

    def _cut(self, found_a: list, found_b: list, raw: list[bytes], base: np.ndarray) -> tuple:
        """Sizes, groups and pairs of the chunks that start at ``base`` in texts laid end to end."""
        text = np.frombuffer(b"".join(raw), np.uint8)
        char_at = np.append(np.flatnonzero(text & 0xC0 != 0x80), len(text))
        starts = np.cumsum([0, *map(len, raw)])[:-1]
        a, ends_a = self._flat(found_a, self.lengths_a, starts, char_at, True)
        b, ends_b = self._flat(found_b, self.lengths_b, starts, char_at, False)
        end_a, end_b = (np.searchsorted(ends, base[1:], side="right") for ends in (ends_a, ends_b))

        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        ends = np.union1d(ends_a, ends_b)
        in_a, in_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        pairs = np.fromiter(map(self.pair_numbers.__getitem__, (a[in_a] << 32 | b[in_b]).tolist()), np.int64, len(ends))

        # each group lists its tokens of a, then those of b
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        before_b = np.searchsorted(group_b, np.arange(len(common)))
        upto_a = np.searchsorted(group_a, np.arange(len(common)), side="right")
        place = np.argsort(np.concatenate([np.arange(len(a)) + before_b[group_a], np.arange(len(b)) + upto_a[group_b]]))
        last = np.concatenate([np.where(common[group_a] == ends_a, 1, 0), np.where(common[group_b] == ends_b, 2, 0)])
        names = [str(i) + ",|;"[mark] for i, mark in
                 zip(np.concatenate([a, b])[place].tolist(), last[place].tolist())]
        ends_at = (end_a + end_b).tolist()
        groups = ["".join(names[start:stop])[:-1] for start, stop in zip([0, *ends_at], ends_at)]
        n_groups = np.diff(np.searchsorted(common, base, side="right"))
        n_links = np.diff(np.searchsorted(ends, base, side="right"))
        n_a, n_b = np.diff(end_a, prepend=0), np.diff(end_b, prepend=0)
        return np.column_stack([n_a, n_b, n_groups, np.ones_like(n_a), n_links]), groups, pairs

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Sizes and groups of each text, and its linked pairs: owner, pair (two columns) and number of links."""
        if len(self.known) > REMEMBERED_CHUNKS:
            self._keep_frequent()
        known, new, chunks, ends = self.known, [], [], []
        for text in texts:
            for chunk in _SAFE.split(text) if text else ():
                number = known.get(chunk)
                if number is None:
                    number = known[chunk] = len(known)
                    new.append(chunk)
                chunks.append(number)
            ends.append(len(chunks))
        if new:
            gc.disable()  # millions of short-lived spans, no cycles
            try:
                self._learn(new)
            finally:
                gc.enable()
        chunk = np.array(chunks, np.int64)
        self.uses = np.bincount(chunk, minlength=len(known)) + np.pad(self.uses, (0, len(known) - len(self.uses)))
        bounds = np.array([0, *ends])
        totals = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(self.sizes[chunk], axis=0)])
        sizes = np.diff(totals[bounds], axis=0)
        whole = (sizes[:, 3] == np.diff(bounds)) & (np.diff(bounds) > 0)
        sizes[~whole] = 0
        groups = [";".join(map(self.groups.__getitem__, chunks[bounds[n]:bounds[n + 1]])) if ok else ""
                  for n, ok in enumerate(whole.tolist())]
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        chunk, owner = chunk[whole[owner]], owner[whole[owner]]
        where, lengths = self._links_of(chunk)
        links, uses = np.unique(np.repeat(owner, lengths) << 32 | self.pairs[where], return_counts=True)
        pair = np.fromiter(self.pair_numbers, np.int64, len(self.pair_numbers))[links & 0xFFFFFFFF]
        return sizes[:, :3], groups, links >> 32, np.column_stack([pair >> 32, pair & 0xFFFFFFFF]), uses


@lru_cache(maxsize=1)
def _worker_aligner(model_a: bytes, model_b: bytes) -> ChunkAligner:
    return ChunkAligner(model_a, model_b)


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokens of two tokenizers over every text, cut into groups that cover the same bytes.

    ``tokenizer_a`` is the path of a byte-level ``.json`` file for the
    tokenizers library, which reads a space and the text; ``tokenizer_b`` of a
    ``.model`` file for sentencepiece, which adds that space itself. Special
    strings inside texts are plain text.

    Returns ``id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs
    of overlapping tokens), ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``) and
    ``links``, an array of (``a``, ``b``, ``n``): each pair of ids linked in the
    text and how often. Null and empty texts, and texts whose tokens do not
    spell them (such as those that hold U+2581), have zeros, an empty string
    and no links. Repeated rows are aligned each by itself; an empty table gives
    an empty result.
    """
    frame = id_and_text(docs, id_col, text_col)
    context = frame.sparkSession.sparkContext
    model_a, model_b = (context.broadcast(load_model(path)[1]) for path in (tokenizer_a, tokenizer_b))
    columns = ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(model_a.value, model_b.value)
        for batch in by_bytes(batches, "text", SLICE_BYTES):
            sizes, groups, owner, pairs, uses = aligner.align(batch.column("text").to_pylist())
            bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            links = pa.StructArray.from_arrays(
                [pa.array(v.astype(np.int32)) for v in (pairs[:, 0], pairs[:, 1], uses)], ["a", "b", "n"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(sizes[:, n]) for n in range(3)),
                 pa.array(sizes[:, 0] + sizes[:, 1] - sizes[:, 2]), pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), links)], columns)

    return frame.mapInArrow(run, f"id {type_of(frame, 'id')}, n_a bigint, n_b bigint, n_groups bigint, "
                                 "n_links bigint, groups string, links array<struct<a int, b int, n int>>")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair: ``a``, ``b``, ``total`` and ``best``.

    ``best`` marks the pairs with the highest total of their ``b``, ties included.
    """
    totals = cut_lineage(aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("total")), "pairs")
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    return totals.join(most, "b").select("a", "b", "total", (F.col("total") == F.col("most")).alias("best"))


def _frequent_from(pairs: DataFrame, limit: int) -> int:
    """The least number of binary digits of ``total`` that at most ``limit`` pairs reach."""
    digits = {r[0]: r[1] for r in pairs.groupBy(F.length(F.bin("total"))).count().collect()}  # 64 rows at most
    held, least = 0, 64
    while least > 0 and held + digits.get(least, 0) <= limit:
        held += digits.get(least, 0)
        least -= 1
    return least + 1


def with_corpus_support(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Add how well the corpus supports each text's links.

    ``n_best``: links whose pair is the most frequent one of its ``b`` in the
    corpus; ``count_sum``: the corpus totals of all links, added up. The column
    ``links`` is dropped. Takes the output of ``align_tokens``, with any further
    columns but ``row``.

    Most links belong to few pairs. The most frequent pairs, at most
    ``broadcast_pairs``, are sent to all tasks; only links of rarer pairs are
    shuffled to their totals.
    """
    rows = cut_lineage(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    pairs = cut_lineage(count_pairs(rows), "pairs")
    least = _frequent_from(pairs, broadcast_pairs)
    links = rows.select("row", F.inline("links"))
    digits = F.length(F.bin("total"))
    frequent = F.broadcast(pairs.where(digits >= least))
    found = links.join(frequent, ["a", "b"])
    if not pairs.where(digits < least).isEmpty():
        rare = links.join(frequent, ["a", "b"], "left_anti").join(pairs.where(digits < least), ["a", "b"])
        found = found.unionByName(rare)
    support = found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                       F.sum(F.col("n") * F.col("total")).alias("count_sum"))
    zero = F.lit(0).cast("bigint")
    return rows.drop("links").join(support, "row", "left").drop("row").withColumns(
        {c: F.coalesce(c, zero) for c in ("n_best", "count_sum")})
