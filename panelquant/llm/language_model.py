"""Score texts with a small log-bilinear language model over word units.

Every token belongs to one of 128 units: the end of a text, the most frequent
words, each a unit of its own, and classes of words with the same ending. The
model gives the probability of the next unit after two units; within a class, a
token has its share of the class's count in the training texts, and unseen
tokens share what one more occurrence would get. The product is normalised over
all tokens.

Token counts cover all training texts. Tokens above a fixed share of the corpus
are few by definition and go to every worker; all others meet their counts in a
join. The units' model is trained on the counts of all triples of units, whose
number is bounded by the number of units, with noise-contrastive estimation.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelquant.llm.batches import by_bytes, id_and_text, type_of, utf8
from panelquant.session import cut_lineage

UNITS = 128
CLASSES = 64
END = b"\n"  # no token holds white space
#: A token is frequent from this share of all tokens on; there are two million such tokens at most.
FREQUENT = 5e-7
_FLUSH = 300_000


def token_hash(token: bytes) -> int:
    """Tokens are counted under signed 64-bit hashes."""
    h = xxhash.xxh64_intdigest(token)
    return h - (1 << 64) if h >> 63 else h


def ending_class(token: bytes) -> int:
    return zlib.crc32(token[-3:]) % CLASSES


def count_tokens(texts: DataFrame) -> DataFrame:
    """``token`` (hash), ``class`` and ``c`` over the column ``text``, one end per text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            tokens = list(seen)
            return pa.RecordBatch.from_arrays(
                [pa.array(map(token_hash, tokens), pa.int64()),
                 pa.array([ending_class(t) if t != END else -1 for t in tokens], pa.int32()),
                 pa.array(seen.values(), pa.int64())], ["token", "class", "c"])

        for batch in by_bytes(batches, "text"):
            for text in utf8(batch, "text"):
                seen.update(text.lower().split())
            seen[END] += batch.num_rows
            if len(seen) > _FLUSH:
                yield rows()
                seen.clear()
        if seen:
            yield rows()

    return (texts.select("text").mapInArrow(count, "token bigint, class int, c bigint")
            .groupBy("token").agg(F.min("class").alias("class"), F.sum("c").alias("c")))


class Vocabulary:
    """Frequent tokens with counts and units, and the size of every class."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, classes: np.ndarray, class_sizes: np.ndarray) -> None:
        """``class_sizes``: tokens and distinct tokens per class, words with a unit of their own included."""
        order = np.argsort(tokens)
        self.tokens, self.counts = tokens[order], counts[order]
        classes = classes[order]
        self.end = token_hash(END)
        # Unit 0 is the end; the most frequent words follow; the classes come last.
        words = np.flatnonzero(self.tokens != self.end)
        own = words[np.lexsort((self.tokens[words], -self.counts[words]))][:UNITS - CLASSES - 1]
        self.unit = (UNITS - CLASSES + classes).astype(np.uint8)
        self.unit[self.tokens == self.end] = 0
        self.unit[own] = 1 + np.arange(len(own))
        sizes = class_sizes.astype(np.float64)
        np.subtract.at(sizes, classes[own], np.stack([self.counts[own], np.ones(len(own))], axis=1))
        #: log10 of what a class's shares are divided by.
        self.below = np.log10(sizes.sum(axis=1) + 1)

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Index of each token among the frequent ones, or -1."""
        if not len(self.tokens):
            return np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return np.where(self.tokens[at] == tokens, at, -1)


class Reader:
    """Turns texts into units, the sums known from frequent tokens, and the rare tokens left."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.hashes, self.units = np.zeros(0, np.int64), np.zeros(0, np.uint8)
        self.frequent, self.log_count, self.within = np.zeros(0, bool), np.zeros(0), np.zeros(0)

    def _learn(self, new: list[bytes]) -> None:
        v = self.vocabulary
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        hashes = np.fromiter(map(token_hash, new), np.int64, len(new))
        at = v.find(hashes)
        frequent = at >= 0
        units = np.fromiter((UNITS - CLASSES + ending_class(t) for t in new), np.uint8, len(new))
        log_count = np.zeros(len(new))
        if frequent.any():
            units[frequent] = v.unit[at[frequent]]
            log_count[frequent] = np.log10(v.counts[at[frequent]] + 1)
        in_class = units >= UNITS - CLASSES
        within = np.where(in_class, log_count, 0)
        within[in_class] -= v.below[units[in_class].astype(int) - (UNITS - CLASSES)]
        self.hashes = np.concatenate([self.hashes, hashes])
        self.units = np.concatenate([self.units, units])
        self.frequent = np.concatenate([self.frequent, frequent])
        self.log_count = np.concatenate([self.log_count, log_count])
        self.within = np.concatenate([self.within, within])

    def read(self, texts: list[bytes]) -> Iterator[tuple]:
        """Per text: tokens, frequent ones, their log counts, shares within classes, units, rare tokens and counts."""
        if len(self.numbers) > _FLUSH:
            self._forget()
        split = [text.lower().split() for text in texts]
        self._learn([t for t in dict.fromkeys([END, *(t for s in split for t in s)]) if t not in self.numbers])
        end = self.numbers[END]
        for tokens in split:
            at = np.fromiter(map(self.numbers.__getitem__, tokens), np.int64, len(tokens))
            at = np.append(at, end)
            known = self.frequent[at]
            rare, times = np.unique(at[~known], return_counts=True)
            yield (len(at), int(known.sum()), float(self.log_count[at].sum()), float(self.within[at].sum()),
                   self.units[at].tobytes(), self.hashes[rare], times)


def train(triples: np.ndarray, counts: np.ndarray, size: int = 24, steps: int = 400, noise: int = 16,
          rate: float = 0.08, seed: int = 7) -> np.ndarray:
    """Log10 probability of every unit after every two units, shape ``(UNITS ** 2, UNITS)``.

    ``triples`` are numbers ``(a * UNITS + b) * UNITS + c``. The score of ``c`` is
    the product of its vector with the sum of both context vectors, each scaled
    by its position, plus a bias. Training tells real next units from ``noise``
    times as many that are spread by their frequency. Every step weighs all
    triples by their counts, and the noise by its expected counts; nothing is
    drawn. Normalised probabilities are computed once at the end.
    """
    rng = np.random.default_rng(seed)
    share = np.bincount(triples % UNITS, counts, UNITS).astype(np.float64) + 1
    share /= share.sum()
    log_noise = np.log(noise * share).astype(np.float32)
    real = np.bincount(triples, counts, UNITS ** 3).reshape(-1, UNITS).astype(np.float64)
    real /= max(real.sum(), 1)
    both = (real + noise * real.sum(axis=1, keepdims=True) * share).astype(np.float32)
    real = real.astype(np.float32)
    p = {"context": rng.normal(0, 0.1, (UNITS, size)), "scale": np.ones((2, size)),
         "next": rng.normal(0, 0.1, (UNITS, size)), "bias": np.log(share)}
    p = {k: v.astype(np.float32) for k, v in p.items()}
    squares = {k: np.full_like(v, 1e-5) for k, v in p.items()}

    def hidden_units() -> np.ndarray:
        left, right = p["context"] * p["scale"][0], p["context"] * p["scale"][1]
        return (left[:, None] + right[None]).reshape(-1, size)

    for step in range(steps if len(triples) else 0):
        hidden = hidden_units()
        pull = hidden @ p["next"].T
        pull += p["bias"] - log_noise
        np.exp(np.negative(pull, out=pull), out=pull)
        pull += 1
        np.subtract(real, np.divide(both, pull, out=pull), out=pull)  # real units less those taken for real
        to_hidden = (pull @ p["next"]).reshape(UNITS, UNITS, size)
        to_left, to_right = to_hidden.sum(axis=1), to_hidden.sum(axis=0)
        slope = {"context": to_left * p["scale"][0] + to_right * p["scale"][1],
                 "scale": np.stack([(to_left * p["context"]).sum(0), (to_right * p["context"]).sum(0)]),
                 "next": pull.T @ hidden, "bias": pull.sum(0)}
        for k, g in slope.items():
            squares[k] = 0.99 * squares[k] + 0.01 * g * g
            p[k] += np.float32(rate * (1 - step / steps)) * g / np.sqrt(squares[k] + 1e-12)
    scores = (hidden_units() @ p["next"].T + p["bias"]).astype(np.float64)
    scores -= scores.max(axis=1, keepdims=True)
    return ((scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32)


def _triples(units: bytes) -> np.ndarray:
    u = np.concatenate([[0, 0], np.frombuffer(units, np.uint8)]).astype(np.int64)
    return (u[:-2] * UNITS + u[1:-1]) * UNITS + u[2:]


def _count_triples(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All triples of units with their counts; at most ``UNITS ** 3`` of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(UNITS ** 3, np.int64)
        for batch in by_bytes(batches, "units"):
            total += np.bincount(np.concatenate([_triples(u) for u in batch.column("units").to_pylist()]),
                                 minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["triple", "n"])

    found = (rows.select("units").mapInArrow(count, "triple bigint, n bigint").groupBy("triple")
             .agg(F.sum("n").alias("n")).toArrow())
    triples, counts = found["triple"].to_numpy(), found["n"].to_numpy()
    order = np.argsort(triples)
    return triples[order], counts[order]


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                held_out_col: str = "held_out") -> DataFrame:
    """Log10 probabilities of every text; rows with ``held_out_col`` true are not learned from.

    Returns one row per input row: ``id``, ``held_out``, ``n_tokens`` (words and
    one end), ``n_known`` (tokens that occur in the training texts),
    ``train_tokens``, ``base_score`` (add-one unigram model) and ``score`` (the
    log-bilinear model). Null and empty texts consist of their end. Repeated rows
    are scored each by itself. Without training texts every token is unseen.
    """
    frame = id_and_text(docs, id_col, text_col, held_out_col).withColumnRenamed(held_out_col, "held_out")
    spark = frame.sparkSession
    counts = cut_lineage(count_tokens(frame.where("not held_out")), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    by_class = np.zeros((CLASSES, 2))
    for r in counts.where("class >= 0").groupBy("class").agg(F.sum("c").alias("n"), F.count("*").alias("v")).collect():
        by_class[r["class"]] = r["n"], r["v"]
    top = counts.where(F.col("c") >= FREQUENT * total).toArrow()
    vocabulary = spark.sparkContext.broadcast(Vocabulary(
        top["token"].to_numpy(), top["c"].to_numpy(), np.maximum(top["class"].to_numpy(), 0), by_class))
    id_type = type_of(frame, "id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(vocabulary.value)
        for batch in by_bytes(batches, "text"):
            n, known, logs, within, units, rare, times = zip(*reader.read(utf8(batch, "text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), pa.array(n, pa.int64()), pa.array(known, pa.int64()),
                 pa.array(logs, pa.float64()), pa.array(within, pa.float64()), pa.array(units, pa.binary()),
                 pa.array(rare, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))],
                ["id", "held_out", "n_tokens", "known", "log_counts", "within", "units", "rare", "times"])

    texts = frame.mapInArrow(read, f"id {id_type}, held_out boolean, n_tokens bigint, known bigint, log_counts double, "
                                   "within double, units binary, rare array<bigint>, times array<bigint>")
    texts = cut_lineage(texts.withColumn("row", F.monotonically_increasing_id()), "text-units")
    model = spark.sparkContext.broadcast(train(*_count_triples(texts.where("not held_out"))))

    @F.pandas_udf("double")
    def unit_score(units):
        table = model.value.ravel()
        return units.map(lambda u: float(table[_triples(u)].sum(dtype=np.float64)))

    rare = texts.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select(
        "row", F.col("r.rare").alias("token"), F.col("r.times").alias("times"))
    sums = rare.join(counts.where(F.col("c") < FREQUENT * total).select("token", "c"), "token").groupBy("row").agg(
        F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("c") + 1)).alias("rare_logs"))
    below = F.lit(float(np.log10(total + distinct + 1)))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return texts.select("row", "id", "held_out", "n_tokens", "known", "log_counts", "within",
                        unit_score("units").alias("units")).join(sums, "row", "left").select(
        "id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") + rare_logs - F.col("n_tokens") * below).alias("base_score"),
        (F.col("units") + F.col("within") + rare_logs).alias("score"))
