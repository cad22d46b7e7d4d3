"""Language identification with words first and character n-grams for unseen words.

A known word adds its log frequency in each language. An unseen word backs off
to the longest of its character n-grams that are known, from five characters
down to one. The language with the highest sum wins; its share after
normalisation is the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelquant.llm.batches import by_bytes, id_and_text, type_of

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNDETERMINED = "und"
MOST_LANGUAGES = 500
_REMEMBERED = 500_000


def _grams(word: str, size: int) -> list[str]:
    marked = f" {word} "
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


class Table:
    """One row of log frequencies per key, as a matrix that is cheap to send."""

    def __init__(self, keys: list[str], rows: np.ndarray) -> None:
        self.at, self.rows = dict(zip(keys, range(len(keys)))), rows

    def get(self, key: str) -> np.ndarray | None:
        at = self.at.get(key)
        return None if at is None else self.rows[at]


class Model:
    """Log frequencies per language of words and of character n-grams."""

    def __init__(self, languages: list[str], counts: list[tuple[str, int, int]], longest: int = 5) -> None:
        """``counts``: (word, index of its language, occurrences)."""
        self.languages, self.longest = languages, longest
        words, grams = Counter(), [Counter() for _ in range(longest + 1)]
        for word, language, n in counts:
            words[word, language] += n
            for size in range(1, longest + 1):
                for gram in _grams(word, size):
                    if gram != " ":
                        grams[size][gram, language] += n
        self.words = self._logs(words)
        self.grams = [self._logs(g) for g in grams]

    def _logs(self, counts: Counter) -> Table:
        keys = list(dict.fromkeys(key for key, _ in counts))
        at = dict(zip(keys, range(len(keys))))
        n = np.full((len(keys), len(self.languages)), 0.5)
        for (key, language), times in counts.items():
            n[at[key], language] += times
        return Table(keys, (np.log(n) - np.log(n.sum(axis=0) + 0.5)).astype(np.float32))

    def of_word(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is not None:
            return known
        for size in range(self.longest, 0, -1):
            found = [g for g in map(self.grams[size].get, _grams(word, size)) if g is not None]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages), np.float32)


class Judge:
    """Scores texts; the vector of every distinct word is computed once."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.vectors = np.zeros((0, len(self.model.languages)), np.float32)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        if len(self.known) > _REMEMBERED:
            self._forget()
        per_text = [WORD.findall((t or "").lower()) for t in texts]
        new = [w for w in dict.fromkeys(w for words in per_text for w in words) if w not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.vectors = np.concatenate([self.vectors, np.array([self.model.of_word(w) for w in new], np.float32)])
        names, scores = [], []
        for words in per_text:
            if not words or not self.model.languages:
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            rows = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            total = self.vectors[rows].sum(axis=0, dtype=np.float64)
            share = np.exp(total - total.max())
            best = int(np.argmax(total))
            names.append(self.model.languages[best])
            scores.append(float(share[best] / share.sum()))
        return names, scores


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows_per_language: int = 3000,
        most_words: int = 60_000) -> Model:
    """Learn word frequencies from labelled rows.

    The model is fit on a sample of about ``rows_per_language`` rows of each
    language, chosen by a hash of the text, and keeps the ``most_words`` most
    frequent pairs of word and language, which bounds its size. Rows without
    label or text are left out. Without labelled rows the model knows no
    language, and every prediction is undetermined.
    """
    rows = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang")
             .limit(MOST_LANGUAGES + 1).collect()}
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages in {lang_col}")
    languages = sorted(sizes)
    if not languages:
        return Model([], [])
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, rows_per_language / sizes[lang]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    sample = rows.where(draw < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            seen: Counter = Counter()
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                seen.update(zip(WORD.findall(text.lower()), repeat(lang)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in seen], pa.string()), pa.array([lang for _, lang in seen], pa.string()),
                 pa.array(list(seen.values()), pa.int64())], ["word", "lang", "n"])

    counts = (sample.mapInArrow(count, "word string, lang string, n bigint").groupBy("word", "lang")
              .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word", "lang").limit(most_words).collect())
    number = {lang: i for i, lang in enumerate(languages)}
    return Model(languages, [(r["word"], number[r["lang"]], r["n"]) for r in counts])


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", *more: str) -> DataFrame:
    """``id``, the columns ``more``, ``lang_pred`` and ``score`` (0 to 1) of every row.

    Texts without a letter, null and empty ones included, are ``und`` with score
    0. Ties go to the language that sorts first. Repeated rows are judged each by
    itself; an empty table gives an empty result.
    """
    frame = id_and_text(docs, id_col, text_col, *more)
    shared = frame.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(shared.value)
        for batch in by_bytes(batches, "text"):
            names, scores = judge.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[batch.column(c) for c in more], pa.array(names, pa.string()),
                 pa.array(scores, pa.float64())], ["id", *more, "lang_pred", "score"])

    extra = "".join(f"`{c}` {type_of(frame, c)}, " for c in more)
    return frame.mapInArrow(run, f"id {type_of(frame, 'id')}, {extra}lang_pred string, score double")


def keep_identified(docs: DataFrame, model: Model, text_col: str = "text", least_score: float = 0.5) -> DataFrame:
    """The documents, all columns, whose language the model can tell with ``least_score`` or more.

    Null and empty texts, and those without a letter, go. Repeated rows are judged
    each by itself; an empty table stays empty. A model without languages cannot
    reject anything, so all documents stay. Only texts are sent to Python, and only
    verdicts come back.
    """
    if not model.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def told(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        judge = Judge(shared.value)
        for texts in columns:
            keep: list[bool] = []
            for batch in by_bytes([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
                names, scores = judge.predict(batch.column("text").to_pylist())
                keep += [n != UNDETERMINED and s >= least_score for n, s in zip(names, scores)]
            yield pa.array(keep, pa.bool_())

    return docs.where(F.arrow_udf(told, "boolean")(F.col(f"`{text_col}`").cast("string")))
