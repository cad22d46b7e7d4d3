"""Allow or block pages by their URLs: rules first, then a classifier.

Rules name a host, with all its subdomains, and the start of a path. Pages that
no rule fits are judged by multinomial naive Bayes over the words of host and
path. It learns from all pages: those with a word of an unwanted topic in host
or path stand for the blocked ones, and their other words count as well from
then on. Host names run words together; a unigram model of the words in the
pages' own text splits them at the most probable places.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelquant.functions.tables import literal_table
from panelquant.llm.batches import by_bytes, utf8
from panelquant.session import cut_lineage

LONGEST_WORD = 20
#: Words are counted under this many hashed features, which bounds the model.
FEATURES = 1 << 16
#: Words of topics that a training corpus leaves out: adult content, gambling, pills, spam, advertising.
UNWANTED = ("adult", "porn", "sex", "xxx", "escort", "casino", "poker", "bet", "bets", "betting", "gambling", "jackpot",
            "pills", "viagra", "cialis", "spam", "warez", "ads", "clickbait", "malware", "phishing")
#: An unwanted word counts like one seen this often when names are split.
UNWANTED_COUNT = 100
_TAG = re.compile(rb"<[^>]*>")
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 else 32 for b in range(256))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER), F.regexp_extract(url, parts, 2)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or nulls. ``rules``: (verdict, ``host/path``)."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def word_counts(pages: DataFrame, html_col: str, unwanted: Sequence[str]) -> DataFrame:
    """``word`` and ``n``: how often each ASCII word stands in the pages outside tags, unwanted words added."""
    frame = pages.select(F.col(f"`{html_col}`").cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            seen: Counter = Counter()
            for text in utf8(batch, "text"):
                seen.update(_TAG.sub(b" ", text).translate(_LETTERS).split())
            words = [w for w in seen if len(w) <= LONGEST_WORD]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()),
                                              pa.array([seen[w] for w in words], pa.int64())], ["word", "n"])

    added = literal_table(pages.sparkSession, [(w, UNWANTED_COUNT) for w in unwanted], "word string, n bigint")
    return frame.mapInArrow(count, "word string, n bigint").unionAll(added).groupBy("word").agg(F.sum("n").alias("n"))


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable words of a name; unknown stretches get rarer with their length."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            n = counts.get(name[start:end])
            chance = math.log(n) if n else math.log(0.1) - (end - start) * math.log(10)
            options.append((best[start][0] + chance - math.log(total), -(end - start), start))
        score, _, start = max(options)
        best.append((score, start))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def host_words(hosts: DataFrame, words: DataFrame) -> DataFrame:
    """``host`` and its ``words``: the names between dots, hyphens and digits, each split.

    A name meets the counts of its own substrings only, so no task holds the
    whole word list.
    """
    total = max(1, words.agg(F.sum("n")).first()[0] or 0)
    names = hosts.select("host", F.explode(F.array_distinct(F.regexp_extract_all("host", F.lit("[a-z]+"), 0))).alias("name"))
    distinct = names.select("name").distinct()
    parts = distinct.select("name", F.explode(F.expr(
        f"flatten(transform(sequence(1, length(name)), i -> transform(sequence(1, least({LONGEST_WORD}, "
        "length(name) - i + 1)), n -> substring(name, i, n))))")).alias("word")).distinct()
    known = parts.join(words, "word").groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [split_name(name, {k["word"]: k["n"] for k in known or ()}, total)
                     for name, known in zip(batch.column("name").to_pylist(), batch.column("known").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(found, pa.list_(pa.string()))],
                                             ["name", "words"])

    pieces = distinct.join(known, "name", "left").mapInArrow(split, "name string, words array<string>")
    return names.join(pieces, "name").groupBy("host").agg(
        F.array_sort(F.flatten(F.collect_list("words"))).alias("words"))


def _weights(judged: DataFrame) -> np.ndarray | None:
    """Log odds of blocking for every feature, the prior last; None if one side has no page."""
    pages = {r["blocked"]: r["count"] for r in judged.groupBy("blocked").count().collect()}
    if len(pages) < 2:
        return None
    counts = np.full((2, FEATURES), 0.01)  # few features have ever been seen, so unseen ones get little
    for row in judged.select("blocked", F.explode("features").alias("f")).groupBy("f").agg(
            F.count_if("blocked").alias("block"), F.count_if(~F.col("blocked")).alias("allow")).collect():
        counts[:, row["f"]] += row["allow"], row["block"]
    logs = np.log(counts / counts.sum(axis=1, keepdims=True))
    return np.append(logs[1] - logs[0], math.log(pages[True] / pages[False]))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """Verdict on the URL of every page.

    Returns one row per input row: ``id``, ``host``, ``path``, ``rule`` (null if
    none fits), ``verdict`` (``allow`` or ``block``), ``host_words`` and
    ``log_odds`` of blocking (null where a rule decides). Where no page has an
    unwanted word, or every page has one, nothing can be learned, and pages
    without a rule are allowed. So are URLs without any word. Repeated rows are
    judged each by itself.
    """
    host, path = host_and_path(F.col(f"`{url_col}`").cast("string"))
    parsed = pages.select(F.col(f"`{id_col}`").alias("id"), host.alias("host"), path.alias("path"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    parsed = parsed.withColumns({"rule": rule, "ruled": verdict})
    words = cut_lineage(word_counts(pages, html_col, unwanted), "page-words")
    split = cut_lineage(host_words(parsed.select("host").distinct(), words), "host-words")
    in_path = F.transform(F.regexp_extract_all(F.lower("path"), F.lit("[a-z]+|[0-9]+"), 0),
                          lambda w: F.when(w.rlike("^[0-9]"), F.concat(F.lit("digits "), F.length(w))).otherwise(w))
    seen = F.concat(F.coalesce("words", F.array().cast("array<string>")), in_path)
    table = cut_lineage(parsed.join(split, "host", "left").withColumns({
        "features": F.transform(seen, lambda w: F.pmod(F.xxhash64(w), F.lit(FEATURES)).cast("int")),
        "blocked": F.arrays_overlap(seen, F.array(*map(F.lit, unwanted)))}), "page-features")
    weights = _weights(table.select("blocked", "features"))
    if weights is None:
        odds = table.withColumn("log_odds", F.lit(0.0))
    else:
        shared = pages.sparkSession.sparkContext.broadcast(weights)

        @F.pandas_udf("double")
        def log_odds(features):
            w = shared.value
            return features.map(lambda f: float(w[f].sum() + w[-1]) if len(f) else 0.0)

        odds = table.withColumn("log_odds", log_odds("features"))
    judged = F.coalesce("ruled", F.when(F.col("log_odds") > 0, "block").otherwise("allow"))
    return odds.select("id", "host", "path", "rule", judged.alias("verdict"), F.col("words").alias("host_words"),
                       F.when(F.col("rule").isNull(), F.col("log_odds")).alias("log_odds"))
