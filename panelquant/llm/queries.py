"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, data_dir)`` and returns one row per input row of
the table it reads, whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelquant.llm import (alignment, decontaminate, language, language_model, licenses, lines, neighbours, packing,
                            simhash, tokens, urls)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(n: int) -> Column:
    """Fold of a document by its id, 0 to ``n - 1``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most two differing bits."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), width=3, distance=2)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    counts = tokens.token_counts(_table(spark, data_dir, "documents"), _tokenizer(), limit=1024)
    return counts.withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 2,048 tokens, one row per piece with its ids' checksum."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), _tokenizer(), window=2048, end_id=1)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a ten-word passage of a benchmark item, and which items."""
    found = decontaminate.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(F.col("id").alias("doc_id"), "n_words", hit.alias("n_hit"),
                        F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _fold(4) == 2)
    model = language.fit(docs.where(~F.col("held_out")))
    found = language.identify(docs, model, "doc_id", "text", "held_out")
    return found.select(F.col("id").alias("doc_id"), "held_out", "lang_pred", "score")


#: Phrases whose exact places the licence report counts.
COUNTED_LABELS = ("mit", "apache-2", "cc-by-nc")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: exact places of the counted ones, and labels of all found."""
    found = licenses.find_notices(_table(spark, data_dir, "documents"))
    exact = F.filter("notices", lambda n: (n["errors"] == 0) & n["label"].isin(*COUNTED_LABELS))

    def labels(notices: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))))

    return found.withColumn("exact", exact).select(
        F.col("id").alias("doc_id"), "n_words", F.size("exact").cast("bigint").alias("n_base"),
        F.array_min("exact.start").alias("first_word"), F.array_max("exact.start").alias("last_word"),
        labels(F.col("exact")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.likeness"), F.lit(0.0)).alias("score"))


#: Decisions on parts of the web: a host with its subdomains, and the start of a path.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    judged = urls.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)
    return judged.withColumnRenamed("id", "page_id")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _fold(7) == 2)
    return language_model.score_texts(docs).withColumnRenamed("id", "doc_id")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding at a cosine of 0.9."""
    groups = neighbours.near_duplicates(_table(spark, data_dir, "embeddings"), threshold=0.9)
    return groups.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                         F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that repeat across the corpus, exactly or nearly."""
    report = lines.line_report(_table(spark, data_dir, "documents"))
    return report.select(F.col("id").alias("doc_id"), "n_lines", F.size("dropped").alias("n_dropped"), "dropped")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of two tokenizers over every document, aligned, and how well the corpus supports their links."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_tokens(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                     os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    supported = alignment.with_corpus_support(aligned.withColumn("groups", digest))
    return supported.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                            F.col("groups").alias("groups_sha256"))
