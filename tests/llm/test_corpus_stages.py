"""Filters of whole tables: columns with unlucky names, tables without labels, all stages in a row."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from panelquant.llm import language, lines

ENGLISH = "the cat sat on the mat and looked at the moon"
GERMAN = "die Katze sitzt auf der Matte und schaut den Mond an"


def test_only_told_languages_stay(spark):
    schema = "doc_id long, text string, lang string, score double"
    rows = [(1, ENGLISH, "en", 0.1), (2, GERMAN, "de", 0.2), (2, GERMAN, "de", 0.2), (3, None, "en", None), (4, "", None, None),
            (5, "12 34", None, None), (6, ENGLISH * 2000, None, None)]
    docs = spark.createDataFrame(rows, schema)
    kept = language.keep_identified(docs, language.fit(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 2, 6]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language.keep_identified(unlabelled, language.fit(unlabelled)).count() == len(rows)
    assert language.keep_identified(docs.limit(0), language.fit(docs)).count() == 0


def test_lines_of_a_table_with_clashing_columns(spark):
    line = "one line of words that stands in both documents"
    docs = spark.createDataFrame([(1, line, 7), (2, f"{line}\nand another line that is only here", 8)],
                                 "doc_id long, text string, _line_dropped int").withColumn("dropped", F.lit(1)).withColumn("id", F.lit(0))
    out = {r["doc_id"]: r for r in lines.drop_repeated_lines(docs).collect()}
    assert out[1]["text"] == line and out[2]["text"] == "and another line that is only here"
    assert (out[2]["_line_dropped"], out[2]["dropped"], out[2]["id"]) == (8, 1, 0)


def test_all_stages(spark, tiny_dir):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    packed = corpus_pipeline.run(spark, tiny_dir)
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    ids = packed.select(packed.columns[0]).distinct()
    assert 0 < ids.count() < docs.count()
