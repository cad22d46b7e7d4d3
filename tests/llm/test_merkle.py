"""The dataset manifest against hash trees built with hashlib."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from panelquant.llm import merkle

SCHEMA = "doc_id int, source string, text string, tree string, digest int"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_hash(*nodes[n:n + 16]) for n in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.mark.parametrize("sizes", [{"b": 300, None: 17, "é": 1, "": 16}, {"one": 40}, {"alone": 1},
                                   {f"s{n:02}": 2 for n in range(20)}])
def test_roots_proofs_and_changed_rows(spark, sizes):
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            rows.append((n, source, None if n % 7 == 3 else "" if n % 7 == 4 else f"Text {n} é", "clash", 1))
            n += 1
    rows.append(rows[0])  # a repeated row is a leaf of its own
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    changed = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = merkle.prove(docs, [F.col("doc_id"), F.col("text")], [F.col("doc_id"), changed]).collect()
    assert sorted(r["id"] for r in got) == sorted(r[0] for r in rows)
    trees = {s: _root([_leaf(r[0], r[2]) for r in sorted(rows, key=lambda r: r[0]) if r[1] == s]) for s in sizes}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    root = bytes.fromhex(_root([trees[s] for s in order]))
    text, source = {r[0]: r[2] for r in rows}, {r[0]: r[1] for r in rows}
    for r in got:
        now = text[r["id"]]
        claim = _leaf(r["id"], now.lower() if now and r["id"] % 3 == 0 else now)
        assert (r["leaf"].hex(), r["subroot"].hex(), r["root"]) == (
            _leaf(r["id"], now), trees[source[r["id"]]], root)
        assert merkle.root_from_proof(bytes(r["leaf"]), bytes(r["proof"]), r["places"]) == root
        assert merkle.root_from_proof(bytes.fromhex(claim), bytes(r["proof"]), r["places"]) == r["folded_root"]
        assert (r["folded_root"] == root) == (claim == r["leaf"].hex())


def test_empty_table(spark):
    assert merkle.prove(spark.createDataFrame([], SCHEMA), [F.col("text")]).count() == 0
