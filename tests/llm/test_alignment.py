"""Token alignment against a brute-force version that decodes every token."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
import tokenizers

from panelquant.llm import alignment

ODD = [None, "", "  ", "a▁b c", "x\x00y <s> <|endoftext|> q", "💩💩 한국어 é ﬁ", "\t\tq  a \n b ", "…«été»  çà\r\n",
       "　a b\x1cc d\x85 e\xa0f g", "the river the stone", "the river the stone"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _byte_of() -> dict[str, int]:
    """Byte-level vocabularies spell bytes that don't print as letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(rest)}


def _brute(text, a, b):
    if not text:
        return 0, 0, 0, "", Counter()
    found, ids_b, byte_of = a.encode(" " + text, add_special_tokens=False), b.encode(text), _byte_of()
    parts_a = [bytes(map(byte_of.__getitem__, t)) for t in found.tokens]
    parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in ids_b]
    if not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
        return 0, 0, 0, "", Counter()
    ends = [list(accumulate(map(len, parts))) for parts in (parts_a, parts_b)]
    cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
    groups = ["|".join(",".join(str(i) for i, e in zip(ids, ends[n]) if start < e <= stop)
                       for n, ids in enumerate((found.ids, ids_b))) for start, stop in zip(cuts, cuts[1:])]
    links = Counter((i, j) for i, p, e in zip(found.ids, parts_a, ends[0]) for j, q, f in zip(ids_b, parts_b, ends[1])
                    if max(e - len(p), f - len(q)) < min(e, f))
    return len(found.ids), len(ids_b), len(groups), ";".join(groups), links


@pytest.mark.parametrize("broadcast_pairs", [1 << 19, 8])
def test_alignment_and_corpus_support(spark, paths, broadcast_pairs):
    rnd = random.Random(3)
    texts = ODD + ["".join(rnd.choices(" ab é💩한\n\t.,1's½<>", k=rnd.randint(1, 60))) for _ in range(60)]
    docs = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(texts)], "doc_id int, text string, row string")
    a, b = tokenizers.Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    want = [_brute(t, a, b) for t in texts]
    total = sum((w[4] for w in want), Counter())
    most = {}
    for (_, j), n in total.items():
        most[j] = max(n, most.get(j, 0))
    found = alignment.with_corpus_support(alignment.align_tokens(docs.repartition(3), *paths), broadcast_pairs)
    got = {r["id"]: (r["n_a"], r["n_b"], r["n_groups"], r["groups"], r["n_links"], r["n_best"], r["count_sum"])
           for r in found.collect()}
    assert got == {n: (*w[:4], sum(w[4].values()), sum(k for p, k in w[4].items() if total[p] == most[p[1]]),
                       sum(k * total[p] for p, k in w[4].items())) for n, w in enumerate(want)}


def test_empty_table(spark, paths):
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert alignment.with_corpus_support(alignment.align_tokens(empty, *paths)).count() == 0
