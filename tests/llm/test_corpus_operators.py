"""The corpus operators on small rows made up here, against brute-force versions.

``ODD`` holds the shapes that every operator must take: null and empty texts,
texts without words, a very long text, repeated rows and a column whose name
clashes with names that the operators use themselves.
"""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from panelquant.llm import (decontaminate, language, language_model, licenses, lines, neighbours, packing, simhash,
                            tokens, urls)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string"
WORDS = "river stone light green table quiet window paper north garden silver music".split()


def _text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


ODD = [None, "", "  \n ", "...", _text(1, 40), _text(1, 40), _text(1, 40).upper(), _text(1, 39), "x", _text(2, 30000),
       "été  çà\n\n  <|endoftext|> it's 12,5", "a\x00b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 == 0 else "en", "s", 1, "clash") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def _components(names, linked):
    parent = {n: n for n in names}
    for a in names:
        for b in names:
            if a < b and linked(a, b):
                old, new = sorted((parent[a], parent[b]), reverse=True)
                parent = {k: new if v == old else v for k, v in parent.items()}
    return parent


def _print_of(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_fingerprints_and_groups(docs, empty):
    small = docs.where("doc_id <> 9")
    found = {r["id"]: r for r in simhash.near_duplicates(small).collect()}
    prints = {i: _print_of(t) for i, t in enumerate(ODD) if i != 9}
    assert {i: r["fingerprint"] % 2**64 for i, r in found.items()} == prints
    want = _components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r["component"] for i, r in found.items()} == want
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("crowd", [64, 1])
def test_fingerprint_links_lose_no_connection(spark, crowd):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(6)}
    for v in list(values):
        for _ in range(12):
            values.add(v := v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    signed = sorted(v - 2**64 if v >> 63 else v for v in values)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), 2, crowd)
    pairs = {frozenset(r) for r in links.collect()}
    near = lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2
    assert all(near(*p) for p in pairs if len(p) == 2)
    assert _components(signed, lambda a, b: frozenset((a, b)) in pairs) == _components(signed, near)


def test_one_row_of_every_near_duplicate_group_stays(spark):
    a, b, c, d = (_text(seed, 40) for seed in (21, 22, 23, 24))
    rows = [(1, a), (1, a), (2, a), (None, a), (3, b), (2, b), (2, c), (None, d), (None, d)]
    found = simhash.keep_first(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    assert Counter(map(tuple, found.collect())) == Counter([(1, a), (2, b), (2, c), (None, d)])


def test_passages_equal_brute_force():
    rng = random.Random(1)
    for _ in range(100):
        line = lambda n: " ".join(rng.choice("abcd") for _ in range(n))
        items = [(str(i), line(rng.choice([0, 2, 5, 9]))) for i in range(4)]
        texts = [line(rng.choice([0, 1, 5, 40])) for _ in range(4)]
        counts, spans, names = decontaminate.Phrases(items, 4).search([t.encode() for t in texts])
        for text, n, got, found in zip(texts, counts, spans, names):
            words, hit, want = text.split(), set(), set()
            for name, item in items:
                w = item.split()
                size = min(4, len(w))
                for i in range(len(w) - size + 1 if w else 0):
                    for j in range(len(words) - size + 1):
                        if words[j:j + size] == w[i:i + size]:
                            hit |= set(range(j, j + size))
                            want.add(name)
            assert (n, found) == (len(words), sorted(want))
            assert {i for a, b in got for i in range(a, b)} == hit


def test_passages_are_cut_and_other_texts_stay(spark, docs, empty):
    passage = _text(8, 25)
    bench = spark.createDataFrame([(1, passage), (2, None), (3, ""), (None, "x")], "item_id bigint, text string")
    mixed = docs.unionByName(docs.limit(1).selectExpr(
        "99L doc_id", f"'start of it. {passage}! end of it' text", "lang", "source", "n_chars", "id"))
    out = {r["doc_id"]: r["text"] for r in decontaminate.remove_passages(mixed, bench).collect()}
    assert out.pop(99) == "start of it. ! end of it"
    assert out == dict(enumerate(ODD))
    found = {r["id"]: r for r in decontaminate.find_passages(mixed, bench).collect()}
    assert found[99]["items"] == ["1"] and found[99]["spans"] == [(3, 28)] and found[0]["n_words"] == 0
    assert decontaminate.find_passages(empty, bench).count() == 0


def test_languages(spark, docs, empty):
    french = "le chat est sur la table et il dort dans le jardin".split()
    rows = [(i, " ".join(random.Random(i).choices(french if i % 2 else WORDS, k=20)), "fr" if i % 2 else "en")
            for i in range(60)]
    model = language.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    names, scores = language.Judge(model).predict(["le jardin dort", "quiet stones", "", None, "123 !"])
    assert names == ["fr", "en", "und", "und", "und"] and scores[0] > 0.9 and scores[2] == 0
    assert language.identify(docs, model).count() == len(ODD) + 1
    assert language.identify(empty, model).count() == 0
    assert {r["lang_pred"] for r in language.identify(docs, language.fit(empty)).collect()} == {"und"}


def test_token_counts_and_packing(docs, empty, tokenizer):
    import tokenizers

    library = tokenizers.Tokenizer.from_file(tokenizer)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in ODD]
    counts = {r["id"]: (r["n_bytes"], r["n_tokens"]) for r in tokens.token_counts(docs, tokenizer).collect()}
    assert counts == {i: (len((t or "").encode()), len(x)) for i, (t, x) in enumerate(zip(ODD, ids))}
    pieces = packing.pack(docs.where("doc_id <> 4"), tokenizer, window=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        by_doc[p["id"]].append((p["start"], np.frombuffer(p["ids"], "<u4").tolist()))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    assert {d: [i for _, x in sorted(ps) for i in x] for d, ps in by_doc.items()} == {
        i: [*x, 1] for i, x in enumerate(ids) if i != 4}
    for parts in by_sequence.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert packing.pack(empty, tokenizer).count() == tokens.token_counts(empty, tokenizer).count() == 0


def test_embedding_groups_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(60, 16))
    x = np.concatenate([base, base[:20] + rng.normal(0, 0.05, (20, 16)), base[0] + rng.normal(0, 0.2, (70, 16)), base[5:7]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [1.0, None] * 8), (903, [float("nan")] * 16), (904, [1.0] * 3)]
    found = {r["id"]: r for r in neighbours.near_duplicates(
        spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    true, got = near.sum() - len(x), sum(found[i]["n_links"] for i in range(len(x)))
    assert 0.95 * true <= got <= true
    assert all(found[i]["n_links"] == 0 and found[i]["component"] == i for i, _ in odd)
    assert found[150]["component"] == found[5]["component"] == 5


def test_rare_embedding_links_are_all_found(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(6000, 32))
    x[3000:3040] = x[:40] + rng.normal(0, 0.4, (40, 32))
    x[5000:5040] = x[:40]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = {r["id"]: (r["n_links"], r["component"]) for r in neighbours.near_duplicates(rows, rounds=0).collect()}
    assert found == {i: (near[i].sum() - 1, near[i].argmax()) for i in range(len(x))}


def test_embeddings_of_every_length_are_searched(spark):
    rng = np.random.default_rng(2)
    rows = []
    for size in (8, 24):
        x = rng.normal(size=(200, size))
        near = neighbours.turned(x[:20], np.full(20, 0.93))
        rows += [(len(rows) + i, v.tolist()) for i, v in enumerate(np.concatenate([x, near]))]
    unit = [np.array(v) / np.linalg.norm(v) for _, v in rows]
    linked = lambda a, b: len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.9
    found = neighbours.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert {r["id"]: r["component"] for r in found} == _components(range(len(rows)), linked)


def test_links_between_crowded_groups_are_found(spark):
    # Lists of ten are full of vectors of their own group, though all of the other group are linked as well.
    rng = np.random.default_rng(3)
    a = rng.normal(size=(1, 32))
    centres = np.concatenate([a / np.linalg.norm(a), neighbours.turned(a, np.array([0.95]))])
    x = np.repeat(centres, 300, axis=0) + rng.normal(0, 0.002, (600, 32))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    assert {(r["n_links"], r["component"]) for r in neighbours.near_duplicates(rows).collect()} == {(599, 0)}


def _edit_distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("similarity", [0.8, 0.6])
def test_alike_lines_of_every_length_are_linked(spark, similarity):
    rng = random.Random(4)
    vocabulary = [f"{rng.choice(WORDS)}{i}" for i in range(200)]
    texts = []
    for n in [5, 6, 9, 10, 14, 20, 40, 100] * 3:
        line = rng.choices(vocabulary, k=n)
        texts.append(line)
        for edits in {1, n // 10, n // 5, n // 4}:
            near = list(line)
            for _ in range(edits):
                at = rng.randrange(len(near))
                near[at:at + 1] = rng.choice([[], ["new"], ["new", near[at]]])
            texts.append(near)
    texts = [list(t) for t in sorted({tuple(t) for t in texts if len(t) >= 5})]
    want = _components(range(len(texts)), lambda a, b: _edit_distance(texts[a], texts[b]) <= (1 - similarity) * max(
        len(texts[a]), len(texts[b])) + 1e-9)
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    kept = {r["doc_id"] for r in lines.drop_repeated_lines(rows, similarity=similarity).collect()}
    assert kept == set(want.values())


def test_very_long_lines_are_compared(spark):
    words = _text(6, 17000).split()
    near = [*words[:50], "changed", *words[52:9000], "added", *words[9000:]]
    rows = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near))], "doc_id bigint, text string")
    assert [r["doc_id"] for r in lines.drop_repeated_lines(rows).collect()] == [1]


def test_repeated_lines(spark, docs, empty):
    line = _text(3, 60)
    near = line.replace(line.split()[10], "changed", 1)
    rows = [(1, f"{line}\nonly here one two three"), (2, f"Another line of its own\n{line.upper()}!"), (3, line), (4, near), (5, None)]
    small = spark.createDataFrame(rows, "doc_id bigint, text string")
    out = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(small).collect()}
    assert out == {1: rows[0][1], 2: "Another line of its own", 5: None}
    kept = {r["doc_id"] for r in lines.drop_repeated_lines(docs).collect()}
    assert kept == set(range(len(ODD))) - {5, 6, 7}
    assert lines.line_report(empty).count() == 0


def test_license_notices(docs, empty):
    text = b" under the mit license and under teh mit license or apache license version 2 "
    found = licenses.notices_in(text, [licenses.Notice(p, name) for p, name in licenses.NOTICES.items()])
    assert [(f[0], f[3] > 0) for f in found] == [("mit", False), ("mit", True), ("apache-2", False)]
    rows = licenses.find_notices(docs).collect()
    assert len(rows) == len(ODD) + 1 and not any(r["notices"] for r in rows)
    assert licenses.find_notices(empty).count() == 0


def test_misspelled_notice_before_an_exact_one_is_found():
    # The misspelled notice is made up for the test.
    text = b" creative comons attribution creative commons attribution creative commns atribution "
    found = licenses.notices_in(text, [licenses.Notice("creative commons attribution", "cc-by")])
    assert [(text[a:b], errors) for _, a, b, errors in found] == [
        (b"creative comons attribution", 1), (b"creative commons attribution", 0), (b"creative commns atribution", 2)]


def test_seeds_miss_no_misspelled_notice():
    # The misspelled notices are made up for the test. Brute force matches the whole phrase at every place.
    rng = random.Random(9)
    for phrase in licenses.NOTICES:
        notice = licenses.Notice(phrase, "label")
        for edits in [*range(notice.errors + 3)] * 5:
            near = list(phrase)
            for _ in range(edits):
                at = rng.randrange(len(near))
                near[at:at + 1] = rng.choice([[], ["q"], [near[at], "q"]])
            line = f" before {''.join(near)} after "
            assert bool(notice.near_places(line.encode())) == bool(notice.pattern.search(line)), line


def test_notices_are_placed_by_word(spark):
    text = 'Ünder, the - "Eclipse Public License"; see SPDX-License-Identifier'
    row = licenses.find_notices(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert row["n_words"] == 9
    assert [(n["label"], n["start"], n["stop"], n["errors"]) for n in row["notices"]] == [("epl", 2, 5, 0), ("spdx", 6, 9, 0)]


def test_url_verdicts(spark):
    hosts = ["casinowin.example.com", "quietriver.example.com", "a.B.net", "b.org"]
    rows = [(i, f"https://{h}/en/{i}?q#x", f"<p class='casino'>{_text(i, 30)} win</p>") for i, h in enumerate(hosts * 5)]
    rows += [(90, None, None), (91, "no scheme", ""), (92, "x://b.org", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r["id"]: r for r in urls.judge_urls(pages, [("block", "net/"), ("allow", "b.net/en/")]).collect()}
    assert found[0]["verdict"] == "block" and set(found[0]["host_words"]) == {"casino", "win", "example", "com"}
    assert found[1]["verdict"] == "allow" and {"quiet", "river"} <= set(found[1]["host_words"])
    assert (found[2]["host"], found[2]["path"], found[2]["rule"]) == ("a.b.net", "/en/2", "b.net/en/")
    assert (found[90]["host"], found[91]["path"], found[92]["host"], found[92]["path"]) == ("", "", "b.org", "")
    assert urls.judge_urls(pages.limit(0), [("block", "net/")]).count() == 0


def test_text_scores(spark, docs, empty):
    held = docs.where("doc_id <> 4").selectExpr("*", "doc_id % 4 = 1 held_out")
    split = [(t or "").encode().lower().split() + [b"\n"] for t in ODD]
    known = Counter(w for i, s in enumerate(split) if i % 4 != 1 and i != 4 for w in s)
    total = sum(known.values())
    rows = language_model.score_texts(held).collect()
    assert len(rows) == len(ODD) - 1
    for r in rows:
        words = split[r["id"]]
        want = sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in words)
        assert r["base_score"] == pytest.approx(want, rel=1e-9) and r["score"] < 0
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in known for w in words), total)
    assert language_model.score_texts(empty.selectExpr("*", "true held_out")).count() == 0


def test_unit_model_is_normalised_and_learns():
    u = language_model.UNITS
    triples = np.array([(1 * u + 2) * u + 3, (2 * u + 3) * u + 1])
    table = language_model.train(triples, np.array([50, 50]), steps=300)
    assert np.allclose((10.0 ** table).sum(axis=1), 1, atol=1e-3)
    assert table[1 * u + 2, 3] > table[1 * u + 2, 1]


def test_unit_model_rests_on_all_counts():
    rng = np.random.default_rng(3)
    triples = np.unique(rng.integers(0, language_model.UNITS ** 3, 5000))
    counts = rng.integers(1, 1000, len(triples))
    table = language_model.train(triples, counts, steps=20)
    # nothing is drawn, so neither the order of the triples nor one count given in two parts matters
    parts = np.concatenate([counts[::-1] - 1, np.ones(len(counts), np.int64)])
    assert np.allclose(table, language_model.train(np.concatenate([triples[::-1], triples]), parts, steps=20), atol=1e-4)
