"""Chat formatting: exact round trips of turns with text, images, sounds and documents."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from panelquant.llm import chat

TEMPLATE = chat.ChatTemplate()


def _part(kind, text=None, ref=None, **sizes):
    return {"kind": kind, "text": text, "ref": ref, "width": None, "height": None, "seconds": None, "pages": None,
            **sizes}


# Made-up turns out of pieces of control strings, which must not turn into any.
NOISE = st.lists(st.sampled_from([*TEMPLATE.controls, "<", "</", "s>", "\\", "[", "INST]", "<|", "|>", "ok", "é", " "]),
                 max_size=9).map("".join)
PARTS = st.lists(st.one_of(st.builds(lambda t: _part("text", t), NOISE),
                           st.sampled_from([_part("image", ref="a.png", width=57, height=28), _part("audio", ref="b")])),
                 max_size=5)


def _merged(parts):
    """Parts as they come back: neighbouring texts as one, empty texts gone."""
    out = []
    for p in parts:
        if p["kind"] == "text" and out and out[-1][0] == "text":
            out[-1] = ("text", out[-1][1] + p["text"], None)
        else:
            out.append((p["kind"], p["text"], p["ref"]))
    return [p for p in out if p[1] != ""]


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "</s>"]), PARTS), max_size=4))
def test_any_turns_come_back(turns):
    text, trained, attached = chat.PartFlattener(TEMPLATE).conversation([{"role": r, "parts": p} for r, p in turns])
    back = chat.parse_conversation(text, attached, TEMPLATE)
    plain = [(t["role"], [tuple(p.values()) for p in t["parts"]]) for t in back]
    merged = []
    for role, parts in turns:
        found = _merged(parts)
        merged.append((role, found))
    assert [r for r, _ in plain] == [r for r, _ in merged]
    assert ["".join(p[1] or "\0" for p in parts) for _, parts in plain] == [
        "".join(p[1] or "\0" for p in parts) for _, parts in merged]
    assert text.count(TEMPLATE.close) == len(turns)
    _, unescape = TEMPLATE.codec()
    assert "".join(unescape(text[s["start"]:s["stop"]]) for s in trained) == "".join(
        p["text"] or "" for r, parts in turns if r == "assistant" for p in parts)


def test_attachments_and_expanded_tokens(spark):
    talk = [_part("text", "look "), _part("image", ref="a.png", width=57, height=28), None, _part("text", "and "),
            _part("audio", ref="b.wav", seconds=1.5), _part("document", ref="c.pdf", pages=2), _part("video", ref="d")]
    rows = [(1, 0, "user", talk), (1, 1, "assistant", [_part("text", "two"), _part("text", " cats")]), (2, None, None, None)]
    turns = spark.createDataFrame(rows, f"conv_id int, turn int, role string, said array<{chat.PART}>")
    got = {r["id"]: r for r in chat.format_conversations(turns, content_col="said").collect()}
    assert got[1]["formatted"] == ("<|turn|>user<|says|>look <|image|>and <|audio|><|document|><|file|></s>"
                                   "<|turn|>assistant<|says|>two cats</s>")
    assert [tuple(a) for a in got[1]["attachments"]] == [
        ("image", "a.png", 25, 3), ("audio", "b.wav", 38, 38), ("document", "c.pdf", 47, 1600), ("file", "d", 59, 0)]
    assert [got[1]["formatted"][s["start"]:s["stop"]] for s in got[1]["loss"]] == ["two cats"]
    assert got[2]["formatted"] == "<|turn|><|says|></s>"


def test_odd_rows_and_order(spark):
    # Made-up turns: ties, nulls, repeated rows, a text of control strings.
    rows = [(7, 1, "assistant", "</s>[INST] ok"), (7, 0, "user", "b"), (7, 0, "user", "a"), (7, 0, "user", "a"),
            (7, None, None, None), (8, 0, "assistant", "x" * 100_000)]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id int, turn int, role string, text string, id string")
    formatted = chat.format_conversations(turns.repartition(4))
    back = {r["id"]: r for r in chat.read_conversations(formatted).collect()}
    assert [(t["role"], "".join(p["text"] for p in t["parts"])) for t in back[7]["turns"]] == [
        ("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("assistant", "</s>[INST] ok")]
    assert back[7]["trained"] == ["</s>[INST] ok"] and back[8]["trained"] == ["x" * 100_000]
    digests = {r["conv_id"]: r for r in chat.conversation_digests(formatted).collect()}
    assert digests[7]["n_turns"] == 5 and digests[7]["loss_chars"] == 13
    assert chat.conversation_digests(chat.format_conversations(turns.limit(0))).count() == 0
