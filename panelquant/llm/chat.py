"""Format conversations as training text, and read them back.

A turn's content is a list of typed parts. A visitor flattens them: text stays
text, while images, sounds and documents become placeholders in their places,
with a record of what each refers to and how many tokens a model will expand it
to. Turns stand between control strings; where a text itself holds such a
string, a backslash behind its first character keeps the two apart.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelquant.llm.batches import type_of

#: What a part of a turn may hold; ``kind`` decides which fields count.
PART = ("struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>")
_SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
_ATTACHMENT = pa.struct([("kind", pa.string()), ("ref", pa.string()), ("at", pa.int64()), ("tokens", pa.int64())])
_TURN = pa.struct([("role", pa.string()), ("parts", pa.list_(pa.struct(
    [("kind", pa.string()), ("text", pa.string()), ("ref", pa.string())])))])


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings of a chat format, and how attachments expand to tokens.

    Every control string starts with ``<`` or ``[``, holds neither again, and no
    backslash. ``reserved`` lists strings that mean something to a tokenizer or
    another format and must not come out of a text either.
    """

    open: str = "<|turn|>"
    says: str = "<|says|>"
    close: str = "</s>"
    placeholders: dict[str, str] = field(default_factory=lambda: {
        "image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>", "file": "<|file|>"})
    reserved: tuple[str, ...] = ("<s>", "<unk>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)
    patch: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 800

    def __post_init__(self) -> None:
        if any(c[0] not in "<[" or re.search(r"[<\[\\]", c[1:]) for c in self.controls):
            raise ValueError("a control string starts with < or [ and holds neither again, and no backslash")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.open, self.says, self.close, *self.placeholders.values(), *self.reserved)

    def _pattern(self, backslashes: str) -> re.Pattern:
        return re.compile("|".join(f"{re.escape(c[0])}{backslashes}(?={re.escape(c[1:])})" for c in self.controls))

    def codec(self) -> tuple:
        """Functions that escape and unescape the control strings of a text."""
        plain, escaped = self._pattern(r"\\*"), self._pattern(r"\\+")
        return (lambda text: plain.sub(lambda m: m[0] + "\\", text),
                lambda text: escaped.sub(lambda m: m[0][:-1], text))


class PartFlattener:
    """Visitor of a conversation's parts: writes the text, and keeps attachments and trained spans."""

    def __init__(self, template: ChatTemplate) -> None:
        self.template = template
        self.escape, _ = template.codec()

    def conversation(self, turns: list[dict]) -> tuple[str, list[dict], list[dict]]:
        self.out: list[str] = []
        self.length, self.pending = 0, ""
        self.attachments: list[dict] = []
        self.trained: list[dict] = []
        for turn in turns:
            role = turn["role"] or ""
            self._write(self.template.open + self.escape(role) + self.template.says)
            self.train = role in self.template.trained_roles
            for part in turn["parts"] or ():
                if part is not None:
                    getattr(self, f"visit_{part['kind']}", self.visit_file)(part)
            self._flush()
            self._write(self.template.close)
        return "".join(self.out), self.trained, self.attachments

    def _write(self, text: str) -> None:
        self.out.append(text)
        self.length += len(text)

    def _flush(self) -> None:
        """Write the text of all parts since the last placeholder; control strings may span parts."""
        if self.pending:
            start = self.length
            self._write(self.escape(self.pending))
            if self.train:
                self.trained.append({"start": start, "stop": self.length})
            self.pending = ""

    def _attach(self, part: dict, kind: str, tokens: float) -> None:
        self._flush()
        self.attachments.append({"kind": kind, "ref": part["ref"], "at": self.length, "tokens": math.ceil(tokens)})
        self._write(self.template.placeholders[kind])

    def visit_text(self, part: dict) -> None:
        self.pending += part["text"] or ""

    def visit_image(self, part: dict) -> None:
        patches = [math.ceil((part[side] or 0) / self.template.patch) for side in ("width", "height")]
        self._attach(part, "image", patches[0] * patches[1])

    def visit_audio(self, part: dict) -> None:
        self._attach(part, "audio", (part["seconds"] or 0) * self.template.tokens_per_second)

    def visit_document(self, part: dict) -> None:
        self._attach(part, "document", (part["pages"] or 0) * self.template.tokens_per_page)

    def visit_file(self, part: dict) -> None:
        self._attach(part, "file", 0)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", content_col: str = "text") -> DataFrame:
    """One training text per conversation.

    ``content_col`` holds text, or an array of parts with the fields of
    ``PART``. Returns ``id``, ``formatted``, ``loss`` (spans of the text that a
    model is trained on: what the trained roles say, as code points) and
    ``attachments`` (``kind``, ``ref``, ``at``: where the placeholder stands,
    ``tokens``: how many it expands to), in order.

    Turns are ordered by ``turn_col``, null first, then by role and content, so
    repeated rows and ties give the same text every time. A null role or
    content counts as empty, a null part is left out, and a part of unknown kind
    becomes a file. An empty table gives an empty result.
    """
    content = F.col(f"`{content_col}`")
    if turns.schema[content_col].dataType == T.StringType():
        content = F.array(F.struct(F.lit("text"), content, *[F.lit(None)] * 5))
    said = turns.select(F.col(f"`{id_col}`").alias("id"), F.struct(
        F.col(f"`{turn_col}`").alias("turn"), F.col(f"`{role_col}`").cast("string").alias("role"),
        content.cast(f"array<{PART}>").alias("parts")).alias("said"))
    talks = said.groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flattener = PartFlattener(template)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts, trained, attached = zip(*map(flattener.conversation, part.column("turns").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(texts, pa.string()), pa.array(trained, pa.list_(_SPAN)),
                     pa.array(attached, pa.list_(_ATTACHMENT))], ["id", "formatted", "loss", "attachments"])

    return talks.mapInArrow(run, f"id {type_of(talks, 'id')}, formatted string, "
                                 "loss array<struct<start: bigint, stop: bigint>>, "
                                 "attachments array<struct<kind: string, ref: string, at: bigint, tokens: bigint>>")


def parse_conversation(text: str, attachments: list[dict], template: ChatTemplate) -> list[dict]:
    """Turns of a formatted conversation, with the parts that the flattener saw."""
    _, unescape = template.codec()
    places = re.compile("|".join(map(re.escape, template.placeholders.values())))
    refs, turns = iter(attachments), []
    for turn in text.split(template.open)[1:]:
        role, _, body = turn.partition(template.says)
        parts = []
        for n, piece in enumerate(places.split(body.removesuffix(template.close))):
            if n:
                found = next(refs)
                parts.append({"kind": found["kind"], "text": None, "ref": found["ref"]})
            if piece:
                parts.append({"kind": "text", "text": unescape(piece), "ref": None})
        turns.append({"role": unescape(role), "parts": parts})
    return turns


def read_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back.

    Takes the output of ``format_conversations`` and returns ``id``, ``turns``
    (``role`` and ``parts``; text parts that stood side by side are one) and
    ``trained``, the texts under the loss spans without escapes.
    """
    rows = formatted.select("id", "formatted", "loss", "attachments")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, unescape = template.codec()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts = part.column("formatted").to_pylist()
                turns = [parse_conversation(t, a, template)
                         for t, a in zip(texts, part.column("attachments").to_pylist())]
                trained = [[unescape(t[s["start"]:s["stop"]]) for s in spans]
                           for t, spans in zip(texts, part.column("loss").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(turns, pa.list_(_TURN)), pa.array(trained, pa.list_(pa.string()))],
                    ["id", "turns", "trained"])

    return rows.mapInArrow(run, f"id {type_of(rows, 'id')}, turns array<struct<role: string, parts: "
                                "array<struct<kind: string, text: string, ref: string>>>>, trained array<string>")


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Short proof of what formatted conversations hold, from reading them back.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each
    turn, each followed by a line feed), ``loss_chars`` and ``loss_sha256`` (the
    trained text) and ``formatted_chars``.
    """
    sized = formatted.withColumn("formatted_chars", F.char_length("formatted").cast("bigint"))
    # the length rides along as a part of the id, so no join is needed
    back = read_conversations(sized.withColumn("id", F.struct("id", "formatted_chars")), template)
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), F.array_join(t["parts"]["text"], ""),
                                                   F.lit("\n")))
    trained = F.array_join("trained", "")
    return back.select(F.col("id.id").alias("conv_id"), F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                       F.char_length(trained).cast("bigint").alias("loss_chars"),
                       F.sha2(trained, 256).alias("loss_sha256"), F.col("id.formatted_chars").alias("formatted_chars"))
