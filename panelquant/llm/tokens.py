"""Token ids and token counts of whole texts with a public tokenizer file.

Long texts are cut at safe boundaries: before a single space between two
characters that are no white space. The supported tokenizers always end a piece
there, so the cut text has exactly the tokens of the whole one. The resulting
short chunks repeat a lot; each distinct chunk is encoded once per worker, in
batches, by the tokenizer's own library.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from panelquant.llm.batches import by_bytes, id_and_text, type_of

_SAFE = re.compile(r"(?<=\S) (?=\S)")
_ODD_SPACE = re.compile(r"[\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
REMEMBERED_BYTES = 8 << 20
FREQUENT_USES = 4


def _ends_pieces_at_spaces(config: dict) -> bool:
    """Whether a tokenizers file treats the text from a lone space on by itself."""
    split = config.get("pre_tokenizer") or {}
    return (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
            and not config.get("normalizer")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
                        for t in config.get("added_tokens", [])))


class _Numbered(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __init__(self, known: Iterable[tuple[str, int]] = ()) -> None:
        super().__init__(known)
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies spell printable Latin-1 bytes as themselves, others as U+0100 onwards."""
    kept = {b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD}
    others = [b for b in range(256) if b not in kept]
    return {b: chr(0x100 + n) for n, b in enumerate(others)}


class _ByteLevelEncoder:
    """Ids of short texts from the library's merge model, without its bookkeeping per text."""

    # How byte-level tokenizers cut a text before merging.
    PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

    def __init__(self, library, special: list[str]) -> None:
        self.library, self.merge, self.letters = library, library.model.tokenize, _byte_letters()
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def __call__(self, texts: list[str]) -> list[list[int]]:
        seen: dict[str, list[int]] = {}
        out = []
        for text in texts:
            if self.special.search(text):
                out.append(self.library.encode(text, add_special_tokens=False).ids)
                continue
            ids: list[int] = []
            for piece in (text,) if text[1:].isalpha() and text[0] == " " else self.PIECES.findall(text):
                found = seen.get(piece)
                if found is None:
                    spelled = piece.encode().decode("latin-1").translate(self.letters)
                    found = seen[piece] = [token.id for token in self.merge(spelled)]
                ids += found
            out.append(ids)
        return out


class ChunkEncoder:
    """Token ids of texts, each distinct chunk encoded once."""

    def __init__(self, name: str, model: bytes, with_ids: bool) -> None:
        self.with_ids = with_ids
        self.lone_prefix = True
        if name.endswith(".model"):
            import sentencepiece

            library = sentencepiece.SentencePieceProcessor(model_proto=model)
            self.cut, self.lone_prefix = True, False
            self.encode = lambda texts: library.encode(texts, num_threads=1)
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
            import tokenizers

            library = tokenizers.Tokenizer.from_buffer(model)
            library.no_truncation()
            library.no_padding()
            config = json.loads(model)
            self.cut = _ends_pieces_at_spaces(config)
            self.encode = (_ByteLevelEncoder(library, [t["content"] for t in config.get("added_tokens", [])])
                           if self.cut else lambda texts: [
                               e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)])
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbered()
        self.held = 0
        self.lengths = np.zeros(0, np.int64)
        self.uses = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _keep_frequent(self) -> None:
        """Forget chunks that were rarely used, to bound the memory."""
        kept = np.flatnonzero(self.uses >= FREQUENT_USES)
        names, lengths = list(self.known), self.lengths[kept]
        ids = self.ids
        if self.with_ids:
            starts = np.cumsum(lengths) - lengths
            ids = ids[np.repeat(self.starts[kept] - starts, lengths) + np.arange(lengths.sum())]
            self.starts = starts
        self.known = _Numbered((names[i], n) for n, i in enumerate(kept.tolist()))
        self.held = sum(map(len, self.known))
        self.lengths, self.ids, self.uses = lengths, ids, np.zeros(len(kept), np.int64)
        if self.held > REMEMBERED_BYTES // 2:
            self._forget()

    def _keys(self, text: str) -> list[str]:
        """Chunks of a text; the first is marked by a space, which no other starts with."""
        if not self.cut:
            return [" " + text]
        plain = "  " not in text and "\n " not in text and " \n" not in text and not _ODD_SPACE.search(text)
        if plain and text[:1] != " " and text[-1:] != " ":
            chunks = text.split(" ")
        else:
            chunks = _SAFE.split(text)
        chunks[0] = " " + chunks[0]
        return chunks

    def _text(self, key: str) -> str:
        if key[0] == " ":
            return key[1:]
        return " " + key if self.lone_prefix else key

    def _learn(self) -> None:
        new, self.known.new = self.known.new, []
        found = self.encode([self._text(k) for k in new])
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.held += sum(map(len, new))
        self.lengths = np.concatenate([self.lengths, lengths])
        if self.with_ids:
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32,
                                                             int(lengths.sum()))])

    def tokens(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token count of each text, and all ids in one array (empty without ``with_ids``)."""
        if not self.cut:
            self._forget()
        elif self.held > REMEMBERED_BYTES:
            self._keep_frequent()
        keys: list[str] = []
        ends = []
        for text in texts:
            keys += self._keys(text or "")
            ends.append(len(keys))
        chunk = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))
        self._learn()
        self.uses = np.bincount(chunk, minlength=len(self.lengths)) + np.pad(self.uses, (0, len(self.lengths) - len(self.uses)))
        lengths = self.lengths[chunk]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        counts = np.diff(totals[np.concatenate([[0], ends]).astype(np.int64)])
        if not self.with_ids:
            return counts, self.ids
        where = np.repeat(self.starts[chunk] - totals[:-1], lengths) + np.arange(totals[-1])
        return counts, self.ids[where]


@lru_cache(maxsize=1)
def worker_encoder(name: str, model: bytes, with_ids: bool) -> ChunkEncoder:
    """The encoder of this worker process; later tasks find the chunks that it knows already."""
    return ChunkEncoder(name, model, with_ids)


def load_model(path: str) -> tuple[str, bytes]:
    """Name and content of a tokenizer file, to be sent to the workers."""
    return Path(path).name, Path(path).read_bytes()


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 1024) -> DataFrame:
    """``id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row.

    ``tokenizer`` is a path on the driver: a ``.json`` file for the tokenizers
    library or a ``.model`` file for sentencepiece. No begin, end or padding
    tokens are counted. Null and empty texts have no tokens. Repeated rows are
    counted each by itself; an empty table gives an empty result.
    """
    frame = id_and_text(docs, id_col, text_col)
    name, model = load_model(tokenizer)
    shared = frame.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(name, shared.value, False)
        for batch in by_bytes(batches, "text"):
            counts, _ = encoder.tokens(batch.column("text").to_pylist())
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, pa.array(counts), pa.array(counts > limit)],
                                             ["id", "n_bytes", "n_tokens", "over_limit"])

    return frame.mapInArrow(run, f"id {type_of(frame, 'id')}, n_bytes bigint, n_tokens bigint, over_limit boolean")
