"""Find short licence notices in texts, exactly and with small spelling errors.

A notice may differ from its phrase in one of ten characters. A phrase cut into
one piece more than it may have errors keeps at least one piece intact, so
exact searches for the pieces find every candidate place; the regex library
then matches the whole phrase there with a bounded number of errors.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z lower-cased; what stands between words is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from panelquant.llm.batches import by_bytes, id_and_text, type_of, utf8
from panelquant.llm.decontaminate import split_words

#: Phrases of common notices, and the label each stands for.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "neither the name of the copyright holder nor the names of its contributors": "bsd-3-clause",
    "permission to use copy modify and or distribute this software": "isc",
    "this software is provided as is without any express or implied warranty": "zlib",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "free and unencumbered software released into the public domain": "unlicense",
    "cc0 1 0 universal": "cc0",
    "spdx license identifier": "spdx",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}


class Notice:
    """One phrase with its seeds and its bounded-error pattern."""

    def __init__(self, phrase: str, label: str) -> None:
        self.label, self.exact, self.size = label, f" {phrase} ".encode(), len(phrase)
        self.errors = len(phrase) // 10
        cuts = [len(phrase) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.seeds = [(phrase[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(rf"(?b)(?<= )(?:{regex.escape(phrase, literal_spaces=True)}){{e<={self.errors}}}(?= )")

    def exact_places(self, line: bytes) -> list[int]:
        found, at = [], line.find(self.exact)
        while at >= 0:
            found.append(at + 1)
            at = line.find(self.exact, at + 1)
        return found

    def near_places(self, line: bytes) -> dict[tuple[int, int], int]:
        """Byte start and end of every place with few errors, and how many it has."""
        windows: list[list[int]] = []
        for seed, offset in self.seeds:
            at = line.find(seed)
            while at >= 0:
                # Edits may move the phrase, and a character may take four bytes.
                start = max(0, at - offset - 4 * self.errors - 1)
                windows.append([start, at - offset + self.size + 4 * self.errors + 1])
                at = line.find(seed, at + 1)
        found, reach = {}, -1
        windows.sort()
        joined: list[list[int]] = []
        for start, stop in windows:
            if start <= reach:
                joined[-1][1] = reach = max(reach, stop)
            else:
                joined.append([start, stop])
                reach = stop
        for start, stop in joined:
            while start and line[start] & 0xC0 == 0x80:
                start -= 1
            part = line[start:stop].decode(errors="ignore")
            # A search gives the best match of a stretch, so what stands before it is searched as well.
            stretches = [(0, len(part))]
            while stretches:
                low, high = stretches.pop()
                if match := self.pattern.search(part, low, high):
                    first = start + len(part[:match.start()].encode())
                    found[first, first + len(match.group().encode())] = sum(match.fuzzy_counts)
                    stretches += [(low, match.start()), (match.end(), high)]
        return found


def notices_in(line: bytes, notices: list[Notice]) -> list[tuple[str, int, int, int]]:
    """Label, first byte, end and errors of all notices in a line of words between spaces."""
    found = []
    for notice in notices:
        exact = notice.exact_places(line)
        found += [(notice.label, at, at + notice.size, 0) for at in exact]
        if notice.errors:
            found += [(notice.label, start, stop, errors) for (start, stop), errors in notice.near_places(line).items()
                      if errors and not any(start < at + notice.size and at < stop for at in exact)]
    return sorted(found, key=lambda f: f[1:])


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 notices: dict[str, str] | None = None) -> DataFrame:
    """Licence notices of every document.

    Returns one row per input row: ``id``, ``n_words`` and ``notices``, each with
    ``label``, ``start`` and ``stop`` in words, ``errors`` and ``likeness`` (1 for
    an exact phrase). ``notices`` maps phrases (lower-case words with single
    spaces between them) to labels. Null and empty texts hold none. Repeated
    rows are searched each by itself; an empty table gives an empty result.
    """
    frame = id_and_text(docs, id_col, text_col)
    phrases = dict(NOTICES if notices is None else notices)
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()),
                               ("errors", pa.int64()), ("likeness", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Notice(*n) for n in phrases.items()]
        length = {label: max(n.size for n in known if n.label == label) for label in phrases.values()}
        for batch in by_bytes(batches, "text"):
            counts, found = [], []
            for text in utf8(batch, "text"):
                words = split_words(text)
                counts.append(len(words))
                line = b" " + b" ".join(words) + b" "
                places = notices_in(line, known)
                spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32) if places else ()
                found.append([{"label": label, "start": int(np.searchsorted(spaces, start)) - 1,
                               "stop": int(np.searchsorted(spaces, stop)), "errors": errors,
                               "likeness": 1 - errors / length[label]}
                              for label, start, stop, errors in places])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64()), pa.array(found, kind)],
                                             ["id", "n_words", "notices"])

    return frame.mapInArrow(run, f"id {type_of(frame, 'id')}, n_words bigint, notices array<struct<"
                                 "label:string,start:bigint,stop:bigint,errors:bigint,likeness:double>>")
