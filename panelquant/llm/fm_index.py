"""A full-text index over numbers: Burrows-Wheeler order, wavelet ranks, sampled positions.

The text is an array of symbols, in which 0 separates segments. Patterns never
contain 0. Many patterns of one length are searched at once: each step of the
backward search narrows all their ranges with the same array operations.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the sorted length.

    Separators differ from each other by position, so a comparison ends at the
    end of its segment.
    """
    n = len(text)
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, text.astype(np.int64) + int(ends.sum()))
    length = 1
    while True:
        after = np.full(n, 0, np.int64)
        after[:n - length] = rank[length:] + 1
        key = rank * (n + int(text.max(initial=0)) + 2) + after
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        if fresh[-1] == n - 1:
            return order
        length *= 2


class FMIndex:
    """Finds every position of a pattern in ``text`` (non-empty, starting with a 0)."""

    def __init__(self, text: np.ndarray) -> None:
        order = _suffix_order(text)
        self.size = len(text)
        column = text[order - 1]  # the symbol before each suffix
        top = int(text.max())
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))])
        # A wavelet matrix: per bit, from the highest, the ones before each place.
        self.levels: list[tuple[int, int, np.ndarray]] = []
        for bit in range(top.bit_length() - 1, -1, -1):
            ones = (column >> bit & 1).astype(bool)
            before = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, self.size - int(before[-1]), before))
            column = np.concatenate([column[~ones], column[ones]])
        # Positions are kept for every eighth place and right after separators,
        # so a walk to the left never crosses one.
        kept = (order % SAMPLE == 0) | (text[order - 1] == 0)
        self.kept = kept
        self.kept_before = np.cumsum(kept) - kept
        self.positions = order[kept]

    def _rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place in the Burrows-Wheeler column."""
        start, places = np.zeros_like(places), places.copy()
        for bit, zeros, before in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            a, b = before[start], before[places]
            start = np.where(one, zeros + a, start - a)
            places = np.where(one, zeros + b, places - b)
        return places - start

    def _step_left(self, places: np.ndarray) -> np.ndarray:
        """The place of the suffix that starts one symbol earlier."""
        at, symbols = places.copy(), np.zeros_like(places)
        for bit, zeros, before in self.levels:
            ones = before[at]
            one = before[at + 1] > ones
            symbols |= one.astype(symbols.dtype) << bit
            at = np.where(one, zeros + ones, at - ones)
        return self.first[symbols] + self._rank(symbols, places)

    def ranges(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each pattern's suffixes (one pattern a row, all of one length)."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.size, np.int64)
        alive = np.arange(len(patterns))
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbols = patterns[alive, column]
            known = symbols < len(self.first) - 1
            high[alive[~known]] = low[alive[~known]]
            alive, symbols = alive[known], symbols[known]
            low[alive] = self.first[symbols] + self._rank(symbols, low[alive])
            high[alive] = self.first[symbols] + self._rank(symbols, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by walking left to the next kept position."""
        out = np.zeros(len(places), np.int64)
        walking, places, steps = np.arange(len(places)), places.copy(), 0
        while len(walking):
            done = self.kept[places]
            out[walking[done]] = self.positions[self.kept_before[places[done]]] + steps
            walking, places, steps = walking[~done], places[~done], steps + 1
            places = self._step_left(places)
        return out

    def occurrences(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pattern number and text position of every occurrence."""
        low, high = self.ranges(patterns)
        counts = high - low
        number = np.repeat(np.arange(len(patterns)), counts)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return number, self.locate(low[number] + within)
