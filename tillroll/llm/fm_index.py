"""A word-level FM-index: counts and finds phrases by backward search.

The text is an array of word ids; 0 separates passages and is never searched.
Suffixes are sorted, their preceding words form the transformed text, and a
wavelet matrix over it answers how often a word occurs before a row. All phrases
are searched at once, one word a step.
"""

from __future__ import annotations

import numpy as np


def sorted_suffixes(ids: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; separators count as distinct, by position."""
    gaps = ids == 0
    rank = np.where(gaps, np.cumsum(gaps), ids + gaps.sum()).astype(np.int64)
    order, width = np.argsort(rank, kind="stable"), 1
    while True:
        ordered = rank[order]
        if not (ordered[1:] == ordered[:-1]).any():
            return order
        later = np.zeros(len(ids), np.int64)
        later[:-width] = rank[width:] + 1
        key = rank * (len(ids) + int(ids.max()) + 3) + later
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        width *= 2


class WaveletMatrix:
    """Ranks of symbols in an array: one bit of every symbol a level, highest first."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            bit = (symbols >> shift) & 1
            ones = np.concatenate([[0], np.cumsum(bit)]).astype(np.int32)
            self.levels.append((shift, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position beside it."""
        low, high = np.zeros_like(end), end
        for shift, ones, zeros in self.levels:
            one = (symbol >> shift) & 1 == 1
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return high - low


class FMIndex:
    def __init__(self, ids: np.ndarray, symbols: int, every: int = 8):
        suffixes = sorted_suffixes(ids)
        self.before = ids[suffixes - 1]
        self.first = np.searchsorted(ids[suffixes], np.arange(symbols + 1))
        self.words = WaveletMatrix(self.before, max(1, int(symbols).bit_length()))
        #: Known positions: every few words and where a passage begins, so no walk meets a separator.
        self.position = np.where((suffixes % every == 0) | (self.before == 0), suffixes, -1)

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the suffixes that begin with each phrase; row i of ``phrases`` holds ``sizes[i]`` ids."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before), np.int64)
        for step in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((sizes >= step) & (low < high))
            word = phrases[live, sizes[live] - step]
            low[live] = self.first[word] + self.words.rank(word, low[live])
            high[live] = self.first[word] + self.words.rank(word, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes by row, walking back to the next known position."""
        found, walked, rows = np.full(len(rows), -1, np.int64), 0, rows.copy()
        open_rows = np.arange(len(rows))
        while len(open_rows):
            known = self.position[rows]
            done = known >= 0
            found[open_rows[done]] = known[done] + walked
            open_rows, rows = open_rows[~done], rows[~done]
            word = self.before[rows]
            rows = self.first[word] + self.words.rank(word, rows)
            walked += 1
        return found
