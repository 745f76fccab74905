"""Whole columns of text as byte arrays: words, word windows and span hashes.

Tasks that read text in Arrow batches cut each batch into slices of about
256 KB and work on all texts of a slice at once. A text is never cut; a long
one is a slice of its own. NULL counts as the empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
SLICE_ROWS = 64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

#: Byte tables: what a byte counts as (A-Z lower-cased), and which bytes belong to a word.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTERS_DIGITS = np.array([b >= 128 or 48 <= b < 58 or 97 <= b < 123 for b in LOWER])
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


@dataclass
class TextSlice:
    """Consecutive rows of a batch: ``data[offsets[i]:offsets[i + 1]]`` is the text of row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice: byte spans, hashes, and ``bounds[i]:bounds[i + 1]`` as the words of row i."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[TextSlice]:
    texts = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, first + rows, len(texts))
        part = offsets[first : last + 1]
        yield TextSlice(first, data[part[0] : part[-1]], part - part[0])
        first = last
    pa.default_memory_pool().release_unused()


def text_values(column: pa.Array) -> Iterator[str | None]:
    """The texts of a column as strings, few at a time in memory."""
    for low in range(0, len(column), SLICE_ROWS):
        yield from column.slice(low, SLICE_ROWS).to_pylist()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES * 2)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"][:n], _powers["down"][:n]


class SpanHasher:
    """64-bit hashes of any byte spans of one slice, from one running sum."""

    def __init__(self, data: np.ndarray, table: np.ndarray | None = None):
        up, self.down = _power_tables(len(data) + 1)
        values = (data if table is None else table[data]).astype(np.uint64)
        values += np.uint64(1)
        values *= up[: len(data)]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def find_words(part: TextSlice, member: np.ndarray, table: np.ndarray | None = LOWER) -> Words:
    """Maximal runs of ``member`` bytes within each text, hashed after mapping bytes by ``table``."""
    inside = member[part.data]
    rows = part.offsets[:-1][np.diff(part.offsets) > 0]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[rows] = inside[rows]
    ends[:-1] &= ~inside[1:]
    ends[rows[1:] - 1] = inside[rows[1:] - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = SpanHasher(part.data, table)(starts, stops) if len(starts) else np.zeros(0, np.uint64)
    return Words(starts, stops, hashes, np.searchsorted(starts, part.offsets))


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words, and their bounds by row.

    A row of fewer words, but not none, has its whole word sequence as its one window.
    """
    counts = np.diff(words.bounds)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    row = np.repeat(np.arange(len(counts)), n)
    at = words.bounds[:-1][row] + np.arange(bounds[-1]) - bounds[:-1][row]
    left = np.minimum(counts[row], width)
    found = np.zeros(len(at), np.uint64)
    for k in range(width):
        more = left > k
        if more.all():
            found = found * np.uint64(_BASE) + words.hashes[at + k]
        else:
            found[more] = found[more] * np.uint64(_BASE) + words.hashes[at[more] + k]
    return mix(found), bounds
