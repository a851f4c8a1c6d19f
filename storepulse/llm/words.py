"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, unless other separators are given; A-Z count as a-z. Null texts
count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer text is still taken whole.
SLICE_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(0, np.uint64), np.ones(0, np.uint64)]
_WEIGHTS = np.random.default_rng(11).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, byte offsets of the rows) for slices of a text column."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(column))
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def _power_tables(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        for i, factor in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table)
    return _powers


def word_hashes(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and where each row's words begin and end; `separators` tells for each byte if it parts words."""
    size = len(data)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    solid = ~separators[data]
    edge = np.zeros(size + 1, bool)
    edge[bounds] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    power, inverse = _power_tables(max(size, SLICE_BYTES))
    total = np.zeros(size + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * power[:size], out=total[1:])
    return mix((total[last + 1] - total[first]) * inverse[first]), np.searchsorted(first, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of `size` words within a row, and the rows' bounds.

    A row with fewer words has one shingle, its whole word sequence; a row without
    words has none.
    """
    counts = np.diff(bounds)
    if not len(words):
        return words, np.zeros(len(bounds), np.int64)
    sums = np.zeros(len(words), np.uint64)
    for i in range(size):
        sums[: len(words) - i] += words[i:] * _WEIGHTS[i]
    row = np.repeat(np.arange(len(counts)), counts)
    kept = np.arange(len(words)) + size <= bounds[1:][row]
    short = np.flatnonzero((counts > 0) & (counts < size))
    start = bounds[:-1][short]
    whole = counts[short].astype(np.uint64)
    for i in range(size - 1):
        has = counts[short] > i
        whole[has] += words[start[has] + i] * _WEIGHTS[i]
    sums[start] = whole
    kept[start] = True
    return mix(sums[kept]), np.concatenate([[0], np.cumsum(np.bincount(row[kept], minlength=len(counts)))])
