"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space and the control characters tab to
carriage return.  Texts are read straight from Arrow's UTF-8 buffers, so no
Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time; one longer text is handled alone.
SLICE_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_rng = np.random.default_rng(20240607)
_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUE_OF_WORD = np.where(_SPACE, np.uint64(0), _VALUE)
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of rows; a missing text is an empty one."""
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(filled):
        return
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = np.frombuffer(filled.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(filled):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield at, end, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of each word, its first byte, its hash), in text order."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    used = _LOWER[data] if lower else data
    space = _SPACE[data]
    opens = np.empty(len(data), bool)
    opens[0] = True
    opens[1:] = space[:-1]
    opens[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(opens & ~space)
    if not len(start):
        return start, start, np.zeros(0, np.uint64)
    up, down = _powers(max(SLICE_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.add.reduceat(_VALUE_OF_WORD[used] * up[:len(data)], start) * down[start]
    return np.searchsorted(offsets, start, "right") - 1, start, mix(sums)


def shingles(row: np.ndarray, word: np.ndarray, width: int, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each row's distinct shingles, sorted by row and hash.

    A row with fewer words than ``width`` has one shingle of all its words.
    """
    count = np.bincount(row, minlength=n_rows)
    first = np.cumsum(count) - count
    total = np.zeros(max(len(word) - width + 1, 0), np.uint64)
    for k in range(width):
        total += word[k:k + len(total)] * _PLACE[k]
    full = row[:len(total)] == row[width - 1:width - 1 + len(total)]
    few = np.flatnonzero((count > 0) & (count < width))
    short = np.zeros(len(few), np.uint64)
    for k in range(width - 1):
        has = count[few] > k
        short[has] += word[first[few[has]] + k] * _PLACE[k]
    short += count[few].astype(np.uint64) * _PLACE[width]
    rows = np.concatenate([row[:len(total)][full], few])
    hashes = mix(np.concatenate([total[full], short]))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]
