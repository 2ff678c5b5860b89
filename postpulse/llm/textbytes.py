"""Words and word hashes of whole Arrow string columns, computed in numpy.

A word is a run of bytes other than space and U+0009 to U+000D.  UTF-8 never
uses those bytes inside a longer character, so words can be cut on the raw
buffer without decoding.  Every word gets a 64-bit hash of its bytes; with
``fold=True`` A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=2)
def _byte_values(fold: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
    if fold:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def string_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    where = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, where


def row_chunks(offsets: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``chunk_bytes`` each, or of one longer row."""
    row, last = 0, len(offsets) - 1
    while row < last:
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        end = min(max(end, row + 1), last)
        yield row, end
        row = end


def in_word(raw: np.ndarray) -> np.ndarray:
    """Which bytes belong to words."""
    member = np.ones(256, bool)
    member[list(SEPARATORS)] = False
    return member[raw]


def word_bounds(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word of the rows that ``offsets`` delimit."""
    inside = in_word(raw)
    before = np.empty(len(raw) + 1, bool)
    before[0] = False
    before[1:] = inside
    after = np.append(inside, False)
    before[offsets] = False
    after[offsets] = False
    return np.flatnonzero(inside & ~before[:-1]), np.flatnonzero(inside & ~after[1:]) + 1


def word_hashes(column: pa.Array, fold: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, word hashes, word offsets of each row) by chunks of rows."""
    raw, offsets = string_buffer(column)
    values = _byte_values(fold)
    for lo, hi in row_chunks(offsets):
        part, at = raw[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        starts, ends = word_bounds(part, at)
        size = 1 << max(20, int(len(part) + 1).bit_length())
        up, down = _powers(size)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * up[: len(part)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        yield lo, hashes, np.searchsorted(starts, at)
