"""Tokenising whole string columns by looking at each distinct word once.

A text is cut before every space that follows a character which is surely not
white space, and on request before other white space and before punctuation
that follows an ASCII letter.  Tokenizers that split words from white space, and
from punctuation, never join anything across such a cut, so the pieces can be
encoded on their own, once for each distinct piece of a batch, and the ids put
together again in numpy.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from .textbytes import SEPARATORS, string_buffer


def _bytes(values) -> np.ndarray:
    member = np.zeros(256, bool)
    member[list(values)] = True
    return member


_SPACE, _LETTER = _bytes(SEPARATORS), _bytes(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
#: Punctuation that is no part of the names of special tokens, such as <|end|> or [end_1].
_PUNCTUATION = _bytes(b'.,;:!?()"*%')


def cuts(raw: np.ndarray, offsets: np.ndarray, punctuation: bool = False) -> np.ndarray:
    """Start bytes of all pieces, with the end of the last row.

    With ``punctuation``, words are also cut from line breaks and punctuation
    that follow them, so that far fewer pieces are distinct.
    """
    first, part = offsets[0], raw[offsets[0] : offsets[-1]]
    solid = (part > 0x20) & (part < 0x7F)
    # Two-byte characters from U+00C0 on hold no white space.
    solid[1:] |= (part[1:] >= 0x80) & (part[:-1] >= 0xC3) & (part[:-1] <= 0xDF)
    start = np.zeros(len(part) + 1, bool)
    start[1:-1] = (part[1:] == 0x20) & solid[:-1]
    if punctuation:
        start[1:-1] |= (_SPACE[part[1:]] & solid[:-1]) | (_PUNCTUATION[part[1:]] & _LETTER[part[:-1]])
    start[offsets - first] = True
    return np.flatnonzero(start) + first


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs flat[start : start + length], one after another."""
    before = np.cumsum(lengths) - lengths
    return flat[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def encode_column(
    column: pa.Array, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all rows, row offsets into them); nulls are empty.

    ``encode`` maps distinct pieces to (ids of all pieces, number of ids of each)
    and must split words from white space and punctuation.
    """
    raw, offsets = string_buffer(column)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    ends = cuts(raw, offsets, punctuation=True)
    found = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(raw))
    found = found.dictionary_encode()
    flat, sizes = encode(found.dictionary.to_pylist())
    number = found.indices.to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    lengths = sizes[number]
    ids = gather(flat, starts[number], lengths)
    total = np.concatenate([[0], np.cumsum(lengths)])
    return ids, total[np.searchsorted(ends, offsets)]
