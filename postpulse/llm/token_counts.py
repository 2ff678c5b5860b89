"""Token counts of whole texts by rank-synchronous merging.

The distinct pre-tokens of a batch lie one after another in one numpy array.
In each round every sequence applies its own lowest-ranked pair, at all the
places where the pair occurs, and all sequences do so together.  Sequences
without a pair left drop out; what survives of each is its number of tokens.
A very long pre-token keeps its places in lists by rank instead, so that a
round costs what it merges and not the length of the sequence.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from . import bpe
from .pieces import cuts
from .textbytes import row_chunks, string_buffer

BATCH_BYTES = 8 << 20
#: Pre-tokens of more bytes than this are merged on their own.
LONG_WORD = 512
_NONE = 1 << 62
_SYMBOL = (1 << 20) - 1


def _first_of_overlaps(linked: np.ndarray) -> np.ndarray:
    """Which places merge, from the left, if a place overlaps the one before it where ``linked``."""
    place = np.arange(len(linked))
    run = np.maximum.accumulate(np.where(linked, 0, place))
    return (place - run) % 2 == 0


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sums of the runs of ``values`` between ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def count_symbols(symbols: np.ndarray, lengths: np.ndarray, table: bpe.PairTable) -> np.ndarray:
    """How many symbols are left of each sequence after all merges; ``symbols`` holds the sequences in turn."""
    left, open_ = lengths.copy(), np.flatnonzero(lengths > 1)
    keep = np.repeat(lengths > 1, lengths)
    symbols, lengths = symbols[keep], lengths[open_]
    ranks = table.ranks(symbols, np.append(symbols[1:], -1))
    ranks[np.cumsum(lengths) - 1] = _NONE
    while len(open_):
        low = np.minimum.reduceat(ranks, np.cumsum(lengths) - lengths)
        merging = low != _NONE
        if not merging.all():
            keep = np.repeat(merging, lengths)
            symbols, ranks, lengths, low, open_ = symbols[keep], ranks[keep], lengths[merging], low[merging], open_[merging]
            if not len(open_):
                break
        at = np.flatnonzero(ranks == np.repeat(low, lengths))
        at = at[_first_of_overlaps(np.diff(at, prepend=-2) == 1)]
        symbols[at] = ranks[at] & _SYMBOL
        lengths = lengths - np.bincount(np.searchsorted(np.cumsum(lengths), at, side="right"), minlength=len(lengths))
        left[open_] = lengths
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, ranks = symbols[keep], ranks[keep]
        at -= np.arange(len(at))
        changed = np.concatenate([at, at[at > 0] - 1])
        last = np.zeros(len(symbols) + 1, bool)
        last[np.cumsum(lengths) - 1] = True
        following = np.where(last[changed], -1, np.append(symbols, -1)[changed + 1])
        ranks[changed] = table.ranks(symbols[changed], following)
    return left


def count_long(symbols: np.ndarray, table: bpe.PairTable) -> int:
    """:func:`count_symbols` of one long sequence."""
    count = left = len(symbols)
    symbols = np.append(symbols, -1)
    after, before = np.arange(1, count + 2), np.arange(-1, count)
    ranks = np.append(table.ranks(symbols[:-1], symbols[1:]), _NONE)
    waiting: dict[int, list[np.ndarray]] = {}
    heap: list[int] = []

    def wait(at: np.ndarray) -> None:
        at = at[ranks[at] != _NONE]
        at = at[np.argsort(ranks[at], kind="stable")]
        for part in np.split(at, np.flatnonzero(np.diff(ranks[at])) + 1):
            if len(part):
                rank = int(ranks[part[0]])
                if rank not in waiting:
                    heappush(heap, rank)
                waiting.setdefault(rank, []).append(part)

    wait(np.arange(count))
    while heap:
        low = heappop(heap)
        at = np.unique(np.concatenate(waiting.pop(low)))
        at = at[ranks[at] == low]
        at = at[_first_of_overlaps(np.append(-1, at[:-1]) == before[at])] if len(at) else at
        gone = after[at]
        symbols[at], ranks[gone] = low & _SYMBOL, _NONE
        after[at] = after[gone]
        before[after[at]] = at
        left -= len(at)
        changed = np.unique(np.concatenate([at, before[at][before[at] >= 0]]))
        ranks[changed] = table.ranks(symbols[changed], symbols[after[changed]])
        wait(changed)
    return left


class Counter:
    """Counts the tokens of texts under one byte-level BPE vocabulary."""

    def __init__(self, definition: str):
        self.codec = bpe.codec(definition)
        rank, merged = np.divmod(self.codec.table.values[:-1], 1 << 20)
        made = np.full(1 << 20, -1)
        made[merged] = rank
        parts = np.divmod(self.codec.table.keys[:-1], 1 << 20)
        # All places of a pair may merge at once only where merging never makes a pair of lower rank.
        if len(np.unique(merged)) < len(merged) or any((made[part] >= rank).any() for part in parts):
            raise ValueError("the definition has merges that come before those of their parts")

    def count_words(self, words: pa.LargeStringArray) -> np.ndarray:
        """The number of tokens of each pre-token."""
        raw, offsets = string_buffer(words)
        symbols, lengths = self.codec.first_ids[raw[offsets[0] : offsets[-1]]], np.diff(offsets)
        apart = lengths > LONG_WORD
        special = pc.index_in(words, pa.array(list(self.codec.special), pa.large_string())).is_valid().to_numpy(zero_copy_only=False)
        counts = np.ones(len(words), np.int64)
        usual = ~apart & ~special
        counts[usual] = count_symbols(symbols[np.repeat(usual, lengths)], lengths[usual], self.codec.table)
        for i in np.flatnonzero(apart & ~special):
            counts[i] = count_long(symbols[offsets[i] - offsets[0] : offsets[i + 1] - offsets[0]], self.codec.table)
        return counts

    def count_pieces(self, pieces: pa.LargeStringArray) -> np.ndarray:
        """The number of tokens of each piece of text, where pieces are those that ``cuts`` finds."""
        raw, offsets = string_buffer(pieces)
        # Pieces are split together wherever the place between two of them is a cut again.
        apart = offsets[~np.isin(offsets, cuts(raw, offsets[[0, -1]]))]
        bounds = [offsets[0], *apart, offsets[-1]]
        texts = [raw[lo:hi].tobytes().decode() for lo, hi in zip(bounds, bounds[1:], strict=False)]
        words = pa.array(list(chain.from_iterable(map(self.codec.words, texts))), pa.large_string())
        _, ends = string_buffer(words)
        found = words.dictionary_encode()
        return _sums(self.count_words(found.dictionary)[found.indices], np.searchsorted(ends, offsets - offsets[0]))

    def count_column(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        raw, offsets = string_buffer(texts)
        if offsets[-1] == offsets[0]:
            return np.zeros(len(texts), np.int64)
        ends = cuts(raw, offsets)
        found = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(raw))
        found = found.dictionary_encode()
        return _sums(self.count_pieces(found.dictionary)[found.indices], np.searchsorted(ends, offsets))


@lru_cache(maxsize=2)
def counter(definition: str) -> Counter:
    return Counter(definition)


def token_count(spark: SparkSession, text: Column, definition: str) -> Column:
    """The number of tokens (long) of each whole text, without added special tokens.

    Special tokens' strings in a text count as one token each.  Null and empty
    texts have none.  Only the text column goes through Python, so rows may
    repeat and have any other columns.  The definition, a file of a few
    megabytes, is broadcast.
    """
    shared = spark.sparkContext.broadcast(definition)

    def run(texts: pa.Array) -> pa.Array:
        own = counter(shared.value)
        _, offsets = string_buffer(texts)
        parts = [own.count_column(texts.slice(lo, hi - lo)) for lo, hi in row_chunks(offsets, BATCH_BYTES)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), pa.int64())

    return F.arrow_udf(run, "long")(text)
