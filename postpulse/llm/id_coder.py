"""An adaptive context-mixing range coder for token ids.

Ids are cut into blocks that start from a fresh state, so each can be decoded
alone and has its own checksum.  Within a block, the last id that followed the
two ids before and the last that followed the one id before are predictions of
order 2 and 1.  The chance that a prediction is right is learnt twice, from its
own recent success and from the success of both, and the two are averaged.  If
neither is right, the order-0 prediction decides: ids go by their rank in the
record, the most frequent first, and an adaptive model codes the rank's number
of bits.  Ids of one such class are about equally frequent, so the other bits
follow as they are.

All blocks of a record are coded side by side: one numpy operation does the same
step for every block.

A record is little-endian: magic, number of ids and of blocks, crc32 and length
of the rank table (5 x 4 bytes), for each block its crc32 and coded bytes
(2 x 4), then the rank table and the coded blocks.  The table holds the distinct
ids of each class in ascending order, as compressed differences.
Ids are below 131,072.
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = 0x32434449
BLOCK = 2_048
_U = np.uint64
_TOP, _BOTTOM, _MASK = _U(1 << 32), _U(1 << 20), _U((1 << 48) - 1)
_TABLE = 1_024
_CLASSES = 18
#: Chances are 12-bit numbers; the order-0 table is rebuilt after so many ids.
_ONE = 1 << 12
_REBUILD = 32


class _Lanes:
    """One carry-less range coder of 48 bits for each block; it writes 16-bit words, or reads ``data`` if given."""

    def __init__(self, lanes: int, capacity: int, data: np.ndarray | None = None, starts: np.ndarray | None = None):
        self.low, self.range = np.zeros(lanes, np.uint64), np.full(lanes, _MASK)
        self.data, self.at = data, starts
        if data is None:
            self.out, self.at = np.zeros((lanes, capacity), np.uint16), np.zeros(lanes, np.int64)
        else:
            self.code = np.zeros(lanes, np.uint64)
            for _ in range(3):
                self._read(np.arange(lanes))

    def _read(self, lanes: np.ndarray) -> None:
        self.code[lanes] = (self.code[lanes] << _U(16) | self.data[self.at[lanes]]) & _MASK
        self.at[lanes] += 1

    def value(self, lanes, shift) -> np.ndarray:
        """What the code says of the next step, from 0 to 2 ** shift - 1."""
        # A double holds both sides exactly, and their quotient keeps its whole part.
        found = (self.code[lanes] - self.low[lanes]).astype(np.float64) / (self.range[lanes] >> shift).astype(np.float64)
        return np.minimum(found.astype(np.int64), (1 << np.asarray(shift).astype(np.int64)) - 1)

    def narrow(self, lanes, start: np.ndarray, size: np.ndarray, shift) -> None:
        step = self.range[lanes] >> shift
        width = size.astype(np.uint64) * step
        self.low[lanes] += start.astype(np.uint64) * step
        self.range[lanes] = width
        small = np.flatnonzero(width < _TOP)
        lanes = small if isinstance(lanes, slice) else lanes[small]
        while len(lanes):
            low, width = self.low[lanes], self.range[lanes]
            same = (low ^ (low + width)) < _TOP
            move = same | (width < _BOTTOM)
            width = np.where(same, width, (~low + _U(1)) & (_BOTTOM - _U(1)))[move]
            lanes, low = lanes[move], low[move]
            if self.data is None:
                self.out[lanes, self.at[lanes]] = low >> _U(32)
                self.at[lanes] += 1
            else:
                self._read(lanes)
            self.low[lanes], self.range[lanes] = (low << _U(16)) & _MASK, width << _U(16)
            lanes = lanes[width < _U(1 << 16)]

    def finish(self) -> list[bytes]:
        for shift in (32, 16, 0):
            self.out[np.arange(len(self.low)), self.at] = self.low >> _U(shift) & _U(0xFFFF)
            self.at += 1
        return [row[:end].astype("<u2").tobytes() for row, end in zip(self.out, self.at, strict=True)]


def _learn(chances: np.ndarray, where: np.ndarray, old: np.ndarray, right: np.ndarray) -> None:
    chances[where] = old + ((right * np.int32(_ONE - 64) + np.int32(32) - old) >> 4)


def _order0(counts: np.ndarray) -> np.ndarray:
    """(classes + 1, lanes) cumulative chances from counts; every class keeps a chance."""
    ends = np.cumsum(counts, axis=0)
    ends = ends * (_ONE - _CLASSES) // ends[-1] + np.arange(1, _CLASSES + 1)[:, None]
    return np.concatenate([np.zeros((1, counts.shape[1]), np.int64), ends])


def _run(coder: _Lanes, lengths: np.ndarray, ids: np.ndarray | None) -> np.ndarray:
    """Code all blocks (columns of ``ids``, longest first), or decode them if ``ids`` is None."""
    lanes = len(lengths)
    result = np.zeros((int(lengths.max(initial=0)), lanes), np.int32) if ids is None else ids
    after1, after2 = np.full(lanes * _TABLE, -1, np.int32), np.full(lanes * _TABLE, -1, np.int32)
    alone1, alone2 = np.full(8 * lanes, 400, np.int32), np.full(8 * lanes, 400, np.int32)
    both1, both2 = np.full(64 * lanes, 400, np.int32), np.full(64 * lanes, 400, np.int32)
    counts = np.ones((_CLASSES, lanes), np.int64)
    ends = _order0(counts)
    luck1, luck2, last, before = (np.zeros(lanes, np.int32) for _ in range(4))
    every = np.arange(lanes, dtype=np.int64)
    n = lanes
    for i in range(len(result)):
        if lengths[n - 1] <= i:
            n = int(np.searchsorted(-lengths, -i, side="left"))
            luck1, luck2, last, before = luck1[:n], luck2[:n], last[:n], before[:n]
        here, all_ = every[:n], slice(0, n)
        slot1 = here * _TABLE + ((last * np.int32(1237) >> 3) & (_TABLE - 1))
        slot2 = here * _TABLE + ((before * np.int32(2953) + last * np.int32(1237) >> 3) & (_TABLE - 1))
        guess1, guess2 = after1[slot1], after2[slot2]
        state1, state2 = luck1 + 4 * (guess1 >= 0), luck2 + 4 * (guess2 >= 0)
        at1, at2, joint = state1 * lanes + here, state2 * lanes + here, (state1 * 8 + state2) * lanes + here
        own1, own2, pair1, pair2 = alone1[at1], alone2[at2], both1[joint], both2[joint]
        first = (own2 + pair2) >> 1
        second = first + ((_ONE - first) * ((own1 + pair1) >> 1) >> 12)
        if ids is None:
            drawn = coder.value(all_, _U(12))
            hit2, miss = drawn < first, drawn >= second
        else:
            real = ids[i, :n]
            hit2 = real == guess2
            miss = ~hit2 & (real != guess1)
        start = np.where(hit2, 0, np.where(miss, second, first))
        coder.narrow(all_, start, np.where(hit2, first, np.where(miss, _ONE, second)) - start, _U(12))
        value = np.where(hit2, guess2, guess1)
        _learn(alone2, at2, own2, hit2)
        _learn(both2, joint, pair2, hit2)
        late = np.flatnonzero(~hit2)
        hit1 = ~miss[late]
        _learn(alone1, at1[late], own1[late], hit1)
        _learn(both1, joint[late], pair1[late], hit1)

        new = np.flatnonzero(miss)
        if len(new):
            table = ends[:, new]
            if ids is None:
                bits = (table[1:] <= coder.value(new, _U(12))).sum(0)
            else:
                bits = np.frexp(real[new].astype(np.float32))[1].astype(np.int64)
            start = table[bits, np.arange(len(new))]
            coder.narrow(new, start, table[bits + 1, np.arange(len(new))] - start, _U(12))
            counts[bits, new] += 16
            free = np.maximum(bits - 1, 0)
            rest = coder.value(new, free.astype(np.uint64)) if ids is None else real[new] & ((1 << free) - 1)
            coder.narrow(new, rest, np.ones(len(new), np.int64), free.astype(np.uint64))
            value[new] = np.where(bits > 0, (1 << free) | rest, 0)
        if i % _REBUILD == _REBUILD - 1:
            ends = _order0(counts)
        if ids is None:
            result[i, :n] = value
        luck1 = np.where(value == guess1, np.minimum(luck1 + 1, 3), 0)
        luck2 = np.where(value == guess2, np.minimum(luck2 + 1, 3), 0)
        after1[slot1] = after2[slot2] = value
        before, last = last, value
    return result


def _block_lengths(count: int) -> np.ndarray:
    return np.diff(np.append(np.arange(0, count, BLOCK), count))


def _classes(distinct: int) -> np.ndarray:
    """The number of bits of the ranks 0, 1, 2 ..."""
    return np.frexp(np.arange(distinct, dtype=np.float64))[1]


def _by_rank(ids: np.ndarray) -> np.ndarray:
    """The distinct ids, more frequent classes first and ascending inside a class."""
    counts = np.bincount(ids)
    found = np.flatnonzero(counts)
    found = found[np.argsort(-counts[found], kind="stable")]
    return found[np.lexsort((found, _classes(len(found))))]


def encode_ids(ids: np.ndarray) -> bytes:
    """One record of all ``ids``."""
    ids = np.asarray(ids)
    if len(ids) and (ids.min() < 0 or ids.max() >= 1 << 17):
        raise ValueError("ids must be from 0 to 131,071")
    ids = ids.astype(np.int32, copy=False)
    order = _by_rank(ids)
    rank = np.zeros(1 << 17, np.int32)
    rank[order] = np.arange(len(order))
    ranks = zlib.compress(np.diff(order, prepend=0).astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 9)
    lengths = _block_lengths(len(ids))
    table = np.zeros((len(lengths), BLOCK), np.int32)
    table.reshape(-1)[: len(ids)] = rank[ids]
    coder = _Lanes(len(lengths), 3 * BLOCK + 4)
    _run(coder, lengths, np.ascontiguousarray(table.T[: int(lengths.max(initial=0))]))
    coded = coder.finish()
    sums = [zlib.crc32(ids[at : at + BLOCK].astype("<u4").tobytes()) for at in range(0, len(ids), BLOCK)]
    head = [MAGIC, len(ids), len(coded), zlib.crc32(ranks), len(ranks), *(v for c, s in zip(coded, sums, strict=True) for v in (s, len(c)))]
    return np.array(head, "<u4").tobytes() + ranks + b"".join(coded)


def decode_ids(record: bytes) -> np.ndarray:
    """All ids of a record; a damaged block or rank table raises ValueError."""
    magic, count, blocks, ranks_sum, ranks_size = np.frombuffer(record, "<u4", 5).tolist()
    lengths = _block_lengths(count)
    if magic != MAGIC or blocks != len(lengths):
        raise ValueError("not a record of token ids")
    head = np.frombuffer(record, "<u4", 2 * blocks, 20).reshape(-1, 2).astype(np.int64)
    body = 20 + 8 * blocks
    ranks = record[body : body + ranks_size]
    if zlib.crc32(ranks) != ranks_sum:
        raise ValueError("the rank table of token ids is damaged")
    order = np.cumsum(np.frombuffer(zlib.decompress(ranks), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel())
    data = np.frombuffer(record[body + ranks_size :], "<u2")
    starts = (np.cumsum(head[:, 1]) - head[:, 1]) // 2
    try:
        found = _run(_Lanes(blocks, 0, data, starts), lengths, None).T
        parts = [order[row[:n]].astype("<u4") for row, n in zip(found, lengths, strict=True)]
    except IndexError:
        raise ValueError("a block of token ids is damaged") from None
    if any(zlib.crc32(part.tobytes()) != want for part, want in zip(parts, head[:, 0], strict=True)):
        raise ValueError("a block of token ids is damaged")
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32)
