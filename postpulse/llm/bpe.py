"""Byte-level BPE encoding and decoding with a tokenizer definition file.

Merging a word keeps a segment tree over the ranks of its adjacent pairs.  The
root holds the lowest rank, descending to the left finds its leftmost pair, and
a merge updates three leaves and the nodes above them.  A word of n bytes thus
takes O(n log n) steps, also where a text is one word of a million characters.
Short words keep their trees in one numpy table and take each step together.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .pieces import encode_column
from .textbytes import row_chunks, string_buffer

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BATCH_BYTES = 1 << 20
#: Words whose ids each Python worker keeps.
KNOWN_WORDS = 250_000
#: Words of more bytes than this are merged one at a time.
SHORT_WORD = 65
#: Pieces of text that are split and merged together.
PIECES = 20_000
_NONE = 1 << 62
_BITS = 20


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the letters
    from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


def merge(symbols: list[int], pairs: dict[int, int]) -> list[int]:
    """Merge adjacent symbols, leftmost lowest rank first, until no pair is left.

    ``pairs`` maps ``left << 20 | right`` to ``rank << 20 | merged``.
    """
    count = len(symbols)
    if count < 2:
        return symbols
    size = 1 << (count - 2).bit_length()
    rank = pairs.get
    tree = [_NONE] * size + [rank(a << _BITS | b, _NONE) for a, b in zip(symbols, symbols[1:], strict=False)]
    tree += [_NONE] * (2 * size - len(tree))
    for i in range(size - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left < right else right
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    while (lowest := tree[1]) != _NONE:
        at = 1
        while at < size:
            at *= 2
            if tree[at] != lowest:
                at += 1
        at -= size
        gone = after[at]
        symbols[at] = merged = lowest & ((1 << _BITS) - 1)
        symbols[gone] = -1
        follower = after[at] = after[gone]
        changed = [at + size]
        if follower < count:
            before[follower] = at
            tree[at + size] = rank(merged << _BITS | symbols[follower], _NONE)
            tree[gone + size] = _NONE
            changed.append(gone + size)
        else:
            tree[at + size] = _NONE
        previous = before[at]
        if previous >= 0:
            tree[previous + size] = rank(symbols[previous] << _BITS | merged, _NONE)
            changed.append(previous + size)
        for node in changed:
            while node > 1:
                node >>= 1
                left, right = tree[2 * node], tree[2 * node + 1]
                low = left if left < right else right
                if tree[node] == low:
                    break
                tree[node] = low
    return [s for s in symbols if s >= 0]


class PairTable:
    """The pairs that ``merge`` takes, as sorted arrays for many lookups at once."""

    def __init__(self, pairs: dict[int, int]):
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        self.keys = np.append(keys[order], _NONE)
        self.values = np.append(np.fromiter(pairs.values(), np.int64, len(pairs))[order], _NONE)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``rank << 20 | merged`` of each pair; no symbol (-1) is part of a pair."""
        wanted = left << _BITS | right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.values[at], _NONE)


def merge_together(symbols: np.ndarray, table: PairTable) -> np.ndarray:
    """``merge`` for every row of ``symbols``, which end in at least one -1; merged places become -1.

    The number of columns is a power of two, the leaves of a row's tree, plus 2.
    """
    size = symbols.shape[1] - 2
    tree = np.full((len(symbols), 2 * size), _NONE)
    tree[:, size:] = table.ranks(symbols[:, :size], symbols[:, 1 : size + 1])
    level = size
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2
    after = np.tile(np.arange(1, size + 3), (len(symbols), 1))
    before = after - 2
    rows = np.arange(len(symbols))
    while len(rows := rows[tree[rows, 1] != _NONE]):
        lowest, at = tree[rows, 1], np.ones(len(rows), np.int64)
        while at[0] < size:
            at *= 2
            at += tree[rows, at] != lowest
        at -= size
        gone, previous = after[rows, at], before[rows, at]
        follower = after[rows, gone]
        merged = lowest & ((1 << _BITS) - 1)
        symbols[rows, at], symbols[rows, gone] = merged, -1
        after[rows, at], before[rows, follower] = follower, at
        # The last symbol has no leaf and the first no pair before it: their
        # updates go to leaves that are empty in that case.
        empty = np.where(gone < size, gone, at)
        tree[rows, empty + size] = _NONE
        tree[rows, at + size] = table.ranks(merged, symbols[rows, follower])
        lead = np.where(previous < 0, empty, previous)
        tree[rows, lead + size] = np.where(previous < 0, _NONE, table.ranks(symbols[rows, previous], merged))
        nodes = np.stack([at, empty, lead]) + size
        while nodes[0, 0] > 1:
            nodes >>= 1
            tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
    return symbols


class Codec:
    """One byte-level BPE vocabulary."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocabulary, letters = parts["model"]["vocab"], byte_letters()
        split = parts.get("pre_tokenizer") or {}
        if parts.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError("the definition is not a plain byte-level BPE tokenizer")
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.first = [vocabulary[c] for c in letters]
        self.pairs = {}
        for rank, rule in enumerate(parts["model"]["merges"]):
            left, right = rule.split(" ") if isinstance(rule, str) else rule
            self.pairs.setdefault(vocabulary[left] << _BITS | vocabulary[right], rank << _BITS | vocabulary[left + right])
        values = {c: b for b, c in enumerate(letters)}
        self.content = {i: bytes(values[c] for c in token) for token, i in vocabulary.items()}
        self.content |= {i: text.encode() for text, i in self.special.items()}
        self.split = regex.compile(SPLIT)
        marks = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.marks = regex.compile(f"({'|'.join(marks)})") if marks else None
        self.table, self.first_ids = PairTable(self.pairs), np.array(self.first)
        # Ids as 32-bit numbers: bytes take a fraction of a list's memory.
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The words and special tokens of a text."""
        if not (self.marks and self.marks.search(text)):
            return self.split.findall(text)
        parts = self.marks.split(text)
        return [w for part in parts for w in ([part] if part in self.special else self.split.findall(part))]

    def merged(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word."""
        found, groups = {}, {}
        for word in words:
            raw = word.encode()
            if word in self.special:
                found[word] = array("i", [self.special[word]]).tobytes()
            elif len(raw) > SHORT_WORD:
                found[word] = array("i", merge([self.first[b] for b in raw], self.pairs)).tobytes()
            else:
                groups.setdefault(1 << max(len(raw) - 2, 0).bit_length(), []).append((word, raw))
        for size, group in groups.items():
            lengths = np.fromiter((len(raw) for _, raw in group), np.int64, len(group))
            symbols = np.full((len(group), size + 2), -1)
            symbols[np.arange(size + 2) < lengths[:, None]] = self.first_ids[np.frombuffer(b"".join(r for _, r in group), np.uint8)]
            symbols = merge_together(symbols, self.table)
            ids = symbols[symbols >= 0].astype(np.int32).tobytes()
            ends = np.cumsum((symbols >= 0).sum(1) * 4).tolist()
            found.update((word, ids[lo:hi]) for (word, _), lo, hi in zip(group, [0, *ends], ends, strict=False))
        return found

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, number of ids of each)."""
        found: list[bytes] = []
        for at in range(0, len(texts), PIECES):
            some = texts[at : at + PIECES]
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            # A text that equals a known word is that one word.
            split = {t: self.words(t) for t in some if t not in self.known}
            new = self.merged(list({w for words in split.values() for w in words if w not in self.known}))
            long = {w: new.pop(w) for w in list(new) if len(w) >= 100}
            self.known.update(new)
            for text in some:
                ids = self.known.get(text)
                if ids is None:
                    ids = b"".join([long[w] if w in long else self.known[w] for w in split[text]])
                found.append(ids)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(b"".join(found), np.int32), sizes

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.content.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    return Codec(definition)


def read_definition(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, definition: str, output: str = "ids") -> DataFrame:
    """``docs`` with the array column ``output``: the token ids of each whole ``text``.

    Special tokens' strings in a text become their ids, and none are added.
    Null and empty texts have no ids.  All other columns stay; one already
    named ``output`` is replaced.  The definition, a file of a few megabytes,
    is broadcast.
    """
    docs = docs.drop(output)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        own = codec(shared.value)
        for batch in batches:
            for lo, hi in row_chunks(string_buffer(batch.column("text"))[1], BATCH_BYTES):
                part = batch.slice(lo, hi - lo)
                ids, ends = encode_column(part.column("text"), own.encode_all)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*batch.schema.names, output])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(output, T.ArrayType(T.IntegerType()))]))


def decode_ids(encoded: DataFrame, definition: str, output: str = "decoded", ids: str = "ids") -> DataFrame:
    """``encoded`` with the string column ``output``: the text of each row's ``ids``, special tokens included.

    A null list of ids gives an empty text.
    """
    encoded = encoded.drop(output)
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        own = codec(shared.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                part = batch.slice(lo, 1000)
                texts = [own.decode(x.values.to_numpy().tolist()) if x.is_valid else "" for x in part.column(ids)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, output])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField(output, T.StringType())]))
