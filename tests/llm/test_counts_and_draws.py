"""Token counts, importance resampling and the conversation trie against brute-force versions."""

import hashlib
import json
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postpulse.llm import bpe, importance, ordering, prefix_trie, token_counts

DOCS = "doc_id long, text string, rank string, chunk int, key string"
TURNS = "conv_id long, turn long, role string, text string, words string, place int"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "kept", 1, None) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def definition():
    return bpe.read_definition("byte_bpe_50k.json")


def test_token_counts_equal_the_library(definition):
    rng = random.Random(5)
    parts = ["the", "ing", "é", " ", "  ", "\n", "\t", "\xa0", "　", "'s", "1", "你好", "\U0001F44D", "%%", "\x00", "<|endoftext|>", "<|end", "aaaa", "===="]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(4000)]
    texts += ["a" * 20_000, "", " " * 500, "=-" * 700, *("".join(rng.choices("abcdefghABC+/", k=rng.randrange(400, 5000))) for _ in range(30))]
    want = [len(e.ids) for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    assert token_counts.counter(definition).count_column(pa.array(texts)).tolist() == want


def test_token_counts_of_odd_rows(spark, definition):
    rows = [(1, None), (1, None), (2, ""), (None, "two words"), (3, "x<|endoftext|>y"), (4, "one " * 100_000)]
    count = token_counts.token_count(spark, F.col("text"), definition)
    assert sorted(r.n for r in _docs(spark, rows).select(count.alias("n"))
                  .collect()) == sorted([0, 0, 0, 2, 3, len(Tokenizer.from_str(definition).encode("one " * 100_000).ids)])
    assert _docs(spark, []).select(count).count() == 0


def test_merges_out_of_order_are_refused():
    vocabulary = {c: i for i, c in enumerate(bpe.byte_letters())} | {"ab": 256, "abc": 257}
    odd = {"added_tokens": [], "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False},
           "model": {"vocab": vocabulary, "merges": [["ab", "c"], ["a", "b"]]}}
    with pytest.raises(ValueError, match="before those of their parts"):
        token_counts.Counter(json.dumps(odd))


def test_running_sums_do_not_depend_on_chunks(spark):
    rows = [(k, n) for k, count in ((1, 500), (2, 1), (3, 40)) for n in range(count)]
    df = spark.createDataFrame(rows, "k long, n long").repartition(7)
    chunks = ordering.in_chunks(spark, df.repartition(7), ["k", "n"]).drop("chunk").withColumn("chunk", F.col("k") * 10 + F.floor(F.col("n") / 90))
    got = {(r.k, r.n): r.total for r in ordering.running(chunks, ["k"], ["n"], {"total": F.col("n")}).collect()}
    assert got == {(k, n): n * (n + 1) // 2 for k, n in rows}


def _features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [crc32(r.encode()) % importance.BUCKETS for r in runs], len(words)


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_brute_force(spark, longest):
    rng = random.Random(2)
    words = ["Alpha", "beta", "ÉTÉ", "x1", "don't", "--", "你好", "Gamma", "delta"]
    rows = [(i, " ".join(rng.choices(words[: 3 + i % 7], k=rng.randrange(60)))) for i in range(300)]
    rows += [(301, None), (302, ""), (303, "beta " * 30_000), (None, "beta " * 25), (None, "Alpha " * 25), *[(7, "x1 " * 30)] * 9]
    target = [(0, "beta beta ÉTÉ x1"), (1, None)]
    everything, wanted = (Counter(b for _, t in part for b in _features(t, longest)[0]) for part in (rows, target))
    size, n_all, n_target = importance.BUCKETS, everything.total(), wanted.total()
    want = []
    for i, text in rows:
        found, n_words = _features(text, longest)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (n_all + size) / ((everything[b] + 1) * (n_target + size)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"9:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words])
    order = sorted((w for w in want if w[4] >= 20), key=lambda w: (-w[3], w[0] is not None, w[0]))
    drawn = Counter((*w[:4], k + 1) for k, w in enumerate(order[: len(order) * 30 // 100]))
    got = [tuple(r) for r in importance.resample(_docs(spark, rows), _docs(spark, target), 30, 9, 20, longest).collect()]
    assert Counter(r for r in got if r[4]) == drawn
    assert Counter(r[:4] for r in got) == Counter(tuple(w[:4]) for w in want)


def test_resampling_of_empty_tables(spark):
    docs = _docs(spark, [(1, "beta " * 40), (2, "x")])
    assert importance.resample(_docs(spark, []), docs, 10, 1).count() == 0
    assert [r.rank for r in importance.resample(docs, _docs(spark, []), 100, 1).orderBy("doc_id").collect()] == [1, None]


def test_highest_cuts_through_ties(spark):
    rows = spark.createDataFrame([(i // 40, i % 40) for i in range(200)], "a long, b long")
    for count in (0, 1, 40, 41, 79, 200):
        chosen = rows.where(importance.highest(rows, [F.col("a"), F.bitwise_not("b")], count)).collect()
        assert sorted(map(tuple, chosen)) == sorted(sorted(map(tuple, rows.collect()), key=lambda r: (-r[0], r[1]))[:count])


def test_trie_equals_brute_force(spark):
    # Chat turns made up for the test.
    rng = random.Random(4)
    talks = {i: [("user", rng.choice(["hi there", "one two  three", ""])) for _ in range(rng.randrange(12))] for i in range(80)}
    talks |= {100 + i: [("user", "again and again")] * 30 for i in range(20)} | {-5: talks[3], 200: [(None, None)], 201: [("", "")]}
    turns = [(i, None if n == 0 else n, *turn, "kept", 0) for i, talk in talks.items() for n, turn in enumerate(talk)] + [(None, 1, "user", "x", "", 0)]
    members = defaultdict(list)
    for i in sorted(talks):
        path = [(role or "", text or "") for role, text in talks[i]]
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append((i, depth == len(path)))
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1].split()) if path else 0
    want = Counter(
        (m[0][0], len(p), members[p[:-1]][0][0] if p else None, len(m), children[p], leaves[p], saved[p],
         hashlib.sha256(",".join(str(i) for i, ends in m if ends).encode()).hexdigest() if any(e for _, e in m) else None)
        for p, m in members.items()
    )
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame([(i,) for i in [*talks, None]], "conv_id long"))
    got = nodes.join(prefix_trie.member_digests(ends), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "sha256"
    )
    assert Counter(tuple(r) for r in got.collect()) == want


def test_trie_of_nothing_and_of_turnless_conversations(spark):
    turns, nobody = spark.createDataFrame([], TURNS), spark.createDataFrame([], "conv_id long")
    assert prefix_trie.prefix_trie(turns, nobody)[0].count() == 0
    root = prefix_trie.prefix_trie(turns, spark.createDataFrame([(4,), (2,)], "conv_id long"))[0].first()
    assert (root.conv_id, root.depth, root.n_convs, root.n_leaves, root.saved_tokens) == (2, 0, 2, 1, 0)
