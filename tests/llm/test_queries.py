"""Digests and counts of the registered corpus queries, recomputed from the tables in plain Python."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from postpulse.llm import queries


@pytest.fixture(scope="module")
def texts(sf0001):
    return {r["doc_id"]: r["text"] or "" for r in pq.read_table(f"{sf0001}/documents.parquet").to_pylist()}


def _library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_shards(spark, sf0001, texts):
    rows = _by_id(queries.ring_shards(spark, sf0001))
    assert {i: (r.size, r.text_crc32) for i, r in rows.items()} == {i: (len(t.encode()) + 1, crc32(t.encode())) for i, t in texts.items()}
    slots = defaultdict(list)
    for r in rows.values():
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {(r.law, r.grown_shard) for r in rows.values()} == {("bytes", None)}


def test_token_ids(spark, sf0001, texts):
    library, start, want = _library("word_bpe_49k.json"), 0, {}
    for i in sorted(texts):
        ids = [*library.encode(texts[i], add_special_tokens=False).ids, 2]
        want[i] = (start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {i: tuple(r)[1:] for i, r in _by_id(queries.token_id_files(spark, sf0001)).items()} == want


def test_secret_spans(spark, sf0001, texts):
    kinds = {"assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
             "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}
    rows = _by_id(queries.secret_spans(spark, sf0001))
    for i, text in texts.items():
        spans = [(m.start(), n, kind, m.end()) for n, (kind, (p, group, least)) in enumerate(kinds.items()) for m in re.finditer(p, text) if len(m[group]) >= least]
        named = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        assert rows[i].base_sha256 == hashlib.sha256(",".join(named).encode()).hexdigest()
        assert [rows[i][f"n_{k}"] for k in kinds] == [sum(s[2] == k for s in spans) for k in kinds]
        assert set(named) <= set(rows[i].spans.split(","))


def test_source_mix(spark, sf0001, texts):
    rows, sizes = queries.source_mix(spark, sf0001).collect(), Counter()
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])) and 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
    taken, target = Counter(), {r.source: r.target for r in rows}
    for r in rows:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source]
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_byte_ids_and_counts(spark, sf0001, texts):
    library = _library("byte_bpe_50k.json")
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    want = {i: (len(x), hashlib.sha256(",".join(map(str, x)).encode()).hexdigest(),
                hashlib.sha256(library.decode(x, skip_special_tokens=False).encode()).hexdigest()) for i, x in ids.items()}
    assert {i: tuple(r)[1:] for i, r in _by_id(queries.byte_bpe_round_trip(spark, sf0001)).items()} == want
    counts = {i: (len(t.encode()), len(ids[i]), len(ids[i]) > 512) for i, t in texts.items()}
    assert {i: tuple(r)[1:] for i, r in _by_id(queries.token_counts(spark, sf0001)).items()} == counts


def test_near_vectors_equal_brute_force(spark, sf0001):
    table = pq.read_table(f"{sf0001}/embeddings.parquet").to_pylist()
    vector = next(c for c, v in table[0].items() if isinstance(v, list))
    rows = [(r["vec_id"], r["label"], np.array(r[vector], float)) for r in table if r["label"] is not None and r[vector] and None not in r[vector]]
    rows = [(i, label, v / np.linalg.norm(v)) for i, label, v in rows if np.isfinite(v).all() and v.any()]
    links = {r["vec_id"]: set() for r in table}
    for i, (a, label, v) in enumerate(rows):
        for b, other, w in rows[:i]:
            if label == other and v @ w >= 0.93:
                links[a].add(b)
                links[b].add(a)
    group = {}
    for first in sorted(links):
        waiting = [first]
        while waiting:
            node = waiting.pop()
            if node not in group:
                group[node] = first
                waiting += links[node]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in queries.lattice_near_vectors(spark, sf0001).collect()}
    assert got == {i: (len(own), group[i], group[i] == i) for i, own in links.items()}


def test_best_inner_products_equal_brute_force(spark, sf0001):
    table = pq.read_table(f"{sf0001}/embeddings.parquet").to_pylist()
    vector = next(c for c, v in table[0].items() if isinstance(v, list))
    whole = {r["vec_id"]: np.floor(256 * np.array(r[vector], float)).astype(int) for r in table if r[vector] and None not in r[vector] and np.isfinite(r[vector]).all()}
    want = set()
    for i in whole:
        if i % 50 == 0:
            best = sorted((-int(v @ whole[i]), j) for j, v in whole.items() if j != i)[:5]
            want |= {(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)}
    got = queries.top_inner_neighbours(spark, sf0001).select("query_id", "rank", "vec_id", "score").collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_classifier_folds_and_scores(spark, sf0001, texts):
    labels = {r["doc_id"]: r for r in pq.read_table(f"{sf0001}/labels.parquet").to_pylist()}
    for query, label, folds, out in ((queries.toxicity_scores, "toxic", 5, 0), (queries.quality_scores, "quality", 3, 1)):
        rows = _by_id(query(spark, sf0001))
        assert rows.keys() == texts.keys()
        assert all(r.held_out == (crc32(str(i).encode()) % folds == out) for i, r in rows.items())
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows.values())
        judged = [rows[i].predicted == r[label] for i, r in labels.items() if i in rows and rows[i].held_out and r[label] is not None]
        assert sum(judged) >= 0.8 * len(judged)
