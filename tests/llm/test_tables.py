"""Vector search, sharding, mixing and classifiers on small rows that the tests build."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import lattice, mixing, quality, ring, top_inner, toxicity

VECTORS = "vec_id long, embedding array<float>, label int, score string"


def _vectors(spark, rows, labels):
    return spark.createDataFrame([(i, x, label, "") for i, (x, label) in enumerate(zip(rows, labels, strict=True))], VECTORS)


def test_lattice_links_at_the_limit_are_found(spark):
    rng = np.random.default_rng(2)
    rows, labels = [], []
    for i in range(400):
        u, w = rng.standard_normal((2, 64))
        u /= np.linalg.norm(u)
        w -= w @ u * u
        c = 0.935 if i % 2 else 0.92
        rows += [u.tolist(), (3 * (c * u + np.sqrt(1 - c * c) * w / np.linalg.norm(w))).tolist()]
        labels += [i % 3, i % 3]
    rows += [rows[0], rows[0], None, [0.0] * 64, [float("nan")] * 64, [None] * 64, []]
    labels += [0, 1, 0, 0, 0, 0, 0]
    got = {r.vec_id: r for r in lattice.near_vectors(spark, _vectors(spark, rows, labels)).collect()}
    found = sum(got[2 * i + 1].component_id == 2 * i for i in range(1, 400, 2))
    assert found >= 0.97 * 200 and all(got[2 * i + 1].n_links == 0 for i in range(0, 400, 2))
    assert (got[800].component_id, got[800].n_links, got[800].kept) == (0, 1, False)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(801, 807))
    assert lattice.near_vectors(spark, _vectors(spark, [], [])).count() == 0


def test_top_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    x = (rng.standard_normal((600, 12)) * rng.exponential(1, (600, 1))).astype(np.float32)
    x[100:140] = x[100]
    rows = [*x.tolist(), None, [float("inf")] * 12, [None] * 12]
    got = top_inner.top_inner_products(_vectors(spark, rows, [None] * len(rows)), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(x.astype(float) * 256)
    want = []
    for q in range(0, 600, 50):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:5]
        want += [(q, n + 1, i, int(score[i])) for n, i in enumerate(best)]
    assert sorted(tuple(r) for r in got) == want


def test_ring_balances_bytes_and_moves_little(spark):
    loads = {s: 100 + s % 7 for s in range(ring.SLOTS)}
    before, after = ring.place_slots(loads, 16), ring.place_slots(loads, 17)
    moved = sum(a != b for a, b in zip(before, after, strict=True)) / ring.SLOTS
    assert moved < 0.35
    docs = spark.createDataFrame([(i, "é" * (i % 50), i) for i in range(3000)] + [(None, None, 0)] * 5, "doc_id long, text string, shard int")
    rows = ring.shard_documents(docs, 16).collect()
    totals = np.bincount([r.shard for r in rows], [r["size"] for r in rows])
    assert len(rows) == 3005 and totals.max() <= 1.002 * totals.mean() and totals.min() >= 0.96 * totals.mean()
    for shard in range(16):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "w " * (i % 40), f"s{i % 4}" if i % 9 else None, i) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mixing.mixed_words(docs).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mixed_words(docs.repartition(7)).collect()))
    assert all(0 <= r.taken <= 2 * r["size"] for r in mixed)
    for source in ("s0", "s1", "s2", "s3", None):
        own = [r for r in mixed if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
    drawn = mixing.mixture(docs)
    assert drawn.columns == docs.columns
    words = drawn.select(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == pytest.approx(sum(r.taken for r in mixed), abs=5 * 40)
    quotas = np.array([50, 0, 31])
    assert (mixing.split_quotas(quotas, 7, np.random.default_rng(0)).sum(0) == quotas).all()
    assert mixing.mixed_words(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def judged(spark):
    # Invented texts: "vile" marks toxic ones, runs of one word mark bad ones.
    rng = np.random.default_rng(1)
    rows = []
    for i in range(900):
        words = [f"w{n}" for n in rng.integers(0, 300, rng.integers(5, 200))]
        toxic, good = int(i % 5 == 0), int(i % 4 != 0)
        words[2] = "vile" if toxic else words[2]
        words += [] if good else ["again"] * 80
        rows.append((i, " ".join(words), toxic, good))
    rows.append((900, None, 0, None))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    return table.select("doc_id", "text", F.lit("own").alias("score")), table.select("doc_id", "toxic", "quality")


@pytest.mark.parametrize("fit, score, label", [
    (toxicity.fit_toxicity, toxicity.score_toxicity, "toxic"), (quality.fit_quality, quality.score_quality, "quality"),
])
def test_classifiers_hold_out(judged, fit, score, label):
    docs, labels = judged
    model = fit(docs, labels, F.col("doc_id") % 3 != 0)
    held = score(docs, model, "s").join(labels, "doc_id").where(f"doc_id % 3 = 0 and {label} is not null")
    right = held.select(F.avg(((F.col("s") >= 0.5).cast("int") == F.col(label)).cast("double"))).first()[0]
    assert right >= 0.95
    assert score(docs, model).count() == 901
    untrained = fit(docs, labels.limit(0), F.lit(True))
    assert score(docs.limit(3), untrained).first().score == pytest.approx(0.5)
