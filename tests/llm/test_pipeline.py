"""The stages of the corpus pipeline, and secrets in very long texts."""

import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postpulse.llm import mixing, secrets

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _quality int, _spans string, _row int"


def _docs(spark, texts, first=0):
    rows = [(first + i, t, "en", "ab"[i % 2], None if t is None else len(t), 7, "kept", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def _tables(spark, folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def _good(rng, n):
    return " ".join(rng.choice(["river", "stone", "walks", "green", "quiet", "morning", "under"]) + rng.choice(["", "s", ","]) for _ in range(n))


def _bad(rng, n):
    return " ".join(rng.choice(["$$$", "1234", "!!!", "CLICK", "###"]) for _ in range(n))


def test_quality_stage_drops_what_the_labels_call_bad(spark, scratch_dir):
    rng = random.Random(1)
    texts = [(_good if i % 2 else _bad)(rng, 20 + i % 50) for i in range(400)] + [None, ""]
    docs = _docs(spark, texts)
    _tables(spark, scratch_dir, docs, [(i, i % 2, 0) for i in range(300)])
    kept = corpus_pipeline.good_quality(spark, docs.unionByName(docs), scratch_dir)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect() if r.doc_id < 400)
    assert ids == {i: 2 for i in range(400) if i % 2}


def test_secrets_stage_changes_only_texts_with_secrets(spark):
    # The credential is made up for the test.
    docs = _docs(spark, ["my password=abcdefgh12 é", "clean text", None, ""])
    rows = {r.doc_id: r for r in corpus_pipeline.without_secrets(spark, docs, "").collect()}
    assert (rows[0].text, rows[0].n_chars, rows[0]._spans) == ("my [secret] é", 13, "kept")
    assert [rows[i].text for i in (1, 2, 3)] == ["clean text", None, ""] and rows[2].n_chars is None


def test_token_stage_and_whole_run(spark, scratch_dir):
    rng = random.Random(2)
    texts = [(_good if i % 2 else _bad)(rng, 30) for i in range(300)]
    texts[7] = texts[5] + " again"
    _tables(spark, scratch_dir, _docs(spark, texts), [(i, i % 2, 0) for i in range(300)])
    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    ids = {r.doc_id for r in rows}
    assert 5 in ids and 7 not in ids and all(i % 2 for i in ids) and len(ids) > 120
    assert all(r.n_tokens == len(r.ids) > 0 for r in rows)


def test_pipeline_of_no_documents(spark, scratch_dir):
    _tables(spark, scratch_dir, _docs(spark, []), [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_mixture_is_written_in_more_parts_as_it_grows(spark, monkeypatch):
    docs = _docs(spark, [_good(random.Random(i), 40) for i in range(500)])
    whole = Counter(r.doc_id for r in mixing.mixture(docs).collect())
    monkeypatch.setattr(mixing, "PART_WORDS", 500)
    mixed = mixing.mixture(docs).withColumn("part", F.spark_partition_id()).collect()
    assert Counter(r.doc_id for r in mixed) == whole and len({r.part for r in mixed}) > 40


@pytest.mark.parametrize("kind", ["key", "path", "names", "many"])
def test_secrets_in_long_texts(spark, kind):
    # Random strings and credentials made up for the test.
    rng, size = random.Random(3), 200_000
    text, spans = {
        "key": ("".join(rng.choices(string.ascii_letters + string.digits + "+/", k=size)), 1),
        "path": ("a1/b2/" * (size // 6), 0),
        "names": ("AbcDefGhi" * (size // 9), 0),
        "many": ("password=abcdefgh12 " * (size // 20), size // 20),
    }[kind]
    found = F.struct("text", secrets.find_secrets(F.col("text")).alias("spans"))
    row = _docs(spark, [text]).select(found.alias("x")).select(F.size("x.spans").alias("n"), secrets.redact(F.col("x.text"), F.col("x.spans")).alias("clean")).first()
    assert row.n == spans and row.clean == (text if not spans else "[secret]" if spans == 1 else "[secret] " * spans)
