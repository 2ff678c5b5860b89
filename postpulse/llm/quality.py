"""Text quality scores: multiple-instance learning with gated attention.

A text is a bag of passages of ``PASSAGE`` words.  Each passage is described by
its letters and signs and by how its words repeat, and encoded into a small
vector.  Gated attention weighs the passages, and the weighted mean decides the
text's score.  Only whole texts carry labels; which passages matter is learned.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .sampling import sample_texts
from .textbytes import CHUNK_BYTES, in_word, row_chunks, string_buffer, word_bounds, word_hashes

#: Words in a passage.
PASSAGE = 64
#: The most labelled texts that a model is fitted on.
SAMPLE = 6_000
#: Signs are counted one by one, letters by case, other bytes together.
_SIGN = np.full(256, 35)
_SIGN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = np.arange(32)
_SIGN[48:58], _SIGN[65:91], _SIGN[97:123] = 32, 33, 34
SIZE = 36 + 4


class QualityModel(NamedTuple):
    encode: np.ndarray
    shift: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    decide: np.ndarray
    bias: np.ndarray


def passages(column: pa.Array):
    """Yields (first row, passage features, passage offsets of each row) by chunks of rows.

    A text without words has one passage, of zeros.
    """
    raw, offsets = string_buffer(column)
    chunks = row_chunks(offsets, CHUNK_BYTES)
    for (lo, hi), (_, hashes, at) in zip(chunks, word_hashes(column, fold=True), strict=True):
        part, rows = raw[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        starts, ends = word_bounds(part, rows)
        per_row = np.maximum(1, -(-np.diff(at) // PASSAGE))
        bags = np.concatenate([[0], np.cumsum(per_row)])
        row = np.repeat(np.arange(hi - lo), np.diff(at))
        place = bags[row] + (np.arange(len(starts)) - at[row]) // PASSAGE
        total = int(bags[-1])
        words = np.bincount(place, minlength=total)

        of_byte = np.repeat(place, ends - starts)
        signs = _SIGN[part[in_word(part)]]
        letters = np.bincount(of_byte * 36 + signs, minlength=total * 36).reshape(total, 36)
        size = letters.sum(1)

        known = np.unique(place.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24))
        distinct = np.bincount((known >> np.uint64(40)).astype(np.int64), minlength=total)
        again = np.bincount(place[1:][(hashes[1:] == hashes[:-1]) & (place[1:] == place[:-1])], minlength=total)
        many, seen = np.maximum(words, 1), words > 0
        features = np.column_stack([
            np.sqrt(letters / np.maximum(size, 1)[:, None]), 1 - np.where(seen, distinct / many, 1), again / many,
            np.minimum(size / many, 40) / 10, np.sqrt(words / PASSAGE),
        ])
        yield lo, features.astype(np.float32), bags


def _forward(m: QualityModel, x: np.ndarray, bags: np.ndarray):
    bag = np.repeat(np.arange(len(bags) - 1), np.diff(bags))
    h = np.tanh(x @ m.encode + m.shift)
    content, gate = np.tanh(h @ m.content), 1 / (1 + np.exp(-(h @ m.gate)))
    raw = (content * gate) @ m.attend
    weight = np.exp(raw - np.maximum.reduceat(raw, bags[:-1])[bag])
    weight /= np.add.reduceat(weight, bags[:-1])[bag]
    text = np.add.reduceat(weight[:, None] * h, bags[:-1])
    score = 1 / (1 + np.exp(-np.clip(text @ m.decide + m.bias[0], -30, 30)))
    return score, (bag, h, content, gate, weight, text)


def _gradient(m: QualityModel, x: np.ndarray, bags: np.ndarray, y: np.ndarray, importance: np.ndarray) -> QualityModel:
    score, (bag, h, content, gate, weight, text) = _forward(m, x, bags)
    error = (score - y) * importance / len(y)
    pull = error[bag] * weight
    to_raw = pull * ((h - text[bag]) @ m.decide)
    to_content = to_raw[:, None] * m.attend * gate * (1 - content**2)
    to_gate = to_raw[:, None] * m.attend * content * gate * (1 - gate)
    to_h = (pull[:, None] * m.decide + to_content @ m.content.T + to_gate @ m.gate.T) * (1 - h**2)
    return QualityModel(
        x.T @ to_h, to_h.sum(0), h.T @ to_content, h.T @ to_gate, (content * gate).T @ to_raw, text.T @ error, error.sum(keepdims=True)
    )


def fit_attention(bags: list[np.ndarray], y: np.ndarray, epochs: int = 30, width: int = 16, rate: float = 0.01, seed: int = 5) -> QualityModel:
    """Fit by Adam on (passage features, label) of each text; both labels weigh the same in all."""
    rng = np.random.default_rng(seed)
    sizes = ((SIZE, width), (width,), (width, 8), (width, 8), (8,), (width,), (1,))
    m = QualityModel(*(rng.normal(0, 0.3, s) if len(s) == 2 or s == (8,) else np.zeros(s) for s in sizes))
    if len(bags) == 0 or y.min() == y.max():
        return m._replace(bias=np.array([0.0 if len(bags) == 0 else 8.0 * y[0] - 4.0]))
    importance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    first, second = [np.zeros(s) for s in sizes], [np.zeros(s) for s in sizes]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), 128):
            own = order[at : at + 128]
            ends = np.cumsum([0, *(len(bags[i]) for i in own)])
            step += 1
            for p, g, a, b in zip(m, _gradient(m, np.concatenate([bags[i] for i in own]), ends, y[own], importance[own]), first, second, strict=True):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                p -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return m


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` texts whose doc_id has a ``quality`` label and meets ``usable``.

    Passages are described on the executors; only the features come back.
    Without any labelled text the model scores every text 0.5.
    """

    def features(batches):
        for batch in batches:
            for first, x, bags in passages(batch.column("text")):
                own = [x[a:b].tobytes() for a, b in zip(bags[:-1], bags[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, len(own)) for c in ("doc_id", "y")), pa.array(own, pa.binary())],
                    names=["doc_id", "y", "x"],
                )

    rows = sample_texts(docs, labels, "quality", usable, sample).mapInArrow(features, "doc_id long, y int, x binary")
    found = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "x").collect()
    return fit_attention([np.frombuffer(r.x, np.float32).reshape(-1, SIZE) for r in found], np.array([r.y for r in found], float))


def quality_score(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """The quality of each whole text, 0 to 1; null and empty texts get the score of a text without words.

    Only the text column goes through Python.
    """
    shared = spark.sparkContext.broadcast(tuple(model))

    def run(texts: pa.Array) -> pa.Array:
        own = QualityModel(*shared.value)
        return pa.array(np.concatenate([np.zeros(0), *(_forward(own, x, bags)[0] for _, x, bags in passages(texts))]))

    return F.arrow_udf(run, "double")(text)


def score_quality(docs: DataFrame, model: QualityModel, output: str = "score") -> DataFrame:
    """``docs`` with the column ``output``, the :func:`quality_score` of ``text``; one already named so is replaced."""
    return docs.withColumn(output, quality_score(docs.sparkSession, F.col("text"), model))
