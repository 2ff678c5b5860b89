"""Toxicity scores: FTRL-proximal logistic regression over hashed word features.

Features are lower-cased words, pairs of neighbouring words and skip-grams
(pairs with one word between), each hashed into ``2 ** bits`` weights and
counted once per text.  FTRL-proximal keeps a learning rate for every weight,
and its L1 term leaves most weights at exactly zero, so a text's score is the
sum of the few features that mark toxicity, whatever the text's length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sampling import sample_texts
from .textbytes import mix, word_hashes

BITS = 20
#: The most labelled texts that a model is fitted on.
SAMPLE = 12_000


class ToxicityModel(NamedTuple):
    """The non-zero weights by feature number, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float
    bits: int

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << self.bits, np.float32)
        table[self.features] = self.weights
        return table


def feature_numbers(words: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(feature, row) of every word, neighbouring pair and skip-gram; pairs never span two rows."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    found, rows = [words], [row]
    for gap in (1, 2):
        if len(words) > gap:
            pair = mix(words[:-gap] * np.uint64(3) + np.uint64(gap)) + words[gap:]
            same = row[:-gap] == row[gap:]
            found.append(mix(pair)[same])
            rows.append(row[:-gap][same])
    return (np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int64), np.concatenate(rows)


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def fit_ftrl(
    examples: list[tuple[np.ndarray, int]], bits: int = BITS, passes: int = 3,
    alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.1,
) -> ToxicityModel:
    """FTRL-proximal over (distinct feature numbers, label) pairs, one example at a time."""
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)
    bias_z = bias_n = 0.0

    def weight(z, n):
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    def bias():
        return -bias_z * alpha / (beta + np.sqrt(bias_n))

    for _ in range(passes):
        for seen, label in examples:
            w = weight(z[seen], n[seen])
            intercept = bias()
            g = float(_sigmoid(w.sum() + intercept)) - label
            step = (np.sqrt(n[seen] + g * g) - np.sqrt(n[seen])) / alpha
            z[seen] += g - step * w
            n[seen] += g * g
            bias_z += g - (np.sqrt(bias_n + g * g) - np.sqrt(bias_n)) / alpha * intercept
            bias_n += g * g
    weights = weight(z, n)
    kept = np.flatnonzero(weights)
    return ToxicityModel(kept, weights[kept].astype(np.float32), float(bias()), bits)


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE, bits: int = BITS) -> ToxicityModel:
    """Fit on at most ``sample`` texts whose doc_id has a ``toxic`` label and meets ``usable``.

    Feature numbers are made on the executors; only they come back.  Without
    any labelled text the model scores every text 0.5.
    """

    def features(batches):
        for batch in batches:
            ids, labels = batch.column("doc_id"), batch.column("y")
            for first, words, offsets in word_hashes(batch.column("text"), fold=True):
                numbers, rows = feature_numbers(words, offsets, bits)
                own = [np.unique(numbers[rows == r]).astype(np.int32).tobytes() for r in range(len(offsets) - 1)]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(own)), labels.slice(first, len(own)), pa.array(own, pa.binary())],
                    names=["doc_id", "y", "features"],
                )

    rows = sample_texts(docs, labels, "toxic", usable, sample).mapInArrow(features, "doc_id long, y int, features binary")
    found = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "features").collect()
    return fit_ftrl([(np.frombuffer(r.features, np.int32), r.y) for r in found], bits)


def score_toxicity(docs: DataFrame, model: ToxicityModel, output: str = "score") -> DataFrame:
    """``docs`` with the column ``output``: the toxicity of each whole ``text``, 0 to 1.

    All other columns stay; one already named ``output`` is replaced.  Null and
    empty texts get the score of a text without features.  The sparse weights
    travel to the executors in one broadcast.
    """
    docs = docs.drop(output)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model, table = shared.value, shared.value.dense()
        for batch in batches:
            total = np.zeros(batch.num_rows)
            for first, words, offsets in word_hashes(batch.column("text"), fold=True):
                numbers, rows = feature_numbers(words, offsets, model.bits)
                live = table[numbers] != 0
                pairs = np.unique(rows[live] << model.bits | numbers[live])
                sums = np.bincount(pairs >> model.bits, table[pairs & ((1 << model.bits) - 1)], len(offsets) - 1)
                total[first : first + len(sums)] = sums
            scores = pa.array(_sigmoid(total + model.intercept))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, output])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(output, T.DoubleType())]))
