"""Drawing documents that resemble a target text collection.

Words are hashed into a fixed number of buckets.  A bucket's gain is the
logarithm of how much more often it occurs in the target texts than in all
documents, and a document's weight is the mean gain of its features.  Adding
Gumbel noise, fixed by the doc_id, and keeping the highest scores draws
without replacement in proportion to the exponential of the weight.

The gains are one short array that every task holds.  Scores are written once;
the cutoff is then found by bisection, where each step is a job that counts the
stored rows above a few thresholds, and only drawn rows are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .ordering import in_chunks, running
from .scratch import stored
from .textbytes import row_chunks, string_buffer

BUCKETS = 10_000
#: Thresholds that one job counts.
THRESHOLDS = 15
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_LETTER = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def feature_buckets(texts: pa.Array, longest: int = 1, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yields (bucket of every feature, features of each row, words of each row) by runs of rows.

    Words are runs of letters a-z, digits and characters beyond ASCII, after
    lower-casing A-Z only.  Features are all runs of up to ``longest`` words.
    """
    raw, offsets = string_buffer(texts)
    for lo, hi in row_chunks(offsets):
        part, at = _FOLD[raw[offsets[lo] : offsets[hi]]], offsets[lo : hi + 1] - offsets[lo]
        inside = np.concatenate([[False], _LETTER[part], [False]])
        start, end = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        start[at] |= inside[1:][at]
        end[at] |= inside[:-1][at]
        starts, ends = np.flatnonzero(start), np.flatnonzero(end)
        rows = np.searchsorted(at, starts, side="right") - 1
        # Words and the gaps between them in turn, so that one buffer serves all words.
        bounds = np.append(np.stack([starts, ends], 1).ravel(), len(part)).astype(np.int64)
        words = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(part)).take(pa.array(np.arange(0, len(bounds) - 1, 2)))
        found = words.dictionary_encode()
        own = [w.encode() for w in found.dictionary.to_pylist()]
        number = found.indices.to_numpy(zero_copy_only=False)
        hashed, owners = [np.array([crc32(w) % buckets for w in own], np.int64)[number]], [rows]
        for n in range(2, longest + 1):
            first = np.flatnonzero(rows[: len(rows) - n + 1] == rows[n - 1 :])
            runs, place = np.unique(np.stack([number[first + i] for i in range(n)], 1), axis=0, return_inverse=True)
            hashed.append(np.array([crc32(b" ".join([own[i] for i in run])) % buckets for run in runs], np.int64)[place.ravel()])
            owners.append(rows[first])
        yield np.concatenate(hashed), np.concatenate(owners), np.bincount(rows, minlength=hi - lo)


def bucket_totals(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket; every task sends one count a bucket at most."""
    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for hashed, _, _ in feature_buckets(batch.column("text"), longest, buckets):
                total += np.bincount(hashed, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counts.collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(everything: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain: 1000 times the log of its smoothed share in the target over that in all texts, floored."""
    size = len(everything)
    above = (target + 1.0) * (everything.sum() + size)
    below = (everything + 1.0) * (target.sum() + size)
    return np.floor(1000 * np.log(above / below)).astype(np.int64)


def weigh(text: Column, gains: np.ndarray, longest: int = 1) -> Column:
    """(n_features, n_words, weight) of each whole text; the weight is the floored mean gain, 0 without features."""
    def run(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((3, 0), np.int64)]
        for hashed, rows, words in feature_buckets(texts, longest, len(gains)):
            features = np.bincount(rows, minlength=len(words))
            # Each word's gain is a whole number, and sums of a text's gains stay exact in doubles.
            total = np.bincount(rows, gains[hashed], minlength=len(words)).astype(np.int64)
            parts.append(np.stack([features, words, total // np.maximum(features, 1)]))
        columns = [pa.array(c, pa.int64()) for c in np.concatenate(parts, axis=1)]
        return pa.StructArray.from_arrays(columns, names=["n_features", "n_words", "weight"])

    return F.arrow_udf(run, "n_features long, n_words long, weight long")(text)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def highest(rows: DataFrame, keys: list[Column], count: int) -> Column:
    """A condition that exactly ``count`` of the stored ``rows`` meet: those highest by ``keys`` in turn.

    Keys are whole numbers without nulls, and no two rows are equal in all of
    them.  Each key's cutoff is bisected by jobs that count rows; only rows
    that tie at a cutoff go on to the next key.
    """
    chosen, tied = F.lit(False), F.lit(True)
    if count <= 0:
        return chosen
    for key in keys:
        left = rows.where(tied).select(key.alias("key"))
        low, high, n_low = left.agg(F.min("key"), F.max("key"), F.count("key")).first()
        high, n_high = high + 1, 0
        # At least ``count`` rows reach ``low``, and fewer reach ``high``.
        while n_low > count and high - low > 1:
            steps = min(THRESHOLDS, high - low - 1)
            tried = [low + (high - low) * i // (steps + 1) for i in range(1, steps + 1)]
            reached = left.agg(*[F.count_if(F.col("key") >= t) for t in tried]).first()
            for t, n in zip(tried, reached, strict=True):
                if n >= count:
                    low, n_low = t, n
                else:
                    high, n_high = t, n
                    break
        if n_low == count:
            return chosen | (tied & (key >= low))
        chosen, tied, count = chosen | (tied & (key > low)), tied & (key == low), count - n_high
    raise ValueError("rows are equal in all keys")


def resample(
    docs: DataFrame, target: DataFrame, percent: int, seed: int, least_words: int = 20, longest: int = 1
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``docs``; ``percent`` of those long enough are drawn.

    ``rank`` numbers the drawn rows from 1 by descending score, ties to smaller
    doc_ids, and is null for the others.  ``docs`` needs doc_id and text, and
    ``target`` needs text; other columns are ignored.  Null and empty texts
    have no features, weight 0 and are never drawn.  Rows that repeat a doc_id
    count as rows of their own, and null doc_ids come first in a tie.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_totals(docs, longest), bucket_totals(target, longest))
    weighed = docs.select("doc_id", weigh(F.col("text"), gains, longest).alias("w")).select("doc_id", "w.*")
    scored = stored(
        spark,
        weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).withColumn("row", F.monotonically_increasing_id()),
        "scores",
    )
    usable = F.col("n_words") >= least_words
    smallest_first = F.bitwise_not(F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))), F.bitwise_not("row")
    drawn = usable & highest(scored.where(usable), [F.col("score"), *smallest_first], scored.where(usable).count() * percent // 100)
    order = [F.desc("score"), F.asc("doc_id"), F.asc("row")]
    named = ["doc_id", "n_features", "weight", "score"]
    first = running(in_chunks(spark, scored.where(drawn), order), [], order, {"rank": F.lit(1)}).select(*named, "rank")
    return first.unionByName(scored.where(~drawn).select(*named, F.lit(None).cast("long").alias("rank")))
