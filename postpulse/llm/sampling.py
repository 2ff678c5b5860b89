"""Labelled rows and the bounded samples that classifiers are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import by_keys, stored


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds`` (null ids: of an empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int) -> DataFrame:
    """(doc_id, y, text) of at most ``most`` labelled ids that ``usable``, a condition on doc_id, allows.

    Ids are drawn by their hash, so reruns draw the same ones.  An id without
    a label, or with labels that disagree, is left out.
    """
    spark = docs.sparkSession
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & usable).groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("y"), F.max(label).alias("other")).where("y = other").select("doc_id", "y")
    )
    drawn = stored(spark, known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "sample")
    return by_keys(docs.select("doc_id", "text"), drawn, "doc_id", "inner").select("doc_id", "y", "text")
