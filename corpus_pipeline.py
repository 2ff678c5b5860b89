"""A training corpus from raw documents, in stages that each write their result.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import bpe, mixing, ngram_join, quality, scratch, secrets
from postpulse.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    It is fitted on the labelled rows of the table ``documents``.  Null and
    empty texts are judged as texts without words, and equal rows alike.
    """
    model = quality.fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), F.lit(True))
    return docs.where(quality.quality_score(spark, F.col("text"), model) >= 0.5)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id.

    Null and empty texts are no copies of each other and stay; a row that
    repeats a doc_id and its text stays once.
    """
    return ngram_join.without_copies(spark, docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every secret replaced by a mark.

    ``n_chars`` follows the new text.  Null and empty texts and all other
    columns stay as they are, and repeated rows stay repeated.
    """
    spans = max(docs.columns, key=len) + "_spans"
    found = docs.withColumn(spans, secrets.find_secrets(F.col("text")))
    clean = found.withColumn("text", secrets.redact(F.col("text"), F.col(spans)))
    size = F.when(F.size(spans) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", size).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix of the sources at weights 3, 1, 2 takes them, shuffled.

    Rows without a source are a source of their own.  Null and empty texts add
    no words and are taken as often as the rest of their block.
    """
    return mixing.mixture(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source, n_tokens and ids of every document of the mix; null and empty texts have no ids."""
    encoded = bpe.encode_texts(docs.select("doc_id", "source", "text"), bpe.read_definition("byte_bpe_50k.json"))
    return encoded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", one_of_each_group),
    ("secret scans", without_secrets),
    ("mixing sources to target weights", mixed_sources),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.stored(spark, stage(spark, docs, sf_dir), f"corpus-{number}")
    return docs
