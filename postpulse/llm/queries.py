"""The operators applied to whole tables, one function ``(spark, base_dir)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir
from ..sources.tables import read_table
from .bpe import decode_ids, encode_texts, read_definition
from .id_files import read_id_files, write_id_files
from .importance import resample
from .lattice import near_vectors
from .mixing import mixed_words
from .ngram_join import ngram_groups
from .quality import fit_quality, score_quality
from .ring import shard_documents
from .sampling import fold
from .secrets import KINDS, find_secrets, spans_text
from .token_counts import token_count
from .top_inner import top_inner_products
from .toxicity import fit_toxicity, score_toxicity


def ngram_jaccard_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return ngram_groups(spark, read_table(spark, base_dir, "documents"))


def _judged(scored: DataFrame, held_out) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; one fold of five is held out from fitting."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_toxicity(docs, read_table(spark, base_dir, "labels"), ~held_out)
    return _judged(score_toxicity(docs, model), held_out)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; one fold of three is held out from fitting."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = fit_quality(docs, read_table(spark, base_dir, "labels"), ~held_out)
    return _judged(score_quality(docs, model), held_out)


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    definition = read_definition("byte_bpe_50k.json")
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    ids = encode_texts(docs, definition).select("doc_id", "ids")
    return decode_ids(ids, definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def ring_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place among 16 shards of nearly equal bytes."""
    placed = shard_documents(read_table(spark, base_dir, "documents"), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = read_table(spark, base_dir, "documents").select("doc_id", find_secrets(F.col("text")).alias("spans"))
    known = F.filter("spans", lambda x: x["kind"] < 3)

    def count(kind: int):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select(
        "doc_id", count(0), count(1), count(2),
        F.sha2(spans_text(known).cast("binary"), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of the sources at weights 3, 1, 2 takes of every document."""
    mixed = mixed_words(read_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "shards")


def top_inner_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return top_inner_products(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def lattice_near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings of each label, at cosine 0.93."""
    return near_vectors(spark, read_table(spark, base_dir, "embeddings"))


def token_id_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token ids, written to compressed files and read back."""
    path = scratch_dir(spark, "token-ids")
    write_id_files(read_table(spark, base_dir, "documents"), read_definition("word_bpe_49k.json"), 2, path)
    return read_id_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = docs.select("doc_id", size, token_count(spark, F.col("text"), read_definition("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn by how much their words resemble the benchmark's."""
    docs, target = (read_table(spark, base_dir, name) for name in ("documents", "benchmark"))
    return resample(docs, target, percent=10, seed=2024)
