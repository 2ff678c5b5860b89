"""Topic records (key, value, topic) and the Kafka source and sink.

The Kafka connector is not bundled with Spark; ``read_kafka`` and
``write_kafka`` only wire options and need the connector package on the
classpath at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import iso_utc

RECORD_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)


def read_kafka(spark: SparkSession, servers: str, topic: str, *, stream: bool = True,
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
               **options: str) -> DataFrame:
    """Subscribe to one topic; rows have the RECORD_SCHEMA columns."""
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if stream and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def to_topic_records(lines: DataFrame, topic: str, key: Column | None = None, value_col: str = "value") -> DataFrame:
    """Lines to (key, value, topic) records; strings become UTF-8 bytes.

    ``key`` defaults to null (the producer spreads records); pass a column
    such as the post id to keep one id on one partition.
    """
    key_col = F.lit(None).cast("binary") if key is None else key.cast("string").cast("binary")
    return lines.where(F.col(value_col).isNotNull()).select(
        key_col.alias("key"),
        F.col(value_col).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish_lines(lines: DataFrame, topic: str, key: Column | None = None, value_col: str = "value"):
    """The collector's publish step: drop zero-length keep-alives, turn every
    other line unchanged into a topic record, and count the published lines.

    Returns ``(records, received)``.  For a batch, ``received`` is a one-row
    DataFrame (column ``received``).  For a stream, the count is attached to
    the records as the observed metric ``received_lines`` (reported in each
    progress update) and ``received`` is None.
    """
    kept = lines.where(F.length(value_col) > 0)
    if lines.isStreaming:
        counted = kept.observe("received_lines", F.count(F.lit(1)).alias("received"))
        return to_topic_records(counted, topic, key, value_col), None
    received = kept.agg(F.count(F.lit(1)).alias("received"))
    return to_topic_records(kept, topic, key, value_col), received


def enriched_records(enriched: DataFrame, topic: str) -> DataFrame:
    """Enriched posts as JSON records keyed by id; posts without id are skipped."""
    body = F.to_json(
        F.struct(
            "id",
            "text",
            "author_id",
            iso_utc(F.col("createddatetimeutc")).alias("createddatetimeutc"),
            "confidence",
            "keywords",
        ),
        {"ignoreNullFields": "false"},
    )
    return enriched.where(F.col("id").isNotNull()).select(
        F.col("id").cast("binary").alias("key"),
        body.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def write_topic_table(records: DataFrame, path: str) -> DataFrame:
    """Append (key, value, topic) records to a Parquet table shaped like a topic; returns that table."""
    records.write.mode("append").parquet(path)
    return records.sparkSession.read.schema(records.schema).parquet(path)


def write_kafka(records: DataFrame, servers: str, checkpoint: str | None = None, **options: str):
    """Send (key, value, topic) records; a stream needs a checkpoint location."""
    if records.isStreaming:
        writer = records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        for k, v in options.items():
            writer = writer.option(k, v)
        return writer.start()
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", servers)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
    return None
