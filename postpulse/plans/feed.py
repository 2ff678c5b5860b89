"""Queries over the raw feed: decoding, parsing, scoring and the counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import payload as P
from ..functions.timefmt import event_time as parse_event_time
from ..operators import counters, posts
from ..session import scratch_dir
from ..sources import topics
from ..sources.tables import read_table

FEED = "feed_records"
LINES = "stream_lines"


def feed_lines(spark: SparkSession, base_dir: str, keep=()) -> DataFrame:
    """feed_records decoded to text; ``keep`` carries record metadata along."""
    return posts.decode_records(read_table(spark, base_dir, FEED), keep=keep)


def feed_posts(spark: SparkSession, base_dir: str, keep=(), payload: bool = False) -> DataFrame:
    return posts.parse_posts(feed_lines(spark, base_dir, keep), keep=keep, payload=payload)


def feed_enriched(spark: SparkSession, base_dir: str, keep=()) -> DataFrame:
    return posts.enrich(feed_posts(spark, base_dir, keep), keep=keep)


def feed_timed(spark: SparkSession, base_dir: str, keep=()) -> DataFrame:
    """Posts with event time but no score (cheaper for time-only queries)."""
    return posts.timed(feed_posts(spark, base_dir, keep), keep=keep)


def topic_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record's bytes decoded to the raw line; key and metadata dropped."""
    return feed_lines(spark, base_dir)


def topic_replay_from_time(spark: SparkSession, base_dir: str, start: str = "2026-03-05T12:00:00Z") -> DataFrame:
    """What a replay of each topic partition from a point in time reads again.

    The replay starts at the least offset that arrived at or after ``start``
    and reads to the end, also records with earlier times in between.
    ``missing`` counts offsets that the topic no longer holds.
    """
    records = read_table(spark, base_dir, FEED).select("topic", "partition", "offset", "timestamp", "value")
    end = F.max("offset") + 1
    first = F.min(F.when(F.col("timestamp") >= F.lit(start).cast("timestamp"), F.col("offset")))
    plan = records.groupBy("topic", "partition").agg(F.coalesce(first, end).alias("start_offset"), end.alias("end_offset"))
    replayed = records.join(plan, ["topic", "partition"]).where(F.col("offset") >= F.col("start_offset"))
    parsed = posts.with_payload(posts.decode_records(replayed, keep=("topic", "partition")))
    is_post = P.data_field(F.col(posts.PAYLOAD), "text").isNotNull()
    counts = parsed.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"), F.count_if(is_post).alias("n_posts"))
    n = F.coalesce("n", F.lit(0))
    return plan.join(counts, ["topic", "partition"], "left").select(
        "topic", "partition", "start_offset", "end_offset", n.alias("records"),
        (F.col("end_offset") - F.col("start_offset") - n).alias("missing"), F.coalesce("n_posts", F.lit(0)).alias("posts"),
    )


def parse_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record that carries a post: value, id, text, author_id, created_at."""
    return feed_posts(spark, base_dir)


def rejected_posts(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Non-empty records without a usable post, with topic, partition, offset and reason.

    They are written to the Parquet table ``path``, replacing it, and read back.
    """
    path = path or scratch_dir(spark, "rejects")
    rejects = posts.rejected_posts(feed_lines(spark, base_dir, keep=("topic", "partition", "offset")))
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """id, created_at and its strict UTC event time (null when not in feed form)."""
    return feed_posts(spark, base_dir).select(
        "id", "created_at", parse_event_time(F.col("created_at")).alias("event_time")
    )


def term_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two score inputs: any intent term, number of distinct topic terms."""
    return posts.with_found_terms(feed_posts(spark, base_dir)).select("id", *posts.hit_columns())


def confidence_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """id and job-post confidence (FLOAT)."""
    return posts.scored(feed_posts(spark, base_dir)).select("id", "confidence")


def keyword_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """id and comma-joined lexicon keywords."""
    return posts.scored(feed_posts(spark, base_dir)).select("id", "keywords")


def enriched_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored post row, one per parsed post, nothing filtered."""
    return feed_enriched(spark, base_dir)


def high_confidence_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched posts scoring strictly above 0.5."""
    return posts.high_confidence(feed_enriched(spark, base_dir))


def keyword_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One (createddatetimeutc, keyword) row per post and keyword, '' kept."""
    return posts.keyword_rows(feed_enriched(spark, base_dir))


def _time_and_score(spark: SparkSession, base_dir: str) -> DataFrame:
    # Counters only need the event time and the score: column pruning keeps
    # the keyword expression out of the plan.
    return feed_enriched(spark, base_dir).select("createddatetimeutc", "confidence")


def minute_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per one-minute event-time window, every window written."""
    return counters.post_counts(feed_timed(spark, base_dir).select("createddatetimeutc"))


def minute_high_confidence_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts scoring above 0.5 per one-minute window."""
    return counters.high_confidence_counts(_time_and_score(spark, base_dir))


def minute_keyword_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword occurrences per one-minute window and keyword, '' included."""
    return counters.keyword_counts(keyword_rows(spark, base_dir))


def payload_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Optional payload fields: source, place, coordinates, hashtags, link targets."""
    pl = F.col(posts.PAYLOAD)
    return feed_posts(spark, base_dir, payload=True).select(
        "id",
        P.data_field(pl, "source").alias("source"),
        P.field(pl, "$.data.geo.place_id").alias("place_id"),
        P.field(pl, "$.data.geo.coordinates.coordinates[0]", "double").alias("longitude"),
        P.field(pl, "$.data.geo.coordinates.coordinates[1]", "double").alias("latitude"),
        P.hashtag_tags(pl).alias("hashtags"),
        P.url_targets(pl).alias("urls"),
    )


def line_feed_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed stream lines as the raw feed, keep-alives dropped."""
    return posts.drop_keepalives(read_table(spark, base_dir, LINES).select("value"))


def feed_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received non-empty lines and skipped keep-alives, one row."""
    return counters.line_counts(read_table(spark, base_dir, LINES).select("value"))


def _publish(spark: SparkSession, records: DataFrame, path: str | None, servers: str | None) -> DataFrame:
    table = topics.write_topic_table(records, path or scratch_dir(spark, "topic"))
    if servers:
        topics.write_kafka(table, servers)
    return table


def collector_publish(spark: SparkSession, base_dir: str, topic: str = "jobposts.raw", root: str | None = None,
                      servers: str | None = None) -> DataFrame:
    """Topic records the collector publishes: constant key, each non-empty line unchanged.

    The records go to the table ``root/records`` and, when ``servers`` names
    Kafka brokers, to the topic itself.  ``root/received`` gets their number.
    """
    root = root or scratch_dir(spark, "collector")
    records, received = topics.publish_lines(read_table(spark, base_dir, LINES).select("value"), topic, key=F.lit("tweet"))
    table = _publish(spark, records, f"{root}/records", servers)
    received.write.mode("append").parquet(f"{root}/received")
    return table


def enriched_topic_publish(spark: SparkSession, base_dir: str, topic: str = "jobposts.enriched", path: str | None = None,
                           servers: str | None = None) -> DataFrame:
    """Enriched posts as topic records keyed by post id (spread over partitions).

    The records go to the table ``path`` and, when ``servers`` names Kafka
    brokers, to the topic itself.
    """
    return _publish(spark, topics.enriched_records(feed_enriched(spark, base_dir), topic=topic), path, servers)
