"""Stored outputs: JDBC round trip, date partitions, merge-upsert, backfill."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postpulse.operators import posts
from postpulse.plans import feed


def _rows(df, cols=posts.ENRICHED_COLUMNS):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_topic_records(spark, sf0001):
    lines = pq.read_table(f"{sf0001}/stream_lines.parquet").to_pylist()
    recs = feed.collector_publish(spark, sf0001).collect()
    assert sorted(r.value.decode() for r in recs) == sorted(x["value"] for x in lines if len(x["value"]) > 0)
    assert {bytes(r.key) for r in recs} == {b"tweet"}
    import json

    pub = feed.enriched_topic_publish(spark, sf0001).collect()
    ids = {r.key.decode() for r in pub}
    bodies = [json.loads(r.value) for r in pub]
    assert all(set(b) == {"id", "text", "author_id", "createddatetimeutc", "confidence", "keywords"} for b in bodies)
    assert ids == {b["id"] for b in bodies}


def test_publish_reports_received_lines(spark, sf0001):
    from postpulse.sources import topics

    lines = spark.read.parquet(f"{sf0001}/stream_lines.parquet").select("value")
    records, received = topics.publish_lines(lines, "jobposts.raw", key=F.lit("tweet"))
    n = records.count()
    assert received.first().received == n == lines.where(F.length("value") > 0).count()
