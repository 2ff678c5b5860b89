"""Per-minute counters that late posts revise, and counters that survive the loss of their checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import counters
from .sinks import BatchSink, parquet_batch_sink, read_batches

TIME = counters.TIME


def _window_end(seconds: int):
    at = F.unix_seconds(F.col(TIME))
    return F.timestamp_seconds(at - F.pmod(at, F.lit(seconds)) + seconds)


# ------------------------------------------------------------------------ revising


def revisions_sink(root: str, run_name: str, late_seconds: int = 60) -> BatchSink:
    """Write what each micro-batch of enriched posts adds to the three counters.

    No watermark applies: a post adds to its window however late it comes.
    Posts need ``arrived``; those that came more than ``late_seconds`` after
    their window's end are also counted as ``late``.  A replayed batch replaces
    what it added before.
    """
    write = parquet_batch_sink(root, run_name)

    def sink(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(F.col(TIME).isNotNull()).persist()
        try:
            late = kept.where(F.unix_micros("arrived") > F.unix_micros(_window_end(60)) + late_seconds * 1_000_000)
            late = counters.post_counts(late).select("start", "end", F.lit("late").alias("counter"), F.lit(None).cast("string").alias("keyword"), "count")
            write(counters.all_counts(kept).unionByName(late), batch_id)
        finally:
            kept.unpersist()

    return sink


def revised_counts(spark: SparkSession, root: str) -> DataFrame:
    """(start, end, counter, keyword, count): the counters as of now, the sums of all that the batches added."""
    added = read_batches(spark, root)
    return added.groupBy("start", "end", "counter", "keyword").agg(F.sum("count").alias("count"))


def write_revised(spark: SparkSession, root: str, out_root: str) -> None:
    """Write the counters as of now into a table each: ``total``, ``high``, ``keywords`` and ``late``."""
    revised_counts(spark, root).write.partitionBy("counter").parquet(out_root)


def revised_minutes(spark: SparkSession, tables: str) -> DataFrame:
    """The revised tables side by side, one row for each window."""
    def count(counter: str):
        return F.sum(F.when(F.col("counter") == counter, F.col("count")).otherwise(0))

    names = {"posts": "total", "high_confidence": "high", "keywords": "keywords", "late_posts": "late"}
    return spark.read.parquet(tables).groupBy("start", "end").agg(*[count(c).alias(n) for n, c in names.items()])


# ----------------------------------------------------------------------- restoring


def restored_posts(records: DataFrame, stored: DataFrame, written: DataFrame, folder: str, window_seconds: int = 60) -> DataFrame:
    """A stream of posts for counters that start anew beside tables of an earlier run.

    ``records`` is the stream of enriched posts that the earlier run did not
    store, ``stored`` its table of posts and ``written`` its table of windows.
    Windows are written in the order of time, so the latest written one tells
    which are finished.  Stored posts of later windows come first, from
    ``folder``, and posts of finished windows are too late and are left out.
    """
    spark = records.sparkSession
    finished = written.agg(F.max("end")).first()[0]
    columns = [TIME, "confidence", "keywords"]
    left_open = (lambda df: df) if finished is None else (lambda df: df.where(_window_end(window_seconds) > F.lit(finished)))
    left_open(stored.select(*columns).where(F.col(TIME).isNotNull())).write.parquet(folder)
    first = spark.readStream.schema(stored.select(*columns).schema).parquet(folder)
    return first.unionByName(left_open(records.select(*columns)))
