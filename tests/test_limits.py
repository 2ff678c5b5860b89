"""Long texts, long chains, stored tables and stream stops at their edges."""

import re

import pytest
from pyspark.sql import functions as F
from postpulse.plans import archive
from postpulse.streaming import job
from postpulse.streaming.sinks import read_batches


def test_offsets_that_cut_an_emoji_are_not_fixable(spark, scratch_dir):
    # Invented posts: the first offset cuts the emoji in half, the second counts UTF-16 units.
    spark.sql("""
        select id, text, named_struct('hashtags', array(named_struct('start', s, 'end', e, 'tag', 'jobs'))) entities
        from values ('1', '\U0001F600 #jobs', 1, 6), ('2', '\U0001F600 #jobs', 3, 8) t(id, text, s, e)
    """).write.parquet(f"{scratch_dir}/post_archive.parquet")
    found = archive.entity_offset_check(spark, scratch_dir).collect()
    assert {r.id: r.fixable for r in found} == {"1": False, "2": True}


def test_waiting_ignores_queries_of_others(spark, scratch_dir):
    class Query:
        isActive, stopped, waits = True, False, 0

        def awaitTermination(self, seconds):
            self.waits += 1
            self.isActive = self.waits < 3

        def stop(self):
            self.stopped = True

    other = spark.readStream.format("rate").load().writeStream.format("noop").option("checkpointLocation", scratch_dir).start()
    other.stop()
    own = Query()
    job.await_any_then_stop(spark, {"own": own})
    assert own.waits == 3 and own.stopped


def test_new_checkpoint_keeps_stored_batches(spark, scratch_dir):
    lines = f"{scratch_dir}/lines"
    for run, text in (("1", "old"), ("2", "new")):
        value = '{"data":{"created_at":"2026-03-02T00:00:00.000Z","author_id":"1","id":"%s","text":"%s"}}' % (run, text)
        records = spark.createDataFrame([(value.encode(),)], "value binary").select(
            "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
            F.current_timestamp().alias("timestamp"),
        )
        records.write.parquet(f"{lines}{run}")
        stream = spark.readStream.schema(records.schema).parquet(f"{lines}{run}")
        config = job.JobConfig(trigger={"availableNow": True}, query_prefix=f"run{run}")
        job.run_to_completion(job.start_post_analytics(stream, f"{scratch_dir}/out", f"{scratch_dir}/ckpt{run}", config, ["posts"]))
    stored = read_batches(spark, f"{scratch_dir}/out/posts")
    assert {r.text for r in stored.collect()} == {"old", "new"}
