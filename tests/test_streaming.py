"""Streaming job: late data, restart from checkpoints and replay-safe sinks."""

import datetime as dt
import json
import os
import random
import re
from collections import Counter

from postpulse.operators import counters
from postpulse.operators import posts as PO
from postpulse.sources import replay
from postpulse.sources.topics import RECORD_SCHEMA
from postpulse.streaming import job as J
from postpulse.streaming import revise
from postpulse.streaming.sinks import parquet_batch_sink, read_batches

# Five files in arrival order; H marks a post scoring above 0.5.
SCRIPT = [
    [("00:00:10", True), ("00:00:50", False), ("00:01:05", True)],
    [("00:00:30", True), ("00:02:00", False)],
    [("00:00:40", True)],
    [("00:00:45", True), ("00:01:30", False)],
    [("00:05:00", False)],
]


def _line(i, hhmmss, high):
    text = "hiring python developer" if high else "nice weather"
    data = {"id": str(i), "text": text, "author_id": "a", "created_at": f"2024-01-01T{hhmmss}.000Z"}
    return json.dumps({"data": data}).encode()


def _append(spark, root, rows):
    """Records that arrived together, as one file of the topic and one batch of a stream."""
    replay.append_records(spark.createDataFrame(rows, RECORD_SCHEMA), f"{root}/topic", files=1)


def _land(spark, root, script, first=0, offset=0):
    for minute, rows in enumerate(script, start=first):
        arrived = dt.datetime(2024, 1, 1, 1, 0, minute, tzinfo=dt.timezone.utc)
        _append(spark, root, [(None, _line(i, *row), "t", 0, i, arrived, 0) for i, row in enumerate(rows, start=offset)])
        offset += len(rows)


def _records(spark, root):
    return replay.read_topic(spark, f"{root}/topic", RECORD_SCHEMA, batch_records=1)


def _run(spark, root, outputs, clock="all", **options):
    cfg = J.JobConfig(trigger={"processingTime": "0 seconds"}, clock=clock)
    queries = J.start_post_analytics(_records(spark, root), f"{root}/out", f"{root}/ckpt", cfg, outputs, **options)
    J.run_available(queries)
    return set(queries)


def _counts(spark, root, name):
    return {r.start.strftime("%H:%M"): r["count"] for r in read_batches(spark, f"{root}/out/{name}").collect()}


def test_filtered_clock_stalls(spark, scratch_dir):
    _land(spark, scratch_dir, SCRIPT)
    _run(spark, scratch_dir, ["high"], clock="filtered")
    assert _counts(spark, scratch_dir, "high") == {}


def test_restart_continues_without_repeats(spark, scratch_dir):
    _land(spark, scratch_dir, SCRIPT[:2])
    _run(spark, scratch_dir, ["posts", "total"])
    _land(spark, scratch_dir, SCRIPT[2:], first=2, offset=5)
    _run(spark, scratch_dir, ["posts", "total"])
    before = len(os.listdir(f"{scratch_dir}/out/total"))
    _run(spark, scratch_dir, ["posts", "total"])
    assert len(os.listdir(f"{scratch_dir}/out/total")) == before
    rows = read_batches(spark, f"{scratch_dir}/out/total").collect()
    starts = [r.start for r in rows]
    assert len(starts) == len(set(starts))
    stored = read_batches(spark, f"{scratch_dir}/out/posts").collect()
    assert sorted(int(r.id) for r in stored) == list(range(9))


def _last(spark, root):
    return replay.stored_records(spark, f"{root}/topic", RECORD_SCHEMA).where("offset = 8")


def test_replayed_batch_replaces_its_rows(spark, scratch_dir):
    _land(spark, scratch_dir, SCRIPT)
    enriched, _ = J.enriched_stream(_records(spark, scratch_dir))
    sink = parquet_batch_sink(f"{scratch_dir}/out/posts", run_name="r1")
    q = J._start(enriched.select(*PO.ENRICHED_COLUMNS), "replay_test", sink, f"{scratch_dir}/ckpt/posts",
                 {"processingTime": "0 seconds"}, "append")
    J.run_available({"posts": q})
    again, _ = J.enriched_stream(_last(spark, scratch_dir))
    sink(again.select(*PO.ENRICHED_COLUMNS), 4)
    rows = read_batches(spark, f"{scratch_dir}/out/posts", keep_ids=True).collect()
    assert sorted(int(r.id) for r in rows) == list(range(9))
    assert {r.run_name for r in rows} == {"r1"}
    assert {r.batch_id for r in rows if r.id == "8"} == {4}


def test_posts_and_rejects_share_one_parse(spark, scratch_dir):
    _land(spark, scratch_dir, SCRIPT)
    # A cut-off line and an error document, made up for the test.
    bad = [b'{"data":{"id":"x","text":"cut', b'{"errors":[{"title":"x"}]}', b""]
    arrived = dt.datetime(2024, 1, 1, 2, tzinfo=dt.timezone.utc)
    _append(spark, scratch_dir, [(None, v, "t", 1, i, arrived, 0) for i, v in enumerate(bad)])
    assert _run(spark, scratch_dir, ["posts", "rejects"]) == {"records"}
    stored = read_batches(spark, f"{scratch_dir}/out/posts").collect()
    assert sorted(int(r.id) for r in stored) == list(range(9))
    rej = sorted((r.offset, r.reason) for r in read_batches(spark, f"{scratch_dir}/out/rejects").collect())
    assert rej == [(0, "malformed_json"), (1, "missing_text")]


def test_every_query_has_a_source_of_its_own(spark, scratch_dir):
    _land(spark, scratch_dir, SCRIPT)
    opened = []

    def records():
        opened.append(_records(spark, scratch_dir))
        return opened[-1]

    cfg = J.JobConfig(trigger={"processingTime": "0 seconds"})
    queries = J.start_post_analytics(records, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", cfg)
    J.run_available(queries)
    sources = {re.search(r"replay_\w+", df._jdf.queryExecution().analyzed().toString())[0] for df in opened}
    assert len(sources) == len(opened) == len(queries) == 2
    assert read_batches(spark, f"{scratch_dir}/out/posts").count() == 9
    assert _counts(spark, scratch_dir, "total")


def test_shared_counters_equal_separate_ones(spark, scratch_dir):
    _land(spark, scratch_dir, SCRIPT)
    names = ["total", "high", "keywords"]
    assert _run(spark, scratch_dir, names) == {"counters"}
    shared = {n: sorted(map(tuple, read_batches(spark, f"{scratch_dir}/out/{n}").collect())) for n in names}
    replay.append_records(replay.stored_records(spark, f"{scratch_dir}/topic", RECORD_SCHEMA).where("false"), f"{scratch_dir}/apart/topic", files=1)
    _land(spark, f"{scratch_dir}/apart", SCRIPT)
    assert _run(spark, f"{scratch_dir}/apart", names, share_parse=False) == set(names)
    assert shared == {n: sorted(map(tuple, read_batches(spark, f"{scratch_dir}/apart/out/{n}").collect())) for n in names}


def test_late_posts_revise_their_minutes(spark, scratch_dir):
    _land(spark, scratch_dir, SCRIPT)
    posts = J.enriched_stream(_records(spark, scratch_dir))[0].withColumnRenamed("timestamp", "arrived")
    sink = revise.revisions_sink(f"{scratch_dir}/added", "run")
    J.run_available({"added": J._start(posts, "added", sink, f"{scratch_dir}/ckpt/added", {"processingTime": "0 seconds"}, "append")})
    # A replayed batch replaces what it added.
    again = J.enriched_stream(_last(spark, scratch_dir))[0].withColumnRenamed("timestamp", "arrived")
    sink(again, 4)
    revise.write_revised(spark, f"{scratch_dir}/added", f"{scratch_dir}/tables")
    rows = revise.revised_minutes(spark, f"{scratch_dir}/tables").orderBy("start").collect()
    got = [(r.start.minute, r.posts, r.high_confidence, r["keywords"], r.late_posts) for r in rows]
    # Every post arrives an hour after it was written.
    assert got == [(0, 5, 4, 13, 5), (1, 2, 1, 4, 2), (2, 1, 0, 1, 1), (5, 1, 0, 1, 1)]


def test_counters_start_anew_from_stored_posts(spark, scratch_dir):
    _land(spark, scratch_dir, SCRIPT[:3])
    names = ["posts", *J.COUNTERS]
    _run(spark, scratch_dir, names)
    written = _counts(spark, scratch_dir, "total")
    _land(spark, f"{scratch_dir}/next", SCRIPT[3:], first=3, offset=6)
    stored, total = (read_batches(spark, f"{scratch_dir}/out/{n}") for n in ("posts", "total"))
    posts = J.enriched_stream(_records(spark, f"{scratch_dir}/next"))[0]
    unfinished = revise.restored_posts(posts, stored, total, f"{scratch_dir}/unfinished")
    sinks = {n: parquet_batch_sink(f"{scratch_dir}/out/{n}", "second") for n in J.COUNTERS}
    config = J.JobConfig(trigger={"processingTime": "0 seconds"})
    J.run_available({"counters": J.start_counters(unfinished, sinks, f"{scratch_dir}/new", config)})
    rows = read_batches(spark, f"{scratch_dir}/out/total").collect()
    assert written == {"00:00": 4} and len(rows) == 3
    assert _counts(spark, scratch_dir, "total") == {"00:00": 4, "00:01": 2, "00:02": 1}


def test_topic_is_read_from_planned_and_latest_offsets(spark, scratch_dir):
    _land(spark, scratch_dir, SCRIPT)

    def offsets(name, starting):
        stream = replay.read_topic(spark, f"{scratch_dir}/topic", RECORD_SCHEMA, starting, batch_records=2)
        query = J._start(stream, name, parquet_batch_sink(f"{scratch_dir}/{name}"), f"{scratch_dir}/ckpt/{name}", {"processingTime": "0 seconds"}, "append")
        query.processAllAvailable()
        _append(spark, scratch_dir, [(None, b"x", "t", 0, 9 + len(name), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), 0)])
        J.run_available({name: query})
        return sorted(r.offset for r in read_batches(spark, f"{scratch_dir}/{name}").collect())

    assert offsets("planned", {"t/0": 4}) == [4, 5, 6, 7, 8, 16]
    assert offsets("from_latest", "latest") == [20]
