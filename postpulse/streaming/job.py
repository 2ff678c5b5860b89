"""The post analytics streaming job.

One source of raw records fans out into independent streaming queries, each
with its own checkpoint:

    posts      every enriched post (no watermark: late posts are stored too)
    total      posts per one-minute window            (watermark, append)
    high       posts above 0.5 per one-minute window  (same clock as total)
    keywords   keyword occurrences per window         (same clock as total)
    rejects    records without a usable post, with the reason

Outputs that are requested together share a query, so that each micro-batch is
parsed once for all of them: posts and rejects the query "records", and the
three counters the query "counters", which keeps one state.

All queries share the parse and score expressions of the batch plans.  Sinks
are idempotent per batch id, so a restart that replays an uncommitted batch
never writes its rows twice.  When any query stops, the job stops the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.lexicon import HIGH_CONFIDENCE_THRESHOLD, JOB_LEXICON, Lexicon
from ..operators import counters, posts
from .sinks import BatchSink, parquet_batch_sink

COUNTERS = ("total", "high", "keywords")
OUTPUTS = ("posts", *COUNTERS, "rejects")
META = ("topic", "partition", "offset", "timestamp")


@dataclass
class JobConfig:
    """Parameters of the job; defaults are the project's analytic settings."""

    window: str = "1 minute"
    delay: str = "1 minute"
    threshold: float = HIGH_CONFIDENCE_THRESHOLD
    clock: str = "all"
    lexicon: Lexicon = JOB_LEXICON
    trigger: dict = field(default_factory=lambda: {"processingTime": "5 seconds"})
    query_prefix: str = "postpulse"
    #: Part of every default sink's path.  By default it follows from the
    #: checkpoint folder: a resumed run keeps its name, and a new checkpoint,
    #: whose batch ids start again, never replaces stored batches.
    run_name: str | None = None


def enriched_stream(records: DataFrame, lexicon: Lexicon = JOB_LEXICON, keep: Sequence[str] = META,
                    reject_keep: Sequence[str] = ("topic", "partition", "offset")) -> tuple[DataFrame, DataFrame]:
    """(enriched posts, rejects) from a stream of records whose ``value`` is
    the raw line (bytes from a topic, or text from landed line files)."""
    lines = posts.decode_records(records, keep=keep)
    classified = posts.classify(lines)
    enriched = posts.enrich(posts.posts_from_classified(classified, keep=keep), lexicon, keep=keep)
    rejects = posts.rejects_from_classified(classified, keep=reject_keep)
    return enriched, rejects


def _start(df: DataFrame, name: str, sink: BatchSink, checkpoint: str, trigger: dict, mode: str) -> StreamingQuery:
    return (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(sink)
        .start()
    )


def start_post_analytics(
    records: DataFrame | Callable[[], DataFrame],
    out_root: str,
    checkpoint_root: str,
    config: JobConfig | None = None,
    outputs: Sequence[str] = OUTPUTS,
    sinks: dict[str, BatchSink] | None = None,
    keep: Sequence[str] = META,
    reject_keep: Sequence[str] = ("topic", "partition", "offset"),
    share_parse: bool = True,
) -> dict[str, StreamingQuery]:
    """Start the job's queries over a streaming DataFrame of topic records.

    ``records`` may also be a function that opens the stream; each query then
    has a source of its own.  Sources written in Python need this: Spark changes
    the settings of such a source when a query starts, and two queries that
    start together can spoil them for each other, so that all their tasks fail.

    ``sinks`` may replace the default Parquet sink of any output (for example
    with a JDBC sink).  Returns the started queries by output name.
    """
    cfg = config or JobConfig()
    run_name = cfg.run_name or f"{zlib.crc32(checkpoint_root.rstrip('/').encode()):08x}"
    opened = records if callable(records) else lambda: records

    def parsed() -> tuple[DataFrame, DataFrame]:
        return enriched_stream(opened(), cfg.lexicon, keep=keep, reject_keep=reject_keep)

    def enriched() -> DataFrame:
        return parsed()[0].select(*posts.ENRICHED_COLUMNS)

    frames: dict[str, Callable[[], DataFrame]] = {
        "posts": enriched,
        "total": lambda: counters.post_counts(enriched().select("createddatetimeutc"), cfg.window, cfg.delay),
        "high": lambda: counters.high_confidence_counts(
            enriched().select("createddatetimeutc", "confidence"), cfg.threshold, cfg.window, cfg.delay, cfg.clock
        ),
        "keywords": lambda: counters.keyword_counts(posts.keyword_rows(enriched()), cfg.window, None, cfg.delay),
        "rejects": lambda: parsed()[1],
    }
    sinks = dict(sinks or {})
    started: dict[str, StreamingQuery] = {}
    outputs = list(outputs)
    try:
        if share_parse and "posts" in outputs and "rejects" in outputs:
            outputs = [o for o in outputs if o not in ("posts", "rejects")]
            classified = posts.classify(posts.decode_records(opened(), keep=keep))
            sink = posts_and_rejects_sink(
                sinks.get("posts") or parquet_batch_sink(f"{out_root}/posts", run_name),
                sinks.get("rejects") or parquet_batch_sink(f"{out_root}/rejects", run_name),
                cfg.lexicon, keep, reject_keep,
            )
            started["records"] = _start(classified, f"{cfg.query_prefix}_records", sink,
                                        f"{checkpoint_root}/records", cfg.trigger, "append")
        together = [o for o in outputs if o in COUNTERS]
        if share_parse and len(together) > 1 and cfg.clock == "all":
            outputs = [o for o in outputs if o not in COUNTERS]
            own = {o: sinks.get(o) or parquet_batch_sink(f"{out_root}/{o}", run_name) for o in together}
            started["counters"] = start_counters(enriched(), own, checkpoint_root, cfg)
        for name in outputs:
            sink = sinks.get(name) or parquet_batch_sink(f"{out_root}/{name}", run_name)
            started[name] = _start(frames[name](), f"{cfg.query_prefix}_{name}", sink, f"{checkpoint_root}/{name}", cfg.trigger, "append")
    except Exception:
        stop_all(started.values())
        raise
    return started


def start_counters(base: DataFrame, sinks: dict[str, BatchSink], checkpoint_root: str, config: JobConfig) -> StreamingQuery:
    """Start one query that keeps the counters named in ``sinks`` over a stream of enriched posts."""
    counts = counters.all_counts(base, config.threshold, config.window, config.delay)
    return _start(counts, f"{config.query_prefix}_counters", counters_sink(sinks), f"{checkpoint_root}/counters", config.trigger, "append")


def posts_and_rejects_sink(posts_sink: BatchSink, rejects_sink: BatchSink, lexicon: Lexicon,
                           keep: Sequence[str], reject_keep: Sequence[str]) -> BatchSink:
    """One micro-batch of classified records to both the posts and the
    rejects sinks; the batch is parsed once and kept while both are written."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            enriched = posts.enrich(posts.posts_from_classified(kept, keep=keep), lexicon, keep=keep)
            posts_sink(enriched.select(*posts.ENRICHED_COLUMNS), batch_id)
            rejects_sink(posts.rejects_from_classified(kept, keep=reject_keep), batch_id)
        finally:
            kept.unpersist()

    return sink


def counters_sink(sinks: dict[str, BatchSink]) -> BatchSink:
    """One micro-batch of ``counters.all_counts`` rows to a sink for each counter."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            for name, own in sinks.items():
                rows = kept.where(F.col("counter") == name).drop("counter")
                own(rows if name == "keywords" else rows.drop("keyword"), batch_id)
        finally:
            kept.unpersist()

    return sink


def stop_all(queries) -> None:
    for q in list(queries):
        try:
            q.stop()
        except Exception:  # already stopped
            pass


def run_to_completion(queries: dict[str, StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query ends (``availableNow`` runs end by themselves).

    The job ends as a whole: if one query fails or stops, the others are
    stopped and the first error is raised.
    """
    pending = dict(queries)
    error = None
    while pending:
        for name, q in list(pending.items()):
            if not q.isActive:
                pending.pop(name)
                exc = q.exception()
                if exc is not None and error is None:
                    error = exc
        if error is not None:
            stop_all(pending.values())
            break
        if pending:
            next(iter(pending.values())).awaitTermination(poll_seconds)
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def run_available(queries: dict[str, StreamingQuery]) -> None:
    """Let every query take all records that are there now, then stop them all.

    For queries with a ``processingTime`` trigger.  If one fails, its error is
    raised after the others are stopped.
    """
    try:
        for query in queries.values():
            query.processAllAvailable()
    finally:
        stop_all(queries.values())


def await_any_then_stop(spark, queries: dict[str, StreamingQuery]) -> None:
    """Block until any of ``queries`` ends, then stop them all (long-running mode).

    Other queries of the session do not count.
    """
    try:
        while queries and all(q.isActive for q in queries.values()):
            next(iter(queries.values())).awaitTermination(1)
    finally:
        stop_all(queries.values())


def dedup_posts(enriched: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Keep one delivery per id within an event-time watermark of ``delay``."""
    timed = enriched.where(F.col("id").isNotNull() & F.col("createddatetimeutc").isNotNull())
    return (
        timed.withWatermark("createddatetimeutc", delay)
        .dropDuplicatesWithinWatermark(["id"])
        .select("id", "author_id", "text", "createddatetimeutc", "confidence", "keywords")
    )
