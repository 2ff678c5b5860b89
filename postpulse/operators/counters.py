"""Per-minute counters over enriched posts, for batch tables and streams.

The three counters share one clock: for a stream, each adds a watermark on
the event time of *all* posts before aggregating, and the high-confidence
counter counts with ``count_if`` instead of filtering first.  Filtering before
the aggregate would let Catalyst push the filter below the watermark so only
high posts advance the clock, which can stall it; that variant is available
as ``clock="filtered"``.

Batch and streaming use the same expressions; in batch every window is
written, in a stream a window is written once, when the watermark passes its
end (append mode).  Aggregation is partial per task then final per window
key, so a hot minute costs one combined row per task, not a hot shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.lexicon import HIGH_CONFIDENCE_THRESHOLD
from ..functions.scoring import keyword_array

TIME = "createddatetimeutc"


def _timed(df: DataFrame, time_col: str, delay: str | None) -> DataFrame:
    df = df.where(F.col(time_col).isNotNull())
    if df.isStreaming and delay:
        df = df.withWatermark(time_col, delay)
    return df


def _bounds(extra: tuple[str, ...] = ()) -> list:
    return [F.col("window.start").alias("start"), F.col("window.end").alias("end"), *extra]


def post_counts(enriched: DataFrame, size: str = "1 minute", delay: str | None = "1 minute", time_col: str = TIME) -> DataFrame:
    """Posts per tumbling window: start, end, count.  Redeliveries count."""
    return (
        _timed(enriched, time_col, delay)
        .groupBy(F.window(time_col, size))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(*_bounds(), "count")
    )


def high_confidence_counts(
    enriched: DataFrame,
    threshold: float = HIGH_CONFIDENCE_THRESHOLD,
    size: str = "1 minute",
    delay: str | None = "1 minute",
    clock: str = "all",
    time_col: str = TIME,
) -> DataFrame:
    """Posts scoring above ``threshold`` per window; windows with none have no row.

    ``clock="all"`` (default): every timed post drives the watermark.
    ``clock="filtered"``: only high posts exist for the counter.
    """
    limit = F.lit(threshold).cast("float")
    if clock == "filtered":
        return post_counts(
            enriched.where(F.col("confidence") > limit), size=size, delay=delay, time_col=time_col
        )
    if clock != "all":
        raise ValueError(f"unknown clock {clock!r}")
    return (
        _timed(enriched, time_col, delay)
        .groupBy(F.window(time_col, size))
        .agg(F.count_if(F.col("confidence") > limit).alias("count"))
        .where(F.col("count") > 0)
        .select(*_bounds(), "count")
    )


def keyword_counts(
    keyword_rows: DataFrame,
    size: str = "1 minute",
    slide: str | None = None,
    delay: str | None = "1 minute",
    time_col: str = TIME,
) -> DataFrame:
    """Keyword occurrences per window and keyword, the '' bucket included."""
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (
        _timed(keyword_rows, time_col, delay)
        .groupBy(win, "keyword")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(*_bounds(("keyword",)), "count")
    )


def all_counts(
    enriched: DataFrame,
    threshold: float = HIGH_CONFIDENCE_THRESHOLD,
    size: str = "1 minute",
    delay: str | None = "1 minute",
    time_col: str = TIME,
) -> DataFrame:
    """The three counters in one aggregate: ``counter`` tells their rows apart.

    ``counter`` is ``total``, ``high`` or ``keywords``, and ``keyword`` is null
    for the first two.  A stream then parses each post once and keeps one state.
    """
    def row(counter: str, keyword: Column) -> Column:
        return F.struct(F.lit(counter).alias("counter"), keyword.cast("string").alias("keyword"))

    high = F.col("confidence") > F.lit(threshold).cast("float")
    rows = F.concat(
        F.array(row("total", F.lit(None))),
        F.when(high, F.array(row("high", F.lit(None)))).otherwise(F.array()),
        F.transform(keyword_array(F.col("keywords")), lambda k: row("keywords", k)),
    )
    return (
        _timed(enriched, time_col, delay)
        .select(time_col, F.inline(rows))
        .groupBy(F.window(time_col, size), "counter", "keyword")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(*_bounds(("counter", "keyword")), "count")
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """Received (non-empty) lines beside skipped keep-alives, in one pass."""
    n = F.length("value")
    return lines.agg(
        F.count_if(n > 0).alias("received"),
        F.count_if(n == 0).alias("keepalives"),
    )
