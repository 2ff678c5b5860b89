"""Feed analytics: authors, deliveries, arrival lag, keyword trends, hashtags,
sources, and the health of the received line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import payload as P
from ..functions.lexicon import HIGH_CONFIDENCE_THRESHOLD
from ..functions.timefmt import event_time, utc_date, utc_hour
from ..operators import posts, sequence
from ..sources.tables import read_table
from .feed import feed_enriched, feed_posts, feed_timed, keyword_rows, minute_keyword_counts



def _high() -> F.Column:
    return F.lit(HIGH_CONFIDENCE_THRESHOLD).cast("float")
RECORD_META = ("topic", "partition", "offset", "timestamp")


def _lag_seconds(arrived: str, created: str) -> F.Column:
    return (F.unix_micros(F.col(arrived)) - F.unix_micros(F.col(created))) / 1e6


# ------------------------------------------------------------------ hashtags, sources


def hashtag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct posts per UTC day and case-folded hashtag."""
    p = feed_posts(spark, base_dir, payload=True)
    tags = p.select(
        "id",
        event_time(F.col("created_at")).alias("t"),
        F.explode(P.hashtag_tags(F.col(posts.PAYLOAD))).alias("tag"),
    ).where(F.col("t").isNotNull() & F.col("id").isNotNull() & F.col("tag").isNotNull())
    return tags.groupBy(utc_date(F.col("t")).alias("day"), F.lower("tag").alias("tag")).agg(
        F.count_distinct("id").alias("posts")
    )


def source_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post records and likely job posts per client application."""
    p = feed_posts(spark, base_dir, payload=True)
    with_source = p.select(P.data_field(F.col(posts.PAYLOAD), "source").alias("source"), "text")
    return posts.scored(with_source).groupBy("source").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("confidence") > _high()).alias("job_posts"),
    )


def delivered_rule_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post records per arrival hour and delivered matching rule (id, tag)."""
    p = feed_posts(spark, base_dir, keep=("timestamp",), payload=True)
    rules = p.select("timestamp", F.explode(P.matching_rules(F.col(posts.PAYLOAD))).alias("r"))
    return rules.groupBy(
        utc_hour(F.col("timestamp")).alias("hour_start"),
        F.col("r.id").alias("rule_id"),
        F.col("r.tag").alias("tag"),
    ).agg(F.count(F.lit(1)).alias("posts"))


# ----------------------------------------------------------------------------- authors


def minute_distinct_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct authors per one-minute event-time window."""
    e = feed_timed(spark, base_dir).select("author_id", "createddatetimeutc")
    return (
        e.where(F.col("createddatetimeutc").isNotNull())
        .groupBy(F.window("createddatetimeutc", "1 minute"))
        .agg(F.count_distinct("author_id").alias("authors"))
        .select(F.col("window.start").alias("start"), F.col("window.end").alias("end"), "authors")
    )


def hourly_distinct_authors_approx(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct authors per UTC hour from mergeable HLL sketches.

    Sketches hold a few kilobytes per hour whatever the volume, merge
    map-side, and stay exact for small hours (coupon mode).
    """
    e = feed_timed(spark, base_dir).select("author_id", "createddatetimeutc")
    return (
        e.where(F.col("createddatetimeutc").isNotNull())
        .groupBy(utc_hour(F.col("createddatetimeutc")).alias("hour_start"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("author_id", lg_k)).alias("authors"))
    )


def author_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author: records, distinct posts, likely job posts, first and last event."""
    e = feed_enriched(spark, base_dir).select("author_id", "id", "createddatetimeutc", "confidence")
    return (
        e.where(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_distinct("id").alias("distinct_posts"),
            F.count_if(F.col("confidence") > _high()).alias("high_confidence_posts"),
            F.min("createddatetimeutc").alias("first_event"),
            F.max("createddatetimeutc").alias("last_event"),
        )
    )


def top_authors(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most distinct likely job posts, ranked."""
    e = feed_enriched(spark, base_dir).select("author_id", "id", "confidence")
    per = (
        e.where(F.col("author_id").isNotNull() & F.col("id").isNotNull() & (F.col("confidence") > _high()))
        .groupBy("author_id")
        .agg(F.count_distinct("id").alias("job_posts"))
    )
    top = per.orderBy(F.desc("job_posts"), F.asc("author_id")).limit(k)
    w = Window.orderBy(F.desc("job_posts"), F.asc("author_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "author_id", "job_posts")


def author_bursts(spark: SparkSession, base_dir: str, gap_minutes: int = 10) -> DataFrame:
    """Sessions of each author's posts split by gaps of ``gap_minutes`` or more.

    Posts of one author and time are counted first.  A session window merges
    events that are exactly its gap apart, so the gap is a microsecond shorter.
    """
    times = feed_timed(spark, base_dir).groupBy("author_id", "createddatetimeutc").agg(F.count(F.lit(1)).alias("posts"))
    gap = f"{gap_minutes * 60 - 1} seconds 999999 microseconds"
    sessions = times.groupBy("author_id", F.session_window("createddatetimeutc", gap)).agg(
        F.min("createddatetimeutc").alias("session_start"), F.max("createddatetimeutc").alias("last_event"),
        F.sum("posts").alias("posts"),
    )
    end = F.col("last_event") + F.expr(f"INTERVAL {gap_minutes} MINUTES")
    return sessions.select("author_id", "session_start", end.alias("session_end"), "posts")


def repeated_texts(spark: SparkSession, base_dir: str, min_authors: int = 3) -> DataFrame:
    """Normalised texts used by at least ``min_authors`` distinct authors."""
    e = feed_timed(spark, base_dir).select("text", "author_id", "createddatetimeutc")
    norm = P.collapse_ws(F.lower("text"))
    return (
        e.where(F.col("text").isNotNull())
        .groupBy(norm.alias("norm_text"))
        .agg(
            F.count_distinct("author_id").alias("authors"),
            F.count(F.lit(1)).alias("posts"),
            F.min("createddatetimeutc").alias("first_event"),
        )
        .where(F.col("authors") >= min_authors)
    )


# -------------------------------------------------------------------------- deliveries


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post ids delivered by more than one record, with counts, topics and span."""
    p = feed_posts(spark, base_dir, keep=("topic", "timestamp")).where(F.col("id").isNotNull())
    return (
        p.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(F.sha2("value", 256)).alias("distinct_values"),
            F.min("timestamp").alias("first_arrival"),
            F.max("timestamp").alias("last_arrival"),
            F.array_sort(F.collect_set("topic")).alias("topics"),
        )
        .where(F.col("deliveries") > 1)
    )


def latest_deliveries(records_posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One post per id: the latest delivery by (timestamp, partition, offset,
    topic), plus the number of deliveries, by one combinable aggregate
    (``max_by``).  Columns named in ``keep`` come from the same delivery."""
    order = F.struct("timestamp", "partition", "offset", "topic")
    row = F.struct("value", "text", "author_id", "created_at", "timestamp", "partition", "offset", "topic", *keep)
    return (
        records_posts.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(row, order).alias("r"), F.count(F.lit(1)).alias("deliveries"))
        .select("id", "r.*", "deliveries")
    )


def latest_post_per_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched row of each id's most recent delivery."""
    latest = latest_deliveries(feed_posts(spark, base_dir, keep=RECORD_META))
    enriched = posts.enrich(latest, keep=("timestamp", "deliveries"))
    return enriched.select(
        "id", "value", "text", "author_id", "createddatetimeutc", "confidence", "keywords",
        F.col("timestamp").alias("arrived"), "deliveries",
    )


def place_skill_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic terms of likely job posts per tagged place, and how much more often
    each is asked for there than over all places."""
    located = feed_posts(spark, base_dir, keep=RECORD_META, payload=True)
    located = located.withColumn("place_id", P.field(F.col(posts.PAYLOAD), "$.data.geo.place_id")).drop(posts.PAYLOAD)
    latest = posts.with_found_terms(latest_deliveries(located, keep=("place_id",)).where(F.col("place_id").isNotNull()))
    likely = latest.select("place_id", F.col(posts.TOPIC_FOUND).alias("skills"), *posts.score_columns()).where(F.col("confidence") > _high())
    # One row for each post under the empty skill, so that shares need no second pass over the posts.
    skills = likely.select("place_id", F.explode(F.concat(F.array(F.lit("")), "skills")).alias("skill"))
    counts = skills.groupBy("place_id", "skill").agg(F.count(F.lit(1)).alias("posts"))
    place, everywhere = Window.partitionBy("place_id"), counts.groupBy("skill").agg(F.sum("posts").alias("all_posts"))
    total = everywhere.where("skill = ''").select("all_posts").scalar()
    shares = everywhere.select("skill", (F.col("all_posts") / total).alias("share"))
    placed = counts.withColumn("place_posts", F.max(F.when(F.col("skill") == "", F.col("posts"))).over(place)).where("skill != ''")
    # A lexicon has few terms, so each place has few rows and the shares are a short list.
    return placed.join(F.broadcast(shares), "skill").select(
        "place_id", "skill", "posts", "place_posts", (F.col("posts") / F.col("place_posts") / F.col("share")).alias("quotient")
    )


def late_arrivals(spark: SparkSession, base_dir: str, delay_seconds: int = 60) -> DataFrame:
    """Per event hour: posts, posts arriving more than ``delay_seconds`` late, worst lag."""
    e = feed_timed(spark, base_dir, keep=("timestamp",)).select("timestamp", "createddatetimeutc")
    lag = _lag_seconds("timestamp", "createddatetimeutc")
    return (
        e.where(F.col("createddatetimeutc").isNotNull())
        .groupBy(utc_hour(F.col("createddatetimeutc")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(lag > delay_seconds).alias("late_posts"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def arrival_lag_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of arrival lag per topic (rank error 1/accuracy)."""
    e = feed_timed(spark, base_dir, keep=("topic", "timestamp")).select("topic", "timestamp", "createddatetimeutc")
    lag = _lag_seconds("timestamp", "createddatetimeutc")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (
        e.where(F.col("createddatetimeutc").isNotNull())
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("posts"), q.alias("q"))
        .select("topic", "posts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


# ---------------------------------------------------------------------------- keywords


def hourly_keyword_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword occurrences per UTC hour and keyword, '' included."""
    k = keyword_rows(spark, base_dir).where(F.col("createddatetimeutc").isNotNull())
    return k.groupBy(utc_hour(F.col("createddatetimeutc")).alias("hour_start"), "keyword").agg(
        F.count(F.lit(1)).alias("count")
    )


def daily_top_keywords(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-empty keywords of each UTC day."""
    rows = keyword_rows(spark, base_dir).where(F.col("createddatetimeutc").isNotNull() & (F.col("keyword") != ""))
    per_day = rows.groupBy(utc_date(F.col("createddatetimeutc")).alias("day"), "keyword").agg(
        F.count(F.lit(1)).alias("count")
    )
    w = Window.partitionBy("day").orderBy(F.desc("count"), F.asc("keyword"))
    ranked = per_day.select("day", F.row_number().over(w).cast("int").alias("rank"), "keyword", "count")
    return ranked.where(F.col("rank") <= k)


def _pair_rows(enriched: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and one row (keyword_a, keyword_b) for each pair of a record's keywords."""
    kws = F.array_sort(F.array_distinct(F.filter(F.split("keywords", ","), lambda x: x != "")))
    pairs = F.flatten(
        F.transform(kws, lambda x, i: F.transform(F.slice(kws, i + 2, F.size(kws)), lambda y: F.struct(x.alias("a"), y.alias("b"))))
    )
    exploded = enriched.where(F.col("keywords").isNotNull()).select(*keep, F.explode(pairs).alias("p"))
    return exploded.select(*keep, F.col("p.a").alias("keyword_a"), F.col("p.b").alias("keyword_b"))


def keyword_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose keyword set holds both keywords, per unordered pair."""
    pairs = _pair_rows(feed_enriched(spark, base_dir).select("keywords"))
    return pairs.groupBy("keyword_a", "keyword_b").agg(F.count(F.lit(1)).alias("posts"))


def keyword_cooccurrence_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per UTC event date and keyword pair, ranked within the date.

    Ranks order a date's pairs by records, then by keywords.  A date has at
    most one row for each pair of lexicon terms, so the ranked groups are small.
    """
    e = feed_enriched(spark, base_dir).select(utc_date(F.col("createddatetimeutc")).alias("day"), "keywords")
    counts = _pair_rows(e, "day").where(F.col("day").isNotNull()).groupBy("day", "keyword_a", "keyword_b").agg(
        F.count(F.lit(1)).alias("posts")
    )
    order = Window.partitionBy("day").orderBy(F.desc("posts"), "keyword_a", "keyword_b")
    return counts.withColumn("rank", F.row_number().over(order))


def confidence_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records at each distinct confidence value."""
    e = feed_enriched(spark, base_dir).select("confidence")
    # confidence is null exactly when text is; filtering on text keeps the
    # predicate off the score expression.
    return e.where(F.col("confidence").isNotNull()).groupBy("confidence").agg(F.count(F.lit(1)).alias("posts"))


def keyword_spikes(spark: SparkSession, base_dir: str, min_count: int = 5, factor: float = 3.0) -> DataFrame:
    """Minutes where a keyword occurs at least ``min_count`` times and at least
    ``factor`` times its average over the preceding hour (missing minutes 0).

    The window runs over per-minute counts, so a keyword's partition holds at
    most one row per minute of the range, whatever the post volume.
    """
    m = minute_keyword_counts(spark, base_dir).where(F.col("keyword") != "")
    secs = F.unix_seconds("start")
    w = Window.partitionBy("keyword").orderBy(secs).rangeBetween(-3600, -1)
    with_base = m.select(
        "start", "keyword", "count", (F.coalesce(F.sum("count").over(w), F.lit(0)) / 60.0).alias("baseline")
    )
    return with_base.where((F.col("count") >= min_count) & (F.col("count") >= F.lit(factor) * F.col("baseline")))


# ------------------------------------------------------------------------ line stream


def connection_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stream connection: time span, lines, keep-alives, posts, errors, other."""
    lines = posts.with_payload(read_table(spark, base_dir, "stream_lines").select("conn_id", "received_at", "value"))
    pl = F.col(posts.PAYLOAD)
    text = P.data_field(pl, "text")
    is_post = pl.isNotNull() & text.isNotNull()
    is_error = pl.isNotNull() & text.isNull() & F.variant_get(pl, "$.errors", "variant").isNotNull()
    empty = F.length("value") == 0
    kind = F.when(empty, "k").when(is_post, "p").when(is_error, "e").otherwise("o")
    typed = lines.select("conn_id", "received_at", kind.alias("kind"))
    return typed.groupBy("conn_id").agg(
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "k").alias("keepalives"),
        F.count_if(F.col("kind") == "p").alias("posts"),
        F.count_if(F.col("kind") == "e").alias("errors"),
        F.count_if(F.col("kind") == "o").alias("other"),
    )


def feed_outages(spark: SparkSession, base_dir: str, min_gap_seconds: float = 60.0) -> DataFrame:
    """Silent gaps of more than ``min_gap_seconds`` between consecutive received
    lines (keep-alives included), and whether the connection changed."""
    lines = read_table(spark, base_dir, "stream_lines").select("received_at", "conn_id", "line_no")
    gaps = sequence.consecutive_gaps(lines, "received_at", ["conn_id", "line_no"], min_gap_seconds, carry=["conn_id"])
    return gaps.select(
        F.col("prev_time").alias("gap_start"),
        F.col("next_time").alias("gap_end"),
        "seconds",
        (F.col("prev_conn_id") != F.col("next_conn_id")).alias("reconnect"),
    )


def near_duplicate_posts(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Feed posts grouped with the other posts whose texts are near copies
    (estimated Jaccard similarity of word 3-shingles at least ``threshold``)."""
    from ..operators.neardup import near_duplicate_groups
    from ..session import checkpoint_root

    checkpoint_root(spark)
    p = feed_posts(spark, base_dir).select("id", "author_id", "text").dropDuplicates(["id", "text"])
    return near_duplicate_groups(p, threshold)


def hourly_source_job_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client application and UTC event hour: post records, likely job
    posts and their share, to watch which posting tools send job ads when."""
    p = feed_posts(spark, base_dir, payload=True)
    with_source = p.select(
        P.data_field(F.col(posts.PAYLOAD), "source").alias("source"), "text", "created_at"
    )
    scored = posts.scored(with_source).select(
        "source", event_time(F.col("created_at")).alias("t"), "confidence"
    )
    counts = (
        scored.where(F.col("t").isNotNull())
        .groupBy("source", utc_hour(F.col("t")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("posts"), F.count_if(F.col("confidence") > _high()).alias("job_posts"))
    )
    return counts.select("source", "hour_start", "posts", "job_posts",
                         (F.col("job_posts") / F.col("posts")).alias("job_share"))


def author_template_reuse(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Authors whose posts are near copies of other authors' posts, a sign of
    reposting networks: per author, the near-duplicate groups it shares with
    at least one other author, its posts in them, and the largest number of
    authors in one of those groups.

    Built from the groups of ``near_duplicate_posts`` with combinable
    aggregates only: no author pairs are formed.
    """
    groups = near_duplicate_posts(spark, base_dir, threshold).where(F.col("author_id").isNotNull())
    per_group = groups.groupBy("group_key").agg(F.count_distinct("author_id").alias("group_authors"))
    shared = groups.join(per_group.where(F.col("group_authors") >= 2), "group_key")
    return shared.groupBy("author_id").agg(
        F.count_distinct("group_key").alias("shared_groups"),
        F.count_distinct("id").alias("posts"),
        F.max("group_authors").alias("largest_group_authors"),
    )
