"""From raw feed records to enriched posts.

    records --decode--> lines --classify--> posts  --enrich--> enriched posts
                                        \\-> rejects (reason)

Every step is a narrow projection or filter: no shuffle, so the same
functions serve a batch table and a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import payload as P
from ..functions import scoring
from ..functions.lexicon import HIGH_CONFIDENCE_THRESHOLD, JOB_LEXICON, Lexicon
from ..functions.timefmt import event_time
from .columns import compute_once

ENRICHED_COLUMNS = ("value", "id", "text", "author_id", "createddatetimeutc", "confidence", "keywords")
POST_COLUMNS = ("value", "id", "text", "author_id", "created_at")
REJECT_COLUMNS = ("topic", "partition", "offset", "value", "reason")

PAYLOAD = "_payload"
REASON = "_reason"


def decode_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Topic records (binary ``value``) to text lines; key and metadata dropped
    unless named in ``keep``.  Null values stay null, empty values give ''."""
    return records.select(*keep, P.decode_utf8(F.col("value")).alias("value"))


def drop_keepalives(lines: DataFrame) -> DataFrame:
    """Drop zero-length lines (stream keep-alives).  White-space lines pass."""
    return lines.where(F.length("value") > 0)


def with_payload(lines: DataFrame) -> DataFrame:
    """Add ``_payload``: the line as VARIANT, null unless it is one valid JSON value.

    Repeated members are valid JSON and the last one counts; the session's
    parser setting for them is switched on here.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = compute_once(lines, _marked=P.parse_marked(F.col("value")))
    return compute_once(parsed, **{PAYLOAD: P.unmarked(F.col("_marked"))}).drop("_marked")


def classify(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line once and mark why it yields no post, if so.

    Adds the VARIANT column ``_payload`` and ``_reason`` (null for posts).
    Null and zero-length values are skipped entirely.
    """
    parsed = with_payload(drop_keepalives(lines))
    text = P.data_field(F.col(PAYLOAD), "text")
    return parsed.withColumn(REASON, P.reject_reason(F.col("value"), F.col(PAYLOAD), text))


def posts_from_classified(classified: DataFrame, keep: Sequence[str] = (), payload: bool = False) -> DataFrame:
    """Rows that yield a post, with the four post fields lifted from ``data``."""
    fields = [P.data_field(F.col(PAYLOAD), name).alias(name) for name in P.POST_FIELDS]
    extra = [F.col(PAYLOAD)] if payload else []
    return classified.where(F.col(REASON).isNull()).select(*keep, "value", *fields, *extra)


def rejects_from_classified(classified: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Rows that yield no post, with their reason."""
    return classified.where(F.col(REASON).isNotNull()).select(*keep, "value", F.col(REASON).alias("reason"))


def parse_posts(lines: DataFrame, keep: Sequence[str] = (), payload: bool = False) -> DataFrame:
    """Lines to posts: value, id, text, author_id, created_at (+ ``keep``)."""
    return posts_from_classified(classify(lines), keep=keep, payload=payload)


def rejected_posts(lines: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Lines that yield no post: ``keep`` columns, value, reason."""
    return rejects_from_classified(classify(lines), keep=keep)


LOWER_TEXT = "_lower_text"
INTENT_FOUND = "_intent_found"
TOPIC_FOUND = "_topic_found"


def with_lower_text(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the lower-cased text once, so every term test reads one column."""
    return compute_once(df, **{LOWER_TEXT: scoring.lowered(F.col(text))})


def with_found_terms(df: DataFrame, lexicon: Lexicon = JOB_LEXICON, text: str = "text") -> DataFrame:
    """Add the found intent and topic terms, testing every term once per row.

    The score, the keywords and the two hit counts all derive from these
    two small arrays instead of re-running the substring tests.
    """
    lt = with_lower_text(df, text)
    low = F.col(LOWER_TEXT)
    return compute_once(
        lt,
        **{
            INTENT_FOUND: scoring.found_terms(low, lexicon.intent, is_lower=True),
            TOPIC_FOUND: scoring.found_terms(low, lexicon.topic, is_lower=True),
        },
    )


def score_columns(lexicon: Lexicon = JOB_LEXICON) -> list[Column]:
    """confidence and keywords from the found-term columns."""
    intent, topic = F.col(INTENT_FOUND), F.col(TOPIC_FOUND)
    return [
        scoring.confidence_from_found(intent, topic, len(lexicon.topic)).alias("confidence"),
        scoring.keywords_from_found(intent, topic).alias("keywords"),
    ]


def hit_columns(lexicon: Lexicon = JOB_LEXICON) -> list[Column]:
    """intent_hit and topic_terms from the found-term columns."""
    intent, topic = F.col(INTENT_FOUND), F.col(TOPIC_FOUND)
    return [
        F.when(intent.isNotNull(), F.size(intent) > 0).alias("intent_hit"),
        F.when(topic.isNotNull(), F.size(topic)).alias("topic_terms"),
    ]


def scored(df: DataFrame, lexicon: Lexicon = JOB_LEXICON, text: str = "text") -> DataFrame:
    """``df`` plus confidence and keywords (helper columns dropped)."""
    return with_found_terms(df, lexicon, text).select(
        *[F.col(c) for c in df.columns], *score_columns(lexicon)
    )


def enrich(posts: DataFrame, lexicon: Lexicon = JOB_LEXICON, keep: Sequence[str] = ()) -> DataFrame:
    """The stored post row: created_at replaced by its UTC event time, plus
    confidence and keywords.  Filters nothing."""
    return with_found_terms(posts, lexicon).select(
        *keep,
        "value",
        "id",
        "text",
        "author_id",
        event_time(F.col("created_at")).alias("createddatetimeutc"),
        *score_columns(lexicon),
    )


def timed(posts_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Posts with their event time only, for jobs that need no score.

    Scores are computed behind a generator that Catalyst cannot prune, so
    time-only jobs take this path instead of ``enrich``.
    """
    return posts_df.select(
        *keep, "value", "id", "text", "author_id", event_time(F.col("created_at")).alias("createddatetimeutc")
    )


def high_confidence(enriched: DataFrame, threshold: float = HIGH_CONFIDENCE_THRESHOLD) -> DataFrame:
    """Posts scoring strictly above ``threshold``, compared as float."""
    return enriched.where(F.col("confidence") > F.lit(threshold).cast("float"))


def keyword_rows(enriched: DataFrame, time_col: str = "createddatetimeutc", keep: Sequence[str] = ()) -> DataFrame:
    """One row per post and keyword; a post without keywords gives one '' row."""
    return enriched.select(
        *keep, time_col, F.explode(scoring.keyword_array(F.col("keywords"))).alias("keyword")
    )
