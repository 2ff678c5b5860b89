"""Queries over the structured post archive: rules, entities, places, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lexicon import JOB_LEXICON
from ..functions.scoring import found_terms
from ..functions.timefmt import event_time, utc_date
from ..functions.tokens import token_string
from ..operators import lexicons as L
from ..operators import posts as PO
from ..operators import rule_search
from ..operators import rules as R
from ..operators.columns import compute_once
from ..operators.rulesets import rule_table
from ..sources.tables import read_table

ARCHIVE = "post_archive"


def archive(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ARCHIVE)


def _filter_rules(spark, base_dir):
    return R.rules_from_table(read_table(spark, base_dir, "filter_rules"))


def _tagged(spark, base_dir, cols=("id", "text", "lang", "is_retweet")) -> DataFrame:
    rules = _filter_rules(spark, base_dir)
    return R.tag_posts(archive(spark, base_dir).select(*cols), rules)


def rule_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct (post id, rule tag) where the rule matches a stored row."""
    return R.rule_match_pairs(_tagged(spark, base_dir))


def rule_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each matching post id once, with its matched tags sorted."""
    return R.tags_per_key(_tagged(spark, base_dir))


def job_rule_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts matching the project's three job-post rules, with their tags."""
    tagged = R.tag_posts(
        archive(spark, base_dir).select("id", "text", "lang", "is_retweet"), R.JOB_RULES, normalise=True
    )
    return R.tags_per_key(tagged)


def tagged_topic_records(posts_df: DataFrame, rules) -> DataFrame:
    """Posts matching any rule as topic records: key = id, value = JSON with
    id, text and the sorted matched tags.  Works on a stream."""
    tagged = R.tag_posts(posts_df.select("id", "text", "lang", "is_retweet"), rules)
    matched = tagged.where(F.size("tags") > 0)
    return matched.select(
        F.col("id").cast("binary").alias("key"),
        F.to_json(F.struct("id", "text", "tags")).cast("binary").alias("value"),
    )


def rule_minute_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows matched per filter rule and one-minute event-time window."""
    tagged = _tagged(spark, base_dir, ("created_at", "text", "lang", "is_retweet"))
    rows = tagged.select(event_time(F.col("created_at")).alias("t"), F.explode("tags").alias("tag"))
    return (
        rows.where(F.col("t").isNotNull())
        .groupBy(F.window("t", "1 minute"), "tag")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("window.start").alias("start"), F.col("window.end").alias("end"), "tag", "count")
    )


def rule_hit_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per filter rule and UTC event day: archived rows the rule matches and
    how many of them the lexicon score also calls likely job posts, to tune
    rule terms against the score."""
    tagged = _tagged(spark, base_dir, ("created_at", "text", "lang", "is_retweet"))
    scored = PO.scored(tagged.where(F.size("tags") > 0))
    rows = scored.select(
        event_time(F.col("created_at")).alias("t"), "confidence", F.explode("tags").alias("tag")
    ).where(F.col("t").isNotNull())
    counts = rows.groupBy("tag", utc_date(F.col("t")).alias("day")).agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(F.col("confidence") > F.lit(0.5).cast("float")).alias("high_confidence"),
    )
    return counts.select("tag", "day", "matched", "high_confidence",
                         (F.col("high_confidence") / F.col("matched")).alias("agreement"))


def rule_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many archived posts every desired filter rule would deliver, and
    how many only it would, to try rules before they are committed."""
    desired = rule_table(read_table(spark, base_dir, "rule_files"))
    return rule_search.backtest(desired, archive(spark, base_dir))


def saved_search_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best likely job posts that each active rule set, as a saved
    search, finds on each UTC day."""
    rows = archive(spark, base_dir).select("id", "text", "lang", "is_retweet", event_time(F.col("created_at")).alias("event_time"))
    scored = PO.scored(rows.where(F.col("event_time").isNotNull() & F.col("text").isNotNull()))
    likely = scored.where(F.col("confidence") > F.lit(0.5).cast("float")).select(*rows.columns, "confidence")
    dated = likely.withColumn("day", utc_date(F.col("event_time")))
    return rule_search.best_finds(read_table(spark, base_dir, "committed_rules"), dated, 10)


def rule_score_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts where the substring score (> 0.5) and the token job rules disagree."""
    tagged = R.tag_posts(
        archive(spark, base_dir).select("id", "text", "lang", "is_retweet").where(F.col("text").isNotNull()),
        R.JOB_RULES,
        normalise=True,
    )
    pairs = tagged.groupBy("id", "text").agg(F.bool_or(F.size("tags") > 0).alias("matched"))
    scored = PO.scored(pairs).select("id", "text", "confidence", "matched")
    return scored.where((F.col("confidence") > F.lit(0.5).cast("float")) != F.col("matched"))


def heuristic_label_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts of reviewer labels against the score above 0.5."""
    labelled = (
        archive(spark, base_dir)
        .select("id", "text", "label_job")
        .where(F.col("text").isNotNull() & F.col("label_job").isNotNull())
        .distinct()
    )
    predicted = F.col("confidence") > F.lit(0.5).cast("float")
    scored = PO.scored(labelled).select("label_job", predicted.alias("predicted"))
    return scored.groupBy("label_job", "predicted").agg(F.count(F.lit(1)).alias("posts"))


def lexicon_term_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and two-word phrases of reviewed posts, with how much more often
    they occur in job postings, to extend the scoring lexicon."""
    labelled = archive(spark, base_dir).select("id", "text", "label_job").where(
        F.col("text").isNotNull() & F.col("label_job").isNotNull()
    ).distinct()
    words = compute_once(labelled, words=F.filter(F.split(token_string(F.col("text")), " "), lambda w: w != ""))
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
    terms = F.array_distinct(F.concat("words", F.array_compact(pairs)))
    job = F.col("label_job")
    counts = words.select("label_job", F.explode(terms).alias("term")).groupBy("term").agg(
        F.count_if(job).alias("job_posts"), F.count_if(~job).alias("other_posts")
    )
    share = labelled.agg(F.avg(job.cast("int")).alias("share")).scalar()
    known = F.size(found_terms(F.col("term"), (*JOB_LEXICON.intent, *JOB_LEXICON.topic), is_lower=True)) > 0
    lift = F.col("job_posts") / (F.col("job_posts") + F.col("other_posts")) / F.nullif(share, F.lit(0.0))
    return counts.select("term", "job_posts", "other_posts", lift.alias("lift"), known.alias("in_lexicon"))


def url_domain_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct posts and authors linking to each web host."""
    links = archive(spark, base_dir).select(
        "id", "author_id", F.explode("entities.urls.expanded_url").alias("url")
    )
    host = F.lower(F.regexp_extract(F.col("url"), r"://([^/:?#]*)", 1))
    hosts = links.where(F.col("url").contains("://")).select("id", "author_id", host.alias("host"))
    return (
        hosts.where(F.col("host") != "")
        .groupBy("host")
        .agg(F.count_distinct("id").alias("posts"), F.count_distinct("author_id").alias("authors"))
    )


def _point(coords) -> "F.Column":
    return coords.isNotNull() & (F.size(F.filter(coords, lambda x: x.isNotNull())) >= 2)


def place_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts, authors and posts with exact coordinates per tagged place."""
    a = archive(spark, base_dir).select(
        "id", "author_id", F.col("geo.place_id").alias("place_id"),
        F.col("geo.coordinates.coordinates").alias("coords"),
    )
    with_point = F.when(_point(F.col("coords")), F.col("id"))
    return (
        a.where(F.col("place_id").isNotNull())
        .groupBy("place_id")
        .agg(
            F.count_distinct("id").alias("posts"),
            F.count_distinct("author_id").alias("authors"),
            F.count_distinct(with_point).alias("with_point"),
        )
    )


def geo_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point coordinates (longitude first) and whether they are in range."""
    a = archive(spark, base_dir).select(
        "id", F.col("geo.coordinates.type").alias("type"), F.col("geo.coordinates.coordinates").alias("c")
    )
    pts = a.where(
        (F.col("type") == "Point") & (F.size("c") == 2) & F.col("c")[0].isNotNull() & F.col("c")[1].isNotNull()
    ).select("id", F.col("c")[0].alias("longitude"), F.col("c")[1].alias("latitude")).distinct()
    valid = F.col("longitude").between(-180.0, 180.0) & F.col("latitude").between(-90.0, 90.0)
    return pts.select("id", "longitude", "latitude", valid.alias("valid"))


def entity_offset_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag entities whose offsets do not select '#tag' in the text.

    ``fixable`` is true when the offsets fit once counted in UTF-16 code
    units instead of code points.
    """
    ents = archive(spark, base_dir).where(F.col("text").isNotNull()).select(
        "id", "text", F.explode("entities.hashtags").alias("h")
    )
    e = ents.select(
        "id", "text", F.col("h.start").alias("start"), F.col("h.end").alias("end"), F.col("h.tag").alias("tag")
    )
    want = F.concat(F.lit("#"), F.col("tag"))
    start, end = F.col("start"), F.col("end")
    in_range = start.isNotNull() & end.isNotNull() & (start >= 0) & (end >= start)
    cp_ok = in_range & (end <= F.char_length("text")) & (
        F.col("text").substr(start + 1, end - start) == want
    )
    u16 = F.encode("text", "UTF-16BE")
    u16_ok = in_range & (end * 2 <= F.octet_length(u16)) & (
        u16.substr(start * 2 + 1, (end - start) * 2) == F.encode(want, "UTF-16BE")
    )
    bad = e.where(~F.coalesce(cp_ok, F.lit(False)))
    return bad.groupBy("id", "start", "end", "tag").agg(
        F.bool_or(F.coalesce(u16_ok, F.lit(False))).alias("fixable")
    )


def lexicon_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Problems of every lexicon term: empty, comma, not_lower, duplicate."""
    return L.lexicon_problems(read_table(spark, base_dir, "lexicons"))


def lexicon_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived posts scored with every valid alternative lexicon."""
    lexicons = L.valid_lexicons(read_table(spark, base_dir, "lexicons"))
    score = L.score_with_lexicons if sum(len(x.intent) + len(x.topic) for x in lexicons) <= L.FEW_TERMS else L.score_at_once
    return score(archive(spark, base_dir).select("id", "text"), lexicons)
