"""Property tests: native expressions equal the plain-Python model."""

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions import scoring
from postpulse.functions.lexicon import JOB_INTENT_TERMS, JOB_TOPIC_TERMS
from postpulse.operators import rules as R
from postpulse.plans import feed
from tests import model

FRAGMENTS = [*JOB_INTENT_TERMS, *JOB_TOPIC_TERMS, "HIRING", "Web Developer", "email", "html", "JavaScript",
             "internet", "İ", "ß", "Ａ", "é", "\t", "\n", "  ", "!", "#", "/", ".", ",", "ml", "AI", "Engineer"]
texts = st.lists(st.sampled_from(FRAGMENTS), min_size=0, max_size=8).map(" ".join)
batches = st.lists(st.one_of(texts, st.none()), min_size=20, max_size=60)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(batch=batches)
def test_score_and_keywords_equal_model(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "text string")
    rows = df.select(
        "text",
        scoring.confidence(F.col("text")).alias("c"),
        scoring.keywords(F.col("text")).alias("k"),
        scoring.topic_terms(F.col("text")).alias("n"),
    ).collect()
    for r in rows:
        assert r.c == model.confidence(r.text)
        assert r.k == model.keywords(r.text)
        assert r.n == model.hits(r.text)[1]


@SETTINGS
@given(batch=batches)
def test_token_rules_equal_model(spark, batch):
    df = spark.createDataFrame([(str(i), t, "en", False) for i, t in enumerate(batch)],
                               "id string, text string, lang string, is_retweet boolean")
    got = {r.id: r.tags for r in R.tag_posts(df, R.JOB_RULES, normalise=True).collect()}
    for i, t in enumerate(batch):
        want = []
        if t is not None:
            toks = model.tokens(t)
            for rule in R.JOB_RULES:
                if all(any(model.term_in(toks, term) for term in g) for g in rule.groups):
                    want.append(rule.tag)
        assert got[str(i)] == sorted(want), t


def test_counter_laws(spark, sf001):
    total = {r.start: r["count"] for r in feed.minute_counts(spark, sf001).collect()}
    high = {r.start: r["count"] for r in feed.minute_high_confidence_counts(spark, sf001).collect()}
    assert all(c <= total[s] for s, c in high.items())
    kw = feed.minute_keyword_counts(spark, sf001).agg(F.sum("count")).first()[0]
    enriched = feed.enriched_posts(spark, sf001).where(F.col("createddatetimeutc").isNotNull())
    want = enriched.select(F.greatest(F.lit(1), F.size(F.filter(F.split("keywords", ","), lambda x: x != "")))
                           .alias("n")).agg(F.sum("n")).first()[0]
    assert kw == want
    per_window = collections.Counter()
    for r in feed.minute_keyword_counts(spark, sf001).collect():
        per_window[r.start] += r["count"]
    assert set(per_window) == set(total)
