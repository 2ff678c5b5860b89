"""Whole results of queries over the feed, its lines and the archive, against plain Python."""

import collections
import json

import pyarrow.parquet as pq
import pytest

from postpulse.functions.lexicon import JOB_TOPIC_TERMS
from postpulse.operators.rules import JOB_RULES
from postpulse.plans import activity, archive, feed
from tests import model
from tests.test_archive import _matches, _rules

Counter = collections.Counter


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, sf0001, odd):
    return sf0001 if request.param == "sf0.001" else odd


def _table(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def _posts(base):
    """(record, line, post fields) of every record that yields a post."""
    found = []
    for record in _table(base, "feed_records"):
        line = model.decode(record["value"])
        if line and (post := model.classify(line)[0]):
            found.append((record, line, post))
    return found


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_scans_keep_every_record_and_line(spark, base):
    assert _rows(feed.topic_scan(spark, base)) == Counter((model.decode(r["value"]),) for r in _table(base, "feed_records"))
    lines = [r["value"] for r in _table(base, "stream_lines")]
    assert _rows(feed.line_feed_scan(spark, base)) == Counter((v,) for v in lines if v)
    assert _rows(feed.feed_counts(spark, base)) == {(sum(bool(v) for v in lines), lines.count("")): 1}


def test_term_hits_and_likely_posts(spark, base):
    posts = _posts(base)
    assert _rows(feed.term_hits(spark, base)) == Counter((p["id"], *model.hits(p["text"])) for _, _, p in posts)
    likely = Counter((line, p["id"]) for _, line, p in posts if model.confidence(p["text"]) > 0.5)
    assert _rows(feed.high_confidence_posts(spark, base).select("value", "id")) == likely
    levels = Counter(model.confidence(p["text"]) for _, _, p in posts)
    assert {r.confidence: r.posts for r in activity.confidence_distribution(spark, base).collect()} == levels


def test_hourly_keywords_and_top_authors(spark, base):
    hourly, jobs = Counter(), collections.defaultdict(set)
    for _, _, p in _posts(base):
        if at := model.event_time(p["created_at"]):
            hourly.update((at.replace(minute=0, second=0), k) for k in model.keywords(p["text"]).split(","))
        if model.confidence(p["text"]) > 0.5 and p["id"] is not None and p["author_id"] is not None:
            jobs[p["author_id"]].add(p["id"])
    assert {(r.hour_start, r.keyword): r["count"] for r in activity.hourly_keyword_counts(spark, base).collect()} == hourly
    first = sorted(((author, len(ids)) for author, ids in jobs.items()), key=lambda x: (-x[1], x[0]))[:20]
    assert [(r.author_id, r.job_posts) for r in activity.top_authors(spark, base).orderBy("rank").collect()] == first


def test_delivered_rule_tags(spark, base):
    want = Counter()
    for record, line, _ in _posts(base):
        hour = record["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        want.update({(hour, r.get("id"), r.get("tag")) for r in json.loads(line).get("matching_rules") or []})
    assert {tuple(r)[:3]: r.posts for r in activity.delivered_rule_tags(spark, base).collect()} == want


def test_rule_minutes(spark, base):
    want = Counter()
    for row in _table(base, "post_archive"):
        if at := model.event_time(row["created_at"]):
            want.update((at.replace(second=0), tag) for tag, rule in _rules(base).items() if _matches(rule, row))
    assert {(r.start, r.tag): r["count"] for r in archive.rule_minute_counts(spark, base).collect()} == want


def test_score_against_rules_and_labels(spark, base):
    rules = [{"lang": r.lang, "excl": r.exclude_retweets, "groups": dict(enumerate(r.groups))} for r in JOB_RULES]
    matched, labels = collections.defaultdict(bool), set()
    for row in _table(base, "post_archive"):
        if row["text"] is not None:
            matched[row["id"], row["text"]] |= any(_matches(rule, row) for rule in rules)
            labels.add((row["id"], row["text"], row["label_job"]))
    scores = {text: model.confidence(text) for _, text in matched}
    differ = Counter((i, text, scores[text], hit) for (i, text), hit in matched.items() if (scores[text] > 0.5) != hit)
    assert _rows(archive.rule_score_disagreement(spark, base)) == differ
    agreement = Counter((label, scores[text] > 0.5) for _, text, label in labels if label is not None)
    assert {(r.label_job, r.predicted): r.posts for r in archive.heuristic_label_agreement(spark, base).collect()} == agreement


def test_places_and_points(spark, base):
    places, points = collections.defaultdict(lambda: (set(), set(), set())), set()
    for row in _table(base, "post_archive"):
        geo = row["geo"] or {}
        point = geo.get("coordinates") or {}
        numbers = point.get("coordinates") or []
        if geo.get("place_id") is not None:
            ids, authors, exact = places[geo["place_id"]]
            ids.add(row["id"])
            authors.add(row["author_id"])
            exact.update([row["id"]] if len(numbers) >= 2 else [])
        if point.get("type") == "Point" and len(numbers) == 2:
            points.add((row["id"], *numbers, abs(numbers[0]) <= 180 and abs(numbers[1]) <= 90))
    assert _rows(archive.place_counts(spark, base)) == Counter((place, *map(len, sets)) for place, sets in places.items())
    assert _rows(archive.geo_points(spark, base)) == Counter(points)


def test_skills_by_place(spark, base):
    latest = {}
    for record, line, p in _posts(base):
        order = (record["timestamp"], record["partition"], record["offset"], record["topic"])
        if p["id"] is not None and (p["id"] not in latest or order > latest[p["id"]][0]):
            latest[p["id"]] = (order, (json.loads(line)["data"].get("geo") or {}).get("place_id"), p["text"])
    places, skills = Counter(), Counter()
    for _, place, text in latest.values():
        if place is not None and model.confidence(text) > 0.5:
            places[place] += 1
            skills.update((place, t) for t in JOB_TOPIC_TERMS if t in text.lower())
    overall = Counter()
    for (_, skill), n in skills.items():
        overall[skill] += n
    got = {(r.place_id, r.skill): (r.posts, r.place_posts, r.quotient) for r in activity.place_skill_demand(spark, base).collect()}
    assert got == {
        (place, skill): (n, places[place], pytest.approx(n / places[place] / (overall[skill] / places.total())))
        for (place, skill), n in skills.items()
    }


def test_lexicon_term_candidates(spark, base):
    examples = {(r["id"], r["text"], r["label_job"]) for r in _table(base, "post_archive") if r["text"] is not None and r["label_job"] is not None}
    counts = {True: Counter(), False: Counter()}
    for _, text, label in examples:
        words = model.tokens(text)
        counts[label].update({*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))})
    share = sum(label for _, _, label in examples) / len(examples)
    got = {r.term: (r.job_posts, r.other_posts, r.lift, r.in_lexicon) for r in archive.lexicon_term_candidates(spark, base).collect()}
    assert got == {
        t: (counts[True][t], counts[False][t], pytest.approx(counts[True][t] / (counts[True][t] + counts[False][t]) / share), model.keywords(t) != "")
        for t in counts[True] | counts[False]
    }
