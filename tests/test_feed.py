"""Parsing, scoring and counters checked against the plain-Python model."""

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postpulse.functions import scoring
from postpulse.operators import posts
from postpulse.plans import feed, rulesets
from postpulse.sources import topics
from tests import model


def _records(base):
    return pq.read_table(f"{base}/feed_records.parquet").to_pylist()


def _model_posts(base):
    out, rejects = [], []
    for r in _records(base):
        line = model.decode(r["value"])
        if line is None or line == "":
            continue
        post, reason = model.classify(line)
        if post is None:
            rejects.append((r["topic"], r["partition"], r["offset"], line, reason))
        else:
            out.append({"value": line, **post, "timestamp": r["timestamp"]})
    return out, rejects


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_parse_and_rejects_partition_records(spark, base):
    model_posts, model_rejects = _model_posts(base)
    got = feed.parse_posts(spark, base).collect()
    key = lambda p: (p["value"], p["id"], p["text"], p["author_id"], p["created_at"])
    assert collections.Counter(key(r.asDict()) for r in got) == collections.Counter(key(p) for p in model_posts)
    rej = feed.rejected_posts(spark, base).collect()
    assert sorted(tuple(r) for r in rej) == sorted(model_rejects)


def test_enriched_matches_model(spark, base):
    model_posts, _ = _model_posts(base)
    want = collections.Counter()
    for p in model_posts:
        t = model.event_time(p["created_at"])
        want[(p["value"], p["id"], t, model.confidence(p["text"]), model.keywords(p["text"]))] += 1
    got = collections.Counter()
    for r in feed.enriched_posts(spark, base).collect():
        got[(r.value, r.id, r.createddatetimeutc, r.confidence, r.keywords)] += 1
    assert got == want


def test_minute_counters_match_model(spark, base):
    model_posts, _ = _model_posts(base)
    total, high, kw = collections.Counter(), collections.Counter(), collections.Counter()
    for p in model_posts:
        t = model.event_time(p["created_at"])
        if t is None:
            continue
        start = t.replace(second=0)
        total[start] += 1
        if model.confidence(p["text"]) > model.f32(0.5):
            high[start] += 1
        for k in model.keywords(p["text"]).split(","):
            kw[(start, k)] += 1
    got = {r.start: r["count"] for r in feed.minute_counts(spark, base).collect()}
    assert got == dict(total)
    got = {r.start: r["count"] for r in feed.minute_high_confidence_counts(spark, base).collect()}
    assert got == dict(high)
    rows = feed.minute_keyword_counts(spark, base).collect()
    assert {(r.start, r.keyword): r["count"] for r in rows} == dict(kw)
    assert all(r.end - r.start == dt.timedelta(minutes=1) for r in rows)


CASES = [
    # (text, topic terms, confidence, keywords)
    ("Nice weather", 0, 0.0, ""),
    ("", 0, 0.0, ""),
    ("job  opening", 0, 0.0, ""),
    ("Python and Kafka", 2, 0.0, "python,kafka"),
    ("Now HIRING!", 0, 0.5, "hiring"),
    ("#JobOpening", 0, 0.5, "#jobopening,#job"),
    ("#hiring", 0, 0.5, "hiring,#hiring"),
    ("#recruitment", 0, 0.5, "recruitment,#recruit"),
    ("hiring internet", 0, 0.5, "hiring"),
    ("hiring python", 1, 0.6, "hiring,python"),
    ("hiring python python python", 1, 0.6, "hiring,python"),
    ("hiring, send email", 1, 0.6, "hiring,ai"),
    ("hiring developers", 1, 0.6, "hiring,developer"),
    ("hiring ML Engineer", 1, 0.6, "hiring,ml"),
    ("#hiring devops", 1, 0.6, "hiring,#hiring,devops"),
    ("hiring python java", 2, 0.557143, "hiring,python,java"),
    ("hiring html javascript", 2, 0.557143, "hiring,java,ml"),
    ("hiring web developer", 2, 0.557143, "hiring,developer,web develop"),
    ("Now hiring Software Developer", 2, 0.557143, "hiring,developer,software"),
    ("hiring python java linux", 3, 0.585714, "hiring,python,java,linux"),
    ("hiring python java linux cloud", 4, 0.614286, "hiring,python,java,cloud,linux"),
    ("İSTANBUL HIRING ＪＡＶＡ", 0, 0.5, "hiring"),  # width is not folded
    (None, None, None, None),
]


def test_score_golden_cases(spark):
    df = spark.createDataFrame([(t,) for t, *_ in CASES], "text string")
    rows = df.select(
        scoring.topic_terms(F.col("text")).alias("n"),
        scoring.confidence(F.col("text")).alias("c"),
        scoring.keywords(F.col("text")).alias("k"),
    ).collect()
    for (text, n, c, k), r in zip(CASES, rows):
        assert r.n == n, text
        assert (r.c is None and c is None) or abs(r.c - c) < 1e-6, text
        assert r.k == k, text


def test_all_terms_score_above_one(spark):
    text = "hiring " + " ".join(model.JOB_TOPIC_TERMS)
    r = spark.createDataFrame([(text,)], "text string").select(
        scoring.confidence(F.col("text")).alias("c"), scoring.keywords(F.col("text")).alias("k")
    ).first()
    assert r.c == pytest.approx(1.5)
    assert r.k == "hiring," + ",".join(model.JOB_TOPIC_TERMS)


def test_event_time_forms(spark):
    cases = {
        "2024-01-01T00:00:59.999Z": dt.datetime(2024, 1, 1, 0, 0, 59),
        "2024-01-01T00:00:59.9Z": dt.datetime(2024, 1, 1, 0, 0, 59),
        "2024-01-01T00:00:59Z": None,
        "2024-01-01T00:00:59.123456Z": None,
        "2024-01-01T00:00:59.000+02:00": None,
        "2024-02-30T00:00:00.000Z": None,
        "1709337600000": None,
        "bad": None,
        "": None,
        None: None,
    }
    from postpulse.functions.timefmt import event_time

    df = spark.createDataFrame([(k,) for k in cases], "c string")
    for zone in ("UTC", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = df.select("c", F.unix_seconds(event_time(F.col("c"))).alias("t")).collect()
        for r in got:
            want = cases[r.c]
            want = None if want is None else int(want.replace(tzinfo=dt.timezone.utc).timestamp())
            assert r.t == want, (zone, r.c)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_plans_have_no_python_evaluation(spark, sf001):
    plan = feed.enriched_posts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan


def test_counter_scan_prunes_columns(spark, sf001):
    plan = feed.minute_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary>" in plan


def test_payload_fields_match_model(spark, base):
    import json

    want = collections.Counter()
    for r in _records(base):
        line = model.decode(r["value"])
        if not line:
            continue
        post, _ = model.classify(line)
        if post is None:
            continue
        data = json.loads(line)["data"]
        geo = data.get("geo") or {}
        coords = (geo.get("coordinates") or {}).get("coordinates")
        ents = data.get("entities") or {}
        tags = ents.get("hashtags")
        urls = ents.get("urls")
        want[(
            post["id"],
            model._json_text(data.get("source")),
            model._json_text(geo.get("place_id")),
            float(coords[0]) if coords and len(coords) > 0 and coords[0] is not None else None,
            float(coords[1]) if coords and len(coords) > 1 and coords[1] is not None else None,
            None if tags is None else tuple(t.get("tag") for t in tags),
            None if urls is None else tuple(u.get("expanded_url") for u in urls),
        )] += 1
    got = collections.Counter(
        (r.id, r.source, r.place_id, r.longitude, r.latitude,
         None if r.hashtags is None else tuple(r.hashtags), None if r.urls is None else tuple(r.urls))
        for r in feed.payload_fields(spark, base).collect()
    )
    assert got == want


def test_lines_hold_one_json_value(spark):
    # Made-up lines: text after the document, repeated members, and values that are no object.
    post = '{"data":{"id":"1","text":"a"}}'
    cases = {
        post: None,
        post + " \r": None,
        post + " x": "malformed_json",
        post + "] x": "malformed_json",
        post + "," + post: "malformed_json",
        '{"n":1,"n":2,"data":{"id":"1","text":"a","text":"b"}}': None,
        "5": "missing_text",
        "null": "missing_text",
        "[]": "missing_text",
        " \t": "missing_text",
        '{"data":[]}': "malformed_json",
        '{"data":null}': "missing_text",
    }
    lines = spark.createDataFrame([(c,) for c in cases], "value string")
    assert {r.value: r.reason for r in posts.rejected_posts(lines, keep=()).collect()} == {c: w for c, w in cases.items() if w}
    assert sorted(r.text for r in posts.parse_posts(lines).collect()) == ["a", "a", "b"]


def test_kafka_reader_options():
    class Reader(dict):
        def format(self, name):
            self["format"] = name
            return self

        def option(self, name, value):
            self[name] = value
            return self

        def load(self):
            return dict(self)

    class Session:
        read, readStream = Reader(), Reader()

    common = {"format": "kafka", "kafka.bootstrap.servers": "host:1", "subscribe": "t"}
    stream = topics.read_kafka(Session, "host:1", "t", max_offsets_per_trigger=9, failOnDataLoss="false")
    assert stream == common | {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "9", "failOnDataLoss": "false"}
    assert topics.read_kafka(Session, "host:1", "t", stream=False) == common | {"startingOffsets": "earliest"}


def test_published_records_and_counts_are_stored(spark, sf0001, scratch_dir):
    records = feed.collector_publish(spark, sf0001, root=scratch_dir)
    assert spark.read.parquet(f"{scratch_dir}/received").first().received == records.count() > 0
    rulesets.rule_sync(spark, sf0001, f"{scratch_dir}/status")
    status = spark.read.parquet(f"{scratch_dir}/status")
    assert sorted(status.collect()) == sorted(rulesets.rule_validation(spark, sf0001).collect())


def test_replay_matches_model(spark, base):
    start = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
    parts = collections.defaultdict(list)
    for r in _records(base):
        parts[r["topic"], r["partition"]].append(r)
    want = set()
    for key, rows in parts.items():
        end = max(r["offset"] for r in rows) + 1
        first = min((r["offset"] for r in rows if r["timestamp"] and r["timestamp"] >= start), default=end)
        again = [r for r in rows if r["offset"] >= first]
        lines = [model.decode(r["value"]) for r in again]
        kept = sum(bool(x) and model.classify(x)[0] is not None for x in lines)
        want.add((*key, first, end, len(again), end - first - len(again), kept))
    assert {tuple(r) for r in feed.topic_replay_from_time(spark, base).collect()} == want
