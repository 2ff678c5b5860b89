"""Feed analytics against brute-force Python versions of the same rules."""

import collections
import datetime as dt
import random

import pyarrow.parquet as pq
import pytest

from postpulse.operators import sequence
from postpulse.plans import activity
from tests import model


def _enriched(base):
    out = []
    for r in pq.read_table(f"{base}/feed_records.parquet").to_pylist():
        line = model.decode(r["value"])
        if not line:
            continue
        post, _ = model.classify(line)
        if post:
            out.append({**post, "t": model.event_time(post["created_at"]), "conf": model.confidence(post["text"]),
                        "kw": model.keywords(post["text"]), "arrived": r["timestamp"].replace(tzinfo=None),
                        "topic": r["topic"], "partition": r["partition"], "offset": r["offset"], "value": line})
    return out


@pytest.fixture(scope="module")
def posts(sf001):
    return _enriched(sf001)


def _sessions(events, gap):
    out = []
    for author in sorted(events):
        ts = sorted(events[author])
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last < gap:
                last, n = t, n + 1
            else:
                out.append((author, start, last + gap, n))
                start, last, n = t, t, 1
        out.append((author, start, last + gap, n))
    return sorted(out)


def test_author_bursts_match_brute_force(spark, sf001, posts):
    events = collections.defaultdict(list)
    for p in posts:
        if p["author_id"] is not None and p["t"] is not None:
            events[p["author_id"]].append(p["t"])
    want = _sessions(events, dt.timedelta(minutes=10))
    got = sorted(tuple(r) for r in activity.author_bursts(spark, sf001).collect())
    assert got == want


def test_consecutive_gaps_match_brute_force(spark):
    rng = random.Random(3)
    rows, t = [], dt.datetime(2026, 3, 2)
    conn = 3000000000000000750
    for i in range(2000):
        t += dt.timedelta(seconds=rng.choice([0, 1, 20, 61, 90, 60]), microseconds=rng.choice([0, 1, 500]))
        if rng.random() < 0.01:
            conn += 1
        rows.append((t, conn, i))
    df = spark.createDataFrame(rows, "received_at timestamp, conn_id long, line_no long")
    got = sorted(
        (r.prev_time, r.next_time, r.prev_conn_id != r.next_conn_id)
        for r in sequence.consecutive_gaps(df, "received_at", ["conn_id", "line_no"], 60, carry=["conn_id"],
                                           num_partitions=11).collect()
    )
    rows.sort()
    want = sorted(
        (a[0], b[0], a[1] != b[1]) for a, b in zip(rows, rows[1:]) if (b[0] - a[0]).total_seconds() > 60
    )
    assert got == want and want


def test_feed_outages_on_table(spark, sf001):
    lines = sorted(
        (r["received_at"].replace(tzinfo=None), r["conn_id"], r["line_no"])
        for r in pq.read_table(f"{sf001}/stream_lines.parquet").to_pylist()
    )
    want = sorted((a[0], b[0], a[1] != b[1]) for a, b in zip(lines, lines[1:]) if (b[0] - a[0]).total_seconds() > 60)
    got = sorted((r.gap_start, r.gap_end, r.reconnect) for r in activity.feed_outages(spark, sf001).collect())
    assert got == want


def test_latest_post_per_id(spark, sf001, posts):
    best = {}
    count = collections.Counter()
    for p in posts:
        if p["id"] is None:
            continue
        count[p["id"]] += 1
        key = (p["arrived"], p["partition"], p["offset"], p["topic"])
        if p["id"] not in best or key > best[p["id"]][0]:
            best[p["id"]] = (key, p)
    got = {r.id: (r.value, r.arrived, r.deliveries) for r in activity.latest_post_per_id(spark, sf001).collect()}
    assert got == {i: (p["value"], k[0], count[i]) for i, (k, p) in best.items()}


def test_keyword_spikes_baseline(spark, sf001, posts):
    minute = collections.Counter()
    for p in posts:
        if p["t"] is not None:
            for k in p["kw"].split(","):
                if k:
                    minute[(p["t"].replace(second=0), k)] += 1
    want = set()
    for (start, k), c in minute.items():
        base = sum(minute.get((start - dt.timedelta(minutes=m), k), 0) for m in range(1, 61)) / 60
        if c >= 5 and c >= 3 * base:
            want.add((start, k))
    got = {(r.start, r.keyword) for r in activity.keyword_spikes(spark, sf001).collect()}
    assert got == want


def test_daily_top_and_pairs(spark, sf001, posts):
    day = collections.Counter()
    pairs = collections.Counter()
    for p in posts:
        kws = sorted({k for k in p["kw"].split(",") if k})
        for i, a in enumerate(kws):
            for b in kws[i + 1:]:
                pairs[(a, b)] += 1
        if p["t"] is not None:
            for k in p["kw"].split(","):
                if k:
                    day[(p["t"].date(), k)] += 1
    got = {(r.keyword_a, r.keyword_b): r.posts for r in activity.keyword_pairs(spark, sf001).collect()}
    assert got == dict(pairs)
    by_day = collections.defaultdict(list)
    for (d, k), c in day.items():
        by_day[d].append((-c, k))
    want = {(d, i + 1, k, -c) for d, lst in by_day.items() for i, (c, k) in enumerate(sorted(lst)[:5])}
    got = {(r.day, r.rank, r.keyword, r["count"]) for r in activity.daily_top_keywords(spark, sf001).collect()}
    assert got == want


def test_pair_trend(spark, sf001, posts):
    days = collections.defaultdict(collections.Counter)
    for p in posts:
        if p["t"] is not None:
            names = sorted(set(filter(None, (model.keywords(p["text"]) or "").split(","))))
            days[p["t"].date()].update((a, b) for i, a in enumerate(names) for b in names[i + 1 :])
    want = {
        (day, *pair, n, rank)
        for day, counts in days.items()
        for rank, (pair, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0])), 1)
    }
    assert {tuple(r) for r in activity.keyword_cooccurrence_trend(spark, sf001).collect()} == want


def test_distinct_authors_and_approx(spark, sf001, posts):
    hours = collections.defaultdict(set)
    for p in posts:
        if p["t"] is not None:
            hours[p["t"].replace(minute=0, second=0)].add(p["author_id"])
    exact = {h: len(a - {None}) for h, a in hours.items()}
    got = {r.hour_start: r.authors for r in activity.hourly_distinct_authors_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= max(0.05 * n, 0) or n <= 100 and got[h] == n


def test_lag_quantiles_within_rank_error(spark, sf001, posts):
    lags = collections.defaultdict(list)
    for p in posts:
        if p["t"] is not None:
            lags[p["topic"]].append((p["arrived"] - p["t"]).total_seconds())
    for r in activity.arrival_lag_quantiles(spark, sf001).collect():
        xs = sorted(lags[r.topic])
        assert r.posts == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            ranks = [i for i, x in enumerate(xs, 1) if x == v]
            assert min(abs(i - q * len(xs)) for i in ranks) <= 0.01 * len(xs) + 1


def test_connection_sessions_partition_lines(spark, sf001):
    rows = activity.connection_sessions(spark, sf001).collect()
    total = pq.read_table(f"{sf001}/stream_lines.parquet").num_rows
    assert sum(r.lines for r in rows) == total
    assert all(r.lines == r.keepalives + r.posts + r.errors + r.other for r in rows)
    assert sum(r.posts for r in rows) == sum(
        1
        for r in pq.read_table(f"{sf001}/stream_lines.parquet").to_pylist()
        if r["value"] and model.classify(r["value"])[0] is not None
    )


def test_hourly_source_job_share(spark, sf001):
    import json

    want = collections.Counter()
    jobs = collections.Counter()
    for r in pq.read_table(f"{sf001}/feed_records.parquet").to_pylist():
        line = model.decode(r["value"])
        if not line:
            continue
        post, _ = model.classify(line)
        if post is None:
            continue
        t = model.event_time(post["created_at"])
        if t is None:
            continue
        src = json.loads(line)["data"].get("source")
        key = (src, t.replace(minute=0, second=0))
        want[key] += 1
        jobs[key] += model.confidence(post["text"]) > model.f32(0.5)
    got = {(r.source, r.hour_start): (r.posts, r.job_posts) for r in activity.hourly_source_job_share(spark, sf001).collect()}
    assert got == {k: (v, jobs[k]) for k, v in want.items()}


def test_hashtag_and_source_counts(spark, sf001):
    import json

    tags = collections.defaultdict(set)
    sources = collections.Counter()
    jobs = collections.Counter()
    for r in pq.read_table(f"{sf001}/feed_records.parquet").to_pylist():
        line = model.decode(r["value"])
        if not line:
            continue
        post, _ = model.classify(line)
        if post is None:
            continue
        data = json.loads(line)["data"]
        src = data.get("source")
        sources[src] += 1
        jobs[src] += model.confidence(post["text"]) > model.f32(0.5)
        t = model.event_time(post["created_at"])
        if t is None or post["id"] is None:
            continue
        for h in (data.get("entities") or {}).get("hashtags") or []:
            if h.get("tag") is not None:
                tags[(t.date(), h["tag"].lower())].add(post["id"])
    got = {(r.day, r.tag): r.posts for r in activity.hashtag_counts(spark, sf001).collect()}
    assert got == {k: len(v) for k, v in tags.items()}
    got = {r.source: (r.posts, r.job_posts) for r in activity.source_counts(spark, sf001).collect()}
    assert got == {s: (n, jobs[s]) for s, n in sources.items()}


def test_deliveries_activity_and_lateness(spark, sf001, posts):
    by_id = collections.defaultdict(list)
    for p in posts:
        if p["id"] is not None:
            by_id[p["id"]].append(p)
    want = {
        i: (len(ps), len({p["value"] for p in ps}), min(p["arrived"] for p in ps), max(p["arrived"] for p in ps),
            sorted({p["topic"] for p in ps}))
        for i, ps in by_id.items() if len(ps) > 1
    }
    got = {r.id: (r.deliveries, r.distinct_values, r.first_arrival, r.last_arrival, r.topics)
           for r in activity.duplicate_deliveries(spark, sf001).collect()}
    assert got == want

    acts = collections.defaultdict(lambda: [0, set(), 0, []])
    for p in posts:
        if p["author_id"] is None:
            continue
        a = acts[p["author_id"]]
        a[0] += 1
        if p["id"] is not None:
            a[1].add(p["id"])
        a[2] += p["conf"] > model.f32(0.5)
        if p["t"] is not None:
            a[3].append(p["t"])
    want = {k: (n, len(ids), h, min(ts) if ts else None, max(ts) if ts else None)
            for k, (n, ids, h, ts) in acts.items()}
    got = {r.author_id: (r.posts, r.distinct_posts, r.high_confidence_posts, r.first_event, r.last_event)
           for r in activity.author_activity(spark, sf001).collect()}
    assert got == want

    hours = collections.defaultdict(list)
    for p in posts:
        if p["t"] is not None:
            hours[p["t"].replace(minute=0, second=0)].append((p["arrived"] - p["t"]).total_seconds())
    want = {h: (len(v), sum(1 for x in v if x > 60)) for h, v in hours.items()}
    rows = activity.late_arrivals(spark, sf001).collect()
    assert {r.hour_start: (r.posts, r.late_posts) for r in rows} == want
    assert all(abs(r.max_lag_seconds - max(hours[r.hour_start])) < 1e-6 for r in rows)


def test_repeated_texts_and_minute_authors(spark, sf001, posts):
    import re

    norm = collections.defaultdict(lambda: [set(), 0, []])
    minutes = collections.defaultdict(set)
    for p in posts:
        if p["t"] is not None:
            minutes[p["t"].replace(second=0)].add(p["author_id"])
        if p["text"] is None:
            continue
        key = re.sub(r"[\s\x1c-\x1f]+", " ", p["text"].lower()).strip(" ")
        n = norm[key]
        if p["author_id"] is not None:
            n[0].add(p["author_id"])
        n[1] += 1
        if p["t"] is not None:
            n[2].append(p["t"])
    want = {k: (len(a), c, min(ts) if ts else None) for k, (a, c, ts) in norm.items() if len(a) >= 3}
    got = {r.norm_text: (r.authors, r.posts, r.first_event) for r in activity.repeated_texts(spark, sf001).collect()}
    assert got == want
    got = {r.start: r.authors for r in activity.minute_distinct_authors(spark, sf001).collect()}
    assert got == {m: len(a - {None}) for m, a in minutes.items()}
