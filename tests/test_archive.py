"""Rules, rule sets, entities and lexicons against brute-force versions."""

import collections
import itertools
import random
import re

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from postpulse.functions.lexicon import Lexicon
from postpulse.operators import lexicons
from postpulse.operators import rules as R
from postpulse.plans import archive, rulesets
from tests import model


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def _archive(base):
    return pq.read_table(f"{base}/post_archive.parquet").to_pylist()


def _rules(base):
    rules = collections.defaultdict(lambda: {"lang": None, "excl": False, "groups": collections.defaultdict(list)})
    for r in pq.read_table(f"{base}/filter_rules.parquet").to_pylist():
        rule = rules[r["tag"]]
        rule["lang"] = r["lang"] if r["lang"] is not None else rule["lang"]
        rule["excl"] = rule["excl"] or bool(r["exclude_retweets"])
        rule["groups"][r["group_no"]].append(r["term"])
    return rules


def _matches(rule, row):
    if row["text"] is None:
        return False
    if rule["lang"] is not None and row["lang"] != rule["lang"]:
        return False
    if rule["excl"] and row["is_retweet"]:
        return False
    toks = model.tokens(row["text"])
    return all(any(model.term_in(toks, t) for t in g) for g in rule["groups"].values())


def test_rule_match_and_tags(spark, base):
    rules = _rules(base)
    want = {(row["id"], tag) for row in _archive(base) for tag, rule in rules.items() if _matches(rule, row)}
    got = {(r.id, r.tag) for r in archive.rule_match(spark, base).collect()}
    assert got == want
    tags = collections.defaultdict(set)
    for i, t in want:
        tags[i].add(t)
    got_tags = {r.id: r.tags for r in archive.rule_tags(spark, base).collect()}
    assert got_tags == {i: sorted(t) for i, t in tags.items()}


def test_job_rule_golden_cases(spark):
    # Posts made up for the test.
    rows = [
        ("1", "hiring ML Engineer", "en", False),
        ("2", "Now hiring Software Developer", "en", False),
        ("3", "hiring developers", "en", False),
        ("4", "hiring ML Engineer", "en", True),
        ("5", "#Hiring! CI/CD devops", "en", None),
        ("6", "hiring ML Engineer", "fr", False),
        ("7", None, "en", False),
    ]
    df = spark.createDataFrame(rows, "id string, text string, lang string, is_retweet boolean")
    got = {r.id: r.tags for r in R.tag_posts(df, R.JOB_RULES, normalise=True).collect()}
    assert got == {"1": ["Rule 0", "Rule 2"], "2": ["Rule 0", "Rule 1"], "3": [], "4": [], "5": ["Rule 0", "Rule 1"],
                   "6": [], "7": []}


def _duck(base):
    con = duckdb.connect()
    for t in ("rule_files", "committed_rules"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.mark.parametrize(
    "query,sql",
    [
        (rulesets.rule_validation, rulesets.RULE_VALIDATION_SQL),
        (rulesets.rule_set_changed, rulesets.RULE_SET_CHANGED_SQL),
        (rulesets.rule_replace_plan, rulesets.RULE_REPLACE_PLAN_SQL),
        (rulesets.orphan_rule_sets, rulesets.ORPHAN_RULE_SETS_SQL),
    ],
)
def test_rule_set_queries_match_sql(spark, base, query, sql):
    want = sorted(tuple(_norm(v) for v in r) for r in _duck(base).execute(sql).fetchall())
    got = sorted(tuple(_norm(v) for v in r) for r in query(spark, base).collect())
    assert got == want


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def test_rule_table_python_model(spark, base):
    want = []
    for r in pq.read_table(f"{base}/rule_files.parquet").to_pylist():
        content = r["content"]
        lines = content.split("\n")
        if content.endswith("\n"):
            lines = lines[:-1]
        if content == "":
            lines = []
        want += [(r["ruleset_id"], i, s.strip(), f"Rule {i}") for i, s in enumerate(lines)]
    assert sorted(tuple(r) for r in rulesets.rule_table(spark, base).collect()) == sorted(want)


def test_rule_sync_orders_deletions_first(spark, base):
    rows = rulesets.rule_sync(spark, base).collect()
    seen_add = set()
    for r in rows:
        if r.action == "add":
            seen_add.add(r.ruleset_id)
        else:
            assert r.ruleset_id not in seen_add


def test_entity_offsets_and_hosts(spark, base):
    bad = {}
    hosts = collections.defaultdict(lambda: (set(), set()))
    for row in _archive(base):
        ents = row["entities"] or {}
        for u in ents.get("urls") or []:
            url = u.get("expanded_url")
            if url and "://" in url:
                host = re.split(r"[/:?#]", url.split("://", 1)[1], maxsplit=1)[0].lower()
                if host:
                    hosts[host][0].add(row["id"])
                    hosts[host][1].add(row["author_id"])
        if row["text"] is None:
            continue
        text = row["text"]
        for h in ents.get("hashtags") or []:
            s, e, tag = h["start"], h["end"], h["tag"]
            want = "#" + (tag or "")
            ok = s is not None and e is not None and 0 <= s <= e <= len(text) and text[s:e] == want
            if ok:
                continue
            u16 = text.encode("utf-16-be")
            fix = (s is not None and e is not None and 0 <= s <= e and 2 * e <= len(u16)
                   and u16[2 * s:2 * e].decode("utf-16-be", "replace") == want)
            bad[(row["id"], s, e, tag)] = bad.get((row["id"], s, e, tag), False) or fix
    got = {(r.id, r.start, r.end, r.tag): r.fixable for r in archive.entity_offset_check(spark, base).collect()}
    assert got == bad
    got_h = {r.host: (r.posts, r.authors) for r in archive.url_domain_counts(spark, base).collect()}
    assert got_h == {h: (len(i), len(a - {None})) for h, (i, a) in hosts.items()}


def test_lexicon_check_and_scores(spark, base):
    lex = pq.read_table(f"{base}/lexicons.parquet").to_pylist()
    problems = set()
    first = {}
    for r in sorted({(r["lexicon"], r["category"], r["position"], r["term"]) for r in lex}, key=lambda x: x[2]):
        name, cat, pos, term = r
        if term.strip() == "":
            problems.add((name, cat, pos, term, "empty"))
        if "," in term:
            problems.add((name, cat, pos, term, "comma"))
        if term != term.lower():
            problems.add((name, cat, pos, term, "not_lower"))
        if (name, cat, term) in first and first[(name, cat, term)] < pos:
            problems.add((name, cat, pos, term, "duplicate"))
        first.setdefault((name, cat, term), pos)
    got = {tuple(r) for r in archive.lexicon_check(spark, base).collect()}
    assert got == problems
    bad = {p[0] for p in problems}
    valid = sorted({r["lexicon"] for r in lex} - bad)
    terms = collections.defaultdict(lambda: {"intent": [], "topic": []})
    for r in sorted({(r["lexicon"], r["category"], r["position"], r["term"]) for r in lex}, key=lambda x: x[2]):
        terms[r[0]][r[1]].append(r[3])
    want = collections.Counter()
    for row in _archive(base):
        if row["text"] is None:
            continue
        for name in valid:
            it, tp = terms[name]["intent"], terms[name]["topic"]
            want[(name, row["id"], model.confidence(row["text"], it, tp), model.keywords(row["text"], it, tp))] += 1
    got = collections.Counter(tuple(r) for r in archive.lexicon_scores(spark, base).collect())
    assert got == want


def test_rule_hit_rates(spark, sf001):
    rules = _rules(sf001)
    want = collections.Counter()
    high = collections.Counter()
    for row in _archive(sf001):
        t = model.event_time(row["created_at"])
        if t is None:
            continue
        for tag, rule in rules.items():
            if _matches(rule, row):
                want[(tag, t.date())] += 1
                if model.confidence(row["text"]) > model.f32(0.5):
                    high[(tag, t.date())] += 1
    got = {(r.tag, r.day): (r.matched, r.high_confidence) for r in archive.rule_hit_rates(spark, sf001).collect()}
    assert got == {k: (v, high[k]) for k, v in want.items()}


def test_many_terms_are_found_at_once(spark, base):
    rng = random.Random(9)
    letters = ["a", "e", "i", "n", "g", " ", "r", "s", "t", "o", "é", "ai", "hir", "dev"]
    words = sorted({t for row in _archive(base) for t in (row["text"] or "").lower().split() if "," not in t})
    terms = rng.sample(words, min(len(words), 1500)) + ["".join(rng.choices(letters, k=rng.randrange(1, 5))).strip() for _ in range(1500)]
    terms = [t for t in dict.fromkeys(terms) if t and t == t.lower()]
    many = [Lexicon(tuple(terms[::2]), tuple(terms[1::2]), name="many"), Lexicon(("no such term",), (), name="none"), Lexicon((terms[0],), tuple(terms[:9]), name="few")]
    posts = spark.read.parquet(f"{base}/post_archive.parquet").select("id", "text").limit(400)
    want = collections.Counter(
        (x.name, post.id, model.confidence(post.text, x.intent, x.topic), model.keywords(post.text, x.intent, x.topic))
        for post in posts.collect() if post.text is not None for x in many
    )
    assert collections.Counter(map(tuple, lexicons.score_at_once(posts, many).collect())) == want


def test_both_ways_to_score_with_lexicons_agree(spark, base):
    valid = lexicons.valid_lexicons(spark.read.parquet(f"{base}/lexicons.parquet"))
    posts = spark.read.parquet(f"{base}/post_archive.parquet").select("id", "text")
    assert collections.Counter(map(tuple, lexicons.score_at_once(posts, valid).collect())) == collections.Counter(map(tuple, archive.lexicon_scores(spark, base).collect()))
