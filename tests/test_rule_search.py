"""Rule texts tried on posts, against a plain-Python evaluator."""

import collections
import random
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest
from postpulse.plans import archive, rulesets
from tests import model

RULES = "ruleset_id long, position int, value string"
POSTS = "id string, text string, lang string, is_retweet boolean"


def parts_of(rule):
    """The parts of a rule as (kind, values), or None if it cannot be read."""
    parts, rest = [], rule
    while rest:
        found = re.match(r'\(([^()"]|"[^"]*")*\)|"[^"]*"|[^\s"()]+', rest)
        if not found or (rest[found.end() :] and not rest[found.end()].isspace()):
            return None
        part, rest = found[0], rest[found.end() :].lstrip()
        if part == "-is:retweet":
            parts.append(("retweet", None))
        elif re.fullmatch(r"lang:[\w-]+", part):
            parts.append(("lang", part[5:]))
        else:
            items = re.findall(r'"[^"]*"|[^\s"]+', part[1:-1] if part[0] == "(" else part)
            if part[0] == "(" and (len(items) % 2 == 0 or items[1::2] != ["OR"] * (len(items) // 2)):
                return None
            terms = items[::2]
            if any(t == "OR" or not model.tokens(t) or not (t[0] == '"' or re.fullmatch(r"#?[^\W_]+", t)) for t in terms):
                return None
            parts.append(("terms", terms))
    return parts or None


def holds(parts, row):
    if row["text"] is None:
        return False
    own = model.tokens(row["text"])
    tests = {
        "retweet": lambda _: not row["is_retweet"],
        "lang": lambda lang: row["lang"] == lang,
        "terms": lambda terms: any(model.term_in(own, t) for t in terms),
    }
    return all(tests[kind](values) for kind, values in parts)


def expected(rules, posts):
    parts, met = {value: parts_of(value) for _, _, value in rules}, {}
    for value, own in parts.items():
        met[value] = None if own is None else {row["id"] for row in posts if holds(own, row)}
    sets = collections.defaultdict(list)
    for number, position, value in rules:
        sets[number].append((position, value))
    want = {}
    for number, position, value in rules:
        others = [met[v] or set() for p, v in sets[number] if p != position]
        want[number, position] = (None, None) if met[value] is None else (len(met[value]), len(met[value].difference(*others)))
    return want


def result(df):
    return {(r.ruleset_id, r.position): (r.posts, r.only_this) for r in df.collect()}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_backtest_of_all_rule_files(spark, sf0001, odd, sf):
    base = sf0001 if sf == "sf0.001" else odd
    rules = [tuple(r) for r in rulesets.rule_table(spark, base).select("ruleset_id", "position", "value").collect()]
    want = expected(rules, pq.read_table(f"{base}/post_archive.parquet").to_pylist())
    assert result(archive.rule_backtest(spark, base)) == want
    assert any(posts for posts, _ in want.values())


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_saved_search_digest(spark, sf0001, odd, sf):
    base = sf0001 if sf == "sf0.001" else odd
    searches = collections.defaultdict(list)
    for r in pq.read_table(f"{base}/committed_rules.parquet").to_pylist():
        searches[r["ruleset_id"]].append(parts_of(r["value"]))
    best = collections.defaultdict(dict)
    for row in pq.read_table(f"{base}/post_archive.parquet").to_pylist():
        at, score = model.event_time(row["created_at"]), model.confidence(row["text"])
        if at is None or score is None or score <= 0.5:
            continue
        for number, rules in searches.items():
            if any(rule and holds(rule, row) for rule in rules):
                day = best[number, at.date()]
                day[row["id"]] = max(day.get(row["id"], (0, at)), (score, at))
    want = {}
    for (number, day), found in best.items():
        first = sorted(found.items())
        first.sort(key=lambda x: x[1], reverse=True)
        want |= {(number, day, rank): (i, *own) for rank, (i, own) in enumerate(first[:10], 1)}
    got = {(r.ruleset_id, r.day, r["rank"]): (r.id, r.confidence, r.event_time) for r in archive.saved_search_digest(spark, base).collect()}
    assert got == want and want
