"""Boolean filter rules given as data, evaluated on post tables or streams.

A rule has a tag, term groups, an optional language and a retweet flag.  It
matches a post when the post's language equals the rule's (if set), the post
is not a retweet (if excluded), and every group has a matching term (token
semantics, see ``functions.tokens``).  A post is tagged once with every rule
it matches.

Rules are small configuration (the service allows a handful of rules of at
most 512 characters), so they are read once and compiled into one Column
expression per rule: matching is then a narrow projection over the posts,
with no join or shuffle, and the same code filters a stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import tokens as T
from .columns import compute_once


@dataclass(frozen=True)
class Rule:
    tag: str
    groups: tuple[tuple[str, ...], ...]
    lang: str | None = None
    exclude_retweets: bool = False


# The project's three shipped job-post rules: an intent term, a term of the
# rule's own second group, English, and no retweets.
JOB_RULE_INTENT = ("job opening", "hiring", "recruitment", "looking for")
JOB_RULES = (
    Rule("Rule 0", (JOB_RULE_INTENT, ("engineer", "developer", "manager", "tester", "devops")), "en", True),
    Rule("Rule 1", (JOB_RULE_INTENT, ("software", "hardware", "devops", "project management")), "en", True),
    Rule(
        "Rule 2",
        (
            JOB_RULE_INTENT,
            (
                "data science", "datascience", "data engineer", "dataengineer", "ai", "cloud",
                "ML", "machine learning", "machinelearning", "big data", "bigdata",
            ),
        ),
        "en",
        True,
    ),
)


def rules_from_table(rules: DataFrame) -> list[Rule]:
    """Read a (tag, lang, exclude_retweets, group_no, term) table into rules.

    Rule tables are configuration: their size does not grow with the posts.
    Terms are normalised by Spark with the same expression used on texts.
    A rule's language is its non-null language, if any row sets one.
    """
    rows = (
        rules.select("tag", "lang", "exclude_retweets", "group_no", T.term_key(F.col("term")).alias("key"))
        .collect()
    )
    meta: dict[str, tuple[str | None, bool]] = {}
    groups: dict[str, dict[int, list[str]]] = {}
    for r in rows:
        lang, excl = meta.get(r.tag, (None, False))
        meta[r.tag] = (r.lang if r.lang is not None else lang, bool(r.exclude_retweets) or excl)
        terms = groups.setdefault(r.tag, {}).setdefault(r.group_no, [])
        if r.key not in terms:
            terms.append(r.key)
    return [
        Rule(tag, tuple(tuple(g[k]) for k in sorted(g)), meta[tag][0], meta[tag][1])
        for tag, g in sorted(groups.items())
    ]


def _normalise(rule: Rule) -> Rule:
    import re

    def norm(term: str) -> str:
        return " ".join(t.lower() for t in re.findall(r"[^\W_]+", term))

    return Rule(rule.tag, tuple(tuple(norm(t) for t in g) for g in rule.groups), rule.lang, rule.exclude_retweets)


def rule_matches(rule: Rule, padded_tokens: Column, lang: Column, is_retweet: Column) -> Column:
    """Boolean Column: does the rule match the row."""
    cond = F.lit(True)
    if rule.lang is not None:
        cond = cond & (lang == F.lit(rule.lang))
    if rule.exclude_retweets:
        cond = cond & ~F.coalesce(is_retweet, F.lit(False))
    if not rule.groups:
        return F.lit(False)
    for group in rule.groups:
        any_term = F.lit(False)
        for term in group:
            any_term = any_term | T.has_term(padded_tokens, term)
        cond = cond & any_term
    return F.coalesce(cond, F.lit(False))


TOKENS = "_tokens"


def matched_tags(
    rules: list[Rule] | tuple[Rule, ...],
    text: Column,
    lang: Column,
    is_retweet: Column,
    normalise: bool = False,
    padded: Column | None = None,
) -> Column:
    """Sorted array of the tags of every rule the row matches ([] for none,
    and for null text).  ``padded`` is the text's token string when it has
    already been computed."""
    if normalise:
        rules = [_normalise(r) for r in rules]
    if padded is None:
        padded = T.token_string(text)
    parts = [F.when(rule_matches(r, padded, lang, is_retweet), F.lit(r.tag)) for r in rules]
    if not parts:
        return F.array().cast("array<string>")
    tags = F.array_sort(F.array_distinct(F.array_compact(F.array(*parts))))
    return F.when(text.isNotNull(), tags).otherwise(F.array().cast("array<string>"))


def tag_posts(posts: DataFrame, rules, text="text", lang="lang", is_retweet="is_retweet", normalise=False) -> DataFrame:
    """Add ``tags``: every rule each row matches, row by row.

    The token string is computed once per row and shared by all term tests.
    """
    with_tokens = compute_once(posts, **{TOKENS: T.token_string(F.col(text))})
    tags = matched_tags(
        rules, F.col(text), F.col(lang), F.col(is_retweet), normalise=normalise, padded=F.col(TOKENS)
    )
    return with_tokens.withColumn("tags", tags).drop(TOKENS)


def rule_match_pairs(tagged: DataFrame, key: str = "id") -> DataFrame:
    """Distinct (key, tag) pairs from tagged rows (pre-aggregated per task)."""
    return tagged.select(key, F.explode("tags").alias("tag")).distinct()


def tags_per_key(tagged: DataFrame, key: str = "id") -> DataFrame:
    """One row per key with at least one match: its distinct tags, sorted."""
    return (
        rule_match_pairs(tagged, key)
        .groupBy(key)
        .agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    )
