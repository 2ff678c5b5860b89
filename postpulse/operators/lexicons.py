"""Alternative scoring lexicons given as a table (lexicon, category, position, term)."""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import scoring
from ..functions.lexicon import Lexicon
from .columns import compute_once
from .posts import LOWER_TEXT, with_lower_text


#: More terms than this are looked for at once instead of one by one.
FEW_TERMS = 500


def lexicon_problems(lexicons: DataFrame) -> DataFrame:
    """One row per term and problem: empty, comma, not_lower, duplicate.

    'duplicate' marks a term already present at a lower position in the same
    lexicon and category.
    """
    terms = lexicons.select("lexicon", "category", "position", "term").distinct()
    first = terms.groupBy("lexicon", "category", "term").agg(F.min("position").alias("first_pos"))
    t = terms.join(first, ["lexicon", "category", "term"])
    checks = [
        ("empty", F.trim(F.regexp_replace("term", r"(?U)\s", " ")) == ""),
        ("comma", F.col("term").contains(",")),
        ("not_lower", F.col("term") != F.lower("term")),
        ("duplicate", F.col("position") > F.col("first_pos")),
    ]
    problems = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return t.select(
        "lexicon", "category", "position", "term", F.explode(problems).alias("problem")
    )


def valid_lexicons(lexicons: DataFrame) -> list[Lexicon]:
    """Lexicons without any problem, read in position order.

    Lexicons are configuration: their size does not grow with the posts.
    """
    bad = lexicon_problems(lexicons).select("lexicon").distinct()
    good = lexicons.join(bad, "lexicon", "left_anti").select("lexicon", "category", "position", "term").distinct()
    by_name: dict[str, dict[str, list[tuple[int, str]]]] = {}
    for r in good.collect():
        by_name.setdefault(r.lexicon, {"intent": [], "topic": []}).setdefault(r.category, []).append(
            (r.position, r.term)
        )
    out = []
    for name in sorted(by_name):
        cats = by_name[name]
        intent = tuple(t for _, t in sorted(cats.get("intent", [])))
        topic = tuple(t for _, t in sorted(cats.get("topic", [])))
        out.append(Lexicon(intent, topic, name=name))
    return out


def score_with_lexicons(posts: DataFrame, lexicons: list[Lexicon], keep=("id",), text: str = "text") -> DataFrame:
    """One row per post and lexicon: lexicon, ``keep`` columns, confidence, keywords.

    Every term of every lexicon is tested once per post (found-term arrays
    computed in one pass), and one generator emits a row per lexicon: a
    single scan, not one per lexicon.
    """
    if not lexicons:
        return posts.select(
            F.lit(None).cast("string").alias("lexicon"), *keep,
            F.lit(None).cast("float").alias("confidence"), F.lit(None).cast("string").alias("keywords"),
        ).where(F.lit(False))
    lowered = with_lower_text(posts.where(F.col(text).isNotNull()), text)
    lt: Column = F.col(LOWER_TEXT)
    found = {}
    for i, lex in enumerate(lexicons):
        found[f"_i{i}"] = scoring.found_terms(lt, lex.intent, is_lower=True)
        found[f"_t{i}"] = scoring.found_terms(lt, lex.topic, is_lower=True)
    with_found = compute_once(lowered, **found)
    per = []
    for i, lex in enumerate(lexicons):
        it, tp = F.col(f"_i{i}"), F.col(f"_t{i}")
        per.append(
            F.struct(
                F.lit(lex.name).alias("lexicon"),
                scoring.confidence_from_found(it, tp, len(lex.topic)).alias("confidence"),
                scoring.keywords_from_found(it, tp).alias("keywords"),
            )
        )
    return with_found.select(*keep, F.inline(F.array(*per))).select("lexicon", *keep, "confidence", "keywords")


class TermFinder:
    """All terms of all lexicons in one automaton, which reads a text once."""

    def __init__(self, lexicons: list[Lexicon]):
        entries: dict[str, list[int]] = {}
        self.terms = [(i, category, term) for i, lex in enumerate(lexicons) for category in ("intent", "topic") for term in getattr(lex, category)]
        for number, (_, _, term) in enumerate(self.terms):
            entries.setdefault(term, []).append(number)
        self.automaton = ahocorasick.Automaton()
        for term, numbers in entries.items():
            self.automaton.add_word(term, numbers)
        self.automaton.make_automaton()
        self.lexicons = range(len(lexicons))

    def find(self, text: str) -> list[tuple[list[str], list[str]]]:
        """The found intent and topic terms of each lexicon, in its order."""
        found: list[tuple[list[str], list[str]]] = [([], []) for _ in self.lexicons]
        hits = {id(numbers): numbers for _, numbers in self.automaton.iter(text)} if self.terms else {}
        for number in sorted(n for numbers in hits.values() for n in numbers):
            lexicon, category, term = self.terms[number]
            found[lexicon][category == "topic"].append(term)
        return found


def score_at_once(posts: DataFrame, lexicons: list[Lexicon], keep=("id",), text: str = "text") -> DataFrame:
    """:func:`score_with_lexicons` for lexicons of thousands of terms.

    The time for a text follows its length and what it holds, not the number
    of terms.  Only the lower-cased text goes through Python.  The lexicons,
    some megabytes for a hundred thousand terms, are broadcast.
    """
    shared = posts.sparkSession.sparkContext.broadcast(lexicons)
    finder: list[TermFinder] = []

    def run(texts: pa.Array) -> pa.Array:
        if not finder:
            finder.append(TermFinder(shared.value))
        rows = [[{"lexicon": i, "intent": a, "topic": b} for i, (a, b) in enumerate(finder[0].find(t))] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("lexicon", pa.int32()), ("intent", pa.list_(pa.string())), ("topic", pa.list_(pa.string()))])))

    lowered = with_lower_text(posts.where(F.col(text).isNotNull()), text)
    found = F.arrow_udf(run, "array<struct<lexicon:int,intent:array<string>,topic:array<string>>>")(F.col(LOWER_TEXT))
    rows = lowered.select(*keep, found.alias("_found")).select(*keep, F.inline("_found"))
    names = F.array(*[F.lit(lex.name) for lex in lexicons])
    topics = F.array(*[F.lit(float(len(lex.topic)) or None).cast("double") for lex in lexicons])
    intent, topic = F.col("intent"), F.col("topic")
    return rows.select(
        F.get(names, F.col("lexicon")).alias("lexicon"), *keep,
        scoring.confidence_from_found(intent, topic, F.get(topics, F.col("lexicon"))).alias("confidence"),
        scoring.keywords_from_found(intent, topic).alias("keywords"),
    )
