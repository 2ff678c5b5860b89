"""Job-post score and keyword extraction as native Spark expressions.

Semantics:
  * the text is lower-cased (full Unicode lower-casing) and nothing else;
  * a term is found when it occurs as a literal substring, so overlapping
    terms all count ("web developer" finds "developer" and "web develop")
    and short terms hit inside words ("ai" in "email");
  * confidence is 0 without an intent term; with one it is 0.5 for no topic
    term, 0.6 for exactly one, else 0.5 + n / len(topic).  The score is
    neither capped at 1 nor monotonic in n, by design;
  * keywords list found intent terms then found topic terms, in lexicon
    order, comma-joined; '' when none; keywords do not depend on the score.

All builders return null for null text.  They compile to ``Contains`` and
``CaseWhen`` expressions inside whole-stage code generation - no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .lexicon import JOB_LEXICON, Lexicon


def lowered(text: Column) -> Column:
    """Full Unicode lower-casing, the only normalisation the score applies."""
    return F.lower(text)


def _found(lower_text: Column, term: str) -> Column:
    return lower_text.contains(F.lit(term))


def intent_hit(text: Column, lexicon: Lexicon = JOB_LEXICON, *, is_lower: bool = False) -> Column:
    """True when any intent term occurs in the text; null for null text."""
    lt = text if is_lower else lowered(text)
    if not lexicon.intent:
        return F.when(text.isNotNull(), F.lit(False))
    hit = None
    for term in lexicon.intent:
        cond = _found(lt, term)
        hit = cond if hit is None else (hit | cond)
    return hit


def topic_terms(text: Column, lexicon: Lexicon = JOB_LEXICON, *, is_lower: bool = False) -> Column:
    """Number of distinct topic terms found; null for null text."""
    lt = text if is_lower else lowered(text)
    if not lexicon.topic:
        return F.when(text.isNotNull(), F.lit(0))
    total = None
    for term in lexicon.topic:
        one = _found(lt, term).cast("int")
        total = one if total is None else (total + one)
    return total


def confidence_from_hits(hit: Column, n: Column, topic_size: int | Column) -> Column:
    """Score from the two inputs, computed in double and cast once to float."""
    divisor = topic_size if isinstance(topic_size, Column) else F.lit(float(topic_size) if topic_size else float("nan"))
    score = (
        F.when(hit.isNull(), F.lit(None).cast("double"))
        .when(~hit, F.lit(0.0))
        .when(n == 0, F.lit(0.5))
        .when(n == 1, F.lit(0.6))
        .otherwise(F.lit(0.5) + n.cast("double") / divisor)
    )
    return score.cast("float")


def confidence(text: Column, lexicon: Lexicon = JOB_LEXICON, *, is_lower: bool = False) -> Column:
    """Likelihood that the post is a job posting, as FLOAT (see module doc)."""
    lt = text if is_lower else lowered(text)
    return confidence_from_hits(
        intent_hit(lt, lexicon, is_lower=True),
        topic_terms(lt, lexicon, is_lower=True),
        len(lexicon.topic),
    )


def keywords(text: Column, lexicon: Lexicon = JOB_LEXICON, *, is_lower: bool = False) -> Column:
    """Comma-joined found terms, intent terms first, each once, in lexicon order."""
    lt = text if is_lower else lowered(text)
    parts = [F.when(_found(lt, t), F.lit(t)) for t in (*lexicon.intent, *lexicon.topic)]
    joined = F.concat_ws(",", *parts) if parts else F.lit("")
    return F.when(lt.isNotNull(), joined)


def found_terms(text: Column, terms, *, is_lower: bool = False) -> Column:
    """Array of the ``terms`` found in the text, in the given order; null for
    null text.  Each term is tested exactly once."""
    lt = text if is_lower else lowered(text)
    if not terms:
        return F.when(lt.isNotNull(), F.array().cast("array<string>"))
    return F.when(lt.isNotNull(), F.array_compact(F.array(*[F.when(_found(lt, t), F.lit(t)) for t in terms])))


def confidence_from_found(intent_found: Column, topic_found: Column, topic_size: int | Column) -> Column:
    """The score from found-term arrays (see ``found_terms``)."""
    hit = F.when(intent_found.isNotNull(), F.size(intent_found) > 0)
    return confidence_from_hits(hit, F.size(topic_found), topic_size)


def keywords_from_found(intent_found: Column, topic_found: Column) -> Column:
    """Comma-joined keywords from found-term arrays; null for null text."""
    return F.when(intent_found.isNotNull(), F.concat_ws(",", intent_found, topic_found))


def keyword_array(keywords_col: Column) -> Column:
    """Split a keyword string; '' gives [''] so posts without terms keep a bucket."""
    return F.split(keywords_col, ",")
