"""Token matching for filter rules.

A token is a maximal run of Unicode letters or digits, lower-cased.  A term
(word or phrase) matches when its tokens occur consecutively among the
text's tokens, so case and punctuation do not matter ('#Hiring!' matches
'hiring', 'ci cd' matches 'CI/CD') but words are whole ('developers' does not
match 'developer').  This is a different matcher from the score's substring
test, on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_TOKEN = r"[^\p{L}\p{N}]+"


def token_string(text: Column) -> Column:
    """Tokens joined by single spaces, with a space at each end.

    Padding lets a phrase test be one substring test: ``' ci cd '`` occurs
    in ``' devops ci cd role '`` exactly when the tokens are consecutive.
    """
    spaced = F.trim(F.regexp_replace(text, NON_TOKEN, " "))
    return F.concat(F.lit(" "), F.lower(spaced), F.lit(" "))


def term_key(term: Column) -> Column:
    """A term in the same normal form, without padding; '' when it has no token."""
    return F.lower(F.trim(F.regexp_replace(term, NON_TOKEN, " ")))


def has_term(padded_tokens: Column, term_norm: str) -> Column:
    """Whether the normalised term occurs as consecutive tokens."""
    if term_norm == "":
        return F.lit(False)
    return padded_tokens.contains(F.lit(f" {term_norm} "))
