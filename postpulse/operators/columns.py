"""Compute expensive columns exactly once per row.

Catalyst pushes a filter on a derived column below the projection that
defines it by substituting the expression, and filter code generation does
not share common subexpressions.  A filter on a post's score would then
re-parse the JSON payload and re-lower the text for every lexicon term.
Emitting such columns from a one-element ``inline`` generator fixes them in
place: a predicate on a generator output cannot move below the generator,
and the generator stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus the named columns, each evaluated once per row."""
    struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(struct)))
