"""Ordered scans that survive skew: gaps between consecutive rows.

A window function partitioned by author (or unpartitioned, for a global
order) puts a whole author, or the whole table, into one task.  Instead the
rows are range-partitioned on the full ordering key - Spark samples the key,
so a hot author or a busy minute is split over many tasks - and sorted
within each partition.  One Arrow-batched pass per partition emits results
that lie inside the partition, plus at most two boundary rows per partition.
The boundary rows (bounded by twice the partition count, independent of the
data size) are stitched in a second, small step.  The scan's output feeds
both the final rows and the stitching, so it is written once with a
reliable checkpoint (in the session's checkpoint folder) instead of
re-running the sort and the scan for each consumer.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _sorted(df: DataFrame, order: list[str], n: int | None) -> DataFrame:
    # Without an explicit count, adaptive execution sizes the range
    # partitions from the data (few for small inputs, many for large ones).
    ranged = df.repartitionByRange(n, *order) if n else df.repartitionByRange(*order)
    return ranged.sortWithinPartitions(*order)


# --------------------------------------------------------------------------- gaps


def consecutive_gaps(
    df: DataFrame,
    time_col: str,
    tiebreak: list[str],
    min_gap_seconds: float,
    carry: list[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Pairs of consecutive rows more than ``min_gap_seconds`` apart.

    Rows are ordered by ``time_col`` then ``tiebreak``.  Returns
    ``prev_time``, ``next_time`` (timestamps), ``seconds`` and ``prev_<c>``,
    ``next_<c>`` for every column of ``carry`` (non-timestamp columns).
    """
    carry = list(carry or [])
    keys = ["_us", *tiebreak]
    cols = list(dict.fromkeys([*tiebreak, *carry]))
    base = df.select(F.unix_micros(F.col(time_col)).alias("_us"), *cols).where(F.col("_us").isNotNull())
    types = {f.name: f.dataType.simpleString() for f in base.schema.fields}
    fields = ["_us", *cols]
    out_schema = ", ".join(
        ["kind string"] + [f"p{c} {types[c]}" for c in fields] + [f"n{c} {types[c]}" for c in fields]
    )
    threshold_us = int(round(min_gap_seconds * 1_000_000))

    def scan(batches):
        prev = None
        first = None
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True).astype(object)
            if first is None:
                first = pdf.iloc[0]
            shifted = pdf.shift(1)
            if prev is not None:
                shifted.iloc[0] = prev
            gap = pdf["_us"].astype("float64") - shifted["_us"].astype("float64")
            hit = (gap > threshold_us).to_numpy()
            if hit.any():
                out = pd.DataFrame({"kind": ["pair"] * int(hit.sum())})
                for c in fields:
                    out[f"p{c}"] = shifted[c].to_numpy()[hit]
                    out[f"n{c}"] = pdf[c].to_numpy()[hit]
                yield out
            prev = pdf.iloc[-1]
        if first is not None:
            # Boundary rows: the partition's first and last row, for stitching.
            edge = pd.DataFrame({"kind": ["first", "last"]})
            for c in fields:
                edge[f"p{c}"] = [first[c], prev[c]]
                edge[f"n{c}"] = [first[c], prev[c]]
            yield edge

    checkpoint_root(df.sparkSession)
    scanned = _sorted(base, keys, num_partitions).mapInPandas(scan, out_schema).checkpoint()

    def finish(pairs: DataFrame) -> DataFrame:
        return pairs.select(
            F.timestamp_micros("p_us").alias("prev_time"),
            F.timestamp_micros("n_us").alias("next_time"),
            ((F.col("n_us") - F.col("p_us")) / 1e6).alias("seconds"),
            *[F.col(f"p{c}").alias(f"prev_{c}") for c in carry],
            *[F.col(f"n{c}").alias(f"next_{c}") for c in carry],
        )

    inside = scanned.where(F.col("kind") == "pair")
    # The partitions are contiguous key ranges: each partition's last row is
    # followed by the first row of the next non-empty partition.
    edges = scanned.where(F.col("kind") != "pair")
    w = Window.orderBy(*[F.col(f"n{c}") for c in keys], F.when(F.col("kind") == "first", 0).otherwise(1))
    stitched = edges.select(
        "kind",
        *[F.col(f"n{c}") for c in fields],
        *[F.lag(F.col(f"n{c}")).over(w).alias(f"p{c}") for c in fields],
        F.lag("kind").over(w).alias("_prev_kind"),
    )
    across = stitched.where(
        (F.col("kind") == "first") & (F.col("_prev_kind") == "last") & (F.col("n_us") - F.col("p_us") > threshold_us)
    )
    return finish(inside).unionByName(finish(across))


# ----------------------------------------------------------------------- sessions
