"""Running totals in a global order, without gathering a group or the table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .scratch import stored


def in_chunks(spark: SparkSession, df: DataFrame, order: list[str | Column]) -> DataFrame:
    """``df`` with the column ``chunk``: rows of a lower chunk come before those of a higher one.

    Rows are range-partitioned along ``order``, so a key that many rows share
    is split as long as later columns of the order tell its rows apart.  The
    result is written once, and every later step sees the same chunks.
    """
    return stored(spark, df.repartitionByRange(*order).withColumn("chunk", F.spark_partition_id()), "chunks")


def running(rows: DataFrame, keys: list[str], order: list[str | Column], values: dict[str, Column]) -> DataFrame:
    """``rows`` of :func:`in_chunks` with the sum of each value over all rows of the same keys up to this one.

    The chunks must follow ``keys``, then ``order``; keys are never null.  Sums
    are taken inside chunks.  What earlier chunks add to a key is at most one
    row for each chunk, as only its first key can have begun before.
    """
    inside = Window.partitionBy("chunk", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("chunk", *keys).agg(F.count(F.lit(1)).alias("_rows"), *[F.sum(v).alias(f"_{n}") for n, v in values.items()])
    carried = totals.select(
        "chunk", *keys, F.sum("_rows").over(earlier).alias("_rows"), *[F.sum(f"_{n}").over(earlier).alias(f"_{n}") for n in values]
    ).where("_rows > 0")
    sums = {n: F.coalesce(F.col(f"_{n}"), F.lit(0)) + F.coalesce(F.sum(v).over(inside), F.lit(0)) for n, v in values.items()}
    return rows.join(F.broadcast(carried), ["chunk", *keys], "left").select(*rows.columns, *[v.alias(n) for n, v in sums.items()])
