"""Intermediate tables and size-checked joins shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, scratch_dir

#: A key list of at most this many rows (16 bytes each) may be sent to every task.
BROADCAST_KEYS = 2_000_000


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later steps then reread the files instead of running the work again, also
    when executors are lost.
    """
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` with its lineage cut by a reliable checkpoint."""
    checkpoint_root(spark)
    return df.checkpoint()


def by_keys(df: DataFrame, keys: DataFrame, on: str | list[str], how: str) -> DataFrame:
    """Join with a stored list of keys, which may carry a small value each.

    The list is counted first; a short one is broadcast, so ``df`` is not
    shuffled, and a longer one takes part in an ordinary shuffled join.
    """
    small = keys.count() <= BROADCAST_KEYS
    return df.join(F.broadcast(keys) if small else keys, on, how)
