"""Micro-batch sinks for ``writeStream.foreachBatch``.

A plain append sink writes a replayed batch twice.  These sinks key their
output by batch id (and a run name, because a new checkpoint restarts the
ids), so a batch that is replayed after a failure before its commit
replaces its own rows instead of adding them again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import jdbc

BatchSink = Callable[[DataFrame, int], None]


def batch_path(root: str, batch_id: int, run_name: str | None = None) -> str:
    run = f"/run_name={run_name}" if run_name is not None else ""
    return f"{root.rstrip('/')}{run}/batch_id={batch_id}"


def parquet_batch_sink(root: str, run_name: str | None = None, compression: str = "zstd") -> BatchSink:
    """Write each batch to its own folder, overwriting it on replay."""

    def sink(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").option("compression", compression).parquet(batch_path(root, batch_id, run_name))

    return sink


def read_batches(spark, root: str, schema_cols: list[str] | None = None, keep_ids: bool = False) -> DataFrame:
    """Read a table written by ``parquet_batch_sink`` (all batches)."""
    df = spark.read.option("basePath", root).parquet(root)
    if keep_ids:
        cols = [c for c in df.columns if c not in ("run_name", "batch_id")]
        out = df.select(*cols, F.col("run_name").cast("string").alias("run_name"),
                        F.col("batch_id").cast("bigint").alias("batch_id"))
    else:
        out = df.drop("run_name", "batch_id")
    if schema_cols:
        extra = ["run_name", "batch_id"] if keep_ids else []
        out = out.select(*schema_cols, *extra)
    return out


def jdbc_batch_sink(url: str, table: str, properties: dict[str, str], run_name: str,
                    column_types: str | None = None, max_connections: int = jdbc.MAX_CONNECTIONS) -> BatchSink:
    """Write each batch to a JDBC table, which is created when missing.

    Every row carries its run name (at most 64 characters) and batch id.  A
    replayed batch replaces the rows it left before, in one transaction; rows
    of other batches and runs stay.
    """
    types = ", ".join(filter(None, [column_types, "run_name VARCHAR(64)"]))

    def sink(df: DataFrame, batch_id: int) -> None:
        rows = df.withColumns({"run_name": F.lit(run_name), "batch_id": F.lit(batch_id).cast("bigint")})
        jdbc.replace_batch(rows, url, table, properties, run_name, batch_id, types, max_connections)

    return sink
