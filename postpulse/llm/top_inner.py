"""Exact top-k search by integer inner product.

Vectors and queries meet in a grid of cells of bounded size, so every query
sees every vector without either side being held whole.  Inside a cell:

1. vectors are taken in blocks by descending length; once a query's length
   times the next vector's cannot reach its k-th best score, it is done;
2. vectors are rotated onto the cell's singular directions, so the first
   coordinates hold most of a product; what the rest can add is at most the
   product of the two remaining lengths (Cauchy-Schwarz), and blocks that cannot
   reach the k-th best score are skipped;
3. what remains is scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Most vectors and queries of a cell, on average.
CELL_VECTORS = 16_384
CELL_QUERIES = 2_048
_BLOCK = 1_024
_NONE = -(2.0**62)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, lead: int = 16):
    """(best scores, their ids), each (queries, k), ties to smaller ids; unused places hold _NONE.

    Components are whole numbers whose products stay below 2 ** 40 in sum.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    _, axes = np.linalg.eigh(vectors.T @ vectors)
    axes = axes[:, ::-1][:, :lead]
    v_lead, q_lead = vectors @ axes, queries @ axes
    v_rest = np.sqrt(np.maximum(0, lengths**2 - (v_lead**2).sum(1)))
    q_length = np.linalg.norm(queries, axis=1)
    q_rest = np.sqrt(np.maximum(0, q_length**2 - (q_lead**2).sum(1)))
    best = np.full((len(queries), k), _NONE)
    named = np.full((len(queries), k), np.iinfo(np.int64).max)
    for at in range(0, len(vectors), _BLOCK):
        block = slice(at, at + _BLOCK)
        # Rounding never hides a candidate: bounds get half a point and a relative margin on top.
        open_ = np.flatnonzero(q_length * lengths[at] * (1 + 1e-9) + 0.5 >= best[:, -1])
        if not len(open_):
            break
        bound = q_lead[open_] @ v_lead[block].T + q_rest[open_, None] * v_rest[None, block]
        margin = 0.5 + 1e-9 * q_length[open_] * lengths[at]
        open_ = open_[(bound.max(1) + margin) >= best[open_, -1]]
        if not len(open_):
            continue
        by_id = np.argsort(ids[block], kind="stable")
        own = ids[block][by_id]
        score = np.rint(queries[open_] @ vectors[block][by_id].T)
        score[query_ids[open_, None] == own[None, :]] = _NONE
        top = min(k, len(own))
        # Columns are by id, so a small deduction for the column breaks ties.
        pick = np.argpartition(-(score * _BLOCK - np.arange(len(own))), top - 1, axis=1)[:, :top]
        scores = np.concatenate([best[open_], np.take_along_axis(score, pick, 1)], 1)
        names = np.concatenate([named[open_], own[pick]], 1)
        rank = np.lexsort((names, -scores))[:, :k]
        best[open_], named[open_] = np.take_along_axis(scores, rank, 1), np.take_along_axis(names, rank, 1)
    return best, named


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best vectors of each query, itself excluded.

    ``vectors`` needs vec_id and embedding; ``is_query`` is a condition on
    vec_id.  Components become floor(scale * x).  Vectors that are null, empty
    or hold null or non-finite components, and rows without vec_id, take no
    part.  Only vectors of equal dimension are compared, rows equal in id and
    vector count once, and ties go to the smaller vec_id.
    """
    rows = (
        vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        .select("vec_id", F.size("embedding").alias("dims"), F.col("embedding").cast("array<double>").alias("x"))
        .dropDuplicates(["vec_id", "x"])
    )
    count, asked = rows.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    down, across = -(-max(count, 1) // CELL_VECTORS), -(-max(asked, 1) // CELL_QUERIES)

    def spread(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        )

    def cell(asking: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or given.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        q, v = (np.floor(np.stack(side["x"].to_numpy()) * scale) for side in (asking, given))
        query_ids = asking["vec_id"].to_numpy()
        score, name = search(q, query_ids, v, given["vec_id"].to_numpy(), k)
        found = score > _NONE
        return pd.DataFrame({
            "query_id": np.repeat(query_ids, found.sum(1)), "vec_id": name[found], "score": score[found].astype("int64"),
        })

    queries = spread(rows.where(is_query), "column", across, "row", down)
    found = queries.groupBy("dims", "row", "column").cogroup(
        spread(rows, "row", down, "column", across).groupBy("dims", "row", "column")
    ).applyInPandas(cell, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
