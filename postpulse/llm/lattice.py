"""Near-duplicate vectors by lattice hashing.

Each of several tables rotates a vector onto random directions and rounds every
group of eight coordinates to the nearest point of the E8 lattice, the densest
packing in eight dimensions.  The rounded point is the vector's cell; the cells
that are next closest are probed too.  Vectors that share a cell in any table
are compared by cosine in double precision, so no link is wrong, and at the
similarity limit itself about 1 in 1,000 is missed (fewer above it).

Equal vectors become one node first.  Nodes that share cells meet in groups of
bounded size; a fuller cell is cut into chunks, every two of which meet.  A
group reports link counts and one edge per node, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .scratch import stored
from .textbytes import mix
from .top_inner import usable

COSINE = 0.93
TABLES = 20
#: Lattice points in one cell key, and the lattice's scale for vectors of length 1.
POINTS = 2
WIDTH = 0.25
GROUP = 2_048


def _nearest_d8(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points whose coordinates have an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(1) % 2)
    gap = (x - point)[odd]
    worst = np.abs(gap).argmax(1)
    point[odd, worst] += np.where(gap[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row of eight coordinates."""
    whole, half = _nearest_d8(x), _nearest_d8(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


def shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead to a cell's neighbours."""
    signs = np.array(np.meshgrid(*[[-0.5, 0.5]] * 8)).reshape(8, -1).T
    pairs = [a * np.eye(8)[i] + b * np.eye(8)[j] for i in range(8) for j in range(i) for a in (-1, 1) for b in (-1, 1)]
    return np.concatenate([pairs, signs[(signs < 0).sum(1) % 2 == 0]])


def cell_keys(x: np.ndarray, salt: np.ndarray, tables: int = TABLES, points: int = POINTS, width: float = WIDTH) -> np.ndarray:
    """(rows, tables * (1 + points)) keys of each unit vector's own and probed cells.

    A probe replaces one lattice point of the key by its nearest neighbour.
    """
    rng = np.random.default_rng(x.shape[1])
    around = shortest_vectors()
    keys = []
    for table in range(tables):
        turn = np.linalg.qr(rng.standard_normal((max(x.shape[1], 8 * points), 8 * points)))[0][: x.shape[1]]
        near = x @ turn / width + rng.random(8 * points)
        own, other = [], []
        for p in range(points):
            part = near[:, 8 * p : 8 * p + 8]
            point = nearest_e8(part)
            own.append(point)
            other.append(point + around[((part - point) @ around.T).argmax(1)])
        for probe in range(-1, points):
            key = salt ^ np.uint64(table)
            for p in range(points):
                for c in (2 * (other if p == probe else own)[p]).astype(np.int64).astype(np.uint64).T:
                    key = mix(key) + c
            keys.append(mix(key))
    return np.column_stack(keys).view(np.int64)


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _keys_of(batches):
    for batch in batches:
        for dims, part in batch.groupby(batch["x"].map(len)):
            for at in range(0, len(part), GROUP):
                some = part.iloc[at : at + GROUP]
                salt = mix(some["label"].to_numpy(np.int64).view(np.uint64) * np.uint64(3) + np.uint64(dims))
                yield pd.DataFrame({"node": some["node"], "keys": list(cell_keys(_unit(some["x"]), salt))})


def _group_links(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """(node, links, root) of the linked nodes of one group.

    Two nodes may meet in several groups; only the one of their smallest common
    bin counts the link.  root is a node that the group connects to.
    """
    here, first, second = (int(rows[c].iloc[0]) for c in ("bin", "first", "second"))
    x, label, chunk = _unit(rows["x"]), rows["label"].to_numpy(), rows["chunk"].to_numpy()
    near = (x @ x.T >= cosine) & (label[:, None] == label[None, :])
    np.fill_diagonal(near, False)
    if first != second:
        near &= chunk[:, None] != chunk[None, :]
    live = np.flatnonzero(near.any(1))
    near, rows = near[np.ix_(live, live)], rows.iloc[live]
    bins, owner = np.concatenate([*rows["bins"], []]).astype(np.int64), np.repeat(np.arange(len(live)), rows["bins"].map(len))
    earlier, column = np.unique(bins[bins < here], return_inverse=True)
    met = np.zeros((len(live), len(earlier)), np.float32)
    met[owner[bins < here], column] = 1
    near &= (met @ met.T) == 0
    node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
    root = np.arange(len(live))
    while len(live):
        low = np.minimum(root, np.where(near, root[None, :], len(live)).min(1))
        low = low[low]
        if (low == root).all():
            break
        root = low
    linked = near.any(1)
    return pd.DataFrame({"node": node, "links": near @ copies, "root": node[root]})[linked]


def near_vectors(spark: SparkSession, vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row.

    ``vectors`` needs vec_id, embedding and label; other columns are ignored.
    Only vectors of equal, non-null label and equal dimension are compared.
    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing.  Equal vectors under one label link with each other.
    component_id is the smallest vec_id reachable by links.
    """
    x = F.col("embedding").cast("array<double>")
    good = usable(x) & F.exists(x, lambda v: v != 0) & F.col("label").isNotNull()
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.when(good, x).alias("x"))
    rows = rows.withColumn("node", F.when(F.col("x").isNotNull(), F.xxhash64("label", "x")))
    nodes = stored(spark, rows.where("x is not null").groupBy("node").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("x").alias("x")
    ), "vectors")

    keys = nodes.select("node", "label", "x").mapInPandas(_keys_of, "node long, keys array<long>")
    keys = stored(spark, keys.select("node", F.explode(F.array_distinct("keys")).alias("key")), "cells")
    shared = stored(spark, keys.join(keys.groupBy("key").count().where("count > 1").select("key"), "key"), "shared")
    bins = max(1, shared.count() // GROUP)
    placed = shared.select("node", F.pmod("key", F.lit(bins)).alias("bin")).distinct()
    chunks = placed.groupBy("bin").agg(F.ceil(F.count(F.lit(1)) / GROUP).cast("int").alias("chunks"))
    members = placed.groupBy("node").agg(F.collect_set("bin").alias("bins")).join(nodes.drop("vec_id"), "node")
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    groups = (
        members.withColumn("bin", F.explode("bins")).join(chunks, "bin").withColumn("chunk", chunk)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select("node", "copies", "label", "x", "bins", "bin", "chunk", F.size("x").alias("dims"),
                F.least("chunk", "other").alias("first"), F.greatest("chunk", "other").alias("second"))
    )
    found = groups.groupBy("dims", "bin", "first", "second").applyInPandas(
        lambda part: _group_links(part, cosine), "node long, links long, root long"
    )
    found = stored(spark, found, "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(spark, found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = roots.join(nodes.select("node", "vec_id"), "node")
    least = named.groupBy("root").agg(F.min("vec_id").alias("least"))
    known = (
        nodes.select("node", "copies", F.col("vec_id").alias("copy_id")).join(links, "node", "left")
        .join(named.join(least, "root").select("node", "least"), "node", "left")
    )
    component = F.coalesce("least", "copy_id", "vec_id")
    return rows.select("vec_id", "node").join(known, "node", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"),
    )
