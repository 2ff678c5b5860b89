"""Exact n-gram Jaccard join over inverted lists (T-occurrence search, DivideSkip).

Two documents link when the Jaccard similarity of their sets of ``shingle``
consecutive words reaches ``percent``.

1. Documents with equal sets become one node, so copies cost one comparison.
2. A node that shares too few shingles with any other node is set aside early,
   on the ``sketch`` smallest of its shingle hashes: sets of up to ``sketch``
   shingles are looked at whole, and of larger ones the common members among
   the smallest hashes are a random draw from the union, of which fewer than
   ``need`` = 20 of 64 come with probability below 1e-13 (as rare as texts
   that share a 64-bit hash in a corpus of this kind).
3. The remaining nodes put their whole sets into inverted lists, ordered by
   length.  To reach the required overlap T, a partner must appear outside the
   node's T - 1 longest lists, so only the shorter ones are merged to find
   candidates.  Long lists, such as those of a passage that thousands of
   documents quote, are not merged; they are probed when a candidate's whole
   set is compared.
4. A list's members are first compared with its most typical member, the one
   that has the largest share of its shingles in common with others, such as a
   template among its edited copies.  What that leaves in different components
   of the list is then compared pair by pair, so a large group of near copies
   costs about one comparison per member.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .components import components
from .scratch import by_keys, stored
from .textbytes import mix, word_hashes

SHINGLE = 5
PERCENT = 75
SKETCH = 64
NEED = 20


def shingle_sets(hashes: np.ndarray, offsets: np.ndarray, shingle: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes (int64) of each row of words.

    A row with fewer words has its whole sequence as its one shingle.
    """
    rolled = hashes.copy()
    for i in range(1, shingle):
        rolled[: len(hashes) - i] = mix(rolled[: len(hashes) - i]) + hashes[i:]
    rolled = mix(rolled).view(np.int64)
    sets = []
    for lo, hi in zip(offsets[:-1], offsets[1:], strict=True):
        if hi - lo >= shingle:
            sets.append(np.unique(rolled[lo : hi - shingle + 1]))
        elif hi > lo:
            whole = hashes[lo : lo + 1]
            for i in range(lo + 1, hi):
                whole = mix(whole) + hashes[i : i + 1]
            sets.append(mix(whole ^ np.uint64(hi - lo)).view(np.int64))
        else:
            sets.append(np.zeros(0, np.int64))
    return sets


def _lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets) if sets else np.zeros(0, np.int64)))


def _set_keys(sets: list[np.ndarray]) -> pa.Array:
    keys = [mix(np.array([mix(s.view(np.uint64)).sum()], np.uint64)).view(np.int64)[0] if len(s) else None for s in sets]
    return pa.array(keys, pa.int64())


def signatures(docs: DataFrame, shingle: int = SHINGLE, sketch: int = SKETCH) -> DataFrame:
    """(doc_id, n_shingles, set_key, sketch) of every document; set_key is null without words."""

    def run(batches):
        for batch in batches:
            for row, hashes, offsets in word_hashes(batch.column("text"), fold=True):
                sets = shingle_sets(hashes, offsets, shingle)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     _set_keys(sets), _lists([s[:sketch] for s in sets])],
                    names=["doc_id", "n_shingles", "set_key", "sketch"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_key long, sketch array<long>")


def whole_sets(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(set_key, members) of every document with words."""

    def run(batches):
        for batch in batches:
            for _, hashes, offsets in word_hashes(batch.column("text"), fold=True):
                sets = [s for s in shingle_sets(hashes, offsets, shingle) if len(s)]
                yield pa.RecordBatch.from_arrays([_set_keys(sets), _lists(sets)], names=["set_key", "members"])

    return docs.select("text").mapInArrow(run, "set_key long, members array<long>")


def sharing_nodes(nodes: DataFrame, need: int = NEED, percent: int = PERCENT) -> DataFrame:
    """(set_key) of the nodes whose sketch shares enough shingles with other nodes to link at all."""
    postings = nodes.select("set_key", "n_shingles", F.explode("sketch").alias("x"))
    common = postings.groupBy("x").agg(F.count(F.lit(1)).alias("length")).where(F.col("length") > 1)
    required = F.least(F.lit(need), F.ceil(F.first("n_shingles") * percent / 100))
    return (
        postings.join(common, "x").groupBy("set_key")
        .agg(F.count(F.lit(1)).alias("shared"), required.alias("required"))
        .where("shared >= required").select("set_key")
    )


def short_lists(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(x, key, n, place, typical): each node's shorter inverted lists, where every partner must appear.

    Lists with one member count as the shortest; a node with fewer shared lists
    than its required overlap can link with nothing.  ``place`` is the list's
    position in the node's order, from 1.  ``typical`` is the share
    of the node's shingles that other nodes have too.
    """
    n = F.size("members")
    postings = sets.select(
        F.col("set_key").alias("key"), n.alias("n"), F.ceil(n * percent / 100).cast("int").alias("required"),
        F.explode("members").alias("x"),
    )
    lengths = postings.groupBy("x").agg(F.count(F.lit(1)).alias("length")).where(F.col("length") > 1)
    own = Window.partitionBy("key")
    return (
        postings.join(lengths, "x")
        .withColumn("shared", F.count(F.lit(1)).over(own))
        .where("shared >= required")
        .withColumn("place", F.row_number().over(own.orderBy("length", "x")) + F.col("n") - F.col("shared"))
        .where(F.col("place") <= F.col("n") - F.col("required") + 1)
        .select("x", "key", "n", "place", (F.col("shared") / F.col("n")).alias("typical"))
    )


def within_reach(n1: F.Column, place1: F.Column, n2: F.Column, place2: F.Column, percent: int = PERCENT) -> F.Column:
    """Whether two nodes whose first common list has these places can still overlap enough.

    All further common lists come later in both orders.  For a later common
    list the test may fail, but then the pair's first one decides.
    """
    most = F.least(n1 - place1, n2 - place2) + 1
    return most * (100 + percent) >= (n1 + n2) * percent


def linked(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the similarity."""
    first = sets.select(F.col("set_key").alias("a"), F.col("members").alias("of_a"))
    second = sets.select(F.col("set_key").alias("b"), F.col("members").alias("of_b"))
    both = pairs.join(first, "a").join(second, "b").withColumn("common", F.size(F.array_intersect("of_a", "of_b")).cast("long"))
    union = F.size("of_a") + F.size("of_b") - F.col("common")
    return both.where(F.col("common") * 100 >= union * percent).select("a", "b")


def _first_pairs(lists: DataFrame) -> DataFrame:
    """Each list member with the list's most typical member."""
    heads = lists.groupBy("x").agg(F.max_by("key", F.struct("typical", "key")).alias("b"))
    return lists.join(heads, "x").where(F.col("key") != F.col("b")).select(
        F.greatest("key", "b").alias("a"), F.least("key", "b").alias("b")
    ).distinct()


def _other_pairs(lists: DataFrame, roots: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs of list members that are still in different components.

    Members outside a list's most frequent component are paired with the
    others; two members of that component need no comparison.  A pair that its
    places rule out is not formed.
    """
    placed = lists.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    main = (
        placed.groupBy("x", "root").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("x").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("parts"))
        .where(F.col("parts") > 1).select("x", "main")
    )
    open_lists = placed.join(main, "x")
    few = open_lists.where(F.col("root") != F.col("main")).select(
        "x", F.col("key").alias("k1"), F.col("root").alias("r1"), F.col("n").alias("n1"), F.col("place").alias("p1")
    )
    rest = open_lists.select("x", F.col("key").alias("k2"), F.col("root").alias("r2"), F.col("n").alias("n2"), F.col("place").alias("p2"), "main")
    return (
        few.join(rest, "x")
        .where((F.col("r1") != F.col("r2")) & ((F.col("r2") == F.col("main")) | (F.col("k1") < F.col("k2"))))
        .where(within_reach(F.col("n1"), F.col("p1"), F.col("n2"), F.col("p2"), percent))
        .select(F.greatest("k1", "k2").alias("a"), F.least("k1", "k2").alias("b")).distinct()
    )


def ngram_groups(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Every row's number of distinct shingles and its group of linked documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    doc_id, n_shingles and component_id, the smallest doc_id reachable by
    links.  A null, empty or white-space text has no shingles and is its own
    component.  Rows that repeat a doc_id each get a result for their own text;
    a null doc_id never names a component unless it has no other member.
    """
    signed = stored(spark, signatures(docs, shingle), "shingles")
    nodes = signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
    )
    wanted = stored(spark, sharing_nodes(nodes, percent=percent), "candidates")
    ids = by_keys(signed.select("doc_id", "set_key"), wanted, "set_key", "left_semi")
    ids = stored(spark, ids.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct(), "readers")
    texts = by_keys(docs.select("doc_id", "text"), ids, "doc_id", "left_semi")
    sets = stored(spark, by_keys(whole_sets(texts, shingle), wanted, "set_key", "left_semi").dropDuplicates(["set_key"]), "sets")
    lists = stored(spark, short_lists(sets, percent), "lists")

    near = stored(spark, linked(_first_pairs(lists), sets, percent), "links")
    roots = components(spark, near)
    rest = linked(_other_pairs(lists, roots, percent), sets, percent)
    roots = components(spark, roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(rest))

    least = signed.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("copy_id"))
    members = roots.withColumnRenamed("node", "set_key").join(least, "set_key")
    smallest = members.groupBy("root").agg(F.min("copy_id").alias("group_id"))
    groups = members.join(smallest, "root").select("set_key", "group_id")
    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(least.join(groups, "set_key", "left"), "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("group_id", "copy_id", "doc_id").alias("component_id"))
    )


def without_copies(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of linked ones, that of the smallest doc_id.

    Documents without words or without doc_id all stay.  Rows that repeat a
    doc_id are judged together, and equal texts among them stay once.
    """
    rows = ngram_groups(spark, docs, shingle, percent).where("doc_id is not null").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.col("component_id") != F.col("doc_id")).alias("copy")
    )
    special = stored(spark, rows.where("copy or rows > 1"), "copies")
    single = by_keys(docs, special.select("doc_id"), "doc_id", "left_anti")
    repeated = by_keys(docs, special.where("not copy").select("doc_id"), "doc_id", "left_semi")
    return single.unionByName(repeated.dropDuplicates(["doc_id", "text"]))
