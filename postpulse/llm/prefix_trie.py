"""The trie of shared conversation beginnings, from SQL ROLLUP over turn columns.

Every conversation becomes rows of ``WIDTH`` turn columns, each holding the
identity of one turn.  One ROLLUP over those columns, grouped by what came before
the row, counts all prefixes of all conversations together, however long they
are: the row of a later block is keyed by the trie node that ends the block before.

A prefix is represented by its smallest conversation.  Sums over a subtree need
no walk through the tree: each conversation carries what the nodes that it
represents add up to, and a second ROLLUP sums this over the members of a node.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .mixing import word_count
from .ordering import in_chunks, running
from .scratch import stored

#: Turns of one row.
WIDTH = 8
TURNS = [f"t{i}" for i in range(WIDTH)]
_LANES = range(4)


def _path_key(before: Column, block: Column, turns: list[Column]) -> Column:
    """The node after some turns of a block (none: the node before them), as four sums of 32-bit hashes."""
    def lane(i: int) -> Column:
        own = F.xxhash64(F.lit(i), block, *turns).bitwiseAND(F.lit(0xFFFFFFFF))
        return before[f"k{i}"] + F.when(turns[0].isNotNull(), own).otherwise(0)

    return F.struct(*[lane(i).alias(f"k{i}") for i in _LANES])


def turn_blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, block, before, t0.., key): every conversation in rows of ``WIDTH`` turns.

    ``before`` names the node that the earlier blocks end in and ``key`` the one
    that this block ends in.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    known = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        word_count(text).alias("words"),
    )
    order = ["turn", "a", "b"]
    placed = running(in_chunks(spark, known, ["conv_id", *order]), ["conv_id"], order, {"place": F.lit(1)})
    place = F.col("place") - 1
    rows = placed.groupBy("conv_id", F.floor(place / WIDTH).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct(place.alias("place"), F.struct("a", "b", "words").alias("turn")))).alias("turns")
    )
    every = conversations.where("conv_id is not null").select("conv_id").distinct()
    rows = rows.unionByName(every.join(rows.where("block = 0"), "conv_id", "left_anti").withColumn("block", F.lit(0)), allowMissingColumns=True)
    rows = rows.select("conv_id", "block", *[F.get("turns", F.lit(i))["turn"].alias(t) for i, t in enumerate(TURNS)])
    nothing = F.struct(*[F.lit(0).cast("long").alias(f"k{i}") for i in _LANES])
    own = _path_key(nothing, F.col("block"), [F.col(t) for t in TURNS])
    rows = in_chunks(spark, rows.withColumn("own", own), ["conv_id", "block"])
    rows = running(rows, ["conv_id"], ["block"], {f"k{i}": F.col(f"own.k{i}") for i in _LANES})
    return stored(spark, rows.select(
        "conv_id", "block", *TURNS, F.struct(*[f"k{i}" for i in _LANES]).alias("key"),
        F.struct(*[(F.col(f"k{i}") - F.col(f"own.k{i}")).alias(f"k{i}") for i in _LANES]).alias("before"),
    ), "turn-blocks")


def roll_up(blocks: DataFrame, sums: str) -> DataFrame:
    """(key, parent, depth, words and the aggregates ``sums``) of every prefix that the blocks hold."""
    columns = ", ".join(TURNS)
    grouped = blocks.sparkSession.sql(
        f"SELECT block, before, {columns}, {WIDTH} - bit_count(grouping_id()) AS used, {sums} "
        f"FROM {{blocks}} GROUP BY block, before, ROLLUP ({columns})",
        blocks=blocks,
    )
    turns, used = [F.col(t) for t in TURNS], F.col("used")
    last = F.get(F.array(*turns), used - 1)
    # A null turn column is a group of its own where conversations end before it.
    real = F.when(used == 0, F.col("block") == 0).otherwise(last.isNotNull())
    parent = _path_key(F.col("before"), F.col("block"), [F.when(used - 1 > i, t) for i, t in enumerate(turns)])
    return grouped.where(real).select(
        _path_key(F.col("before"), F.col("block"), turns).alias("key"),
        F.when((used > 0) | (F.col("block") > 0), parent).alias("parent"),
        (F.col("block") * WIDTH + used).alias("depth"),
        F.coalesce(last["words"], F.lit(0)).alias("words"),
        *[c for c in grouped.columns if c not in ("block", "before", "used", *TURNS)],
    )


def _with_parent(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``, looked up apart for the few nodes that have very many children."""
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    # No more than a thousand nodes can have a thousandth of all nodes as children.
    many = F.col("n_children") > nodes.count() / 1000
    busy, others = F.broadcast(parents.where(many).drop("n_children")), parents.where(~many).drop("n_children")
    usual = nodes.join(busy, "parent", "left_anti").join(others, "parent", "left")
    return nodes.join(busy, "parent").unionByName(usual)


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node in which each conversation ends.

    ``turns`` needs conv_id, turn, role and text; turns are ordered by ``turn``,
    nulls first, ties in a fixed order by their contents.  ``conversations`` lists
    the conv_ids, of which some may have no turns and end in the root.  A null
    role or text counts as empty, turns without a conv_id belong to no
    conversation, and other columns are ignored.  Two empty tables give no nodes.

    Nodes have ``key`` (names the node), ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (null: root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes in the subtree) and ``saved_tokens`` (words in
    the subtree that members after the first repeat).  The second table has
    ``conv_id`` and ``key``.
    """
    spark = turns.sparkSession
    blocks = turn_blocks(turns, conversations)
    nodes = roll_up(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id")
    nodes = in_chunks(spark, nodes.withColumn("own", (F.col("n_convs") - 1) * F.col("words")), ["conv_id", "depth"])
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = running(nodes, ["conv_id"], ["depth"], {"so_far": F.col("own")}).join(children, "key", "left").fillna(0, ["n_children"])
    nodes = stored(spark, nodes, "trie-nodes")
    carried = nodes.groupBy("conv_id").agg(F.sum("own").alias("own"), F.count_if(F.col("n_children") == 0).alias("leaf"))
    sums = roll_up(blocks.join(carried, "conv_id", "left"), "coalesce(sum(own), 0) AS saved, coalesce(sum(leaf), 0) AS n_leaves")
    # What the node's own conversation saves above the node is no part of the subtree.
    above = F.col("so_far") - F.col("own")
    whole = _with_parent(nodes).join(sums.select("key", "saved", "n_leaves"), "key").select(
        "key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("saved") - above).alias("saved_tokens")
    )
    return whole, blocks.groupBy("conv_id").agg(F.max_by("key", "block").alias("key"))


def member_digests(ends: DataFrame) -> DataFrame:
    """(key, sha256) of every node in which conversations end, to compare tries between runs.

    The digest is of the ascending decimal conv_ids, joined by commas.  Tasks
    first join ids that lie close together; a node's digest then reads those
    pieces in turn and never holds them all.
    """
    pieces = ends.groupBy("key", F.shiftright("conv_id", 13).alias("at")).agg(
        F.array_join(F.array_sort(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def run(batches):
        now, digest = None, None
        for batch in batches:
            done = []
            for row in batch.select(["name", "ids"]).to_pylist():
                if row["name"] != now:
                    if now is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = row["name"], sha256(row["ids"].encode())
                else:
                    digest.update(b"," + row["ids"].encode())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*done, strict=True) if done else ([], []))], names=["name", "sha256"])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([digest.hexdigest()])], names=["name", "sha256"])

    named = pieces.select(F.to_json("key").alias("name"), "at", "ids").repartition("name").sortWithinPartitions("name", "at")
    kind = ends.schema["key"].dataType.simpleString()
    return named.mapInArrow(run, "name string, sha256 string").select(F.from_json("name", kind).alias("key"), "sha256")
