"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard holds many points on a ring, and a document belongs to the first
point clockwise of its own hash.  A shard takes no more than its bound, a
little over the mean load; what finds it full goes on clockwise to the next
shard with room.  Shards thus carry nearly equal bytes, while adding a shard
moves few documents.

The ring is cut into a fixed number of slots.  Spark sums the bytes of each
slot, the slots (not the documents) are placed on the ring, and every document
then looks up its slot.  All work on rows is built-in DataFrame expressions.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Slots of the ring; their totals, one small row each, are all that leaves the executors.
SLOTS = 16_384
POINTS = 128
#: How far a shard may exceed the mean load.
SLACK = 0.001


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of the text (none for null) plus 1."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def ring_points(shards: int, points: int = POINTS, slots: int = SLOTS) -> list[tuple[int, int]]:
    """(slot, shard) of every virtual node in ring order; a shard's points do not depend on the others."""
    def place(shard: int, point: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}/{point}".encode()).digest()[:8]) % slots

    return sorted((place(s, p), s) for s in range(shards) for p in range(points))


def place_slots(loads: dict[int, int], shards: int, slots: int = SLOTS, slack: float = SLACK) -> list[int]:
    """The shard of every slot: clockwise from its place, the first one with room.

    Large slots come first, so that small ones fill what room is left; if none
    has room, the least loaded shard takes the slot.
    """
    points = ring_points(shards, slots=slots)
    places = [p for p, _ in points]
    bound = sum(loads.values()) / shards * (1 + slack)
    taken, shard_of = [0] * shards, [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-loads.get(s, 0), s)):
        size, at = loads.get(slot, 0), bisect_left(places, slot)
        walk = dict.fromkeys(points[(at + i) % len(points)][1] for i in range(min(len(points), 8)))
        found = next((s for s in walk if taken[s] + size <= bound), None)
        if found is None:
            walk = dict.fromkeys(points[(at + i) % len(points)][1] for i in range(len(points)))
            found = next((s for s in walk if taken[s] + size <= bound), min(walk, key=lambda s: (taken[s], s)))
        taken[found] += size
        shard_of[slot] = found
    return shard_of


def _lookup(values: list[int], slot: Column, kind: str) -> Column:
    """values[slot], from one constant array in the plan."""
    return F.element_at(F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>"), slot.cast("int") + 1)


def shard_documents(docs: DataFrame, shards: int, slots: int = SLOTS, slack: float = SLACK) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row; slot numbers each shard's rows from 0.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Sizes are those
    of :func:`byte_size`, and a null text has the checksum of an empty one.  Rows that repeat a
    doc_id and text may share a place on the ring, and null doc_ids are spread by size.
    """
    slot = F.pmod(F.xxhash64("doc_id", "size"), F.lit(slots))
    sized = docs.select("doc_id", "text", byte_size(F.col("text")).alias("size")).withColumn("at", slot)
    totals = sized.groupBy("at").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    shard_of = place_slots({r["at"]: r["size"] for r in totals}, shards, slots, slack)
    rows, before = {r["at"]: r["rows"] for r in totals}, [0] * slots
    for shard in range(shards):
        own = [s for s in range(slots) if shard_of[s] == shard]
        for s, start in zip(own, accumulate((rows.get(s, 0) for s in own), initial=0), strict=False):
            before[s] = start
    placed = sized.select("doc_id", "size", "at", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    order = Window.partitionBy("at").orderBy("doc_id", "size", "text_crc32")
    return placed.withColumn("nth", F.row_number().over(order)).select(
        "doc_id", "size", "text_crc32", _lookup(shard_of, F.col("at"), "int").alias("shard"),
        (_lookup(before, F.col("at"), "bigint") + F.col("nth") - 1).alias("slot"),
    )
