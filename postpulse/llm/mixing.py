"""Mixing sources to target weights with exact quotas and reproducible draws.

Each source's documents are dealt into blocks by hash.  A source may be drawn
up to ``most`` times: its blocks are drawn in a random order, and again in the
same order, until its target is met; the last block is cut there.  A splitting
tree then divides the drawn blocks among output shards.  At each node a
multivariate hypergeometric draw decides how many of every source's blocks go
left, so all blocks are used exactly once and each shard is a fair sample of
the mix.  Within a shard, documents are shuffled by hash.

Only block totals leave the executors: ``blocks`` small rows for each source.
"""

from __future__ import annotations

from itertools import accumulate, cycle

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from .scratch import by_keys, stored

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST = 2
BLOCKS = 256
SHARDS = 16
SEED = 11
#: Words of one part of a shard, about 15 MB of text.
PART_WORDS = 2_000_000

_PLAN = "source string, block int, source_size long, target double, copies int, cut double, shards array<int>"


def word_count(text: Column) -> Column:
    """Runs of characters other than space and U+0009 to U+000D; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], share: float = SHARE, most: int = MOST) -> list[float]:
    """Words wanted from each source: ``share`` of all words dealt out by weight.

    A source gives at most ``most`` times its size; what is above goes to the
    others by weight, until none is above.
    """
    wanted, full = [0.0] * len(sizes), set()
    while len(full) < len(sizes):
        left = share * sum(sizes) - sum(most * sizes[i] for i in full)
        rest = sum(w for i, w in enumerate(weights) if i not in full)
        wanted = [float(most * sizes[i]) if i in full else left * w / rest for i, w in enumerate(weights)]
        above = {i for i in range(len(sizes)) if i not in full and wanted[i] > most * sizes[i]}
        if not above:
            break
        full |= above
    return [float(min(w, most * s)) for w, s in zip(wanted, sizes, strict=True)]


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """(shards, sources) block counts that add up to the quotas, by a hypergeometric splitting tree."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, round(int(quotas.sum()) * left / shards))
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def _sized(docs: DataFrame, blocks: int, seed: int) -> DataFrame:
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return sized.withColumn("order", order).withColumn("block", F.pmod("order", F.lit(blocks)).cast("int"))


def mixing_plan(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST,
    blocks: int = BLOCKS, shards: int = SHARDS, seed: int = SEED,
) -> DataFrame:
    """One row for each source and block: whole copies drawn, words of a last cut copy, and the copies' shards.

    Sources count in code point order, null last, and take the weights in turn.
    """
    found: dict[str | None, dict[int, int]] = {}
    for row in _sized(docs, blocks, seed).groupBy("source", "block").agg(F.sum("size").alias("size")).collect():
        found.setdefault(row["source"], {})[row["block"]] = row["size"]
    sources = sorted(found, key=lambda s: (s is None, s or ""))
    sizes = [sum(found[s].values()) for s in sources]
    wanted = targets(sizes, [w for w, _ in zip(cycle(weights), sources, strict=False)], share, most)

    rng = np.random.default_rng(seed)
    draws = []
    for source, target in zip(sources, wanted, strict=True):
        order = [int(b) for b in rng.permutation(sorted(found[source]))] * most
        before = accumulate((found[source][b] for b in order), initial=0)
        draws.append([(b, target - start) for b, start in zip(order, before, strict=False) if start < target])
    quotas = np.array([len(d) for d in draws], np.int64)
    parts = split_quotas(quotas, shards, rng) if len(draws) else np.zeros((shards, 0), np.int64)

    rows = []
    for i, source in enumerate(sources):
        plan = {b: [0, 0.0, []] for b in found[source]}
        for (block, left), shard in zip(draws[i], np.repeat(np.arange(shards), parts[:, i]), strict=True):
            whole = found[source][block] <= left
            plan[block][0] += whole
            plan[block][1] = 0.0 if whole else left
            plan[block][2].append(int(shard))
        rows += [(source, b, sizes[i], wanted[i], *p) for b, p in plan.items()]
    return docs.sparkSession.createDataFrame(rows, _PLAN)


def _drawn(docs: DataFrame, plan: DataFrame, blocks: int, seed: int) -> DataFrame:
    plan = plan.withColumnRenamed("source", "of").withColumnRenamed("block", "in")
    sized = _sized(docs, blocks, seed)
    return sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in"))).drop("of", "in")


def _cut_words() -> Column:
    """Words that the last, cut copy of its block takes of a document."""
    own = Window.partitionBy("source", "block").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(own), F.lit(0))
    return F.greatest(F.lit(0), F.least(F.col("size"), F.round("cut").cast("long") - before))


def mixed_words(docs: DataFrame, blocks: int = BLOCKS, seed: int = SEED, **options) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, shards) of every row.

    ``docs`` needs doc_id, text and source; other columns are ignored.
    ``taken`` counts the words that the mix takes, repeats included; each
    source's sum is its target to the word.  Empty texts have no words to take.
    """
    rows = _drawn(docs, mixing_plan(docs, blocks=blocks, seed=seed, **options), blocks, seed)
    taken = F.col("copies") * F.col("size") + _cut_words()
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "shards")


def mixture(docs: DataFrame, blocks: int = BLOCKS, seed: int = SEED, shards: int = SHARDS, **options) -> DataFrame:
    """The mixed documents: every row as often as the mix takes it, in shuffled shards.

    Keeps the columns of ``docs``.  Documents stay whole: the one at a source's
    cut is taken if at least half of it is before the cut.  Rows that repeat a
    doc_id in a cut block are taken alike.
    """
    spark = docs.sparkSession
    plan = mixing_plan(docs, blocks=blocks, seed=seed, shards=shards, **options)
    last = _drawn(docs, plan.where("cut > 0"), blocks, seed).withColumn("words", _cut_words())
    extra = stored(spark, last.where("size > 0 and words * 2 >= size").select(F.col("doc_id").alias("_id")).distinct(), "cut")

    row = F.struct(*docs.columns).alias("_row")
    text = docs.select(row, F.col("doc_id").alias("_id"), F.xxhash64(F.lit(seed), "doc_id", word_count(F.col("text"))).alias("_order"))
    small = plan.select(F.col("source").alias("_of"), F.col("block").alias("_in"), "copies", "cut", F.col("shards").alias("_shards"))
    here = F.col("_row.source").eqNullSafe(F.col("_of")) & (F.pmod("_order", F.lit(blocks)) == F.col("_in"))
    placed = text.join(F.broadcast(small), here)
    placed = by_keys(placed, extra.withColumn("_more", F.lit(1)), "_id", "left")
    copies = F.col("copies") + F.when(F.col("cut") > 0, F.coalesce("_more", F.lit(0))).otherwise(0)
    drawn = placed.select("_row", "_order", F.explode(F.slice("_shards", F.lit(1), copies)).alias("_shard"))
    # Shards are written in parts of even size, more of them the more words there are.
    words = plan.select("source", "target").distinct().agg(F.sum("target")).first()[0] or 0
    parts = 1 + int(words) // (shards * PART_WORDS)
    part = F.col("_shard") * parts + F.pmod("_order", F.lit(parts)).cast("int")
    return drawn.repartitionById(shards * parts, part).sortWithinPartitions("_shard", F.xxhash64("_order", "_shard")).select("_row.*")
