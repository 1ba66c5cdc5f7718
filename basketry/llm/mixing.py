"""Mix sources to target weights, spread evenly over output shards.

Every source is cut into blocks of documents by a hash of their ids.  A source's
target decides how many full passes it gives and which blocks it gives once
more, so its quota of blocks is exact.  A splitting tree then deals the blocks
of all sources to the shards: each node draws half of its blocks without
replacement for its left child, so the sources' shares in a child follow the
multivariate hypergeometric distribution and no block is lost or dealt twice.
Rows are only shuffled inside their shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.common import sized, whole_row, words
from basketry.operators.ordering import with_global_index
from basketry.session import freeze


def assign(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = (3, 1, 2), most: float = 2.0,
           blocks: int = 1024, levels: int = 4, seed: int = 17) -> DataFrame:
    """Give every document the shards that take a copy of it.

    The mix is ``share`` times as large as all documents, in words.  Sources in
    code-point order, a null source last, have the ``weights``, repeating; no
    source gives more than ``most`` times its size, and what it cannot give is
    shared out again by weight.  Returns ``doc`` (the whole row), ``size``,
    ``source_size``, ``target`` (its source's) and ``shards``, one of
    ``2**levels`` numbers for every copy taken.

    A null or blank text has size 0 and goes with its block.  Repeated rows
    count each.  The same rows give the same mix, whatever their order.
    """
    sized_docs = docs.select(
        whole_row(docs, "doc"), F.col("source").alias("source"), F.size(words(F.col("text"))).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(blocks)).cast("int").alias("block"))
    by_block = freeze(sized_docs.groupBy("source", "block").agg(F.sum("size").alias("size")))
    targets = _targets(by_block, share, weights, most)
    quotas = freeze(_quotas(by_block, targets, seed))
    dealt = freeze(_deal(quotas, levels, seed))
    plan = quotas.join(dealt, ["key", "block"], "left").select(
        F.col("source").alias("_source"), F.col("block").alias("_block"), "source_size", "target",
        F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    return sized_docs.join(sized(freeze(plan)), same).select("doc", "size", "source_size", "target", "shards")


def mixed(assigned: DataFrame, seed: int = 17) -> DataFrame:
    """The rows of the mix with their original columns, grouped by shard and shuffled inside it.

    A shard is spread over several tasks, so a large one needs no more memory.
    """
    copies = assigned.select("doc", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64("doc.doc_id", "copy", F.lit(seed))
    return (copies.withColumn("_order", order).repartitionByRange("shard", "_order")
            .sortWithinPartitions("shard", "_order").select("doc.*"))


def _targets(by_block: DataFrame, share: float, weights: Sequence[float], most: float) -> DataFrame:
    """(key, source, source_size, target), ``key`` numbering the sources."""
    sources = with_global_index(by_block.groupBy("source").agg(F.sum("size").alias("source_size")),
                                [F.col("source").asc_nulls_last()], "key")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          F.pmod(F.col("key") - 1, F.lit(len(weights))).cast("int") + 1)
    sources = freeze(sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most)))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight = 0.0
    while True:  # each pass finds the sources that reach their limit at the present rate
        full = F.col("most") <= per_weight * F.col("weight")
        row = sources.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)).alias("given"),
                          F.sum(F.when(~full, F.col("weight")).otherwise(0.0)).alias("open")).first()
        if not row["open"] or (rate := (share * total - row["given"]) / row["open"]) <= per_weight:
            break
        per_weight = rate
    target = F.least(F.col("most"), per_weight * F.col("weight"))
    return sources.select("key", "source", "source_size", target.alias("target"))


def _quotas(by_block: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """How many copies of each block its source gives.

    The blocks beyond the full passes are taken in random order, each one that
    still fits, so a source misses its target by less than its smallest block.
    """
    order = F.xxhash64("block", "source", F.lit(seed + 1))
    lined_up = (by_block.groupBy("source").agg(F.array_sort(F.collect_list(F.struct(
        order.alias("order"), "block", "size"))).alias("blocks"))  # at most one entry per block number
        .withColumnRenamed("source", "_source"))
    full = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0)))
    rest = F.col("target") - F.col("full") * F.col("source_size")

    def take(taken: Column, b: Column) -> Column:
        fits = (b["size"] > 0) & (taken["size"] + b["size"] <= rest)
        return F.when(fits, F.struct((taken["size"] + b["size"]).alias("size"),
                                     F.concat(taken["blocks"], F.array(b["block"])).alias("blocks"))).otherwise(taken)

    nothing = F.struct(F.lit(0).cast("long").alias("size"), F.array().cast("array<int>").alias("blocks"))
    return (
        targets.join(lined_up, F.col("source").eqNullSafe(F.col("_source"))).withColumn("full", full.cast("int"))
        .withColumn("more", F.aggregate("blocks", nothing, take)["blocks"])
        .select("key", "source", "source_size", "target", "full", "more", F.explode("blocks").alias("b"))
        .select("key", "source", "source_size", "target", F.col("b.block").alias("block"),
                (F.col("full") + F.array_contains("more", F.col("b.block")).cast("int")).alias("copies"))
    )


def _deal(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """(key, block, shards): the splitting tree over all block copies.

    A node's blocks are a run of one random order of all copies; halving the run
    draws the left child without replacement, level after level.
    """
    copies = quotas.where("copies > 0").select("key", "block", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    total = copies.count()
    order = F.xxhash64("key", "block", "copy", F.lit(seed + 2))
    tree = with_global_index(copies, [order, "key", "block", "copy"], "place").select(
        "key", "block", "place", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("low"),
        F.lit(total).cast("long").alias("high"))
    for _ in range(levels):
        tree = tree.withColumn("middle", F.expr("(low + high) div 2")).withColumn("right", F.col("place") > F.col("middle"))
        tree = tree.select("key", "block", "place", (F.col("shard") * 2 + F.col("right").cast("int")).alias("shard"),
                           F.when(F.col("right"), F.col("middle")).otherwise(F.col("low")).alias("low"),
                           F.when(F.col("right"), F.col("high")).otherwise(F.col("middle")).alias("high"))
    return tree.groupBy("key", "block").agg(F.array_sort(F.collect_list("shard")).alias("shards"))
