"""Frequent itemsets and association rules.

Itemsets come from MLlib's parallel FP-Growth.  Rules are derived from the
itemsets with DataFrame operations, because MLlib's own rule generator emits
only one-item consequents and three measures: every split of a frequent
itemset into antecedent and consequent is enumerated as a bit mask, and the
supports of both sides are looked up by an equi-join on the sorted item array
(every subset of a frequent itemset is itself frequent, so the lookup never
misses).
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.measures import rule_measures
from basketry.operators.containment import contained_rules
from basketry.operators.joins import sized_broadcast
from basketry.session import freeze, keep

ITEMSET_SCHEMA = T.StructType([
    T.StructField("itemset", T.ArrayType(T.StringType())),
    T.StructField("freq", T.LongType()),
    T.StructField("support", T.DoubleType()),
])


def min_count(n_baskets: int, min_support: float) -> int:
    """Smallest basket count c with c / N >= min_support, compared in doubles."""
    c = max(int(math.ceil(min_support * n_baskets)) - 1, 0)
    while c / n_baskets < min_support:
        c += 1
    return max(c, 1)


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.01, items_column: str = "items",
                      n_baskets: int | None = None) -> DataFrame:
    """Every itemset held by at least ``min_support`` of all baskets.

    N counts every basket, empty ones included.  FP-Growth keeps itemsets with
    at least ``ceil(minSupport * N)`` baskets; passing ``(c - 0.5) / N`` makes
    that bound exactly the smallest count c that satisfies ``c / N >= min_support``.
    The result (``itemset`` sorted, ``freq``, ``support = freq / N``) is
    checkpointed: rule derivation reads it several times.
    """
    spark = baskets.sparkSession
    n = baskets.count() if n_baskets is None else n_baskets
    if n == 0:
        return spark.createDataFrame([], ITEMSET_SCHEMA)
    c = min_count(n, min_support)
    if c > n:
        return spark.createDataFrame([], ITEMSET_SCHEMA)
    model = FPGrowth(itemsCol=items_column, minSupport=(c - 0.5) / n, minConfidence=1.0).fit(
        baskets.select(items_column)
    )
    itemsets = model.freqItemsets.select(
        F.array_sort("items").alias("itemset"),
        F.col("freq").cast("long").alias("freq"),
        (F.col("freq").cast("double") / F.lit(float(n))).alias("support"),
    )
    return freeze(itemsets)


def _splits(itemsets: DataFrame, one_item_consequents: bool, by: list[str]) -> DataFrame:
    """Antecedent/consequent splits of every itemset with two or more items."""
    multi = itemsets.where(F.size("itemset") >= 2)
    if one_item_consequents:
        # Only the m masks that leave exactly one item on the consequent side.
        masks = F.expr("transform(sequence(0, size(itemset) - 1), "
                       "i -> (shiftleft(1L, size(itemset)) - 1) - shiftleft(1L, i))")
    else:
        masks = F.expr("sequence(1L, shiftleft(1L, size(itemset)) - 2)")
    exploded = multi.select(*by, "itemset", F.col("support").alias("s"), masks.alias("masks"))
    exploded = exploded.select(*by, "itemset", "s", F.explode("masks").alias("mask"))
    return exploded.select(
        *by,
        F.expr("filter(itemset, (x, i) -> (shiftright(mask, i) & 1) = 1)").alias("antecedents"),
        F.expr("filter(itemset, (x, i) -> (shiftright(mask, i) & 1) = 0)").alias("consequents"),
        "s",
    )


def association_rules(itemsets: DataFrame, min_confidence: float = 0.2,
                      one_item_consequents: bool = False, by: list[str] | None = None) -> DataFrame:
    """All rules A -> C from frequent itemsets with confidence s / a >= min_confidence.

    A and C are disjoint, non-empty and sorted; C may hold several items unless
    ``one_item_consequents`` is set, in which case only the m one-item splits of
    an m-itemset are generated instead of all 2^m - 2.  Itemsets of several groups
    carry the columns ``by``, which each rule keeps.
    """
    by = by or []
    supports = sized_broadcast(itemsets.select(*by, "itemset", "support"))
    splits = _splits(itemsets, one_item_consequents, by)
    for side, support in (("antecedents", "a"), ("consequents", "c")):
        named = supports.withColumnRenamed("itemset", side).withColumnRenamed("support", support)
        splits = splits.join(named, [*by, side])
    confidence = F.col("s") / F.col("a")
    return splits.where(confidence >= F.lit(float(min_confidence))).select(
        *by, "antecedents", "consequents",
        F.col("a").alias("antecedent_support"), F.col("c").alias("consequent_support"),
        F.col("s").alias("support"), confidence.alias("confidence"),
    )


def rule_metrics(rules: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The twelve interest measures of each rule, from its three supports."""
    return rules.select(
        *(by or []), "antecedents", "consequents",
        *rule_measures(F.col("antecedent_support"), F.col("consequent_support"), F.col("support")),
    )


def itemset_counts(baskets: DataFrame, itemsets: DataFrame, keys: list[str]) -> DataFrame:
    """(itemset, basket_count) for given itemsets of any size, however rare; 0 where no basket holds one.

    ``itemsets`` has one sorted array per row, ``itemset``; ``baskets`` has its
    ``keys`` and ``items``.  All are counted together in one pass over the baskets.
    """
    wanted = keep(itemsets.select("itemset").distinct())
    held = contained_rules(baskets, wanted.withColumnRenamed("itemset", "antecedents"), keys)
    counts = held.groupBy(F.col("antecedents").alias("itemset")).agg(F.count("*").alias("basket_count"))
    return wanted.join(counts, "itemset", "left").na.fill(0, ["basket_count"])


def remeasure_rules(rules: DataFrame, baskets: DataFrame, keys: list[str]) -> DataFrame:
    """Saved rules measured on these baskets, beside their saved confidence and lift.

    One row per rule; of several saved rows the highest measures count, missing
    and NaN ones aside.  A measure whose denominator is 0 is null.
    """
    known = lambda c: F.max(F.when(~F.isnan(c), F.col(c)))
    saved = keep(rules.groupBy("antecedents", "consequents").agg(
        known("confidence").alias("saved_confidence"), known("lift").alias("saved_lift")))
    saved = saved.withColumn("_both", F.array_sort(F.array_union("antecedents", "consequents")))
    sides = ("antecedents", "consequents", "_both")
    every = saved.select(F.explode(F.array(*sides)).alias("itemset"))
    counts = keep(itemset_counts(baskets, every, keys))
    for side in sides:
        named = counts.select(F.col("itemset").alias(side), F.col("basket_count").cast("double").alias(f"n_{side}"))
        saved = saved.join(sized_broadcast(named), side)
    n = F.lit(float(baskets.count()))
    support, confidence = F.try_divide("n__both", n), F.try_divide("n__both", "n_antecedents")
    return saved.select("antecedents", "consequents", "saved_confidence", "saved_lift",
                        F.col("n__both").cast("long").alias("basket_count"), support.alias("support"),
                        confidence.alias("confidence"),
                        F.try_divide(confidence, F.try_divide("n_consequents", n)).alias("lift"))


def mine_rules(baskets: DataFrame, min_support: float = 0.01, min_confidence: float = 0.2,
               items_column: str = "items", one_item_consequents: bool = False,
               n_baskets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(itemsets, rules with all twelve measures) for a basket table."""
    itemsets = frequent_itemsets(baskets, min_support, items_column, n_baskets)
    rules = rule_metrics(association_rules(itemsets, min_confidence, one_item_consequents))
    return itemsets, rules
