"""Frequent itemsets and rules of many groups of baskets at once, such as cafés or times of day.

Itemsets grow by one item a round.  A round counts them for all groups in one
aggregation, so its work follows the baskets and not the number of groups, and
a group's own size sets how many baskets make an itemset frequent there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.joins import sized_broadcast
from basketry.operators.mining import association_rules, rule_metrics
from basketry.session import freeze, keep


def itemsets_by_group(baskets: DataFrame, group: str, key: str, min_support: float = 0.01, least: int = 1) -> DataFrame:
    """({group}, n_baskets, itemset, freq, support) of every itemset that is frequent in its group.

    ``baskets`` has the group, a unique ``key`` and ``items``.  An itemset needs
    ``min_support`` of the group's baskets, and at least ``least`` of them.
    """
    totals = keep(baskets.groupBy(group).agg(F.count("*").alias("n_baskets")))
    level = baskets.select(group, key, F.explode("items").alias("_item")).select(group, key, F.array("_item").alias("itemset"))
    found, size = [], 1
    while True:
        level = keep(level)
        support = F.col("freq").cast("double") / F.col("n_baskets").cast("double")
        counts = level.groupBy(group, "itemset").agg(F.count("*").alias("freq")).join(sized_broadcast(totals), group)
        found.append(freeze(counts.select(group, "n_baskets", "itemset", "freq", support.alias("support"))
                            .where((F.col("support") >= min_support) & (F.col("freq") >= least))))
        if found[-1].isEmpty():
            return reduce(DataFrame.union, found)
        frequent = sized_broadcast(found[-1].select(group, "itemset"))
        sets = (level.join(frequent, [group, "itemset"], "leftsemi").groupBy(group, key)
                .agg(F.array_sort(F.collect_list("itemset")).alias("_sets")))
        level = sets.select(group, key, F.explode(_wider(size)).alias("itemset"))
        size += 1


def _wider(size: int):
    """All sets of one item more that two of a basket's sets make, which differ in their last item only."""
    alike = lambda s, t: F.slice(s, 1, size - 1) == F.slice(t, 1, size - 1)
    return F.flatten(F.transform("_sets", lambda s, i: F.transform(
        F.filter(F.slice("_sets", i + 2, F.size("_sets")), lambda t: alike(s, t)),
        lambda t: F.concat(s, F.array(F.get(t, size - 1))))))


def rules_by_group(baskets: DataFrame, group: str, key: str, min_support: float = 0.01, min_confidence: float = 0.2,
                   least: int = 1) -> DataFrame:
    """Association rules with all twelve measures, mined separately in each group."""
    itemsets = itemsets_by_group(baskets, group, key, min_support, least)
    return rule_metrics(association_rules(itemsets, min_confidence, by=[group, "n_baskets"]), by=[group, "n_baskets"])
