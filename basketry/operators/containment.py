"""Which rules a basket holds the whole antecedent of: a set-containment join in two equi-join forms.

*By the rarest item*: a basket meets a rule through the antecedent item that
fewest baskets hold, and the rest of the antecedent is checked on the joined
row.  An item on a tenth of all receipts is thus no join key, unless a rule has
no other item.

*By subsets*: a basket is spelled out into its subsets of the sizes that
antecedents have, each looked up as a whole.  Every joined row is a match, but a
wide basket has many subsets.

The form that makes fewer rows is chosen from counts of basket sizes and items.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import BROADCAST_ROW_LIMIT, freeze

FORMS = ("item", "subsets")


def contained_rules(baskets: DataFrame, rules: DataFrame, keys: list[str], column: str = "items",
                    form: str | None = None) -> DataFrame:
    """Every basket with every rule whose antecedent it holds: keys, basket and rule columns.

    ``rules`` has ``antecedents`` (sorted array) and any further columns; so has
    the basket's ``column``.  Each pair comes once.  ``form`` fixes one of ``FORMS``.
    """
    sizes = {row.size: row.n for row in rules.groupBy(F.size("antecedents").alias("size")).agg(F.count("*").alias("n")).collect()}
    fits = sum(sizes.values()) <= BROADCAST_ROW_LIMIT
    items = baskets.select(*keys, column, F.explode(column).alias("_item"))
    if set(sizes) <= {1} and form is None:
        keyed = rules.withColumn("_item", F.get("antecedents", 0))
        return items.join(F.broadcast(keyed) if fits else keyed, "_item").drop("_item")
    if form != "subsets":
        keyed = freeze(_by_rarest_item(rules, items))
        if form is None and _subset_rows(baskets, column, sizes) < _item_rows(keyed):
            form = "subsets"
    if form == "subsets":
        spelled = baskets.select(*keys, column, F.explode(_subsets(F.col(column), set(sizes))).alias("antecedents"))
        return spelled.join(F.broadcast(rules) if fits else rules, "antecedents")
    keyed = keyed.drop("_baskets")
    joined = items.join(F.broadcast(keyed) if fits else keyed, "_item").drop("_item")
    return joined.where(holds(F.col(column), F.col("antecedents")))


def holds(basket: Column, antecedents: Column) -> Column:
    """Whether the basket has every antecedent item, given that it has one of them."""
    return (F.size(antecedents) == 1) | (F.size(F.array_except(antecedents, basket)) == 0)


def _by_rarest_item(rules: DataFrame, items: DataFrame) -> DataFrame:
    """The rules with the antecedent item that fewest baskets hold, and how many do."""
    wanted = rules.select("antecedents", F.explode("antecedents").alias("_item")).distinct()
    held = items.groupBy("_item").agg(F.count("*").alias("_baskets"))
    rarest = (wanted.join(held, "_item", "left").groupBy("antecedents")
              .agg(F.min(F.struct(F.coalesce("_baskets", F.lit(0)).alias("_baskets"), "_item")).alias("_rarest")))
    return rules.join(rarest, "antecedents").select(*rules.columns, "_rarest._item", "_rarest._baskets")


def _item_rows(keyed: DataFrame) -> int:
    """The rows that the join by the rarest item makes before its check."""
    return keyed.agg(F.coalesce(F.sum("_baskets"), F.lit(0))).first()[0]


def _subset_rows(baskets: DataFrame, column: str, sizes: dict[int, int]) -> int:
    """The rows that baskets spelled out into subsets have."""
    widths = baskets.groupBy(F.size(column).alias("width")).agg(F.count("*").alias("n")).collect()
    return sum(row.n * comb(row.width, size) for row in widths if row.width > 0 for size in sizes if size > 0)


def _subsets(items: Column, sizes: set[int]) -> Column:
    """All subsets of the given sizes, each in the order of ``items``."""
    places = F.transform(items, lambda _, i: i)
    level = F.transform(items, lambda x, i: F.struct(i.alias("last"), F.array(x).alias("set")))
    found = []
    for size in range(1, max(sizes, default=1) + 1):
        if size in sizes:
            found.append(F.transform(level, lambda s: s["set"]))
        level = F.flatten(F.transform(level, lambda s: F.transform(
            F.filter(places, lambda j: j > s["last"]),
            lambda j: F.struct(j.alias("last"), F.concat(s["set"], F.array(F.get(items, j))).alias("set")))))
    return F.concat(*found) if found else F.array().cast("array<array<string>>")
