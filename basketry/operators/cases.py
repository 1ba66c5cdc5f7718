"""Leave-one-out cases from one match of each whole basket.

Holding one item out of a basket leaves a context.  A rule fires for it if the
context has the whole antecedent and lacks the consequent.  Instead of matching
every context, each basket is matched once with the rules whose antecedent it
holds; for the case of item h, exactly those of them fire

* whose antecedent is without h, and
* whose consequent is outside the basket, or is h itself.

So joined rows grow with the baskets, not with their cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.containment import contained_rules

RULE_SCHEMA = "array<struct<antecedents:array<string>,lift:double,confidence:double,support:double,score:double>>"
MEASURES = ("lift", "confidence", "support", "score")


def basket_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """(basket_id, candidate, rules): per basket and consequent, the rules whose antecedent the basket holds.

    ``rules`` has antecedents, consequent, lift, confidence, support and score.
    """
    wide = baskets.where(F.size("items") >= 2).select("basket_id", "items")
    held = contained_rules(wide, rules.select("antecedents", "consequent", *MEASURES), ["basket_id"])
    return (held.groupBy("basket_id", F.col("consequent").alias("candidate"))
            .agg(F.collect_list(F.struct("antecedents", *MEASURES)).cast(RULE_SCHEMA).alias("rules")))


def fired_without(rules: Column, held_out: Column) -> Column:
    """Of the rules a basket holds, those that still fire once an item is held out."""
    return F.filter(rules, lambda r: ~F.array_contains(r["antecedents"], held_out))


def case_matches(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """(basket_id, held_out, context, context_size, matched): every case, with what its firing rules recommend.

    ``matched`` lists (candidate, rules) and is empty where no rule fires.
    """
    held = basket_rules(baskets, rules).groupBy("basket_id").agg(F.collect_list(F.struct("candidate", "rules")).alias("_held"))
    h = F.col("held_out")
    possible = F.filter("_held", lambda x: ~F.array_contains("items", x["candidate"]) | (x["candidate"] == h))
    firing = F.transform(possible, lambda x: F.struct(
        x["candidate"].alias("candidate"), fired_without(x["rules"], h).alias("rules")))
    none = F.array().cast(f"array<struct<candidate:string,rules:{RULE_SCHEMA}>>")
    return (baskets.where(F.size("items") >= 2).select("basket_id", "items").join(held, "basket_id", "left")
            .select("*", F.explode("items").alias("held_out"))
            .select("basket_id", "held_out", F.array_remove("items", h).alias("context"),
                    (F.size("items") - 1).alias("context_size"),
                    F.coalesce(F.filter(firing, lambda x: F.size(x["rules"]) > 0), none).alias("matched")))


def recommended(matched: Column, k: int) -> Column:
    """The first ``k`` candidates by their best rule's score; ties go to the smaller item."""
    best = F.transform(matched, lambda x: F.struct(
        (-F.array_max(F.transform(x["rules"], lambda r: r["score"]))).alias("order"), x["candidate"].alias("item")))
    return F.transform(F.slice(F.array_sort(best), 1, k), lambda x: x["item"])


def listed_scores(recommendations: str, model: str) -> list[Column]:
    """hit, apk and model of a case from its ranked array of recommended items."""
    place = F.array_position(recommendations, F.col("held_out"))
    return [F.when(place > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("hit"),
            F.when(place > 0, F.lit(1.0) / place).otherwise(F.lit(0.0)).alias("apk"), F.lit(model).alias("model")]
