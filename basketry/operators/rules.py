"""Filters, scores, labels and rankings over rule tables.

Rule tables are small next to the baskets (their size follows the support
threshold, not the data volume), but nothing here assumes that: rankings use
windows partitioned by antecedent or the exact distributed global index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.measures import (CONFIDENCE_WEIGHT, LIFT_WEIGHT, MEASURE_COLUMNS, lift_label,
                                         rule_score)
from basketry.operators.ordering import with_global_index


def saved_rules(parsed: DataFrame) -> DataFrame:
    """Saved rules fit for use: NaN lift dropped and identical rows counted once."""
    return parsed.where(~F.isnan("lift")).dropDuplicates()


def single_consequent_rules(rules: DataFrame) -> DataFrame:
    """Rules with exactly one consequent item, exposed as the text ``consequent``."""
    return rules.where(F.size("consequents") == 1).withColumn("consequent", F.get("consequents", 0))


def single_antecedent_rules(rules: DataFrame) -> DataFrame:
    """Rules whose antecedent is one item, exposed as the text ``antecedent``."""
    return rules.where(F.size("antecedents") == 1).withColumn("antecedent", F.get("antecedents", 0))


def positive_rules(rules: DataFrame) -> DataFrame:
    """Rules with lift strictly above 1 (a lift of exactly 1 is dropped)."""
    return rules.where(F.col("lift") > F.lit(1.0))


def score_rules(rules: DataFrame, lift_weight: float = LIFT_WEIGHT,
                confidence_weight: float = CONFIDENCE_WEIGHT) -> DataFrame:
    """Add ``score = lift_weight * lift + confidence_weight * confidence``."""
    return rules.withColumn("score", rule_score("lift", "confidence", lift_weight, confidence_weight))


def label_rules(rules: DataFrame) -> DataFrame:
    """Add the lift label: strong above 1, weak from 0.9 to 1 inclusive, else not recommended."""
    return rules.withColumn("label", lift_label("lift"))


def rank_rules(rules: DataFrame) -> DataFrame:
    """Number rules 1.. by lift, then confidence, descending; ties by the item arrays."""
    others = [F.asc(m) for m in MEASURE_COLUMNS if m not in ("lift", "confidence") and m in rules.columns]
    ranked = with_global_index(
        rules,
        [F.desc("lift"), F.desc("confidence"), F.asc("antecedents"), F.asc("consequents"), *others],
        "rank",
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def recommendation_rules(rules: DataFrame, single_antecedent: bool = False,
                         lift_weight: float = LIFT_WEIGHT,
                         confidence_weight: float = CONFIDENCE_WEIGHT) -> DataFrame:
    """The rules a recommender may fire: one consequent, positive, scored.

    Returns ``antecedents, consequent, confidence, lift, support, score``; with
    ``single_antecedent`` only one-item antecedents remain.  Repeated
    (antecedent, consequent) pairs keep their best score.
    """
    one = single_consequent_rules(rules)
    if single_antecedent:
        one = one.where(F.size("antecedents") == 1)
    scored = score_rules(positive_rules(one), lift_weight, confidence_weight)
    best = Window.partitionBy("antecedents", "consequent").orderBy(
        F.desc("score"), F.desc("lift"), F.desc("confidence"), F.desc("support"))
    return (
        scored.select("antecedents", "consequent", "confidence", "lift", "support", "score")
        .withColumn("_n", F.row_number().over(best)).where(F.col("_n") == 1).drop("_n")
    )


def top_rules_per_antecedent(scored: DataFrame, n: int = 50) -> DataFrame:
    """Per antecedent, the ``n`` best consequents by score, ties by smaller consequent.

    Returns the input columns plus ``rank`` 1..n within the antecedent.  The
    window is partitioned by antecedent, and Spark applies the limit per
    partition before the shuffle (window group limit).
    """
    w = Window.partitionBy("antecedents").orderBy(F.desc("score"), F.asc("consequent"))
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
