"""Explanations for whole tables of baskets, and spot checks of the ranker."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.features import draw_hash
from basketry.operators.ranker import recommend_by_model
from basketry.operators.recommend import display_order, explain_recommendations, recommendation_status
from basketry.session import keep


def explain_saved_rules(baskets: DataFrame, rules: DataFrame, k: int = 5,
                        id_column: str = "basket_id") -> tuple[DataFrame, DataFrame]:
    """(explanations, status) for every basket from saved one-consequent rules.

    Explanations hold the k best firing rules per basket with rounded measures
    and a lift label; the status says whether any rule fires and whether any
    shown one has rounded lift above 1.
    """
    contexts = baskets.select(id_column, F.col("items").alias("context"))
    ranked = keep(display_order(rules))
    explanations = explain_recommendations(contexts, ranked, [id_column], k)
    status = recommendation_status(contexts, ranked, [id_column], k)
    return explanations, status


def sample_predictions(test: DataFrame, rules: DataFrame, vocab: DataFrame, model: PipelineModel,
                       draws: int = 5, k: int = 5, seed: int = 42) -> DataFrame:
    """The ranker's top k for a few test baskets drawn with replacement.

    Draw d picks the basket with the smallest hash of (seed, d, basket id),
    a uniform choice made in one aggregation pass; one-item baskets are
    skipped and the held-out item is chosen by another seeded hash.
    """
    picks = test.agg(*[
        F.min_by("basket_id", draw_hash(seed, F.lit("basket"), F.lit(d), F.col("basket_id"))).alias(f"d{d}")
        for d in range(1, draws + 1)
    ])
    chosen = picks.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("draw"), F.col(f"d{d}").alias("basket_id")) for d in range(1, draws + 1)
    ])).alias("p")).select("p.draw", "p.basket_id")
    drawn = F.broadcast(chosen).join(test, "basket_id").where(F.size("items") >= 2)
    pos = F.pmod(draw_hash(seed, F.lit("item"), F.col("draw"), F.col("basket_id")), F.size("items")) + 1
    cases = drawn.select("draw", "basket_id", F.element_at("items", pos.cast("int")).alias("held_out"), "items")
    cases = cases.select("draw", "basket_id", "held_out",
                         F.array_remove("items", F.col("held_out")).alias("context"))
    recs = recommend_by_model(cases, rules, vocab, model,
                              ["draw", "basket_id", "held_out"], k)
    return recs.select(F.col("draw").cast("int"), "basket_id", "held_out", "rank", "item", "score")
