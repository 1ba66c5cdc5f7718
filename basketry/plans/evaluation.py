"""Offline comparison of recommenders by leave-one-out on held-out baskets.

The baskets are split by id (the lowest ids train); rules and the popularity
pool are learned on the training part; every test basket of m >= 2 items gives
m cases (one item held out, the rest the context); each recommender proposes
up to k items per case, scored by hit and average precision at k.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.baskets import leave_one_out, popular_pool, split_parts, vocabulary
from basketry.operators.cases import case_matches, listed_scores, recommended
from basketry.operators.evaluate import CASE_KEYS, case_denominators, evaluation_summary, popularity_case_scores
from basketry.operators.features import training_examples
from basketry.operators.mining import association_rules, frequent_itemsets, rule_metrics
from basketry.operators.ranker import case_candidates, ranked_candidates, train_ranker
from basketry.operators.rules import recommendation_rules, top_rules_per_antecedent
from basketry.session import keep

MODELS = ("rules", "popularity")


@dataclass
class EvaluationSetup:
    """Everything learned from the training part, plus the test cases."""

    train: DataFrame
    test: DataFrame
    cases: DataFrame
    rules: DataFrame          # one consequent, positive, scored; no per-antecedent cap
    capped_rules: DataFrame   # the rules the recommender fires: best ``cap`` per antecedent
    pool: DataFrame           # one row: the ``pool_size`` most popular training items
    n_train: int


def prepare_evaluation(baskets: DataFrame, train_fraction: float = 0.8, min_support: float = 0.01,
                       min_confidence: float = 0.2, single_antecedent: bool = False, cap: int = 50,
                       pool_size: int = 30) -> EvaluationSetup:
    """Split, mine the training part, build the popularity pool and the test cases."""
    # Only the cleaned baskets are cached.  The split and the cases are cheap filters and explodes over
    # them, and reading them straight from that cache keeps its basket-id partitioning visible, so the
    # per-case aggregations downstream need no shuffle.
    baskets = keep(baskets)
    train, test = split_parts(baskets, train_fraction)
    n_train = train.count()
    itemsets = frequent_itemsets(train, min_support, n_baskets=n_train)
    mined = rule_metrics(association_rules(itemsets, min_confidence, one_item_consequents=True))
    rules = keep(recommendation_rules(mined, single_antecedent))
    capped = keep(top_rules_per_antecedent(rules, cap).drop("rank"))
    pool = keep(popular_pool(train, pool_size))
    cases = leave_one_out(test)
    return EvaluationSetup(train, test, cases, rules, capped, pool, n_train)


def rule_scores(setup: EvaluationSetup, k: int = 10) -> DataFrame:
    """Hit, apk and context size of the rule recommender for every case it answers; each basket is matched once."""
    recs = case_matches(setup.test, setup.capped_rules).select(*CASE_KEYS, recommended(F.col("matched"), k).alias("recs"))
    return recs.where(F.size("recs") > 0).select(*CASE_KEYS, *listed_scores("recs", "rules"))


def case_scores(setup: EvaluationSetup, k: int = 10) -> DataFrame:
    """Per answered case and model (rules, popularity): hit, apk and context size."""
    return rule_scores(setup, k).unionByName(popularity_case_scores(setup.cases, setup.pool, k))


def compare_rules_and_popularity(setup: EvaluationSetup, k: int = 10, count_unanswered: bool = False) -> DataFrame:
    """Per model: cases, hit rate, MAP at k, and both coverage ratios."""
    scores = keep(case_scores(setup, k))
    dens = case_denominators(setup.test).first()
    summary = evaluation_summary(scores, dens["all_cases"] if count_unanswered else None)
    return _with_coverage(summary, scores, dens, MODELS)


def _with_coverage(summary: DataFrame, scores: DataFrame, dens, models) -> DataFrame:
    spark = scores.sparkSession
    answered = scores.groupBy("model").agg(F.count(F.lit(1)).alias("_answered"))
    base = spark.createDataFrame([(m,) for m in models], "model string")
    joined = base.join(summary, "model", "left").join(answered, "model", "left")
    n = F.coalesce(F.col("_answered"), F.lit(0)).cast("double")

    def ratio(den: int):
        return F.lit(0.0) if not den else n / F.lit(float(den))

    return joined.select(
        "model",
        F.coalesce(F.col("n_cases"), F.lit(0)).cast("long").alias("n_cases"),
        F.coalesce(F.col("hit_rate"), F.lit(0.0)).alias("hit_rate"),
        F.coalesce(F.col("map_at_k"), F.lit(0.0)).alias("map_at_k"),
        ratio(dens["pair_slots"]).alias("coverage"),
        ratio(dens["all_cases"]).alias("case_coverage"),
    )


def fit_ranker(setup: EvaluationSetup, profile: DataFrame | None, num_neg: int = 3, seed: int = 42,
               max_iter: int = 100):
    """Build training examples from the training cases and fit the ranker.

    Returns (model, examples, train vocabulary).
    """
    vocab = keep(vocabulary(setup.train))
    examples = training_examples(setup.train, setup.rules, vocab, profile, num_neg, seed)
    return train_ranker(examples, seed, max_iter), examples, vocab


def ranker_scores(setup: EvaluationSetup, model, vocab: DataFrame, profile: DataFrame | None = None,
                  k: int = 10) -> DataFrame:
    """Hit, apk and context size of the ranker for every test case, and whether it recommended anything.

    ``profile`` gives candidates the time flags that the ranker was trained with.
    """
    ranked = ranked_candidates(case_candidates(setup.test, setup.rules), setup.rules, vocab, model,
                               ["basket_id", "held_out"], k, profile)
    items = ranked.select("basket_id", "held_out", F.size("context").alias("context_size"), F.col("recs.item").alias("recs"))
    return items.select(*CASE_KEYS, *listed_scores("recs", "dense"), (F.size("recs") > 0).alias("answered"))


def compare_recommenders(setup: EvaluationSetup, profile: DataFrame | None, k: int = 10, seed: int = 42,
                         max_iter: int = 100) -> DataFrame:
    """Rules, popularity and the learned ranker side by side.

    Rules and popularity are judged on the cases they answer; the ranker
    records every case (a case it cannot answer counts as a miss).
    """
    model, _, vocab = fit_ranker(setup, profile, seed=seed, max_iter=max_iter)
    dense = ranker_scores(setup, model, vocab, k=k)
    scores = keep(case_scores(setup, k).withColumn("answered", F.lit(True)).unionByName(dense))
    dens = case_denominators(setup.test).first()
    return _with_coverage(evaluation_summary(scores), scores.where("answered"), dens, ("dense",) + MODELS)


def ranker_by_profile(setup: EvaluationSetup, profile: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    """Every case's hit and apk under the ranker, scored with the items' time profile and without it.

    The ranker is trained with the profile.  Two rows per case, told apart by ``time_profile``.
    """
    model, _, vocab = fit_ranker(setup, profile, seed=seed)
    both = [ranker_scores(setup, model, vocab, given, k).withColumn("time_profile", F.lit(given is not None))
            for given in (profile, None)]
    return both[0].unionByName(both[1]).drop("answered")


__all__ = [
    "EvaluationSetup", "prepare_evaluation", "rule_scores", "case_scores", "compare_rules_and_popularity",
    "fit_ranker", "ranker_scores", "compare_recommenders", "ranker_by_profile", "popularity_case_scores",
]
