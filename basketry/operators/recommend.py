"""Rule matching and the rule, popularity and explanation recommenders.

A rule fires for a basket (or a leave-one-out context) when its whole antecedent
is in it and its consequent is not.  Which antecedents a basket holds is found by
the equi-joins of :mod:`~basketry.operators.containment`; no nested loop appears
in the plan.

All recommenders share one output shape: the context keys, ``rank`` 1..k,
``item`` and (where defined) ``score``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.measures import lift_label
from basketry.operators.containment import contained_rules
from basketry.operators.joins import sized_broadcast
from basketry.operators.ordering import with_global_index
from basketry.session import freeze


def match_rules(contexts: DataFrame, rules: DataFrame, keys: list[str],
                context_column: str = "context") -> DataFrame:
    """Pair each context with every rule whose antecedent it holds and consequent it lacks.

    ``rules`` needs ``antecedents`` (sorted array) and ``consequent``; all its
    other columns ride along.  Returns the key columns, the context and the
    rule columns, one row per firing pair.
    """
    held = contained_rules(contexts, rules, keys, context_column)
    return held.where(~F.array_contains(F.col(context_column), F.col("consequent")))


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    """Keep the first ``k`` rows per key in the given order and number them ``rank``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def recommend_by_rules(contexts: DataFrame, rules: DataFrame, keys: list[str], k: int = 10,
                       context_column: str = "context") -> DataFrame:
    """Top-k consequents per context, each scored by its best firing rule.

    ``rules`` carries ``antecedents, consequent, score`` (already filtered and
    capped by the caller).  Ties go to the smaller item.  A context that fires
    no rule gets no rows.
    """
    fired = match_rules(contexts, rules.select("antecedents", "consequent", "score"), keys, context_column)
    best = fired.groupBy(*keys, F.col("consequent").alias("item")).agg(F.max("score").alias("score"))
    ranked = top_k(best, keys, [F.desc("score"), F.asc("item")], k)
    return ranked.select(*keys, "rank", "item", "score")


def popularity_candidates(contexts: DataFrame, pool: DataFrame | None, k: int = 10,
                          context_column: str = "context") -> DataFrame:
    """Add ``recs``: the ordered popularity pool minus the context, cut to k.

    ``pool`` is the one-row frame of ``popular_pool``: a bounded broadcast, so
    this is a narrow, shuffle-free operation on the contexts.  Without it, every
    context brings a ``pool`` of its own.
    """
    ctx = F.col(context_column)
    joined = contexts if pool is None else contexts.crossJoin(F.broadcast(pool))
    return joined.withColumn(
        "recs", F.slice(F.filter("pool", lambda x: ~F.array_contains(ctx, x)), 1, k)
    ).drop("pool")


def recommend_by_popularity(contexts: DataFrame, pool: DataFrame, keys: list[str], k: int = 10,
                            context_column: str = "context") -> DataFrame:
    """The most popular items not in each context, first k, as ranked rows."""
    recs = popularity_candidates(contexts, pool, k, context_column)
    return recs.select(*keys, F.posexplode("recs").alias("pos", "item")).select(
        *keys, (F.col("pos") + 1).cast("int").alias("rank"), "item"
    )


def display_order(rules: DataFrame) -> DataFrame:
    """Number one-consequent rules 1.. in display order as ``rule_rank``.

    Display order is lift, then confidence, both descending with missing values
    last; ties go to the smaller antecedent, then consequent.  The rule table is
    small next to the baskets, and the exact distributed index keeps even a
    large one out of a single task.  The result is checkpointed, so ranks never
    change when a task is recomputed.
    """
    if "rule_rank" in rules.columns:
        return rules
    order = [F.asc(F.col("lift").isNull()), F.asc(-F.col("lift")),
             F.asc(F.col("confidence").isNull()), F.asc(-F.col("confidence")),
             F.asc("antecedents"), F.asc("consequent")]
    ranked = with_global_index(rules.select("antecedents", "consequent", "confidence", "lift"), order, "rule_rank")
    return ranked.withColumn("rule_rank", F.col("rule_rank").cast("long"))


SPARE_RULES = 8  # a short list of an antecedent's rules holds so many more than are wanted


def _held_antecedents(contexts: DataFrame, ranked: DataFrame, keys: list[str], context_column: str,
                      k: int | None = None) -> DataFrame:
    """Each context with every antecedent it holds, and the rules of that antecedent that fire, best first.

    ``_firing`` lists (rule_rank, lift, consequent), with ``k`` only the first k.
    A context meets an antecedent once, however many rules share it, so the rows
    grow with the antecedents it holds and not with the rules that fire.
    """
    every = F.array_sort(F.collect_list(F.struct("rule_rank", "lift", "consequent")))
    lists = freeze(ranked.groupBy("antecedents").agg(F.min("rule_rank").alias("_no"), every.alias("_rules")))
    ctx = F.col(context_column)
    # The lists are joined last: a row that turns out to lack an antecedent never carries one.
    held = contained_rules(contexts.select(*keys, ctx), lists.select("antecedents", "_no"), keys, context_column)

    firing = F.filter("_rules", lambda r: ~F.array_contains(ctx, r["consequent"]))
    if k is None:
        return held.join(sized_broadcast(lists), "_no").select(*keys, firing.alias("_firing"))
    # Nearly always the start of a list has k firing rules; only where it has not is the whole list fetched.
    size = max(k, 0) + SPARE_RULES
    short = lists.select("_no", F.slice("_rules", 1, size).alias("_rules"), (F.size("_rules") > size).alias("_cut"))
    tried = held.join(sized_broadcast(short), "_no").select(*keys, ctx, "_no", "_cut", firing.alias("_found"))
    tried = tried.withColumn("_more", F.when(F.col("_cut") & (F.size("_found") < k), F.col("_no")))
    whole = lists.select(F.col("_no").alias("_more"), "_rules")
    found = F.when(F.col("_more").isNull(), F.col("_found")).otherwise(firing)
    return tried.join(sized_broadcast(whole), "_more", "left").select(*keys, F.slice(found, 1, max(k, 0)).alias("_firing"))


def _matched_rules(contexts: DataFrame, rules: DataFrame, keys: list[str], context_column: str) -> DataFrame:
    """(keys, _n): numbers that add up to the rules that fire for a context, if it holds any antecedent.

    All rules of an antecedent that it holds count, less those whose consequent it holds as well.
    """
    lists = freeze(rules.groupBy("antecedents").agg(F.min("rule_rank").alias("_no")))
    every = rules.join(lists, "antecedents")
    signed = freeze(every.groupBy("_no").agg(F.lit(None).cast("string").alias("_item"), F.count("*").alias("_n")).unionByName(
        every.groupBy("_no", F.col("consequent").alias("_item")).agg((-F.count("*")).alias("_n"))))
    held = contained_rules(contexts.select(*keys, context_column), lists, keys, context_column)
    items = held.select(*keys, F.col("_no").alias("_held"), F.explode(
        F.concat(F.array(F.lit(None).cast("string")), context_column)).alias("_own"))
    found = (F.col("_held") == F.col("_no")) & F.col("_own").eqNullSafe(F.col("_item"))
    return items.join(sized_broadcast(signed), found).select(*keys, "_n")


def explain_recommendations(contexts: DataFrame, rules: DataFrame, keys: list[str], k: int = 5,
                            context_column: str = "context") -> DataFrame:
    """Per context, the k best firing one-consequent rules with rounded measures and a label.

    Rules rank by lift, then confidence, descending; ties by the smaller
    antecedent, then consequent.  A consequent may appear more than once.
    The label reads the unrounded lift.
    """
    ranked = display_order(rules)
    # Of each antecedent's rules only the first k can be among the first k of all.
    held = _held_antecedents(contexts, ranked, keys, context_column, k).select(*keys, F.col("_firing.rule_rank").alias("_best"))
    shown = held.groupBy(*keys).agg(F.slice(F.array_sort(F.flatten(F.collect_list("_best"))), 1, max(k, 0)).alias("_shown"))
    rows = shown.select(*keys, F.posexplode("_shown").alias("_pos", "rule_rank"))
    # Rounded and labelled once for each rule, not for each row that shows it.
    texts = freeze(ranked.select(
        "rule_rank", F.array_join("antecedents", " + ").alias("antecedent"), "consequent",
        F.round("confidence", 3).alias("confidence"), F.round("lift", 3).alias("lift"), lift_label("lift").alias("label")))
    return rows.join(sized_broadcast(texts), "rule_rank").select(
        *keys, (F.col("_pos") + 1).cast("int").alias("rank"), "antecedent", "consequent", "confidence", "lift", "label")


def recommendation_status(contexts: DataFrame, rules: DataFrame, keys: list[str], k: int = 5,
                          context_column: str = "context") -> DataFrame:
    """Per context: ``no_rules``, ``none_strong`` or ``recommended``, and ``n_matched``.

    ``n_matched`` counts every firing rule.  The status looks only at the k
    rules an explanation would show, and at their lift rounded to 3 places.
    """
    # Shown rules come in falling lift, so the first one shown has the highest lift of them.
    ranked, first = display_order(rules), F.get("_firing", 0)
    no_lift = [F.lit(None).cast("long").alias("_rank"), F.lit(None).cast("double").alias("_lift")]
    best = _held_antecedents(contexts, ranked, keys, context_column, 1).select(
        *keys, F.lit(0).cast("long").alias("_n"), first["rule_rank"].alias("_rank"), first["lift"].alias("_lift"))
    matched = _matched_rules(contexts, ranked, keys, context_column).select(*keys, "_n", *no_lift)
    # A row for every context, as one that holds no antecedent has a status too.
    every = contexts.select(*keys, F.lit(0).cast("long").alias("_n"), *no_lift)
    per = best.unionByName(matched).unionByName(every).groupBy(*keys).agg(
        F.sum("_n").alias("n_matched"), F.min_by("_lift", "_rank").alias("_top_lift"))
    strong = F.lit(False) if k <= 0 else F.coalesce(F.round("_top_lift", 3) > F.lit(1.0), F.lit(False))
    status = (F.when(F.col("n_matched") == 0, "no_rules")
              .when(strong, "recommended").otherwise("none_strong"))
    return per.select(*keys, status.alias("status"), "n_matched")
