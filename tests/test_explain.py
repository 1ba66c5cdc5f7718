"""Explanations and status when many rules share an antecedent."""

from __future__ import annotations

from basketry.operators import recommend as P

# Made-up rules: one hundred for the same antecedent, and one for a pair.
RULES = [(["bun"], f"extra{i:03d}", 0.5, 200.0 - i) for i in range(100)] + [(["bun", "tea"], "jam", 0.9, 150.5)]
BASKETS = [(1, ["bun"]), (2, ["bun", "extra000", "tea"]), (3, ["tea"]), (4, [])]


def _frames(spark):
    return (spark.createDataFrame(BASKETS, "basket_id long, context array<string>"),
            spark.createDataFrame(RULES, "antecedents array<string>, consequent string, confidence double, lift double"))


def test_a_basket_meets_an_antecedent_once_however_many_rules_share_it(spark):
    contexts, rules = _frames(spark)
    held = P._held_antecedents(contexts, P.display_order(rules), ["basket_id"], "context")
    assert sorted((r.basket_id, len(r._firing)) for r in held.collect()) == [(1, 100), (2, 1), (2, 99)]


def test_the_best_rules_of_all_antecedents_are_shown(spark):
    contexts, rules = _frames(spark)
    shown = {}
    for r in P.explain_recommendations(contexts, rules, ["basket_id"], 60).orderBy("basket_id", "rank").collect():
        shown.setdefault(r.basket_id, []).append(r.consequent)
    assert shown[1] == [f"extra{i:03d}" for i in range(60)]
    assert shown[2] == [f"extra{i:03d}" for i in range(1, 50)] + ["jam"] + [f"extra{i:03d}" for i in range(50, 60)]
    assert set(shown) == {1, 2}


def test_status_counts_every_firing_rule_and_keeps_baskets_without_any(spark):
    contexts, rules = _frames(spark)
    got = {r.basket_id: (r.status, r.n_matched) for r in P.recommendation_status(contexts, rules, ["basket_id"]).collect()}
    assert got == {1: ("recommended", 100), 2: ("recommended", 100), 3: ("no_rules", 0), 4: ("no_rules", 0)}


def test_only_the_first_firing_rules_travel_with_a_basket_however_many_are_silent(spark):
    _, rules = _frames(spark)
    wide = ["bun"] + [f"extra{i:03d}" for i in range(20)]  # silences more rules than a short list holds
    contexts = spark.createDataFrame([(1, ["bun"]), (2, wide)], "basket_id long, context array<string>")
    held = P._held_antecedents(contexts, P.display_order(rules), ["basket_id"], "context", 3)
    assert {r.basket_id: [x.consequent for x in r._firing] for r in held.collect()} == {
        1: ["extra000", "extra001", "extra002"], 2: ["extra020", "extra021", "extra022"]}


def test_status_counts_repeated_rules_and_leaves_out_silent_ones(spark):
    # Made-up rules: the first pair is saved twice, with different measures.
    rules = spark.createDataFrame([(["bun"], "jam", 0.5, 3.0), (["bun"], "jam", 0.4, 2.0), (["bun"], "tea", 0.4, 0.9)],
                                  "antecedents array<string>, consequent string, confidence double, lift double")
    contexts = spark.createDataFrame([(1, ["bun"]), (2, ["bun", "jam"]), (3, ["bun", "jam", "tea"])],
                                     "basket_id long, context array<string>")
    got = {r.basket_id: (r.status, r.n_matched) for r in P.recommendation_status(contexts, rules, ["basket_id"]).collect()}
    assert got == {1: ("recommended", 3), 2: ("none_strong", 1), 3: ("no_rules", 0)}
