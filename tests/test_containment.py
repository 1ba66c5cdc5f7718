"""Matching each basket once gives what matching every leave-one-out context gives."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from basketry.operators import baskets as B
from basketry.operators import mining as M
from basketry.operators.containment import contained_rules
from basketry.plans import evaluation as EV

ITEMS = [f"item{i:03d}" for i in range(130)]
KEYS = ["basket_id", "held_out"]


@pytest.fixture(scope="module")
def setup(spark):
    # Made-up baskets: one item is in most, some pairs go together, and one basket is very wide.
    rng = random.Random(5)
    rows = [(1, []), (2, None), (3, ITEMS[:1])]
    for basket_id in range(4, 500):
        basket = set(rng.sample(ITEMS[:12], rng.randint(1, 5))) | ({ITEMS[0]} if rng.random() < 0.7 else set())
        rows.append((basket_id, sorted(basket | ({ITEMS[3]} if {ITEMS[1], ITEMS[2]} & basket else set()))))
    rows.append((500, ITEMS[:100]))
    baskets = B.canonical_baskets(spark.createDataFrame(rows, "basket_id long, items array<string>"))
    return EV.prepare_evaluation(baskets, 0.6, 0.03, 0.2)


def _rows(df, columns):
    return sorted(tuple(round(v, 12) if isinstance(v, float) else v for v in r) for r in df.select(*columns).collect())


def test_both_forms_find_every_antecedent(spark):
    rng = random.Random(2)
    baskets = [(i, sorted(rng.sample("abcdefgh", rng.randint(0, 8)))) for i in range(80)]
    rules = [(sorted(rng.sample("abcdefghz", rng.randint(1, 4))), n) for n in range(60)]
    frame = spark.createDataFrame(baskets, "basket_id long, items array<string>")
    want = sorted((i, n) for i, b in baskets for a, n in rules if set(a) <= set(b))
    for form in ("item", "subsets", None):
        got = contained_rules(frame, spark.createDataFrame(rules, "antecedents array<string>, n long"), ["basket_id"], form=form)
        assert sorted((r.basket_id, r.n) for r in got.collect()) == want


def test_a_frequent_item_is_no_key_where_a_rarer_one_is(spark):
    baskets = spark.createDataFrame([(i, ["a", "b"] if i < 3 else ["a"]) for i in range(50)], "basket_id long, items array<string>")
    rules = spark.createDataFrame([(["a", "b"],)], "antecedents array<string>")
    joined = contained_rules(baskets, rules, ["basket_id"], form="item")
    assert joined.count() == 3
    from basketry.operators.containment import _by_rarest_item
    keyed = _by_rarest_item(rules, baskets.select(F.explode("items").alias("_item"))).first()
    assert (keyed["_item"], keyed["_baskets"]) == ("b", 3)


def test_given_itemsets_are_counted_however_rare(spark):
    rng = random.Random(9)
    baskets = [(i, sorted(rng.sample("abcdefgh", rng.randint(0, 8)))) for i in range(60)]
    sets = [sorted(rng.sample("abcdefghz", rng.randint(1, 5))) for _ in range(40)]
    frame = spark.createDataFrame(baskets, "basket_id long, items array<string>")
    counts = M.itemset_counts(frame, spark.createDataFrame([(s,) for s in sets], "itemset array<string>"), ["basket_id"])
    got = {tuple(r.itemset): r.basket_count for r in counts.collect()}
    assert got == {tuple(s): sum(set(s) <= set(b) for _, b in baskets) for s in sets}


def test_saved_rules_are_measured_anew(spark):
    nan = float("nan")
    rules = [(["a"], ["b"], 0.5, 2.0), (["a"], ["b"], nan, 3.0), (["a", "c"], ["b", "d"], None, nan), (["z"], ["a"], 0.1, 1.0)]
    baskets = [(1, ["a", "b"]), (2, ["a"]), (3, []), (4, ["a", "b", "c", "d"])]
    got = M.remeasure_rules(spark.createDataFrame(rules, "antecedents array<string>, consequents array<string>, confidence double, lift double"),
                            spark.createDataFrame(baskets, "basket_id long, items array<string>"), ["basket_id"])
    assert {tuple(r.antecedents): tuple(r)[2:] for r in got.collect()} == {
        ("a",): (0.5, 3.0, 2, 0.5, 2 / 3, (2 / 3) / 0.5), ("a", "c"): (None, None, 1, 0.25, 1.0, 4.0), ("z",): (0.1, 1.0, 0, 0.0, None, None)}
