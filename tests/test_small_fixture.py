"""Hand-checkable, made-up baskets: mining, rules, recommenders and evaluation.

Eleven baskets; with support 0.25 and confidence 0.5 the first eight train.
Every expected number below was worked out by hand.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from basketry.operators import baskets as B
from basketry.operators import mining as M
from basketry.operators import rules as RU

BASKETS = [
    (1, ["Cake", "Coffee"]), (2, ["Cake", "Coffee", "Tea"]), (3, ["Bread", "Coffee"]), (4, ["Bread"]),
    (5, ["Cake", "Coffee", "Tea"]), (6, ["Bread", "Jam"]), (7, ["Bread", "Coffee"]), (8, ["Tea"]),
    (9, ["Cake", "Coffee", "Tea"]), (10, ["Bread", "Scone"]), (11, ["Coffee"]),
]


@pytest.fixture(scope="module")
def baskets(spark):
    return spark.createDataFrame(BASKETS, "basket_id long, items array<string>")


@pytest.fixture(scope="module")
def split(baskets):
    return B.split_parts(baskets, 0.8)


@pytest.fixture(scope="module")
def mined(split):
    train, _ = split
    itemsets, rules = M.mine_rules(train, 0.25, 0.5)
    return itemsets, rules


def test_split_is_by_id(split):
    train, test = split
    assert sorted(r.basket_id for r in train.collect()) == list(range(1, 9))
    assert sorted(r.basket_id for r in test.collect()) == [9, 10, 11]


def test_popularity(split):
    train, _ = split
    counts = {r.item: r.basket_count for r in B.item_popularity(train).collect()}
    assert counts == {"Coffee": 5, "Bread": 4, "Cake": 3, "Tea": 3, "Jam": 1}
    top = [r.item for r in B.top_popular_items(train, 3).orderBy("rank").collect()]
    assert top == ["Coffee", "Bread", "Cake"]


def test_itemsets_and_rules(mined):
    itemsets, rules = mined
    assert itemsets.count() == 9
    assert rules.count() == 11
    one = RU.single_consequent_rules(rules)
    assert one.count() == 9
    assert RU.positive_rules(one).count() == 8
    multi = {(tuple(r.antecedents), tuple(r.consequents)) for r in rules.where(F.size("consequents") == 2).collect()}
    assert multi == {(("Cake",), ("Coffee", "Tea")), (("Tea",), ("Cake", "Coffee"))}


def test_rule_edges(mined):
    _, rules = mined
    by = {(tuple(r.antecedents), tuple(r.consequents)): r for r in rules.collect()}
    bread_coffee = by[(("Bread",), ("Coffee",))]
    assert bread_coffee.confidence == 0.5
    cake_coffee = by[(("Cake",), ("Coffee",))]
    assert cake_coffee.confidence == 1.0 and math.isinf(cake_coffee.conviction)


def test_no_rules_gives_typed_empty_frames(spark, split):
    train, _ = split
    itemsets, rules = M.mine_rules(train, 0.99, 0.99)
    assert itemsets.count() == 0 and rules.count() == 0
    assert "conviction" in rules.columns
