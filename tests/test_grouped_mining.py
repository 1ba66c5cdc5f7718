"""Rules mined in many groups at once, against mining each café's receipts by brute force."""

from __future__ import annotations

import itertools
import random

import pytest

from basketry.operators.grouped_mining import itemsets_by_group
from basketry.plans.mining import rules_by_cafe
from basketry.sources.readers import TILL_LINE_SCHEMA

ITEMS = ["Bread", "Cake", "Coffee", "Scone", "Tea", "Toast", "Jam"]
CAFES = ["Harbour", " harbour\t", "HILL", "hill", "", None, "Tiny"]  # made-up names, some of them unusable


@pytest.fixture(scope="module")
def receipts():
    rng = random.Random(4)
    found = {i: (set(rng.sample(ITEMS, rng.randint(1, 6))), rng.choice(CAFES[:6])) for i in range(200)}
    return found | {900 + i: ({"Cake", "Tea"}, "Tiny") for i in range(4)}


def _itemsets(baskets, share, least):
    for size in range(1, len(ITEMS) + 1):
        for items in itertools.combinations(ITEMS, size):
            items = tuple(sorted(items))
            n = sum(set(items) <= b for b in baskets)
            if n / len(baskets) >= share and n >= least:
                yield items, n / len(baskets)


def test_rules_of_each_cafe(spark, receipts):
    lines = [(i * 10 + k, i, f" {item}", None, None, None) for i, (b, _) in receipts.items() for k, item in enumerate(b)]
    cafes = [(i, name) for i, (_, name) in receipts.items()] + [(1, receipts[1][1]), (5000, "hill")]
    got = rules_by_cafe(spark.createDataFrame(lines + lines[:9], TILL_LINE_SCHEMA),
                        spark.createDataFrame(cafes, "transaction long, cafe string"), 0.2, 0.5)
    want = set()
    for cafe in ("harbour", "hill", "tiny"):
        baskets = [b for b, name in receipts.values() if name and name.strip().lower() == cafe]
        support = dict(_itemsets(baskets, 0.2, 5))
        for items, s in support.items():
            for k in range(1, len(items)):
                for a in itertools.combinations(items, k):
                    c = tuple(x for x in items if x not in a)
                    if s / support[a] >= 0.5:
                        want.add((cafe, len(baskets), a, c, s, s / support[a] / support[c]))
    assert len(want) > 20 and not any(w[0] == "tiny" for w in want)
    assert {(r.cafe, r.n_baskets, tuple(r.antecedents), tuple(r.consequents), r.support, r.lift) for r in got.collect()} == want


def test_no_baskets_have_no_itemsets(spark):
    empty = spark.createDataFrame([], "cafe string, transaction_id long, items array<string>")
    assert itemsets_by_group(empty, "cafe", "transaction_id").count() == 0
