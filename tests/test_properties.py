"""Properties on random small baskets: mining and matching equal brute force."""

from __future__ import annotations

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketry.operators import mining as M
from basketry.operators import recommend as P

ITEMS = ["A", "B", "C", "D", "E"]
baskets_strategy = st.lists(st.sets(st.sampled_from(ITEMS), max_size=5), min_size=1, max_size=25)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, baskets):
    return spark.createDataFrame([(i, sorted(b)) for i, b in enumerate(baskets)], "basket_id long, items array<string>")


def _count(baskets, itemset):
    return sum(1 for b in baskets if set(itemset) <= b)


@SETTINGS
@given(baskets=baskets_strategy, min_support=st.sampled_from([0.1, 0.2, 0.35]))
def test_itemsets_equal_brute_force(spark, baskets, min_support):
    n = len(baskets)
    want = {(c, _count(baskets, c)) for m in range(1, len(ITEMS) + 1) for c in itertools.combinations(ITEMS, m)
            if _count(baskets, c) / n >= min_support}
    got = {(tuple(r.itemset), r.freq) for r in M.frequent_itemsets(_frame(spark, baskets), min_support).collect()}
    assert got == want


@SETTINGS
@given(baskets=baskets_strategy)
def test_rules_equal_brute_force(spark, baskets):
    n, min_support, min_conf = len(baskets), 0.15, 0.3
    want = set()
    for m in range(2, len(ITEMS) + 1):
        for itemset in itertools.combinations(ITEMS, m):
            s = _count(baskets, itemset) / n
            if s < min_support:
                continue
            for k in range(1, m):
                for ante in itertools.combinations(itemset, k):
                    a = _count(baskets, ante) / n
                    if s / a >= min_conf:
                        cons = tuple(x for x in itemset if x not in ante)
                        want.add((ante, cons, round(s, 12), round(s / a, 12)))
    _, rules = M.mine_rules(_frame(spark, baskets), min_support, min_conf)
    got = {(tuple(r.antecedents), tuple(r.consequents), round(r.support, 12), round(r.confidence, 12))
           for r in rules.collect()}
    assert got == want


@SETTINGS
@given(baskets=baskets_strategy,
       rules=st.lists(st.tuples(st.sets(st.sampled_from(ITEMS), min_size=1, max_size=3), st.sampled_from(ITEMS)),
                      min_size=1, max_size=12))
def test_rule_match_equals_nested_loop(spark, baskets, rules):
    rule_rows = [(sorted(a), c) for a, c in rules if c not in a]
    if not rule_rows:
        return
    rule_df = spark.createDataFrame(rule_rows, "antecedents array<string>, consequent string")
    contexts = _frame(spark, baskets).withColumnRenamed("items", "context")
    got = sorted((r.basket_id, tuple(r.antecedents), r.consequent)
                 for r in P.match_rules(contexts, rule_df, ["basket_id"]).collect())
    want = sorted((i, tuple(a), c) for i, b in enumerate(baskets) for a, c in rule_rows
                  if set(a) <= b and c not in b)
    assert got == want
