"""Edge cases of cleaning, parsing, thresholds, labels and file round trips."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from basketry.functions.measures import NOT_RECOMMENDED_LABEL, STRONG_LABEL, WEAK_LABEL, lift_label
from basketry.functions.text import parse_collection_literal, strip_outer
from basketry.operators import baskets as B
from basketry.operators import mining as M
from basketry.operators import recommend as P
from basketry.operators.ordering import kth_smallest, with_global_index
from basketry.sources import readers as IO


def test_strip_keeps_case_and_inner_spaces(spark):
    df = spark.createDataFrame([("\tTea ",), ("tea",), (" Hot  Chocolate ",), (None,), ("\t",)], "s string")
    assert [r[0] for r in df.select(strip_outer("s")).collect()] == ["Tea", "tea", "Hot  Chocolate", None, ""]


def test_baskets_from_lines(spark):
    # Made-up till lines with padded, blank, missing and repeated entries.
    lines = spark.createDataFrame([
        (1, 10, "Tea", None, None, None), (2, 10, "Tea\t", None, None, None), (3, 10, "tea", None, None, None),
        (4, None, "Cake", None, None, None), (5, 11, " ", None, None, None), (6, 11, None, None, None, None),
        (7, 12, "NONE", None, None, None), (7, 12, "NONE", None, None, None),
    ], IO.TILL_LINE_SCHEMA)
    got = {r.transaction_id: r.items for r in B.build_baskets(lines).collect()}
    assert got == {10: ["Tea", "tea"], 12: ["NONE"]}


def test_collection_literals(spark):
    # Made-up cells in the shapes saved lists take, plus junk.
    cells = ["['Cake', 'Tea']", "('A',)", "{'A', 'B'}", "'A'", '["Ella\'s", \'b, c\']', "[]", "set()",
             "garbage", "None", "['Scone'", "nan", None, r"['it\'s', 'back\\slash']"]
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    got = [r[0] for r in df.select(parse_collection_literal("s")).collect()]
    assert got == [["Cake", "Tea"], ["A"], ["A", "B"], ["A"], ["Ella's", "b, c"], [], [],
                   None, None, None, None, None, ["it's", "back\\slash"]]


def test_rule_sides_drop_unreadable_rows(spark):
    # Made-up saved rules, some deliberately unreadable.
    raw = spark.createDataFrame(
        [("('A',)", "{'B'}", *[0.5] * 12), ("garbage", "('B',)", *[0.5] * 12), ("'A'", "()", *[0.5] * 12),
         ("[' A ', 'C']", "'B'", *[0.5] * 12)],
        IO.RULE_TEXT_SCHEMA)
    got = [(r.antecedents, r.consequents) for r in IO.parse_rule_texts(raw).collect()]
    assert got == [(["A"], ["B"]), (["A", "C"], ["B"])]


def test_support_bound_is_exact(spark):
    rows = [(i, ["X", "Y"] if i < 7 else ["Y"]) for i in range(100)]
    baskets = spark.createDataFrame(rows, "basket_id long, items array<string>")
    sets = {tuple(r.itemset): r.freq for r in M.frequent_itemsets(baskets, 0.07).collect()}
    assert sets[("X",)] == 7 and sets[("X", "Y")] == 7


def test_consequent_in_every_basket(spark):
    baskets = spark.createDataFrame([(1, ["A", "B"]), (2, ["B"]), (3, ["A", "B"])],
                                    "basket_id long, items array<string>")
    _, rules = M.mine_rules(baskets, 0.1, 0.1)
    row = rules.where(F.col("consequents") == F.array(F.lit("B"))).first()
    assert row.certainty == 0.0 and row.lift == 1.0


def test_lift_labels_and_status(spark):
    df = spark.createDataFrame([(0.9,), (1.0,), (1.0004,), (0.5,)], "lift double")
    assert [r[0] for r in df.select(lift_label("lift")).collect()] == [
        WEAK_LABEL, WEAK_LABEL, STRONG_LABEL, NOT_RECOMMENDED_LABEL]
    rules = spark.createDataFrame([(["A"], "B", 0.5, 1.0004)], "antecedents array<string>, consequent string, "
                                                             "confidence double, lift double")
    contexts = spark.createDataFrame([(1, ["A"]), (2, ["Z"]), (3, [])], "basket_id long, context array<string>")
    got = {r.basket_id: (r.status, r.n_matched)
           for r in P.recommendation_status(contexts, rules, ["basket_id"]).collect()}
    assert got == {1: ("none_strong", 1), 2: ("no_rules", 0), 3: ("no_rules", 0)}


def test_whole_vocabulary_context_gets_no_popularity(spark):
    pool = spark.createDataFrame([(["A", "B"],)], "pool array<string>")
    contexts = spark.createDataFrame([(1, ["A", "B"])], "basket_id long, context array<string>")
    assert P.recommend_by_popularity(contexts, pool, ["basket_id"]).count() == 0


def test_order_statistics(spark):
    values = [5, 3, 99, 7, 1, 1 << 40, 42, 8]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(3)
    ordered = sorted(values)
    for k in (1, 4, len(values)):
        assert kth_smallest(df, "v", k, buckets=2, final_rows=1) == ordered[k - 1]
    indexed = with_global_index(df, [F.asc("v")], "i")
    assert [r.v for r in indexed.orderBy("i").collect()] == ordered
    assert [r.i for r in indexed.orderBy("i").collect()] == list(range(1, len(values) + 1))
