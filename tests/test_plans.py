"""Steps over all rows stay compiled code that neither sorts nor moves rows without need."""

from __future__ import annotations

import re
from basketry.operators import baskets as B
from basketry.operators.quarantine import line_faults
from basketry.plans import mining
from basketry.sources.readers import TILL_LINE_SCHEMA

# Made-up till lines: padded and plain names of one item, a blank one, a missing receipt and an impossible date.
LINES = [(1, 10, "Tea", "06-01-2025 07:03", "morning", "weekday"), (2, 10, " Tea", "06-01-2025 07:03:59", "night", None),
         (3, None, "Cake", "31-02-2025 07:03", "night", "weekend"), (4, 11, "\t", None, " ", "weekend")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_time_profile_hashes_lines_instead_of_sorting_them(spark):
    profile = B.item_time_profile(spark.createDataFrame(LINES, TILL_LINE_SCHEMA))
    assert re.findall(r"(\w+Aggregate)", _plan(profile))[-1] == "HashAggregate"
    assert sorted(tuple(r) for r in profile.collect()) == [("Cake", "night", "weekend"), ("Tea", "night", None)]


def test_faults_are_looked_up(spark):
    found = line_faults(spark.createDataFrame(LINES, TILL_LINE_SCHEMA))
    assert "lambda" not in _plan(found)
    assert {r.line_no: (r.faults, r.usable) for r in found.collect()} == {
        1: ([], True), 2: (["weekday_weekend"], True), 3: (["date_time", "transaction"], False),
        4: (["date_time", "item", "period_day"], False)}


def test_saved_baskets_are_spread_before_mining(spark, tmp_path, monkeypatch):
    lines = [(n, n, "Tea", None, None, None) for n in range(9)]
    spark.createDataFrame(lines, TILL_LINE_SCHEMA).write.parquet(f"{tmp_path}/lines")
    monkeypatch.setattr(mining, "mine_basket_rules", lambda baskets, *_: baskets)
    monkeypatch.setattr(mining, "PART_BASKETS", 1)
    mined = mining.transactions_to_rules(spark, f"{tmp_path}/lines", f"{tmp_path}/out")
    assert mined.rdd.getNumPartitions() == 10
    assert sorted(tuple(r) for r in mined.collect()) == [(n, ["Tea"]) for n in range(9)]


def test_stored_baskets_are_spread_before_copies_are_sought(spark, monkeypatch):
    monkeypatch.setattr(B, "PART_BASKETS", 1)
    rows = [(1, ["b", " a"]), (1, ["b", " a"]), (2, None), (3, []), (4, ["c"]), (5, ["c"])]
    found = B.canonical_baskets(spark.createDataFrame(rows, "basket_id long, items array<string>"))
    assert found.rdd.getNumPartitions() == 7
    assert "Aggregate" not in _plan(found).split("Exchange hashpartitioning")[-1]
    assert sorted(tuple(r) for r in found.collect()) == [(1, ["a", "b"]), (3, []), (4, ["c"]), (5, ["c"])]
