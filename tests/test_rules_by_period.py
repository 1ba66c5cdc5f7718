"""Rules mined per time of day, against brute-force enumeration in Python."""

from __future__ import annotations

import itertools
import random

from basketry.operators.baskets import receipts_with_period
from basketry.plans.mining import rules_by_period
from basketry.sources.readers import TILL_LINE_SCHEMA

ITEMS = ["Bread", "Cake", "Coffee", "Scone", "Tea", "Toast"]
PERIODS = ["morning", "Morning", " afternoon", "evening", None, ""]


def _lines(spark):
    # Made-up till lines: odd period labels, repeated lines, blank items and a receipt with no period.
    rng = random.Random(11)
    rows, line_no = [], 0
    for receipt in range(1, 121):
        period = rng.choice(PERIODS)
        for item in rng.sample(ITEMS, rng.randint(1, 4)):
            line_no += 1
            line_period = period if rng.random() < 0.9 else None
            rows.append((line_no, receipt, item, None, line_period, None))
            if rng.random() < 0.05:
                rows.append((line_no, receipt, item, None, line_period, None))
    rows.append((line_no + 1, 500, "Tea", None, None, None))
    rows.append((line_no + 2, 500, "Cake", None, None, None))
    rows.append((line_no + 3, 501, " ", None, "morning", None))
    return spark.createDataFrame(rows, TILL_LINE_SCHEMA), rows


def _expected(rows, min_support, min_confidence):
    first_period, items = {}, {}
    for line_no, receipt, item, _, period, _ in sorted(rows):
        if item is None or not item.strip():
            continue
        items.setdefault(receipt, set()).add(item.strip())
        label = period.strip().lower() if period is not None else ""
        if label and receipt not in first_period:
            first_period[receipt] = label
    by_period = {}
    for receipt, basket in items.items():
        if receipt in first_period:
            by_period.setdefault(first_period[receipt], []).append(basket)
    out = set()
    for period, baskets in by_period.items():
        n = len(baskets)

        def count(s):
            return sum(1 for b in baskets if s <= b)

        frequent = [frozenset(c) for m in range(2, len(ITEMS) + 1) for c in itertools.combinations(ITEMS, m)
                    if count(set(c)) / n >= min_support]
        for itemset in frequent:
            for m in range(1, len(itemset)):
                for ante in itertools.combinations(sorted(itemset), m):
                    a, s = count(set(ante)) / n, count(itemset) / n
                    if s / a >= min_confidence:
                        out.add((period, n, tuple(ante), tuple(sorted(itemset - set(ante))), round(s, 9),
                                 round(s / a, 9)))
    return out


def test_receipt_period_is_its_earliest_labelled_line(spark):
    lines, _ = _lines(spark)
    got = {r.transaction_id: r.period for r in receipts_with_period(lines).collect()}
    assert got[500] is None
    assert 501 not in got
    assert set(got.values()) <= {"morning", "afternoon", "evening", None}


def test_rules_by_period_match_brute_force(spark):
    lines, rows = _lines(spark)
    got = {(r.period, r.n_baskets, tuple(r.antecedents), tuple(r.consequents), round(r.support, 9),
            round(r.confidence, 9)) for r in rules_by_period(lines, 0.15, 0.3).collect()}
    want = _expected(rows, 0.15, 0.3)
    assert want
    assert got == want
