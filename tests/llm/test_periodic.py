"""Periodic runs against a plain search of every period, on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from basketry.llm import jobs
from basketry.llm.periodic import find_runs, text_runs

ROW = "doc_id long, text string, n_words string"


def _plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smallest = not any(words[start: start + length - p] == words[start + p: start + length] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and smallest:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def _text(rng: random.Random) -> list[int]:
    n = rng.choice([0, 1, 5, 6, 7, 30, 90, 300])
    words = [rng.randrange(rng.choice([1, 2, 3, 60])) for _ in range(n)]
    for _ in range(rng.randint(0, 4) if n else 0):
        start, period = rng.randrange(n), rng.randint(1, n // 4 + 1)
        for i in range(start, rng.randint(start, n)):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_equal_a_plain_search_of_every_period():
    rng = random.Random(3)
    for _ in range(50):
        texts = [_text(rng) for _ in range(6)]
        flat = np.array([w for t in texts for w in t], np.int64)
        found = [a.tolist() for a in text_runs(flat, np.array([len(t) for t in texts]))]
        assert list(zip(*found, strict=True)) == [(i, *run) for i, t in enumerate(texts) for run in _plain_runs(t)]


def test_only_the_first_period_of_a_run_is_kept(spark):
    long = " ".join(f"w{i % 9000}" for i in range(40_000))
    rows = [(1, "ab ab\tab  ab ab ab end", "clash"), (2, None, None), (3, " \n ", None), (4, "one two three", None),
            (None, "é é é é é é", None), (5, long, None), (5, long, None)]
    got = {(r.doc_id, r.n_words): r for r in find_runs(spark.createDataFrame(rows, ROW)).collect()}
    assert got[1, 7].collapsed == "ab end" and got[1, 7].runs == [(0, 6, 1)]
    assert got[2, 0].collapsed == "" and got[3, 0].collapsed == "" and got[3, 0].runs == []
    assert got[4, 3].collapsed == "one two three"
    assert got[None, 6].collapsed == "é"
    assert got[5, 40_000].runs == [(0, 40_000, 9000)] and got[5, 40_000].collapsed == " ".join(f"w{i}" for i in range(9000))
    assert find_runs(spark.createDataFrame(rows, ROW)).count() == len(rows)


def test_report_of_an_empty_table_and_of_a_text_without_runs(spark):
    assert jobs.run_report(spark.createDataFrame([], ROW)).count() == 0
    row = jobs.run_report(spark.createDataFrame([(1, "a b", None)], ROW)).first()
    assert (row.n_runs, row.start, row.exponent_milli) == (0, None, None) and len(row.runs_sha256) == 64
