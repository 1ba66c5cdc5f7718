"""Phrase mining against counting every phrase in plain Python, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from basketry.llm.collocations import mine_phrases

ROW = "text string, lang string, phrase string, n string"  # extra columns that the operator uses as names, too


def _plain(rows, longest, least, top):
    counts = defaultdict(Counter)
    for text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for m in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + m]) for i in range(len(words) - m + 1))
    found = []
    for lang, f in counts.items():
        phrases = {k: a for k, a in f.items() if len(k) > 1 and a >= least}
        inside = Counter()
        for k, a in phrases.items():
            for m in range(2, len(k)):
                for i in range(len(k) - m + 1):
                    inside[k[i:i + m]] = max(inside[k[i:i + m]], a)
        ranked = []
        for k, a in phrases.items():
            if 100 * inside[k] < 50 * a:
                score, _, left, right = min((1_000_000 * a * a // (f[k[:i]] * f[k[i:]]), i, f[k[:i]], f[k[i:]]) for i in range(1, len(k)))
                ranked.append((-score, -a, " ".join(k).encode(), left, right))
        n = sum(a for k, a in f.items() if len(k) == 1)
        found += [(lang, rank, k.decode(), -a, left, right, n, -score)
                  for rank, (score, a, k, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def _rows(seed):
    rng = random.Random(seed)
    phrases = ["New York", "red hot stove", "été à Paris", "a a a", "x.y z", "one\ttwo", "\U0001F600 smile", "ｆull width"]
    rows = [(None, "en", "p", "n"), ("", "en", None, None), (" .,;\n", None, None, None), ("a " * 30_000, "fr", None, None)]
    for _ in range(300):
        text = " ".join(rng.choice([*phrases, "red", "hot", "york", "a", "b", "c", ". d"]) for _ in range(rng.randrange(40)))
        rows.append((text, rng.choice(["en", "fr", "und", None]), "clash", None))
    return rows + rows[-20:]


@pytest.mark.parametrize(("longest", "top", "budget"), [(3, 2000, 1 << 20), (3, 7, 300), (4, 2000, 5000)])
def test_phrases_equal_a_plain_count(spark, longest, top, budget):
    rows = _rows(longest)
    got = mine_phrases(spark.createDataFrame(rows, ROW).repartition(3), longest=longest, top=top, budget=budget).collect()
    want = _plain(rows, longest, 10, top)
    assert len(want) > 10 and sorted(map(tuple, got)) == want


def test_an_empty_table_has_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], ROW)).count() == 0
