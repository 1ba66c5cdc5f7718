"""Near-duplicate classes against all pairs compared, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from basketry.llm import differences
from basketry.llm.components import connected_components
from basketry.llm.near_dup import near_duplicate_classes, similarity

DOCS = "doc_id long, text string, id string, bands string"


def _bag(text):
    words = (text or "").split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def _plain_similarity(x, y):
    return sum(1 / sum(max(x[e] / x[d], y[e] / y[d]) for e in x | y) for d in x & y)


def _arrays(bag, number):
    shingles = sorted(number[s] for s in bag)
    back = {v: k for k, v in number.items()}
    counts = np.array([bag[back[s]] for s in shingles])
    return np.array(shingles), counts if counts.max() > 1 else counts[:0]


def test_similarity_is_the_sum_by_definition():
    rng = random.Random(1)
    for letters in ("abc", "abcdefghijklmnopqrstuvwxyz"):
        for _ in range(20):
            x, y = (_bag(" ".join(rng.choice(letters) for _ in range(40))) for _ in range(2))
            number = {s: i for i, s in enumerate(x | y)}
            assert similarity(*_arrays(x, number), *_arrays(y, number)) == pytest.approx(_plain_similarity(x, y))


def test_classes_match_all_pairs(spark):
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(5000)}"
    texts = []
    for size in (3, 30, 120, 400):
        for _ in range(4):
            base = [word() for _ in range(size)]
            texts += [base, base]
            for edits in (1, 1, 2, 4, 8):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = word()
                texts.append(copy)
    hub = [word() for _ in range(150)]  # many copies that resemble their centre more than each other
    for _ in range(120):
        copy = list(hub)
        for _ in range(rng.randrange(9)):
            copy[rng.randrange(150)] = word()
        texts.append(copy)
    rows = [(i, " ".join(t), "s", "w") for i, t in enumerate(texts)]
    odd = [(9001, None, "", ""), (9002, None, "", ""), (9003, "", "", ""), (None, rows[0][1], "", ""), rows[0], (9004, "w " * 30_000, "", "")]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(spark.createDataFrame(rows + odd, DOCS)).collect()}

    bags = [_bag(r[1]) for r in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            shared = len(bags[i].keys() & bags[j].keys())
            # No text here repeats a shingle, so this is the similarity (see the test above).
            if shared and shared / (len(bags[i]) + len(bags[j]) - shared) >= 0.8:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    assert {i: got[i] for i in range(len(rows))} == {i: root(i) for i in range(len(rows))}
    assert [got[i] for i in (9001, 9002, 9003, 9004, None)] == [9001, 9002, 9003, 9004, None]


def test_no_documents(spark):
    assert near_duplicate_classes(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 102), (102, 101), (200, 200)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}


def test_sketches_rule_out_no_near_copy(spark):
    """Every pair of random bags, many with shingles that recur, that reaches the threshold is a likely pair."""
    rng = random.Random(8)
    bags = []
    for _ in range(40):
        size, often = rng.choice([5, 40, 120]), rng.choice([1, 1, 4, 60])
        base = {rng.getrandbits(62): often if rng.random() < 0.03 else 1 for _ in range(size)}
        for edits in (0, size // 20, size // 12, size // 10, size // 8, size // 5, size // 2):
            changed = dict(base)
            for key in rng.sample(list(base), edits):
                changed[rng.getrandbits(62)] = changed.pop(key) if rng.random() < 0.5 else 1
            bags.append(changed)
    rows = [(i, sorted(b), [b[k] for k in sorted(b)] if max(b.values()) > 1 else []) for i, b in enumerate(bags)]
    sketches = differences.sketch(spark.createDataFrame(rows, "id long, shingles array<long>, counts array<int>"))
    grouped = spark.createDataFrame([(1, i, i) for i in range(len(bags))], "bucket long, id long, class long")
    found = {(r.a, r.b) for r in differences.likely_pairs(grouped, sketches, 0.8, True).collect()}
    closest = {(r.a, r.b) for r in differences.likely_pairs(grouped, sketches, 0.8, False).collect()}
    alike = {(i, j) for j in range(len(bags)) for i in range(j) if bags[i].keys() & bags[j].keys()
             and _plain_similarity(Counter(bags[i]), Counter(bags[j])) >= 0.8}
    once = {i for i, bag in enumerate(bags) if max(bag.values()) == 1}
    among = lambda pairs: sum(a in once and b in once for a, b in pairs)
    assert len(alike) > 60 and alike <= found and among(found) < 1.5 * among(alike)
    assert closest <= found and {i for pair in found for i in pair} == {i for pair in closest for i in pair}


def test_texts_that_share_a_bucket_but_are_not_alike_end_the_search(spark):
    bag = " ".join(f"w{i}" for i in range(40))
    docs = [(i, f"{bag} " + " ".join(f"x{i}-{j}" for j in range(22)), "s", "w") for i in range(30)]
    got = near_duplicate_classes(spark.createDataFrame(docs, DOCS)).collect()
    assert all(r["doc_id"] == r["class_id"] for r in got) and len(got) == 30
