"""Quality rules, personal data and leaks, each against a plain version on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from basketry.llm import decontaminate, likelihood_filter, quality, surrogates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, size string, words string"  # extra columns that operators use as names, too


def _sentence(rng, n, words="red green blue small large round flat old new warm cold".split()):
    return " ".join(rng.choice(words) for _ in range(n))


def _figures(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_text_figures(spark):
    rng = random.Random(1)
    texts = [None, "", " \t\n", "one", "a b c d e a b c d e", "a a a a a a a", "x\nx\n x\n\n\nx", "é# ñ$ \x85 | <p>", "\x0bab\x0c",
             *(_sentence(rng, rng.randrange(60), list("abc")) for _ in range(60)), "w " * 20_000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = rows.select("i", likelihood_filter.text_figures(F.coalesce("text", F.lit(""))).alias("f")).select("i", "f.*").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == {i: _figures(t) for i, t in enumerate(texts)}


def test_likelihood_ratio_keeps_what_reads_like_trusted_text(spark):
    rng = random.Random(2)
    good = [(i, _sentence(rng, 80), "s", "w") for i in range(40)]
    bad = [(i, " ".join(f"{rng.choice('qxz')}{rng.randrange(30)}$$" for _ in range(80)), "s", "w") for i in range(40, 60)]
    docs = spark.createDataFrame([*good, *bad, (60, None, None, None), (60, None, None, None)], DOCS)
    trusted = spark.createDataFrame([(i,) for i in range(20)] + [(None,)], "doc_id long")
    kept = {r[0] for r in likelihood_filter.judge(docs, trusted, buckets=4096).where("kept").select("doc.doc_id").collect()}
    assert len(kept & set(range(40))) >= 38 and not kept & set(range(40, 61))
    assert likelihood_filter.judge(docs.limit(0), trusted.limit(0), buckets=64).count() == 0


def test_quality_classifier_on_held_out_documents(spark):
    rng = random.Random(3)
    insult = lambda: " ".join([_sentence(rng, 20), "nitwit", _sentence(rng, 20)])  # a made-up toxic text
    docs = [(i, _sentence(rng, 40) if i % 3 else insult(), "s", "w") for i in range(300)]
    frame = spark.createDataFrame([*docs, (None, None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(200)] + [(None, 1, None), (5, None, 0)],
                                   "doc_id long, quality int, toxic int")
    model = quality.fit_evidence(frame, labels, features=4096)
    got = quality.classify(frame, model, F.col("size"), F.col("words")).select("doc.doc_id", "accepted").collect()
    assert len(got) == 301
    wrong = [r[0] for r in got if r[0] is not None and r[0] >= 200 and r[1] != bool(r[0] % 3)]
    assert len(wrong) <= 2
    unlabelled = quality.classify(frame, quality.fit_evidence(frame, labels.limit(0)), F.col("size"), F.col("words"))
    assert unlabelled.count() == 301


def test_thin_sites_lean_on_the_corpus(spark):
    groups = [("a", "x", 1000, 990.0), ("b", "x", 1000, 200.0), ("c", "x", 1, 0.0), ("a", "y", 2, 0.0)]
    rates, overall = quality._posterior_rates(spark.createDataFrame(groups, "host string, path string, n long, good double"))
    rate = {(r["host"], r["path"]): r["prior"] for r in rates.collect()}
    assert rate["a", "x"] > 0.95 and rate["b", "x"] < 0.25
    assert 0 < rate["c", "x"] < overall < rate["a", "x"]
    assert rate["a", "y"] > rate["b", "x"]


def test_leaks_match_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    items = {i: _sentence(rng, 15 + 3 * i, vocabulary) for i in range(8)}
    around = lambda inner: f"{_sentence(rng, 30, vocabulary)} {inner} {_sentence(rng, 9, vocabulary)}"
    edited = lambda i, n: " ".join("changed" if k < n else w for k, w in enumerate(items[i].split()))
    texts = {10: around(items[1]), 11: items[2].upper().replace(" ", " | "), 12: around(edited(7, 1)), 13: around(edited(3, 12)),
             14: around(""), 15: around(items[4]) + " " + items[5], 16: None, 17: ""}
    docs = spark.createDataFrame([(i, t, "s", "w") for i, t in texts.items()] + [(None, items[1], "", "")], DOCS)
    docs = docs.union(docs.where("doc_id = 10"))
    benchmark = spark.createDataFrame([*items.items(), (9, None), (None, "x")], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(10, 1), (11, 2), (12, 7), (15, 4), (15, 5)}
    assert next(r["start"] for r in found if r["doc_id"] == 10) == 30
    assert decontaminate.find_leaks(docs.limit(0), benchmark).count() == 0


def test_surrogates_are_consistent_distinct_and_in_format(spark):
    texts = {  # made-up personal data
        1: "Ask Mrs Anna Smith, anna.b7@mail3.example.com, +1 (017) 555-7713, 233.4.104.12. Card 4111 1111 1111 1111",
        2: "ANNA.B7@MAIL3.EXAMPLE.COM and Mrs. Smith and Mr Smithson, 4111111111111111; Господин Иванов",
        3: "Version 2.0 of 2024, 3.5% of 120.", 4: None, 5: ""}
    docs = spark.createDataFrame([(i, t, "s", "w") for i, t in texts.items()], DOCS)
    rows = {r["doc"]["doc_id"]: r for r in surrogates.replace_entities(docs, "key").collect()}
    one, two = rows[1]["text"], rows[2]["text"]
    assert [rows[i]["text"] for i in (3, 4, 5)] == [texts[3], None, ""]
    assert rows[1]["n_entities"] == 5 and rows[2]["n_entities"] == 5
    for part in ("Anna", "Smith", "anna", "555", "233", "4111", "Иванов"):
        assert part.lower() not in (one + two).lower()
    mail = re.search(r"\S+@\S+\.example\.com", one)[0]
    card = re.search(r"Card (\d{4} \d{4} \d{4} \d{4})$", one)[1].replace(" ", "")
    assert mail.upper() in two and card in two
    digits = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(card))]
    assert sum(d - 9 * (d > 9) for d in digits) % 10 == 0
    name = re.search(r"Mrs \w+ (\w+),", one)[1]
    assert f"Mrs. {name}" in two and name.endswith("a")
    assert re.search(r"\+\d \(\d{3}\) \d{3}-\d{4}", one) and re.search(r"Господин [А-Я][а-я]+$", two)


def test_names_recur_and_stay_apart(spark):
    texts = [  # made-up people
        "Mrs Anna Smith came. Anna Smith sat; Smith's hat fell. Annabel and Smithson left.", "Mr John Smith", "Mr Peter Smith",
        "Anna Smith is not known here.", "Mr Smith met Mr Jones. Jones left Smith."]
    docs = spark.createDataFrame([(i, t, "s", "w") for i, t in enumerate(texts)], DOCS)
    got = {r["doc"]["doc_id"]: (r["text"], r["n_entities"]) for r in surrogates.replace_entities(docs, "key").collect()}
    anna, smith = got[0][0].split()[1:3]
    assert got[0] == (f"Mrs {anna} {smith} came. {anna} {smith} sat; {smith}'s hat fell. Annabel and Smithson left.", 4)
    john, peter = got[1][0].split(), got[2][0].split()
    assert john[1] != peter[1] and john[2] == peter[2] != "Smith"
    assert got[3] == (texts[3], 0) and got[4][1] == 4
    assert got[4][0].split()[1] == john[2] == got[4][0].split()[-1].strip(".")


def test_a_full_format_still_has_distinct_surrogates(spark):
    digits = [F.pmod(F.floor(F.col("id") / 9 ** k), F.lit(9)) + 1 for k in range(4)]
    every = spark.range(9 ** 4).select(F.col("id").alias("doc_id"), F.concat_ws(".", *digits).alias("text"))
    cards = spark.range(3000).select("id", F.format_string("%04d 0000 0000 0000", "id").alias("text"))  # made-up numbers
    for docs in (every, cards):
        rows = surrogates.replace_entities(docs, "key").select("doc.text", F.col("text").alias("new"), "n_entities").collect()
        assert len({r["new"] for r in rows}) == len(rows) == docs.count()
        assert all(r["new"] != r["text"] and r["n_entities"] == 1 for r in rows)
        assert all(re.sub(r"\d", "0", r["new"]) == re.sub(r"\d", "0", r["text"]) for r in rows)


def test_clashing_names_are_drawn_again(spark):
    names = spark.range(3000).select(F.lit("male latin").alias("kind"), F.format_string("name%d", "id").alias("entity"))
    real = surrogates.surrogate_table(names.limit(5), "key").select("kind", F.col("surrogate").alias("entity"))
    table = surrogates.surrogate_table(names.union(real), "key").collect()
    assert len({r["surrogate"] for r in table}) == len(table) == 3005
    assert not {r["surrogate"] for r in table} & {r["entity"] for r in table}
