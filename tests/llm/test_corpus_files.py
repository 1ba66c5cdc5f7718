"""Archives, token files, mixing, preference pairs and text scores, round trip or against a plain version."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from basketry.llm import language_model, mixing, preferences, token_ids, warc
from basketry.llm.range_coder import Frequencies, decode, encode

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, size string"
TEXTS = [None, "", " ", "One two, three!", "ÉTÉ l'été <|endoftext|> 12 　x\x1cy", "one two", "a b " * 30_000, "One two, three!"]


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/\r\nX: y", "<p>é</p>\r\n\r\nWARC/1.1"), (2, None, None), (3, "u", ""), (4, "u", "x" * 200_000),
             (5, "u", "same"), (6, "u", "same"), (6, "u", "same"), (7, "u", "same"), (None, "u", "lone")]
    frame = spark.createDataFrame([(*p, "d") for p in pages], "page_id long, url string, html string, digest string")
    for least, repeats in ((0, {2: 3, 5: 7, 6: 7}), (100, {})):
        folder = f"{tmp_path}/{least}"
        warc.write_stream_archives(frame, f"{folder}/in", least)
        assert sum(r["records"] for r in warc.normalise(spark, f"{folder}/in", f"{folder}/out").collect()) == len(pages)
        got = Counter((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"])
                      for r in warc.read_pages(spark, f"{folder}/out").collect())
        data = lambda html: (html or "").encode()
        assert got == Counter((i, len(data(h)), base64.b32encode(hashlib.sha1(data(h)).digest()).decode(),
                               "revisit" if i in repeats else "response", repeats.get(i)) for i, _, h in pages)


def test_archives_of_like_names_stay_apart(spark, tmp_path):
    names = ["a b/crawl.2024.warc.gz", "a b/crawl.2025.warc.gz", "a b/x+%20y.gz", "c/crawl.2024.warc.gz", "c/crawl.2024.gz"]
    for i, name in enumerate(names):
        frame = spark.createDataFrame([(i, "u", f"page {i}")], "page_id long, url string, html string")
        warc.write_stream_archives(frame.coalesce(1), f"{tmp_path}/raw {i}")
        written = next((tmp_path / f"raw {i}").glob("*.gz"))
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(written.read_bytes())
    done = warc.normalise(spark, f"{tmp_path}/in/*", f"{tmp_path}/all out").collect()
    assert len({r["archive"] for r in done}) == len(names)
    got = {(r["page_id"], bytes(r["payload"])) for r in warc.read_pages(spark, f"{tmp_path}/all out").collect()}
    assert got == {(i, f"page {i}".encode()) for i in range(len(names))}


def test_empty_table_of_pages(spark, tmp_path):
    frame = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_stream_archives(frame, f"{tmp_path}/in")
    assert not any(r["records"] for r in warc.normalise(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect())
    assert warc.read_pages(spark, f"{tmp_path}/out").count() == 0


def test_cut_archive_raises(spark, tmp_path):
    os.mkdir(tmp_path / "in")
    (tmp_path / "in" / "a.gz").write_bytes(gzip.compress(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort"))  # made up, cut short
    with pytest.raises(Exception, match="cut short"):
        warc.normalise(spark, str(tmp_path / "in"), str(tmp_path / "out"))


@pytest.mark.parametrize("n, block", [(1, 4096), (5, 3), (9000, 1000), (4096, 4096)])
def test_range_coder_round_trip(n, block):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 40_000)
    ids[n // 2: n // 2 + n // 4] = ids[: n // 4]
    symbols, ranks, counts = np.unique(ids, return_inverse=True, return_counts=True)
    codes = encode(ranks, Frequencies(symbols, counts), block)
    assert (symbols[decode(codes, n, Frequencies(symbols, counts), block)] == ids).all()
    if n > block:  # a block alone
        first = decode(codes[:1], block, Frequencies(symbols, counts), block)
        assert (symbols[first] == ids[:block]).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(9 - i, t, "s", "z") for i, t in enumerate(TEXTS)] + [(None, "one", "", "")], DOCS).repartition(3)
    index = token_ids.write_ids(docs, path, str(tmp_path))
    got = sorted(token_ids.read_ids(index, str(tmp_path)).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None, *range(2, 10)]
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, text in zip(got, ["one", *reversed(TEXTS)], strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row["start"], bytes(row["ids"])) == (start, struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    empty = token_ids.write_ids(docs.limit(0), path, f"{tmp_path}/none")
    assert token_ids.read_ids(empty, f"{tmp_path}/none").count() == 0


def test_a_tokenizer_that_joins_words_is_refused(spark, tmp_path):
    joining = Tokenizer(models.WordLevel({"one two": 0, "one": 1, "two": 2, "?": 3}, unk_token="?"))
    joining.save(f"{tmp_path}/joining.json")
    docs = spark.createDataFrame([(1, "one two", "s", "z")], DOCS)
    with pytest.raises(Exception, match="cross white space"):
        token_ids.write_ids(docs, f"{tmp_path}/joining.json", str(tmp_path))


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    docs = [(i, "w " * rng.randrange(1, 60), source, "z") for i, source in enumerate(["b"] * 900 + ["a"] * 300 + ["É"] * 200 + [None] * 100)]
    frame = spark.createDataFrame([*docs, (None, None, "a", ""), (0, docs[0][1], "b", "z")], DOCS)
    assigned = mixing.assign(frame, blocks=64)
    rows = assigned.select("doc.source", "size", "source_size", "target", "shards").collect()
    assert len(rows) == len(docs) + 2 and max(len(r["shards"]) for r in rows) <= 2
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * len(r["shards"])
        target[r["source"]] = r["target"]
    weight, open_, rest = {"a": 3, "b": 1, "É": 2, None: 3}, set(size), 1.5 * sum(size.values())
    want = {}
    while full := {s for s in open_ if rest * weight[s] / sum(weight[o] for o in open_) > 2 * size[s]}:
        want |= {s: 2 * size[s] for s in full}
        rest, open_ = rest - sum(2 * size[s] for s in full), open_ - full
    want |= {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - target[s]) <= 0.03 * target[s] + 60 for s in target)
    assert {s for r in rows for s in r["shards"]} == set(range(16))
    again = mixing.assign(frame.repartition(5), blocks=64).select("doc.doc_id", "shards")
    assert Counter(map(str, again.collect())) == Counter(map(str, assigned.select("doc.doc_id", "shards").collect()))
    out = mixing.mixed(assigned)
    assert out.columns == frame.columns and out.count() == sum(len(r["shards"]) for r in rows)
    assert mixing.assign(frame.limit(0)).count() == 0


def test_splitting_tree_deals_every_block_once_and_evenly(spark):
    quotas = {(key, block): copies for key, n in ((1, 90), (2, 7), (3, 1)) for block in range(n) for copies in [block % 3]}
    frame = spark.createDataFrame([(*k, n) for k, n in quotas.items()], "key long, block int, copies int")
    dealt = {(r["key"], r["block"]): r["shards"] for r in mixing._deal(frame, 3, seed=1).collect()}
    assert {k: len(v) for k, v in dealt.items()} == {k: n for k, n in quotas.items() if n}
    shards = Counter(s for v in dealt.values() for s in v)
    assert len(shards) == 8 and max(shards.values()) - min(shards.values()) <= 1


def test_preference_pairs_share_their_prompt(spark):
    turns = "conv_id long, turn long, role string, text string, said string"
    # made-up chat turns
    chosen = [(1, 0, "user", "Hi", ""), (1, 1, "assistant", "Yes", ""), (1, 2, "user", "And?", ""), (1, 3, "assistant", "So", ""),
              (2, 0, None, None, ""), (2, 0, None, None, ""), (3, 0, "user", "<|end|>", ""), (None, 0, "user", "x", "")]
    rejected = [(1, 1, "assistant", "Yes", ""), (1, 0, "user", "Hi", ""), (1, 2, "assistant", "No", ""), (2, 0, "user", "", ""), (3, 1, "user", "a", "")]
    got = {r["conv_id"]: r for r in preferences.format_pairs(
        spark.createDataFrame(chosen, turns), spark.createDataFrame(rejected, turns)).collect()}
    one = got[1]
    assert one["prompt"] == "<|user|>\nHi\n<|end|>\n<|assistant|>\nYes\n<|end|>\n" and one["prompt_turns"] == 2
    assert [one["chosen"][a:b] for a, b in one["chosen_mask"]] == ["So\n<|end|>"]
    assert [one["rejected"][a:b] for a, b in one["rejected_mask"]] == ["No\n<|end|>"]
    assert (got[2]["chosen"], got[2]["rejected"], got[2]["chosen_mask"]) == ("", "", [])
    assert got[3]["prompt"] == "" and got[3]["chosen"] == "<|user|>\n< |end|>\n<|end|>\n"


def test_text_scores(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ba", "do", "ki", "lu", "mer"]) for _ in range(rng.randrange(1, 5)))
    texts = {i: " ".join(word() for _ in range(80)) for i in range(150)} | {i: t for i, t in enumerate(TEXTS, 150)}
    texts[200] = "".join(rng.choice("bdklmaeiour ") for _ in range(400))
    docs = spark.createDataFrame([(i, t, "s", "z") for i, t in texts.items()], DOCS)
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 == 1, common=50).collect()}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {i: [*WORD.findall((t or "").translate(lower)), "\n"] for i, t in texts.items()}
    seen = Counter(w for i, ws in tokens.items() if i % 5 != 1 for w in ws)
    total = sum(seen.values())
    for i, ws in tokens.items():
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in ws)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(ws), sum(seen[w] > 0 for w in ws), total)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] < 0
    held_out = [got[i]["bits_per_byte"] for i in range(1, 150, 5)]
    assert max(held_out) < 2 < got[200]["bits_per_byte"]
    assert language_model.score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_mixing_weights_are_learned_from_every_training_text(spark):
    texts = [f"some words and number {i}" for i in range(700)]
    tree = language_model._Tree(texts)
    train = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    weight, met, right = language_model._fitted(train, tree, language_model._gathered(train, tree))
    steps = len(tree.steps(language_model._Text(pa.array(texts)))[1])
    assert met.sum() == steps > right.sum() > 0 and np.isfinite(weight).all()


def test_tree_spells_a_distribution():
    """All characters' chances, given any context, add up to one."""
    tree = language_model._Tree(["some letters and more letters"])
    rng = np.random.default_rng(1)
    chance = rng.uniform(0.1, 0.9, tree.node.max() + 1)
    way = np.where(tree.turn == 1, chance[tree.node], 1 - chance[tree.node])
    assert np.multiply.reduceat(way, tree.first).sum() == pytest.approx(1)
