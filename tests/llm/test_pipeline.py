"""The whole pipeline over small made-up tables, with repeated and missing ids."""

from __future__ import annotations

import random

import corpus_pipeline
from basketry.llm import mixing
from basketry.session import scratch_path

WORDS = "river stone garden winter letter window market silver forest candle bridge harbour".split()


def _text(rng, n=60):
    return " ".join("".join(rng.choice(WORDS)[:rng.randint(3, 7)] for _ in range(2)) for _ in range(n))


def _saved(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


def test_pipeline_drops_copies_and_leaks_and_keeps_the_mixed_order(spark):
    rng = random.Random(6)
    folder = scratch_path(spark, "tables")
    leaked = _text(rng, 20)
    docs = [(i, _text(rng), "en", f"s{i % 3}", 1) for i in range(300)]
    copy = _text(rng)
    docs += [(900, copy, "en", "s0", 1)] * 3 + [(None, copy, "en", "s1", 1)] * 2  # one text under one id and without any
    docs += [(None, f"{_text(rng, 30)} {leaked} {_text(rng, 30)}", "en", "s2", 1), (901, None, "en", None, None)]
    _saved(spark, folder, "documents", docs, "doc_id long, text string, lang string, source string, n_chars long")
    _saved(spark, folder, "benchmark", [(1, leaked)], "item_id long, text string")

    stage = dict(corpus_pipeline.STAGES)
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    stage["near-duplicates"](spark, read("documents"), folder).write.parquet(f"{folder}/single.parquet")
    kept = read("single").collect()
    assert sum(r.text == copy for r in kept) == 1 and len(kept) == len(docs) - 4
    stage["benchmark decontamination"](spark, read("single"), folder).write.parquet(f"{folder}/clean.parquet")
    clean = read("clean").collect()
    assert len(clean) == len(kept) - 1 and not any(leaked in (r.text or "") for r in clean)

    mix = mixing.mixed(mixing.assign(read("clean"))).persist()
    order = [r.doc_id for r in mix.collect()]
    mix.write.parquet(f"{folder}/mix.parquet")
    written = stage["token files"](spark, read("mix"), folder).orderBy("start").collect()
    assert [r.doc_id for r in written] == order != sorted(order, key=lambda i: i or 0)
    again = sum(a == b for a, b in zip(order, order[1:], strict=False))
    assert len(order) > 350 and again < 5  # copies of a document lie apart


def test_a_run_writes_every_document_once(spark, small_dir):
    written = corpus_pipeline.run(spark, small_dir).orderBy("start").collect()
    assert len(written) > 100
    assert all(a.start + a.n_tokens == b.start for a, b in zip(written, written[1:], strict=False)) and written[0].start == 0
