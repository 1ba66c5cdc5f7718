"""Ready-to-run training-data jobs over the tables of a data folder, with the library defaults."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (collocations, decontaminate, language_id, language_model, likelihood_filter, mixing, near_dup,
                          periodic, quality, surrogates, token_ids, warc)
from basketry.llm.common import table
from basketry.session import scratch_path


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its evidence, its section's prior and whether it is accepted."""
    docs = table(spark, data_dir, "documents")
    model = quality.fit_evidence(docs, table(spark, data_dir, "labels"))
    judged = quality.classify(docs, model, host=F.col("source"), path=F.col("lang"))
    return judged.select(F.col("doc.doc_id").alias("doc_id"), F.col("accepted").alias("kept"),
                         "probability", "evidence", "prior")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id of its class of exact and near copies."""
    return near_dup.near_duplicate_classes(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found inside a document, with where and how similar."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's target and the words the mix takes from it."""
    assigned = mixing.assign(table(spark, data_dir, "documents"))
    return assigned.select(F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target",
                           (F.col("size") * F.size("shards")).alias("taken"), "shards")


def token_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every document's token ids as binary files; where each starts, its length and checksum."""
    return encoded(spark, table(spark, data_dir, "documents"), out_dir)


def encoded(spark: SparkSession, docs: DataFrame, out_dir: str | None = None,
            tokenizer: str = "word_bpe_49k.json", order: str | None = None) -> DataFrame:
    """What :func:`token_files` returns, for any documents, written by ``order`` instead of doc_id if given.

    ``tokenizer`` names a file in the folder of the environment variable
    TOKENIZER_DIR, or is a whole path.
    """
    out_dir = out_dir or scratch_path(spark, "token-ids")
    index = token_ids.write_ids(docs, os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer), out_dir, order=order)
    return token_ids.read_ids(index, out_dir).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text figures, its likeness to trusted documents and whether it is kept."""
    trusted = table(spark, data_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    judged = likelihood_filter.judge(table(spark, data_dir, "documents"), trusted)
    return judged.select(F.col("doc.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "ratio")


def private_texts(spark: SparkSession, data_dir: str, key: str = "basketry") -> DataFrame:
    """Every document's text with personal data replaced by surrogates; keep ``key`` secret in real use."""
    replaced = surrogates.replace_entities(table(spark, data_dir, "documents"), key)
    return replaced.select(F.col("doc.doc_id").alias("doc_id"), "text", "n_entities")


def page_archives(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive all web pages, normalise the archives, and list what they hold."""
    out_dir = out_dir or scratch_path(spark, "pages")
    warc.write_stream_archives(table(spark, data_dir, "pages"), f"{out_dir}/streams")
    warc.normalise(spark, f"{out_dir}/streams", f"{out_dir}/archives")
    return warc.read_pages(spark, f"{out_dir}/archives").drop("payload")


def _checksum():
    """A number from a document's id that decides whether it is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability, learned from four of five documents, by a checksum of their id."""
    held_out = _checksum() % 5 == 1
    return language_model.score_texts(table(spark, data_dir, "documents"), held_out)


def run_report(docs: DataFrame) -> DataFrame:
    """Every document's longest periodic run, with checksums of all its runs and of its text without repeats."""
    found = periodic.find_runs(docs)
    ahead = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("length")))
    longest = F.array_min(ahead)
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
             F.floor(F.expr("longest.length * 1000 / longest.period")).alias("exponent_milli"),
             "runs_sha256", "collapsed_sha256")


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return collocations.mine_phrases(table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from three of four documents, by a checksum of their id."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(_checksum() % 4 == 2, F.lit(True))
    found = language_id.identify(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "sure")
