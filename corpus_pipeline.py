"""From raw documents to token files: reject, deduplicate, decontaminate, mix, encode.

Each stage takes (spark, docs, data_dir) and works on all documents that the one
before it kept; all but the last return the columns of ``documents``.  ``docs`` is
a table of saved files: rows are told apart by their place in them, so rows
without an id and rows that repeat one are treated like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import decontaminate, jobs, mixing, near_dup, quality
from basketry.llm.common import numbered_rows, sized, table
from basketry.session import freeze, scratch_path


def accept(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_evidence(docs, table(spark, data_dir, "labels"))
    return quality.classify(docs, model, host=F.col("source"), path=F.col("lang")).where("accepted").select("doc.*")


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every class of copies."""
    rows = numbered_rows(docs)
    classes = near_dup.near_duplicate_classes(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    return _without(rows, classes.where("doc_id <> class_id"))


def remove_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    rows = numbered_rows(docs)
    texts = rows.select(F.col("row").alias("doc_id"), "doc.text")
    return _without(rows, decontaminate.find_leaks(texts, table(spark, data_dir, "benchmark")))


def _without(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The documents of all rows but those in ``found`` (doc_id)."""
    out = freeze(found.select(F.col("doc_id").alias("row")).distinct())
    return rows.join(sized(out), "row", "left_anti").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take every source at its target weight, some documents twice, in shuffled order."""
    return mixing.mixed(mixing.assign(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files in the order of the mix; returns where each document starts, its length and checksum."""
    return jobs.encoded(spark, numbered_rows(docs).select("row", "doc.doc_id", "doc.text"), order="row")


STAGES = [
    ("quality classifier", accept),
    ("near-duplicates", deduplicate),
    ("benchmark decontamination", remove_leaks),
    ("source mixing", mix),
    ("token files", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each one's result saved before the next reads it."""
    docs = table(spark, data_dir, "documents")
    out = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
