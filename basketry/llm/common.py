"""Shared pieces of the training-data operators: words, local names, sized joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import BROADCAST_ROW_LIMIT

# A word is a run of anything but the six ASCII white-space characters.
SPACES = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text as an array; none for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    none = F.array().cast("array<string>")
    return F.when(trimmed == "", none).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body (and lambdas in it) reads it."""
    return F.transform(F.array(value), body)[0]


def whole_row(df: DataFrame, name: str = "_row") -> Column:
    """All columns of the frame as one struct, so that columns added later cannot clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(name)


def numbered_rows(docs: DataFrame) -> DataFrame:
    """(row, doc): every row of saved Parquet files with its place in them, which no other row has.

    ``doc`` holds the row's columns.  Places rise along each file and from file to
    file by name, so they follow the order in which a sorted frame was saved.
    """
    file = F.col("_metadata.file_path")
    files = sorted(row[0] for row in docs.select(file).distinct().collect())
    numbers = docs.sparkSession.createDataFrame([(f, i << 40) for i, f in enumerate(files)], "_file string, _first long")
    placed = docs.select(whole_row(docs, "doc"), file.alias("_file"), F.col("_metadata.row_index").alias("_index"))
    return placed.join(F.broadcast(numbers), "_file").select((F.col("_first") + F.col("_index")).alias("row"), "doc")


def sized(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """A materialised narrow frame, broadcast only if it is counted to hold at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def shingle_hashes(tokens: Column, size: int = 5) -> Column:
    """One hash per run of ``size`` tokens, by position; a shorter, non-empty array is a single run."""
    def runs(t: Column) -> Column:
        last = F.greatest(F.size(t) - size, F.lit(0))
        return F.when(F.size(t) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(t, i + j) for j in range(size)])))
    return let(tokens, runs)
