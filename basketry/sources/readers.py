"""Readers with explicit schemas for the four kinds of input.

* till lines: one row per line of a receipt (the raw export),
* basket lists: one row per basket with a native list column,
* basket texts: one row per basket with the list saved as Python-style text,
* rule texts: saved association rules whose sides are Python-style text.

Parquet is the default; ``fmt="csv"`` reads CSV files with a header, whose
columns are found by name.  CSV files are read in pieces by many tasks, unless
``multi_line`` says that cells may hold line breaks.  No reader infers types or
evaluates cell text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.measures import MEASURE_COLUMNS
from basketry.functions.text import clean_item_array, parse_collection_literal, strip_outer
from basketry.functions.timefmt import parse_day_first

TILL_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("transaction", T.LongType()),
    T.StructField("item", T.StringType()),
    T.StructField("date_time", T.StringType()),
    T.StructField("period_day", T.StringType()),
    T.StructField("weekday_weekend", T.StringType()),
])

BASKET_TEXT_SCHEMA = T.StructType([
    T.StructField("transaction", T.LongType()),
    T.StructField("items", T.StringType()),
])

RULE_TEXT_SCHEMA = T.StructType(
    [T.StructField("antecedents", T.StringType()), T.StructField("consequents", T.StringType())]
    + [T.StructField(name, T.DoubleType()) for name in MEASURE_COLUMNS]
)


TILL_LINE_REQUIRED = ("transaction", "item")


def _load(spark: SparkSession, path: str, schema: T.StructType, fmt: str, multi_line: bool = False,
          required: tuple[str, ...] | None = None) -> DataFrame:
    if fmt == "csv":
        return _load_csv(spark, path, schema, multi_line, required)
    return spark.read.schema(schema).format(fmt).load(path)


def _load_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool,
              required: tuple[str, ...] | None) -> DataFrame:
    """CSV files as ``schema``, matched to their header without regard to case, order or blanks for underscores.

    A missing column that is ``required`` (by default all) raises, any other is
    null; so does a file whose header differs from the first one's.  Empty text
    is null, and so is a number that cannot be read.
    """
    raw = (spark.read.option("header", True).option("enforceSchema", False).option("escape", '"')
           .option("multiLine", multi_line).csv(path))
    found = {name.strip().lower().replace(" ", "_"): name for name in raw.columns}
    missing = [f.name for f in schema.fields if f.name not in found and (required is None or f.name in required)]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}; its header is {raw.columns}")

    def column(field: T.StructField) -> F.Column:
        if field.name not in found:
            return F.lit(None).cast(field.dataType)
        return F.nullif(F.col(f"`{found[field.name]}`"), F.lit("")).try_cast(field.dataType)

    return raw.select(*[column(f).alias(f.name) for f in schema.fields])


def spread_thin(df: DataFrame, *by: str) -> DataFrame:
    """Hash-partition a scan by ``by`` when it came out in fewer partitions than cores.

    A small file with one row group scans as one task, and every per-row step
    after it (regular expressions, array functions) would run in that task
    alone.  Large inputs already scan in many partitions and
    pass through unchanged.  Hashing on a key, rather than dealing rows round
    robin, keeps a recomputed partition identical and lets a later grouping on
    the same key reuse the partitioning.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *by)


def read_till_lines(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    """Raw till lines with the fixed till-line schema, text left untouched.

    A CSV export needs the columns Transaction and Item; others may be missing.
    """
    return _load(spark, path, TILL_LINE_SCHEMA, fmt, multi_line, TILL_LINE_REQUIRED)


def read_basket_texts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Baskets saved as list text (``transaction, items``), text left untouched.

    Parsing the text is the costly per-row step and nothing groups the rows
    before it, so a thin scan is spread over the cores first.
    """
    return spread_thin(_load(spark, path, BASKET_TEXT_SCHEMA, fmt), "transaction")


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    """Till lines typed for the jobs: the till time parsed day first, all else raw.

    One row per input row (repeats kept).  A bad or missing till time becomes a
    null timestamp and the row stays.
    """
    return transactions_from_lines(read_till_lines(spark, path, fmt, multi_line))


def transactions_from_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        "line_no",
        F.col("transaction").alias("transaction_id"),
        "item",
        parse_day_first("date_time").alias("date_time"),
        "period_day",
        "weekday_weekend",
    )


def choose_item_column(schema: T.StructType) -> str:
    """The basket list column: ``items`` if present, else the first list column
    whose lower-cased name contains ``item`` or ``basket``."""
    names = {f.name: f for f in schema.fields}
    if "items" in names and isinstance(names["items"].dataType, T.ArrayType):
        return "items"
    for f in schema.fields:
        lowered = f.name.lower()
        if ("item" in lowered or "basket" in lowered) and isinstance(f.dataType, T.ArrayType):
            return f.name
    raise ValueError(f"no item list column among {[f.name for f in schema.fields]}")


def read_baskets_parquet(spark: SparkSession, path: str, id_column: str | None = None) -> DataFrame:
    """Baskets stored with a native list column, exactly as stored.

    The id column is ``id_column`` if given, else ``basket_id`` if present,
    else the first column that is not the item column.
    """
    raw = spark.read.parquet(path)
    item_col = choose_item_column(raw.schema)
    if id_column is None:
        others = [c for c in raw.columns if c != item_col]
        id_column = "basket_id" if "basket_id" in others else others[0]
    return raw.select(F.col(id_column).cast("long").alias("basket_id"),
                      F.col(item_col).cast("array<string>").alias("items"))


def read_baskets_csv(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Baskets whose items are Python-style list text, parsed into arrays.

    Names keep their inner text and written order; unreadable text gives a
    null list and the row is kept.
    """
    return parse_basket_texts(read_basket_texts(spark, path, fmt))


def parse_basket_texts(texts: DataFrame, id_column: str = "transaction",
                       text_column: str = "items") -> DataFrame:
    return texts.select(F.col(id_column), parse_collection_literal(text_column).alias("items"))


def clean_basket_texts(texts: DataFrame, id_column: str = "transaction",
                       text_column: str = "items") -> DataFrame:
    """Parsed text baskets in canonical form; rows with unreadable text are dropped.

    Names are stripped, blanks dropped, then sorted and de-duplicated.  An
    empty literal gives an empty basket, which is kept.
    """
    parsed = parse_basket_texts(texts, id_column, text_column)
    return (parsed.where(F.col("items").isNotNull())
            .select(F.col(id_column), clean_item_array("items").alias("items")))


def parse_rule_side(col: str) -> F.Column:
    """One side of a saved rule as a sorted, distinct array of stripped names.

    Null when the text is not a literal of quoted names or the set is empty.
    """
    names = F.filter(F.transform(parse_collection_literal(col), lambda x: strip_outer(x)),
                     lambda x: x != F.lit(""))
    side = F.array_sort(F.array_distinct(names))
    return F.when(F.size(side) > 0, side)


def parse_rule_texts(raw: DataFrame) -> DataFrame:
    """Saved rules with both sides parsed; rows with an unreadable side dropped.

    The twelve measures are copied unchanged.
    """
    parsed = raw.select(
        parse_rule_side("antecedents").alias("antecedents"),
        parse_rule_side("consequents").alias("consequents"),
        *[F.col(m).cast("double").alias(m) for m in MEASURE_COLUMNS],
    )
    return parsed.where(F.col("antecedents").isNotNull() & F.col("consequents").isNotNull())


def read_rules(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Saved association rules as arrays and twelve measures, one row per input row."""
    return parse_rule_texts(_load(spark, path, RULE_TEXT_SCHEMA, fmt))
