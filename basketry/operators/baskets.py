"""Baskets: building them from till lines, cleaning stored ones, and per-item views.

The canonical basket is ``(id, items)`` with ``items`` sorted by code point,
distinct and null-free, so array equality is set equality and arrays can serve
as join and grouping keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.text import clean_item_array, strip_outer
from basketry.functions.timefmt import parse_day_first
from basketry.operators.joins import sized_broadcast
from basketry.operators.ordering import kth_smallest, with_global_index
from basketry.session import keep

PART_BASKETS = 50_000  # stored baskets that one task cleans and later steps work on


def clean_items(lines: DataFrame) -> DataFrame:
    """One row per distinct line_no with the item stripped of outer white space.

    Case and inner spaces are kept; a null item stays null and a blank one
    becomes the empty string.  Rows sharing a line_no are copies of one line.
    """
    return lines.dropDuplicates(["line_no"]).select("line_no", strip_outer("item").alias("item"))


def kept_lines(lines: DataFrame) -> DataFrame:
    """Till lines that make it into a basket: id set and a non-blank stripped item.

    Returns ``line_no, transaction_id, item`` plus the raw time columns.  Repeated
    lines are not removed here; every consumer is insensitive to them.
    """
    return (
        lines.select(
            "line_no",
            F.col("transaction").alias("transaction_id"),
            strip_outer("item").alias("item"),
            "date_time", "period_day", "weekday_weekend",
        )
        .where(F.col("transaction_id").isNotNull() & F.col("item").isNotNull() & (F.col("item") != ""))
    )


def build_baskets(lines: DataFrame) -> DataFrame:
    """One basket per receipt: its distinct stripped item names in code-point order.

    ``collect_set`` is aggregated map-side first, so a receipt with very many
    lines (or many copies of one line) sends at most one small set per map
    task through the shuffle.
    """
    return (
        kept_lines(lines)
        .groupBy("transaction_id")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )


def receipts_with_label(lines: DataFrame, label_column: str, name: str) -> DataFrame:
    """Receipts as baskets with one label of their till time: ``transaction_id, items, {name}``.

    All lines of a receipt share its till time, so the label is taken from its
    earliest line (lowest line_no) that has one, lower-cased and stripped; a
    receipt whose lines carry none gets null.  One aggregation, combined
    map-side like ``build_baskets``.
    """
    label = F.lower(strip_outer(label_column))
    label = F.when(label != F.lit(""), label)
    kept = kept_lines(lines).select("transaction_id", "item", "line_no", label.alias("_label"))
    return kept.groupBy("transaction_id").agg(
        F.array_sort(F.collect_set("item")).alias("items"),
        F.min_by("_label", F.when(F.col("_label").isNotNull(), F.col("line_no"))).alias(name),
    )


def receipts_with_period(lines: DataFrame) -> DataFrame:
    """Receipts with the time of day they were rung up: ``transaction_id, items, period``."""
    return receipts_with_label(lines, "period_day", "period")


def popularity_by_label(receipts: DataFrame, label: str) -> DataFrame:
    """Items ranked by the receipts holding them, separately for each label value.

    Returns ``{label}, rank, item, basket_count, share``; share is the part of
    that label's receipts holding the item.  Receipts without a label are
    left out.  Counting combines map-side; the ranking window holds one row per
    (label, item), so its size follows the vocabulary, not the receipts.
    """
    labelled = receipts.where(F.col(label).isNotNull())
    totals = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_receipts"))
    counts = (labelled.select(label, F.explode("items").alias("item"))
              .groupBy(label, "item").agg(F.count(F.lit(1)).alias("basket_count")))
    w = Window.partitionBy(label).orderBy(F.desc("basket_count"), F.asc("item"))
    # One row per label value; adaptive execution broadcasts it once its size is known.
    ranked = counts.join(totals, label).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select(label, "rank", "item", "basket_count",
                         (F.col("basket_count") / F.col("_receipts")).alias("share"))


def canonical_baskets(baskets: DataFrame, id_column: str = "basket_id",
                      items_column: str = "items") -> DataFrame:
    """Clean a stored basket table: one row per id, items canonical.

    Rows sharing an id are copies, so any one is kept.  A null list drops the
    basket; an empty list (or one left empty by cleaning) stays, because it
    still counts towards the number of baskets.

    Rows are spread by id first, about ``PART_BASKETS`` to a task.  Later steps
    that group by basket keep this partitioning, and some make hundreds of rows
    of a basket, so it bounds the memory of their tasks too.  The table is
    counted for it, so callers pass one that is saved or cached.
    """
    parts = max(baskets.sparkSession.sparkContext.defaultParallelism, baskets.count() // PART_BASKETS + 1)
    return (
        baskets.select(id_column, items_column)
        .repartition(parts, id_column)
        .dropDuplicates([id_column])
        .where(F.col(items_column).isNotNull())
        .select(F.col(id_column), clean_item_array(items_column).alias(items_column))
    )


def item_popularity(baskets: DataFrame, items_column: str = "items") -> DataFrame:
    """Per item, the number of baskets holding it (items are distinct per basket)."""
    return (
        baskets.select(F.explode(items_column).alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("basket_count"))
    )


def top_popular_items(baskets: DataFrame, n: int = 30, items_column: str = "items") -> DataFrame:
    """The ``n`` items in most baskets, ties by smaller item, with rank 1..n.

    ``orderBy().limit()`` plans as a distributed top-n (each task keeps n rows).
    """
    top = item_popularity(baskets, items_column).orderBy(F.desc("basket_count"), F.asc("item")).limit(n)
    return top.select(
        F.row_number().over(_single_order()).cast("int").alias("rank"), "item", "basket_count"
    )


def _single_order():
    # Only used on frames already cut to a handful of rows.
    return Window.orderBy(F.desc("basket_count"), F.asc("item"))


def popular_pool(baskets: DataFrame, n: int = 30, items_column: str = "items") -> DataFrame:
    """A one-row frame holding the top-n items as an ordered array ``pool``."""
    top = top_popular_items(baskets, n, items_column)
    return top.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "item"))), lambda s: s["item"]).alias("pool")
    )


def vocabulary(baskets: DataFrame, items_column: str = "items") -> DataFrame:
    """Distinct items with a 0-based index in code-point order: ``item, index``."""
    distinct = baskets.select(F.explode(items_column).alias("item")).distinct()
    return with_global_index(distinct, [F.asc("item")], "index").select(
        "item", (F.col("index") - 1).cast("int").alias("index")
    )


def encode_baskets(baskets: DataFrame, id_column: str = "basket_id", items_column: str = "items") -> DataFrame:
    """One-hot encode baskets: sorted vocabulary positions and the vocabulary size.

    The vocabulary is numbered with an exact distributed ranking and joined to
    the basket's items, so the time does not depend on how many items there are.
    Baskets with no items keep an empty ``indices`` list.
    """
    vocab = keep(vocabulary(baskets, items_column))
    size = vocab.agg(F.count(F.lit(1)).cast("int").alias("vocab_size"))
    indexed = (baskets.select(id_column, F.explode_outer(items_column).alias("item"))
               .join(sized_broadcast(vocab), "item", "left"))
    encoded = indexed.groupBy(id_column).agg(F.array_sort(F.collect_list("index")).alias("indices"))
    return encoded.crossJoin(F.broadcast(size)).select(id_column, "indices", "vocab_size")


def sort_transactions(lines: DataFrame) -> DataFrame:
    """Kept till lines numbered in till-time order (missing times last), then id, then line.

    One row per distinct line_no; ``seq`` is an exact global position computed
    without funnelling rows through a single task.
    """
    kept = kept_lines(lines).dropDuplicates(["line_no"]).select(
        "line_no", "transaction_id", parse_day_first("date_time").alias("date_time")
    )
    ordered = with_global_index(
        kept, [F.asc_nulls_last("date_time"), F.asc("transaction_id"), F.asc("line_no")], "seq"
    )
    return ordered.select("seq", "line_no", "transaction_id", "date_time")


def item_time_profile(lines: DataFrame) -> DataFrame:
    """Per item, period_day and weekday_weekend of its line with the highest line_no.

    The highest line_no of each item and label pair is found first: a number
    aggregates by hashing, while ``max_by`` of text would sort all lines.  Names
    are stripped afterwards, once for each way of writing them.
    """
    newest = lines.groupBy("item", "period_day", "weekday_weekend").agg(F.max("line_no").alias("line_no"))
    items = newest.select(
        "line_no", strip_outer("item").alias("item"), "period_day", "weekday_weekend"
    ).where(F.col("item").isNotNull() & (F.col("item") != ""))
    last = items.groupBy("item").agg(
        F.max_by(F.struct("period_day", "weekday_weekend"), "line_no").alias("last")
    )
    return last.select("item", "last.period_day", "last.weekday_weekend")


def leave_one_out(baskets: DataFrame, id_column: str = "basket_id", items_column: str = "items",
                  extra: Sequence[str] = ()) -> DataFrame:
    """One case per item of each basket with at least two items.

    ``held_out`` is the item and ``context`` the other items, still sorted;
    ``extra`` names columns of the basket that each case keeps.
    """
    return (
        baskets.where(F.size(items_column) >= 2)
        .select(id_column, *extra, F.col(items_column), F.explode(items_column).alias("held_out"))
        .select(
            id_column, *extra, "held_out",
            F.array_remove(items_column, F.col("held_out")).alias("context"),
        )
        .withColumn("context_size", F.size("context"))
    )


def split_cutoff(baskets: DataFrame, train_fraction: float = 0.8, id_column: str = "basket_id") -> tuple[int, int]:
    """(N, last train id): the first floor(fraction * N) ids in ascending order train.

    Returns ``None`` as the id when no basket trains.
    """
    n = baskets.count()
    n_train = int(train_fraction * n)
    if n_train <= 0:
        return n, None
    return n, kth_smallest(baskets, id_column, n_train)


def ordered_split(baskets: DataFrame, train_fraction: float = 0.8, id_column: str = "basket_id") -> DataFrame:
    """Label each basket ``train`` or ``test``: the lowest ids train, no shuffling."""
    _, cutoff = split_cutoff(baskets, train_fraction, id_column)
    is_train = F.lit(False) if cutoff is None else (F.col(id_column) <= F.lit(cutoff))
    return baskets.withColumn("part", F.when(is_train, "train").otherwise("test"))


def split_parts(baskets: DataFrame, train_fraction: float = 0.8,
                id_column: str = "basket_id") -> tuple[DataFrame, DataFrame]:
    """The train and test baskets of ``ordered_split`` as two frames."""
    _, cutoff = split_cutoff(baskets, train_fraction, id_column)
    if cutoff is None:
        return baskets.where(F.lit(False)), baskets
    is_train = F.col(id_column) <= F.lit(cutoff)
    return baskets.where(is_train), baskets.where(~is_train)
