"""Batch jobs from raw inputs to saved baskets, itemsets and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.text import strip_outer
from basketry.operators.baskets import build_baskets, receipts_with_period
from basketry.operators.grouped_mining import rules_by_group
from basketry.operators.mining import mine_rules
from basketry.session import keep
from basketry.sources.readers import read_till_lines
from basketry.sources.writers import write_baskets_csv, write_baskets_parquet, write_itemsets, write_rules

PART_BASKETS = 500_000  # baskets that one task caches and mines


def prepare_baskets(spark: SparkSession, lines_path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw till lines -> one sorted, distinct item list per receipt, saved twice.

    Writes ``{out_dir}/baskets_parquet`` (native list column) and
    ``{out_dir}/baskets_csv`` (list as Python text) and returns the Parquet
    table as read back.
    """
    baskets = build_baskets(read_till_lines(spark, lines_path, fmt))
    table = write_baskets_parquet(baskets, f"{out_dir}/baskets_parquet")
    write_baskets_csv(table, f"{out_dir}/baskets_csv", id_column="transaction_id")
    return table


def mine_basket_rules(baskets: DataFrame, out_dir: str, min_support: float = 0.01,
                      min_confidence: float = 0.2) -> DataFrame:
    """Mine itemsets and all rules with twelve measures; save both as CSV; return the rules."""
    itemsets, rules = mine_rules(keep(baskets), min_support, min_confidence)
    rules = keep(rules)
    write_itemsets(itemsets, f"{out_dir}/frequent_itemsets")
    write_rules(rules, f"{out_dir}/rules")
    return rules


def transactions_to_rules(spark: SparkSession, lines_path: str, out_dir: str, min_support: float = 0.01,
                          min_confidence: float = 0.2, fmt: str = "parquet") -> DataFrame:
    """Till lines -> receipt baskets (saved) -> itemsets and rules (saved); return the rules.

    Saved baskets take many times less room than cached ones, so a task that
    reads its share of the files would cache far more than that.  They are spread
    by receipt first, at most about ``PART_BASKETS`` to a task.
    """
    baskets = build_baskets(read_till_lines(spark, lines_path, fmt))
    table = write_baskets_parquet(baskets, f"{out_dir}/baskets_parquet")
    parts = max(spark.sparkContext.defaultParallelism, table.count() // PART_BASKETS + 1)
    return mine_basket_rules(table.repartition(parts, "transaction_id"), out_dir, min_support, min_confidence)


def rules_by_period(lines: DataFrame, min_support: float = 0.01, min_confidence: float = 0.2) -> DataFrame:
    """Association rules mined separately for each time of day of the receipts.

    Each receipt counts in the period it was rung up in (``receipts_with_period``);
    within a period, supports are shares of that period's receipts, so a pairing
    that only holds in the morning shows up there even if it is rare over the
    day.  Receipts without a period are left out.
    """
    receipts = keep(receipts_with_period(lines).where(F.col("period").isNotNull()))
    return rules_by_group(receipts, "period", "transaction_id", min_support, min_confidence)


def rules_by_cafe(lines: DataFrame, cafes: DataFrame, min_support: float = 0.01, min_confidence: float = 0.2,
                  least: int = 5) -> DataFrame:
    """Association rules mined separately for the receipts of each café.

    ``cafes`` names the café of a ``transaction``; names are stripped and read in
    lower case, and receipts without one are left out.  Itemsets need ``least``
    receipts, or those of a café with few receipts would all be frequent.
    """
    name = F.lower(strip_outer("cafe"))
    named = (cafes.select(F.col("transaction").alias("transaction_id"), name.alias("cafe")).where("cafe <> ''")
             .dropDuplicates(["transaction_id"]))
    receipts = keep(build_baskets(lines).join(named, "transaction_id"))
    return rules_by_group(receipts, "cafe", "transaction_id", min_support, min_confidence, least)
