"""Exact order statistics on distributed data.

Spark rows have no order, and an unpartitioned window puts every row into one
task.  These helpers give exact positions while keeping the work distributed:

* ``kth_smallest`` narrows a histogram of the key until the k-th value is
  pinned down; each pass is one aggregation that returns at most ``buckets``
  rows to the driver.
* ``with_global_index`` range-sorts the frame, numbers rows inside each sorted
  partition, checkpoints that, and adds per-partition offsets (one row per
  partition) to get a 1-based position over the whole frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import freeze

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def kth_smallest(df: DataFrame, column: str, k: int, buckets: int = 4096,
                 final_rows: int = 50_000) -> int:
    """The k-th smallest value (1-based, counting repeats) of an integral column."""
    c = F.col(column)
    stats = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi"), F.count(c).alias("n")).first()
    if k < 1 or k > (stats["n"] or 0):
        raise ValueError(f"k={k} is outside 1..{stats['n']}")
    lo, hi, below = int(stats["lo"]), int(stats["hi"]), 0
    while True:
        width = (hi - lo) // buckets + 1
        in_range = df.where(c.between(lo, hi))
        # Exact integer division on decimals, so no key range can overflow a long.
        bucket = F.expr(f"(CAST(`{column}` AS DECIMAL(38,0)) - {lo}) div {width}").cast("long")
        hist = sorted(
            (int(r["b"]), int(r["n"]))
            for r in in_range.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
        )
        for b, n in hist:
            if below + n >= k:
                break
            below += n
        lo, hi = lo + b * width, min(hi, lo + b * width + width - 1)
        if lo == hi:
            return lo
        if n <= final_rows:
            rest = k - below
            row = (df.where(c.between(lo, hi)).select(c.alias("v"))
                   .orderBy("v").offset(rest - 1).limit(1).first())
            return int(row["v"])


def with_global_index(df: DataFrame, order_by: list, name: str = "row_index") -> DataFrame:
    """Add a 1-based position over the whole frame in the given order.

    ``order_by`` must make the order total (end it with a unique key), or tied
    rows get an arbitrary but fixed order.  The sorted, numbered frame is
    checkpointed, so a recomputed task can never renumber rows.
    """
    ordered = freeze(df.orderBy(*order_by).withColumn("_gid", F.monotonically_increasing_id()))
    pid = F.shiftright(F.col("_gid"), _ROW_BITS)
    counts = ordered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted frame: a bounded broadcast.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_gid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        ordered.join(F.broadcast(offsets), pid == F.col("_pid"))
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_gid", "_pid", "_offset")
    )
