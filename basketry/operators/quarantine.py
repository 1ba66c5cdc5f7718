"""Faults of raw till lines, and which lines can be used in spite of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import strip_outer
from basketry.functions.timefmt import parse_day_first


def line_faults(lines: DataFrame) -> DataFrame:
    """Each line once, with ``faults``, the names of its faulty columns in order, and ``usable``.

    A missing receipt, a missing or blank item or label, and an impossible or
    differently written till time are faults.  Only a line without its receipt or
    its item cannot be used: the others still count in a basket.
    """
    blank = lambda c: F.coalesce(strip_outer(c) == "", F.lit(True))
    faulty = {"date_time": parse_day_first("date_time").isNull(), "item": blank("item"), "period_day": blank("period_day"),
              "transaction": F.col("transaction").isNull(), "weekday_weekend": blank("weekday_weekend")}
    # Each set of faults has a number, by which it is looked up in a constant list: that is compiled code, as filtering is not.
    number = sum((F.when(wrong, 1 << i).otherwise(0) for i, wrong in enumerate(faulty.values())), F.lit(0))
    sets = [F.array(*[F.lit(name) for i, name in enumerate(faulty) if n >> i & 1]).cast("array<string>")
            for n in range(1 << len(faulty))]
    return lines.dropDuplicates(["line_no"]).select(
        "*", F.get(F.array(*sets), number).alias("faults"), (~faulty["item"] & ~faulty["transaction"]).alias("usable"))
