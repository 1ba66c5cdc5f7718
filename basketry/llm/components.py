"""Connected components of a link table, by repeated minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b): the smallest id it is linked to, over any path.

    Each round takes the smallest label among an id's neighbours, then follows
    that label once more, so the reach doubles; it stops when no label moves.
    Every step is an aggregation or an equi-join, and each round is
    checkpointed, so a lost executor costs at most one round.
    """
    links = links.select("a", "b").where("a <> b")
    both = freeze(links.union(links.select("b", "a")).distinct())
    labels = freeze(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component")))
    while True:
        near = (both.join(labels.select(F.col("id").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", F.col("component").alias("before"),
                                               F.least("component", "near").alias("component"))
        heads = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        moved = freeze(lower.join(heads, "component").select(
            "id", F.least("component", "further").alias("component"), "before"))
        labels = moved.select("id", "component")
        if moved.where("component <> before").isEmpty():
            return labels
