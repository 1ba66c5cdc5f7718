"""Joins against small dimension tables, broadcast only after a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import BROADCAST_ROW_LIMIT


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The frame with a broadcast hint if it holds at most ``max_rows`` rows.

    It is counted first, so callers pass a cached or checkpointed one.  Beyond the bound the frame is returned as is and the join shuffles; AQE's
    skew handling then splits partitions of hot keys.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
