"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter


def _norm(value, digits: int = 9):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(spark_rows, duck_rows, digits: int = 9, show: int = 5) -> str:
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows\n"
            f"only in spark: {only_a}\nonly in sql: {only_b}")
