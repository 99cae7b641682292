"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal


def normalize(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normalize(value.asDict())
    return value


def bag(rows):
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=repr)


def assert_same_rows(spark_df, duck_rows):
    got = bag([tuple(r) for r in spark_df.collect()])
    want = bag(duck_rows)
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    if got != want:
        g, w = Counter(got), Counter(want)
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        raise AssertionError(f"missing {missing}, unexpected {extra}")
