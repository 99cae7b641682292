"""Exact arithmetic helpers: money text, means rounded half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int_div(x: Column, y: Column) -> Column:
    """Exact floor division of non-negative whole decimals (no rounded quotient)."""
    x = x.cast("decimal(38,0)")
    y = y.cast("decimal(38,0)")
    return ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")


def exact_mean(total: Column, count: Column, in_scale: int, out_scale: int) -> Column:
    """``total / count`` rounded half away from zero to ``out_scale`` places.

    ``total`` is an exact sum with ``in_scale`` decimals (an integer sum has 0).
    The division is done on whole units with integer arithmetic, so no
    intermediate rounding can move the result across a half-way point.
    Result: ``decimal(38, out_scale)``; null when ``count`` is 0.
    """
    units = (total * F.lit(10 ** in_scale)).cast("decimal(38,0)")
    up = max(0, out_scale - in_scale)
    down = max(0, in_scale - out_scale)
    scaled = units * F.lit(10 ** up).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)") * F.lit(10 ** down).cast("decimal(38,0)")
    magnitude = _int_div(F.abs(scaled) * 2 + n, n * 2)
    signed = F.when(scaled < 0, -magnitude).otherwise(magnitude)
    value = signed.cast("decimal(38,0)") / F.lit(10 ** out_scale).cast("decimal(38,0)")
    return F.when(count > 0, value.cast(f"decimal(38,{out_scale})"))


def exact_ratio(num: Column, den: Column, out_scale: int) -> Column:
    """``num / den`` for whole numbers, rounded half away from zero; null when ``den`` is 0."""
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    scaled = n * F.lit(10 ** out_scale).cast("decimal(38,0)")
    magnitude = _int_div(F.abs(scaled) * 2 + F.abs(d), F.abs(d) * 2)
    negative = (scaled < 0) != (d < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    value = signed.cast("decimal(38,0)") / F.lit(10 ** out_scale).cast("decimal(38,0)")
    return F.when(d != 0, value.cast(f"decimal(38,{out_scale})"))






def whole_number(text: Column, type_name: str = "int") -> Column:
    """Parse a whole number, accepting a zero fraction such as ``95.0``; else null."""
    as_dec = F.trim(text).try_cast("decimal(38,6)")
    # The cast rounds, so digits beyond its scale are looked for in the text.
    whole = (as_dec == F.floor(as_dec)) & ~F.trim(text).rlike(r"^[^eE]*\.[0-9]*[1-9][0-9]*\z")
    return F.when(whole, as_dec.try_cast(type_name))
