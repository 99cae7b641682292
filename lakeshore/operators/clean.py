"""Table-cleaning operators: rename, null markers and defaults, typing, unpacking lists.

Each is one ``select`` (or ``filter``/``fillna``) of built-in expressions, so a
chain of them stays a single pass inside generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.numbers import whole_number
from lakeshore.functions.text import strip_py


def project_rename(df: DataFrame, mapping: Mapping[str, str], drop: Iterable[str] = ()) -> DataFrame:
    """Drop ``drop``, rename by ``mapping`` and keep every other column in place."""
    dropped = set(drop)
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns if c not in dropped])


def null_markers(c: Column, markers: Sequence[str] = ("\\N",)) -> Column:
    """Null for a marker or for text empty after trimming; other text unchanged."""
    stripped = strip_py(c)
    is_marker = F.length(stripped) == 0
    for m in markers:
        is_marker = is_marker | (stripped == F.lit(m))
    return F.when(is_marker, None).otherwise(c)


def apply_null_policy(df: DataFrame, required: Sequence[str] = (),
                      defaults: Mapping[str, object] | None = None,
                      markers: Sequence[str] | None = None, text_columns: Sequence[str] = ()) -> DataFrame:
    """Turn null markers into nulls, drop rows missing a required column, fill defaults."""
    out = df
    if markers is not None:
        out = out.select(*[null_markers(F.col(c), markers).alias(c) if c in text_columns else F.col(c)
                           for c in out.columns])
    if required:
        out = out.dropna(subset=list(required))
    if defaults:
        out = out.fillna(dict(defaults))
    return out


def coerce_types(df: DataFrame, types: Mapping[str, str], drop_invalid: Sequence[str] = ()) -> DataFrame:
    """Cast text columns; bad values become null, and rows whose listed columns fail are dropped.

    The type ``whole`` accepts whole numbers written with a zero fraction
    (``95.0``) as integers.
    """
    cast = {}
    for c, t in types.items():
        cast[c] = whole_number(F.col(c)) if t == "whole" else F.trim(F.col(c)).try_cast(t)
    out = df.withColumns(cast)
    if drop_invalid:
        out = out.dropna(subset=list(drop_invalid))
    return out


def explode_delimited(df: DataFrame, column: str, sep: str = ",", name: str | None = None) -> DataFrame:
    """One trimmed, non-empty value per row from a delimited text column."""
    name = name or column
    others = [c for c in df.columns if c != column]
    pieces = df.select(*others, F.explode(F.split(F.col(column), sep)).alias("__piece"))
    value = strip_py(F.col("__piece"))
    return pieces.filter(F.length(value) > 0).select(*others, value.alias(name))


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact repeats removed over all columns, or over the projection to ``columns``."""
    return (df.select(*columns) if columns else df).distinct()


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """Set union of frames with the same column names."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()
