"""Data-quality audits: key uniqueness, not-null, references, functional dependencies.

All rules on single rows of a table are one aggregate over it; key counts use a
partial aggregate each, references a left-anti join.  The counts are stacked into
one small table of (rule, violations).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def _pk_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    any_null = _any_null(keys)
    nulls = df.filter(any_null).agg(F.count(F.lit(1)).alias("v"))
    dup = (df.filter(~any_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
           .agg(F.count_if(F.col("n") > 1).alias("v")))
    return nulls.unionByName(dup).agg(F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("violacoes"))


def _fk_count(child: DataFrame, cols: Sequence[str], parent: DataFrame, pcols: Sequence[str]) -> DataFrame:
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in cols])
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(pcols, cols)]).distinct()
    orphans = child.filter(present).select(*cols).join(keys, list(cols), "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("violacoes"))


def _fd_count(df: DataFrame, key: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """Key values with more than one distinct attribute combination (null equals null)."""
    combos = df.select(*key, *attrs).distinct()
    per_key = combos.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.count_if(F.col("n") > 1).cast("long").alias("violacoes"))


def count_violations(rules: Sequence[tuple]) -> DataFrame:
    """One row per rule with its violation count.

    Rules are tuples ``(name, kind, table, columns[, parent, parent_columns])``
    with kind ``pk`` (duplicate or null keys), ``nn`` (nulls), ``fk``
    (non-null values missing from the parent), ``fd`` (a key with several
    distinct attribute tuples; ``parent`` holds the attribute names) or
    ``expr`` (``columns`` is a boolean Column counted where true).
    """
    parts, of_rows = [], {}
    for rule in rules:
        name, kind, table = rule[0], rule[1], rule[2]
        if kind in ("nn", "expr"):
            broken = _any_null(rule[3]) if kind == "nn" else rule[3]
            of_rows.setdefault(id(table), (table, []))[1].append((name, F.count_if(broken)))
        elif kind == "pk":
            parts.append(_pk_count(table, rule[3]).select(F.lit(name).alias("regra"), "violacoes"))
        elif kind == "fk":
            parts.append(_fk_count(table, rule[3], rule[4], rule[5]).select(F.lit(name).alias("regra"), "violacoes"))
        elif kind == "fd":
            parts.append(_fd_count(table, rule[3], rule[4]).select(F.lit(name).alias("regra"), "violacoes"))
        else:
            raise ValueError(f"unknown rule kind {kind}")
    for table, counts in of_rows.values():  # all rules on single rows share one scan of their table
        totals = table.agg(F.array(*[F.struct(F.lit(name).alias("regra"), count.cast("long").alias("violacoes"))
                                     for name, count in counts]).alias("regras"))
        parts.append(totals.select(F.inline("regras")))
    return reduce(DataFrame.unionByName, parts)


def validate_keys(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Rows, distinct keys, repeated keys and surplus rows of one table's key.

    Null is a key value like any other.  One partial aggregate per key, then a
    global aggregate over the key counts.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return _key_report(per_key, table, keys)


def _key_report(per_key: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    stats = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("linhas"),
        F.count(F.lit(1)).cast("long").alias("chaves_distintas"),
        F.count_if(F.col("n") > 1).cast("long").alias("chaves_repetidas"))
    return stats.select(
        F.lit(table).alias("tabela"), F.lit(",".join(keys)).alias("chave"), "linhas",
        "chaves_distintas", "chaves_repetidas",
        (F.col("linhas") - F.col("chaves_distintas")).alias("linhas_excedentes"))


_ROWS = "__linhas"


def write_unique(df: DataFrame, path: str, table: str, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Write one row for each key, and audit the key from what was written.

    Returns the written rows and the report of ``validate_keys`` on ``df``.  Of rows that share
    a key the smallest stays.  The table is computed once: its key counts are written with it.
    """
    others = [c for c in df.columns if c not in keys]
    least = [F.min(F.struct(*others)).alias("__outras")] if others else []
    unique = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(_ROWS), *least)
    unique.select(*keys, *[F.col(f"__outras.{c}") for c in others], _ROWS).write.mode("overwrite").parquet(path)
    written = df.sparkSession.read.parquet(path)
    return written.select(*df.columns), _key_report(written.select(F.col(_ROWS).alias("n")), table, keys)
