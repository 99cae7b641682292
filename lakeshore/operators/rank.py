"""Ordering, numbering, top-k and arg-max operators.

Global numbering never runs on a single partition: rows are range-partitioned
by the ordering, the partitioned data is checkpointed (so a retried task sees
the same partition boundaries), each partition is counted, and the counts'
running sum gives every partition its offset.  The input is kept only while
it is sampled for the range boundaries and checkpointed.  Only the per-partition counts,
one row per partition, meet in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import checkpoint_root

_PART = "__part"
_LOCAL = "__local"
_COUNT = "__count"
_OFFSET = "__offset"


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "posicao",
                partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (which should be a total order).

    Reports have int positions; pass ``kind="long"`` where a table can have more rows.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order)
    # Range partitioning samples its input in a job of its own; keep the input
    # while it is sampled and checkpointed so it is computed once, then release it.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = source.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    ranged = ranged.checkpoint(eager=True)
    source.unpersist()
    tagged = ranged.withColumn(_PART, F.spark_partition_id()).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
    offsets = counts.withColumn(
        _OFFSET,
        F.coalesce(F.sum(_COUNT).over(Window.orderBy(_PART).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(_PART, _OFFSET)
    # One row per partition: the offsets table is bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), _PART).withColumn(
        name, (F.col(_OFFSET) + F.col(_LOCAL) + 1).cast(kind))
    return numbered.drop(_PART, _LOCAL, _OFFSET)


def dense_keys(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Surrogate keys 1..n without gaps in ``order`` (rows should be distinct)."""
    return number_rows(df, order, name)


def top_k(df: DataFrame, order: Sequence[Column | str], k: int,
          position: str | None = "posicao") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k when ``position`` is given."""
    order_cols = _cols(order)
    top = df.orderBy(*order_cols).limit(k)
    if position is None:
        return top
    # At most k rows reach this window.
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def argmax_row(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """The whole first row in ``order`` (no row for empty input)."""
    return df.orderBy(*_cols(order)).limit(1)


def keep_best(df: DataFrame, keys: Sequence[str], maximize: Sequence[Column]) -> DataFrame:
    """Keep, per key, the whole row whose ``maximize`` values are largest.

    The values compare left to right as a struct (a null field sorts below any
    value).  The choice is a ``max_by`` aggregate, which combines map-side, so
    a hot key is reduced before the shuffle instead of sorted in one task.
    """
    return _pick(df, keys, maximize, F.max_by)


def keep_least(df: DataFrame, keys: Sequence[str], minimize: Sequence[Column]) -> DataFrame:
    """Keep, per key, the whole row whose ``minimize`` values are smallest."""
    return _pick(df, keys, minimize, F.min_by)


def _pick(df, keys, ranking, chooser) -> DataFrame:
    value_cols = [c for c in df.columns if c not in keys]
    rank = F.struct(*[c.alias(f"r{i}") for i, c in enumerate(_cols(ranking))])
    packed = df.select(*keys, rank.alias("__rank"),
                       F.struct(*[F.col(c) for c in value_cols]).alias("__row"))
    best = packed.groupBy(*keys).agg(chooser("__row", "__rank").alias("__row"))
    return best.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in value_cols]).select(*df.columns)


def number_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str],
                         name: str = "posicao") -> DataFrame:
    """``name`` = 1, 2, ... inside each group following ``order``.

    Rows are numbered globally in (group, order) order by ``number_rows``;
    each group's first position is a partial aggregate; the difference gives
    the position inside the group.  A group holding a large share of the rows
    is therefore numbered across many tasks, not sorted in one.
    """
    keyed = [F.asc_nulls_first(g) for g in groups]
    numbered = number_rows(df, keyed + _cols(order), "__global", kind="long")
    starts = numbered.groupBy(*[F.col(g).alias(f"__g{i}") for i, g in enumerate(groups)]).agg(
        F.min("__global").alias("__start"))
    cond = None
    for i, g in enumerate(groups):
        part = numbered[g].eqNullSafe(starts[f"__g{i}"])
        cond = part if cond is None else cond & part
    joined = numbered.join(starts, cond)
    return joined.withColumn(name, (F.col("__global") - F.col("__start") + 1).cast("int")).select(
        *df.columns, name)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], k: int,
                    name: str = "posicao") -> DataFrame:
    """The first ``k`` rows of each group; Spark limits each group before the sort."""
    w = Window.partitionBy(*groups).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)
