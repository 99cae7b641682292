"""Small helpers that the corpus operators share."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.session import checkpoint_root, work_path
from lakeshore.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table under ``root`` as its files are laid out, with no extra shuffle."""
    return spark.read.parquet(table_path(root, name))


#: Whether Spark deletes the shuffle files of a query when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """What is written needs its shuffle files no more, and a long job would fill the disks with them."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def hold(df: DataFrame) -> DataFrame:
    """Write a frame to the session's shared checkpoint folder and go on from those files.

    Later steps then read it instead of computing it again, and they survive the
    loss of the executors that made it.
    """
    checkpoint_root(df.sparkSession)
    with _shuffles_deleted(df.sparkSession):
        return df.select("*").checkpoint()  # a query of its own, planned under this setting


def store(df: DataFrame) -> DataFrame:
    """Like ``hold``, as compressed Parquet: for wide frames of which later steps read a part of the columns."""
    path = work_path(df.sparkSession, "held")
    with _shuffles_deleted(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def text_bytes(docs: DataFrame) -> int:
    """Bytes of UTF-8 text in the whole table."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def parts_for(size: int, each: int) -> int:
    """How many parts of at most about ``each`` a total of ``size`` needs."""
    return max(1, math.ceil(size / each))


#: Rows of a table that is sent whole to every task.
FEW = 100_000


def join_few(rows: DataFrame, keyed: DataFrame, key: str) -> DataFrame:
    """Join with a stored table of one row for each key, without moving ``rows`` if that table is small.

    Left to itself Spark may shuffle by a key that most rows share, even for a handful
    of keys.  A table of more than ``FEW`` rows is joined as usual, where Spark splits large keys.
    """
    return rows.join(F.broadcast(keyed) if keyed.count() <= FEW else keyed, key)


def running_totals(rows: DataFrame, group: str, order: Sequence[str | Column], value: Column) -> DataFrame:
    """Add ``before``, the sum of ``value`` over all earlier rows of the same group, and ``total``, that over all its rows.

    ``group`` must not be null.  Rows are dealt to tasks by ranges of group and
    order, so a group of any size is spread over many of them, and only one sum for
    each task and group is compared with the others.
    """
    ranged = hold(hold(rows).repartitionByRange(group, *order)).withColumn("part", F.spark_partition_id())
    sums = hold(ranged.groupBy(group, "part").agg(F.sum(value).alias("own")))
    every, earlier = Window.partitionBy(group), Window.partitionBy(group).orderBy("part")
    sums = sums.select(group, "part", F.sum("own").over(every).alias("total"), F.coalesce(
        F.sum("own").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ahead"))
    within = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.withColumn("within", F.coalesce(F.sum(value).over(within), F.lit(0))).join(
        sums, [group, "part"]).withColumn("before", F.col("ahead") + F.col("within")).drop("part", "ahead", "within")
