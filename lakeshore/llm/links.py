"""Groups of rows that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.frames import hold


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root``: every node of the links with the smallest node it can reach.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then each node hands its smaller neighbours to
    the smallest of them.  Both keep the components as they are, and the links end
    up pointing straight at the roots after a logarithmic number of rounds.  Minima
    are combined before the shuffle, and a node with very many links is only ever
    joined, never gathered, so Spark can split it.  Links with a null end are
    ignored, as are those from a node to itself.
    """
    edges = hold(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                 .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo")))
                 .distinct())
    before = _state(edges)
    while before[0]:
        edges = hold(_smaller_to_least(_larger_to_least(edges)).distinct())
        now = _state(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first())


def _larger_to_least(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("at"), F.col("lo").alias("to")).unionByName(
        edges.select(F.col("lo").alias("at"), F.col("hi").alias("to")))
    least = both.groupBy("at").agg(F.least(F.col("at"), F.min("to")).alias("least"))
    return both.where("to > at").join(least, "at").select(F.col("to").alias("hi"), F.col("least").alias("lo"))


def _smaller_to_least(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    return edges.join(least, "hi").select(
        F.when(F.col("lo") == F.col("least"), F.col("hi")).otherwise(F.col("lo")).alias("hi"),
        F.col("least").alias("lo"))
