"""Reproducible synthetic data: draws derived from a key and a seed.

Every draw is a hash of (key, seed, purpose), so the same key and seed give
the same value on any executor, after any retry, in any partitioning, with
no random state to carry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.rank import dense_keys

# South American countries people are drawn from, uniformly.
COUNTRIES = ("Argentina", "Bolívia", "Brasil", "Chile", "Colômbia", "Equador", "Guiana", "Paraguai",
             "Peru", "Suriname", "Uruguai", "Venezuela", "Guiana Francesa")

_UNIT = float(1 << 53)


def uniform(key: Column, seed: int, purpose: str) -> Column:
    """A value in [0, 1) determined by key, seed and purpose."""
    h = F.xxhash64(key, F.lit(seed), F.lit(purpose))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def uniform_int(key: Column, seed: int, purpose: str, low: int, high: int) -> Column:
    """A whole number from ``low`` to ``high`` inclusive."""
    h = F.xxhash64(key, F.lit(seed), F.lit(purpose))
    return (F.lit(low) + F.pmod(h, F.lit(high - low + 1))).cast("int")


def pick(values: Sequence[str], index: Column) -> Column:
    """The entry at a 0-based index of a literal list."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def enrich_synthetic(df: DataFrame, key: str, seed: int = 40) -> DataFrame:
    """Add schooling (33 % / 44.22 % / 22.78 %), a country and a birth year 1945-2010."""
    k = F.col(key)
    first = uniform(k, seed, "escolaridade-1")
    second = uniform(k, seed, "escolaridade-2")
    schooling = (F.when(first < 0.33, F.lit("Fundamental"))
                 .when(second < 0.66, F.lit("Medio")).otherwise(F.lit("Superior")))
    return df.withColumns({
        "escolaridade": schooling,
        "pais": pick(COUNTRIES, uniform_int(k, seed, "pais", 0, len(COUNTRIES) - 1)),
        "ano_nascimento": uniform_int(k, seed, "ano", 1945, 2010)})


def sample_from_pool(spark: SparkSession, pool: DataFrame, column: str, n: int, seed: int = 40) -> DataFrame:
    """``n`` rows (id 0..n-1) drawing ``column`` uniformly with replacement from ``pool``.

    The pool is numbered densely, each generated id hashes to a pool index,
    and a plain equi-join attaches the value; adaptive execution broadcasts
    the pool only when its measured size is under the broadcast threshold.
    """
    names = pool.select(F.col(column).alias("nome")).filter(F.col("nome").isNotNull()).distinct()
    numbered = dense_keys(names, [F.asc("nome")], "__idx")
    size = numbered.count()
    if size == 0:
        return spark.range(0).select(F.col("id"), F.lit(None).cast("string").alias("nome")).limit(0)
    draws = spark.range(n).withColumn(
        "__idx", (F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit("pool")), F.lit(size)) + 1).cast("int"))
    return draws.join(numbered, "__idx").select("id", "nome")
