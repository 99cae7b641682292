"""App-store listing: patch known shifted rows, clean text into numbers, rank.

The raw listing is all text.  Cleaning keeps each app's first row (smallest
ordinal) with a ``min_by`` aggregate, then types installs, price, rating and
reviews with ``try_cast`` so bad text becomes null instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.rank import argmax_row, keep_least, number_rows, top_k

RAW_COLUMNS = ["ordinal", "app", "category", "rating", "reviews", "installs", "type", "price",
               "content_rating"]
OTHERS = "Outros"


def patch_rows(df: DataFrame, key: str, corrections: DataFrame) -> DataFrame:
    """Overwrite every column of rows named in ``corrections``, nulls included.

    The corrections table is joined on ``key``; a matched row takes all of the
    correction's columns, even null ones (a ``coalesce`` would keep the bad
    value instead).
    """
    fixes = corrections.select(F.col(key).alias("__k"), *[
        F.col(c).alias(f"__fix_{c}") for c in corrections.columns if c != key]).withColumn("__hit", F.lit(True))
    joined = df.join(fixes, df[key] == F.col("__k"), "left")
    cols = []
    for c in df.columns:
        if c != key and c in corrections.columns:
            cols.append(F.when(F.col("__hit"), F.col(f"__fix_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def clean_apps(raw: DataFrame) -> DataFrame:
    """One row per app (its smallest ordinal), numbers parsed from text."""
    typed = raw.withColumn("ordinal", F.col("ordinal").try_cast("long"))
    first = keep_least(typed, ["app"], [F.col("ordinal")])
    return first.select(
        "ordinal", "app", "category",
        F.trim("rating").try_cast("double").alias("rating"),
        F.trim("reviews").try_cast("bigint").alias("reviews"),
        F.regexp_replace(F.trim("installs"), "[,+]", "").try_cast("bigint").alias("installs"),
        "type",
        F.regexp_replace(F.trim("price"), r"\$", "").try_cast("decimal(10,2)").alias("price"),
        "content_rating")


def top_categories_plus_other(apps: DataFrame, k: int = 5) -> DataFrame:
    counts = apps.filter(F.col("category").isNotNull()).groupBy(F.col("category").alias("categoria")).agg(
        F.count(F.lit(1)).alias("quantidade"))
    top = top_k(counts, [F.desc("quantidade"), F.asc("categoria")], k, None)
    # ``top`` holds at most k rows.
    rest = counts.join(F.broadcast(top.select("categoria")), "categoria", "left_anti").agg(
        F.sum("quantidade").alias("quantidade")).filter(F.col("quantidade") > 0).select(
        F.lit(OTHERS).alias("categoria"), F.col("quantidade").cast("long").alias("quantidade"))
    return top.select("categoria", "quantidade").unionByName(rest)


def top_categories_by_rating(apps: DataFrame, k: int = 5) -> DataFrame:
    means = apps.filter(F.col("rating").isNotNull() & F.col("category").isNotNull()).groupBy(
        F.col("category").alias("categoria")).agg(F.avg("rating").alias("media"))
    return top_k(means, [F.desc("media"), F.asc("categoria")], k).select("posicao", "categoria", "media")


def share_of_total(df: DataFrame, column: str) -> DataFrame:
    """Count and percentage of non-null rows per value."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("quantidade"))
    total = counts.agg(F.sum("quantidade").alias("__t"))
    # ``total`` is one row.
    return counts.crossJoin(F.broadcast(total)).select(
        column, "quantidade", (F.col("quantidade") * 100.0 / F.col("__t")).alias("percentual"))


def free_paid_share(apps: DataFrame) -> DataFrame:
    return share_of_total(apps, "type")


def most_installed_apps(apps: DataFrame, k: int = 5) -> DataFrame:
    return top_k(apps, [F.desc_nulls_last("installs"), F.asc("ordinal")], k).select("posicao", "app", "installs")


def most_reviewed_apps(apps: DataFrame, k: int = 10) -> DataFrame:
    return top_k(apps, [F.desc_nulls_last("reviews"), F.asc("ordinal")], k).select("posicao", "app", "reviews")


def dearest_app(apps: DataFrame) -> DataFrame:
    return argmax_row(apps, [F.desc_nulls_last("price"), F.asc("ordinal")])


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-blank value, numbered by count descending then value."""
    present = df.filter(F.length(F.trim(F.col(column))) > 0)
    counts = present.groupBy(column).agg(F.count(F.lit(1)).alias("quantidade"))
    return number_rows(counts, [F.desc("quantidade"), F.asc(column)]).select("posicao", column, "quantidade")


def content_rating_counts(apps: DataFrame) -> DataFrame:
    return value_counts(apps, "content_rating")
