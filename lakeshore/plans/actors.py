"""Actor box-office lines: a comma-separated file whose unquoted commas in actor
names add fields.  The reader folds the surplus back into the name; the
analyses rank, count and average the typed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.rank import argmax_row, number_rows
from lakeshore.sources.files import numbered_lines, split_overflow
from lakeshore.sources.sinks import sink_text_report

ACTOR_COLUMNS = ["actor", "total_gross", "number_of_movies", "average_per_movie", "top_movie", "gross"]


def read_actor_lines(spark: SparkSession, path: str) -> DataFrame:
    """Typed actor rows of the headered file(s) at ``path``; blank lines skipped."""
    lines = numbered_lines(spark, path, "__pos")
    header = lines.filter(F.col("__pos") == 1).select(F.col("value").alias("__header"))
    # The header is a single row.
    body = lines.join(F.broadcast(header), F.col("value") == F.col("__header"), "left_anti")
    data = body.filter(F.length(F.trim(F.col("value"))) > 0)
    numbered = number_rows(data, [F.asc("__pos")], "line_no", kind="long")
    f = split_overflow(F.col("value"), len(ACTOR_COLUMNS))
    return numbered.select(
        F.col("line_no").cast("long").alias("line_no"), text(f[0]).alias("actor"),
        money(f[1]).alias("total_gross"), f[2].try_cast("int").alias("number_of_movies"),
        money(f[3]).alias("average_per_movie"), text(f[4]).alias("top_movie"), money(f[5]).alias("gross"))


def text(c: F.Column) -> F.Column:
    """Trimmed text; empty gives null."""
    return F.when(F.length(c) > 0, c)


def money(c: F.Column) -> F.Column:
    return c.try_cast("decimal(18,2)")


def actor_mean_gross(actors: DataFrame) -> DataFrame:
    """Mean of the parsable gross values (blank and bad ones skipped, not zero)."""
    return actors.agg(F.avg("gross").cast("double").alias("media_gross"))


def actor_most_movies(actors: DataFrame) -> DataFrame:
    return argmax_row(actors, [F.desc_nulls_last("number_of_movies"), F.asc("line_no")])


def money_text(c: F.Column) -> F.Column:
    """``$1,234.50``; null amounts print as ``N/A``."""
    return F.when(c.isNull(), F.lit("N/A")).otherwise(F.concat(F.lit("$"), F.format_number(c, 2)))


def actors_ranked_report(actors: DataFrame) -> DataFrame:
    ranked = number_rows(actors, [F.desc_nulls_last("total_gross"), F.asc("line_no")])
    line = F.concat_ws(" - ", F.col("posicao").cast("string"), F.coalesce("actor", F.lit("")),
                       money_text(F.col("total_gross")))
    return ranked.select("posicao", line.alias("linha"))


def top_film_counts(actors: DataFrame) -> DataFrame:
    films = actors.filter(F.length(F.trim(F.col("top_movie"))) > 0).groupBy("top_movie").agg(
        F.count(F.lit(1)).alias("quantidade"))
    ranked = number_rows(films, [F.desc("quantidade"), F.asc("top_movie")])
    return ranked.select("posicao", "top_movie", "quantidade")


def write_ranked_report(report: DataFrame, path: str) -> str:
    return sink_text_report(report, "linha", path, ["posicao"])
