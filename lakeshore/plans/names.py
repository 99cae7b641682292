"""Name registrations (name, sex, year, total): catalogued tables and rankings.

The names data is declared as an external CSV table in the catalogue and
read by name; the per-sex maximum is one ``max_by`` aggregate rather than a
scan per sex, and the top names per decade use a per-group limited window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.rank import keep_least, top_k, top_k_per_group
from lakeshore.sources.files import catalog_external_table, catalog_register_folder
from lakeshore.sources.sinks import sink_json_partitioned

NAMES_DDL = "nome STRING, sexo STRING, total INT, ano INT"


def write_names_csv(names: DataFrame, path: str) -> str:
    names.select("nome", "sexo", "total", "ano").write.mode("overwrite").option("header", True).csv(path)
    return path


def catalogued_names(spark: SparkSession, csv_path: str, database: str = "lake_names",
                     table: str = "nomes") -> DataFrame:
    """The names CSV declared as an external table and read through the catalogue."""
    return catalog_external_table(spark, database, table, NAMES_DDL, csv_path)


def publish_names_json(names: DataFrame, path: str, database: str = "lake_names",
                       table: str = "nomes_json") -> DataFrame:
    """JSON Lines partitioned by sex and year, registered with its partitions."""
    sink_json_partitioned(names.select("nome", "total", "sexo", "ano"), path, ["sexo", "ano"])
    return catalog_register_folder(names.sparkSession, database, table, path, "json")


def names_by_year_sex(names: DataFrame) -> DataFrame:
    return names.groupBy(F.col("ano").cast("int").alias("ano"), "sexo").agg(
        F.count("nome").alias("quantidade"))


def names_total_by_year(names: DataFrame) -> DataFrame:
    return names.groupBy(F.col("ano").cast("int").alias("ano")).agg(
        F.sum("total").cast("long").alias("total_registros"))


def top_name_per_sex(names: DataFrame) -> DataFrame:
    """Per sex, the single record with the largest total (ties: year, name, id)."""
    best = keep_least(names.select("sexo", "nome", "ano", "total", "id"), ["sexo"], [
        F.col("total").isNull(), -F.col("total"), F.col("ano"), F.col("nome"), F.col("id")])
    return best.select("sexo", "nome", F.col("ano").cast("int").alias("ano"), F.col("total").cast("int").alias("total"))


def top_names_per_decade(names: DataFrame, since: int = 1950, k: int = 3) -> DataFrame:
    recent = names.filter(F.col("ano") >= since)
    sums = recent.groupBy((F.floor(F.col("ano") / 10) * 10).cast("int").alias("decada"), "nome").agg(
        F.sum("total").cast("long").alias("soma"))
    top = top_k_per_group(sums, ["decada"], [F.desc("soma"), F.asc("nome")], k)
    return top.select("decada", "posicao", "nome", "soma")


def rarest_names_of_year(names: DataFrame, year: int = 1999, k: int = 15) -> DataFrame:
    chosen = names.filter(F.col("ano") == year)
    return top_k(chosen, [F.asc("total"), F.asc("nome"), F.asc("id")], k).select("posicao", "nome")
