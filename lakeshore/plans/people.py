"""Synthetic people: sampling names, enriching them, and generation counts.

The generation and range counts are single aggregates; the same question is
also answered in SQL over a temporary view, and both answers must agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.generate import enrich_synthetic, sample_from_pool
from lakeshore.sources.files import scan_csv_headerless, sql_over_view
from lakeshore.sources.sinks import sink_csv_report
from lakeshore.sources.tables import read_table

# Birth-year bands and their generation names, inclusive.
GENERATIONS = ((1944, 1964, "Baby Boomers"), (1965, 1979, "Geração X"), (1980, 1994, "Millennials"),
               (1995, 2010, "Geração Z"))

MILLENNIALS_SQL = """
SELECT count(*) AS total_millennials FROM pessoas WHERE ano_nascimento BETWEEN 1980 AND 1994
"""


def generation(year: F.Column) -> F.Column:
    out = None
    for low, high, name in GENERATIONS:
        cond = year.between(low, high)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def millennials_dataframe(people: DataFrame) -> DataFrame:
    return people.filter(F.col("ano_nascimento").between(1980, 1994)).agg(
        F.count(F.lit(1)).alias("total_millennials"))


def millennials_sql(people: DataFrame) -> DataFrame:
    return sql_over_view(people, "pessoas", MILLENNIALS_SQL)


def millennials_count(people: DataFrame, report_path: str | None = None) -> DataFrame:
    """Count people born 1980-1994 through the DataFrame API and through SQL; they must agree."""
    by_api = millennials_dataframe(people)
    by_sql = millennials_sql(people)
    api_value, sql_value = by_api.first()[0], by_sql.first()[0]
    if api_value != sql_value:
        raise ValueError(f"DataFrame and SQL answers differ: {api_value} != {sql_value}")
    if report_path:
        sink_csv_report(by_api, report_path)
    return by_api


def generations_by_country(people: DataFrame) -> DataFrame:
    born = people.filter(F.col("ano_nascimento") >= 1944)
    return born.groupBy("pais", generation(F.col("ano_nascimento")).alias("geracao")).agg(
        F.count(F.lit(1)).alias("quantidade"))


def read_name_pool(spark: SparkSession, path: str) -> DataFrame:
    """A headerless name list whose banner lines start with ``=``; the first column is the name."""
    return scan_csv_headerless(spark, path, ["nome"], sep="\t", comment="=")


def people_sample(spark: SparkSession, pool: DataFrame, n: int = 10_000_000, seed: int = 40) -> DataFrame:
    return sample_from_pool(spark, pool, "nome", n, seed)


def people_enrich_job(spark: SparkSession, root: str, seed: int = 40) -> DataFrame:
    customers = read_table(spark, root, "customer").select("c_custkey", F.col("c_name").alias("nome"))
    return enrich_synthetic(customers, "c_custkey", seed).select(
        "c_custkey", "nome", "escolaridade", "pais", "ano_nascimento")
