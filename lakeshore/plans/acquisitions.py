"""Library acquisitions: a semicolon-separated Latin-1 file with accented headers.

The reader decodes Latin-1 and keeps the accented header names; cleaning
drops unused columns, fills and standardizes labels, and parses
``dd/MM/yyyy`` dates.  The analyses count by month, half-year and keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import month_name_en, parse_day_month_year
from lakeshore.sources.files import scan_csv_encoded
from lakeshore.sources.sinks import sink_csv_report

# Source header names (Portuguese, accented) to clean column names.
HEADERS = {"Título": "titulo", "Tipo de material": "tipo_material",
           "Forma de aquisição": "forma_aquisicao", "Data do registro": "data_registro"}
UNUSED = ("Volume", "Edição")
MISSING_MODE = "Não especificada"
FIRST_HALF = "1º Semestre"
SECOND_HALF = "2º Semestre"


def read_acquisitions(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    return scan_csv_encoded(spark, path, None, sep=";", encoding=encoding)


def standardize_label(c: F.Column, default: str | None = None) -> F.Column:
    """Fill, trim, then upper-case, so the default is upper-cased too."""
    filled = c if default is None else F.coalesce(F.when(F.length(F.trim(c)) > 0, c), F.lit(default))
    return F.upper(F.trim(filled))


def clean_acquisitions(raw: DataFrame) -> DataFrame:
    kept = raw.drop(*[c for c in UNUSED if c in raw.columns])
    return kept.select(
        F.col("Título").alias("titulo"),
        standardize_label(F.col("Tipo de material")).alias("tipo_material"),
        standardize_label(F.col("Forma de aquisição"), MISSING_MODE).alias("forma_aquisicao"),
        parse_day_month_year(F.col("Data do registro")).alias("data_registro"))


def write_clean(df: DataFrame, path: str) -> str:
    return sink_csv_report(df, path)


def acquisitions_by_month(clean: DataFrame) -> DataFrame:
    dated = clean.filter(F.col("data_registro").isNotNull())
    return dated.groupBy(F.month("data_registro").alias("mes_numero")).agg(
        F.first(month_name_en(F.col("data_registro"))).alias("mes_nome"),
        F.count(F.lit(1)).alias("total_registros"))


def acquisitions_by_semester(clean: DataFrame) -> DataFrame:
    half = F.when(F.month("data_registro") <= 6, F.lit(FIRST_HALF)).otherwise(F.lit(SECOND_HALF))
    return clean.groupBy(half.alias("semestre")).agg(F.count(F.lit(1)).alias("quantidade"))


def keyword_by_acquisition_mode(clean: DataFrame, word: str = "história", material: str = "LIVRO") -> DataFrame:
    hit = (F.col("tipo_material") == material) & F.coalesce(
        F.lower(F.col("titulo")).contains(word.lower()), F.lit(False))
    return clean.filter(hit).groupBy("forma_aquisicao").agg(F.count(F.lit(1)).alias("quantidade"))
