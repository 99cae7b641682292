"""Raw movie CSV (one row per film and artist) to the trusted table.

Order of cleaning: null markers become real nulls, text becomes numbers,
rows without a release year are dropped, defaults are filled, and exact
repeats are removed last.  The repeat removal is a ``distinct``; it shuffles
on all columns, so the anthology film that holds a large share of the rows is
spread over many tasks by its differing artist columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.text import strip_py
from lakeshore.operators.clean import apply_null_policy, coerce_types, project_rename
from lakeshore.session import work_path
from lakeshore.sources.sinks import sink_parquet_dated
from lakeshore.sources.tables import read_table

RAW_COLUMNS = ["id", "tituloPincipal", "tituloOriginal", "anoLancamento", "tempoMinutos", "genero",
               "notaMedia", "numeroVotos", "generoArtista", "personagem", "nomeArtista",
               "anoNascimento", "anoFalecimento", "profissao", "titulosMaisConhecidos"]

# Raw column names (the CSV header, including its misspelling) to trusted snake_case names.
RENAMES = {
    "id": "id_filme", "tituloPincipal": "titulo_principal", "tituloOriginal": "titulo_original",
    "anoLancamento": "ano_lancamento", "tempoMinutos": "tempo_minutos", "notaMedia": "nota_media",
    "numeroVotos": "numero_votos", "generoArtista": "genero_artista", "nomeArtista": "nome_artista",
    "anoNascimento": "ano_nascimento", "anoFalecimento": "ano_falecimento",
    "titulosMaisConhecidos": "titulos_mais_conhecidos",
}

WHOLE_NUMBER_COLUMNS = ("ano_lancamento", "tempo_minutos", "numero_votos", "ano_nascimento",
                        "ano_falecimento")

# Defaults filled after the required-year filter.
DEFAULTS = {"tempo_minutos": 0, "ano_nascimento": 0, "ano_falecimento": 0, "genero": "Desconhecido",
            "personagem": "N/A", "profissao": "N/A", "titulos_mais_conhecidos": "N/A"}

NULL_MARKER = "\\N"

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the pipe-separated movie CSV with every column declared as text."""
    return (spark.read.schema(RAW_SCHEMA).option("header", True).option("sep", "|")
            .option("quote", '"').option("escape", '"').option("multiLine", False)
            .csv(path))


def trusted_movies(raw: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Null markers, renames, whole-number and rating casts, required year, defaults, no repeats.

    With ``columns`` only these are kept, and only their different values are compared.
    """
    renamed = project_rename(raw.select(*RAW_COLUMNS), RENAMES)
    cleaned = apply_null_policy(renamed, markers=[NULL_MARKER], text_columns=renamed.columns)
    typed = coerce_types(cleaned, {**{c: "whole" for c in WHOLE_NUMBER_COLUMNS}, "nota_media": "double"},
                         drop_invalid=["ano_lancamento"])
    filled = apply_null_policy(typed, defaults=DEFAULTS)
    if columns:
        return filled.select(*columns).distinct()
    # Dealt out first, rows are compared in parts of bounded size, not in whole splits of the input and again after.
    return filled.repartition(*[F.col(c) for c in typed.columns]).distinct()


def artist_known_titles(raw: DataFrame) -> DataFrame:
    """One row per (artist name, film id) unpacked from the comma-packed best-known titles."""
    name = strip_py(F.col("nomeArtista"))
    pieces = raw.select(name.alias("nome_artista"),
                        F.explode(F.split(F.col("titulosMaisConhecidos"), ",")).alias("piece"))
    piece = strip_py(F.col("piece"))
    ids = pieces.filter((F.length("nome_artista") > 0) & piece.rlike("^tt[0-9]+$")).select(
        "nome_artista", F.regexp_replace(piece, "^tt", "").try_cast("long").alias("id_filme"))
    return ids.filter(F.col("id_filme").isNotNull()).distinct()


def write_trusted_movies(trusted: DataFrame, trusted_root: str, ingest_date: dt.date) -> str:
    """Write the trusted table under the run's ingest date; a rerun replaces that date only."""
    return sink_parquet_dated(trusted, f"{trusted_root.rstrip('/')}/movies", "csv", ingest_date)


# Jobs over a folder of tables ------------------------------------------------------------


def trusted_movies_job(spark: SparkSession, root: str, trusted_root: str | None = None,
                       ingest_date: dt.date | None = None) -> DataFrame:
    """Clean the raw movie rows and write them to the trusted zone."""
    trusted = trusted_movies(read_table(spark, root, "movie_credits"))
    write_trusted_movies(trusted, trusted_root or work_path(spark, "trusted"),
                         ingest_date or dt.date.today())
    return trusted


def artist_known_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return artist_known_titles(read_table(spark, root, "movie_credits"))
