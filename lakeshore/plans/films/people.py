"""People of the film lake across its sources: one directory, and links between namesakes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import parse_iso_date
from lakeshore.functions.text import stopword_key, strip_py
from lakeshore.plans.films.api import latest_films
from lakeshore.plans.films.model import most_frequent
from lakeshore.plans.films.movies import trusted_movies
from lakeshore.sources.tables import read_table


def artist_person_links(trusted: DataFrame, films: DataFrame, credits: DataFrame) -> DataFrame:
    """CSV artists and API people with the same name in the same film.

    Names meet only within a film (title key and year), so a common name never
    pairs all its bearers.  ``n_pessoas`` above 1 marks namesakes.
    """
    name = lambda c: F.lower(strip_py(F.col(c)))
    billed = trusted.select(stopword_key(F.col("titulo_principal")).alias("chave"), F.col("ano_lancamento").alias("ano"),
                            name("nome_artista").alias("nome")).filter("nome != ''").distinct()
    dated = latest_films(films).select(F.col("id").alias("film_id"), stopword_key(F.col("title")).alias("chave"),
                                       F.year(parse_iso_date(F.col("release_date"))).alias("ano"))
    acting = credits.filter("department = 'Acting' and person_id is not null").select(
        "film_id", "person_id", name("name").alias("nome")).distinct()
    links = acting.join(dated, "film_id").join(billed, ["chave", "ano", "nome"]).groupBy("nome", "person_id").agg(
        F.countDistinct("film_id").alias("filmes_em_comum"))
    people = links.groupBy("nome").agg(F.count("*").alias("n_pessoas"))
    return links.join(people, "nome").select("nome", "person_id", "filmes_em_comum", "n_pessoas")


def film_people_directory(trusted: DataFrame, credits: DataFrame) -> DataFrame:
    """Everyone in either source, one row per person and source; what a source lacks is null."""
    named = trusted.withColumn("nome", strip_py(F.col("nome_artista"))).filter("nome != ''")
    details = most_frequent(named, "nome", {c: c for c in ("profissao", "ano_nascimento", "ano_falecimento")})
    artists = named.groupBy("nome").agg(F.countDistinct("id_filme").alias("n_filmes")).join(details, "nome", "left").select(
        F.lit("csv").alias("fonte"), F.lit(None).cast("long").alias("person_id"), "nome", "profissao",
        F.col("ano_nascimento").cast("int").alias("ano_nascimento"), F.col("ano_falecimento").cast("int").alias("ano_falecimento"),
        "n_filmes", F.lit(None).cast("long").alias("n_dirigidos"))
    people = credits.filter("person_id is not null").groupBy("person_id").agg(
        F.min("name").alias("nome"), F.countDistinct("film_id").alias("n_filmes"),
        F.countDistinct(F.when(F.col("job") == "Director", F.col("film_id"))).alias("n_dirigidos")).withColumn("fonte", F.lit("api"))
    return artists.unionByName(people, allowMissingColumns=True)


def artist_person_links_job(spark: SparkSession, root: str) -> DataFrame:
    return artist_person_links(trusted_movies(read_table(spark, root, "movie_credits")), read_table(spark, root, "api_films"),
                               read_table(spark, root, "api_credits"))


def film_people_directory_job(spark: SparkSession, root: str) -> DataFrame:
    return film_people_directory(trusted_movies(read_table(spark, root, "movie_credits")), read_table(spark, root, "api_credits"))
