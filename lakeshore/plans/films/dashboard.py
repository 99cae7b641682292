"""The six dashboard questions, the audits, and the whole film lake in one call.

Every question first reduces feed rows to one row per (group, film) with a
partial aggregate, then aggregates films; no list of films is gathered.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import decade_of, parse_iso_date
from lakeshore.operators.quality import write_unique
from lakeshore.operators.rank import top_k
from lakeshore.plans.films import feeds as feed_jobs
from lakeshore.plans.films import model as film_model
from lakeshore.plans.films.api import latest_films
from lakeshore.plans.films.feeds import feeds_of, trusted_feeds
from lakeshore.plans.films.movies import trusted_movies, write_trusted_movies
from lakeshore.session import work_path
from lakeshore.sources.files import catalog_register_folder
from lakeshore.sources.sinks import sink_parquet
from lakeshore.sources.tables import read_table

log = logging.getLogger(__name__)

ADAPTATION = "Adaptação Literária"
ORIGINAL = "Roteiro Original"
PSYCHOLOGICAL = "Terror Psicológico"
PSYCHOLOGICAL_MYSTERY = "Terror Psicológico + Mistério"
CERT_PG13 = "Terror Leve (PG-13)"
CERT_R = "Terror Restrito (R)"

# Raw tables whose rows are counted after each landing.
RAW_TABLES = ("movie_credits", "api_films", "api_credits", "feed_documents", "rental_log", "tbvendas",
              "tbvendedor", "tbdependente", "livro", "autor", "editora", "endereco")

# (table, key columns) pairs audited before modelling.
KEYED_TABLES = (("movie_credits", ("id", "nomeArtista")), ("api_films", ("id",)),
                ("api_credits", ("credit_id",)), ("rental_log", ("idLocacao",)), ("tbvendas", ("cdven",)))


def female_leads_by_decade(feeds: DataFrame) -> DataFrame:
    films = feeds_of(feeds, "protagonista_feminina").groupBy("filme_id").agg(
        F.max(parse_iso_date(F.col("filme_data_lancamento"))).alias("d"))
    return films.groupBy(decade_of(F.year("d")).alias("decada")).agg(
        F.count(F.lit(1)).alias("n_filmes"))


def actor_revenue(feeds: DataFrame, person_ids: Sequence[int] | None = None, after_year: int = 2000) -> DataFrame:
    rows = feeds_of(feeds, "atores_terror_moderno")
    if person_ids:
        rows = rows.filter(F.col("person_id").isin(*person_ids))
    names = rows.groupBy("person_id").agg(F.min("person").alias("person"))
    recent = rows.filter(F.year(parse_iso_date(F.col("filme_data_lancamento"))) > after_year)
    per_film = recent.groupBy("person_id", "filme_id").agg(
        F.max("filme_receita").alias("receita"), F.max("filme_nota_media").alias("nota"))
    per_actor = per_film.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_filmes"),
        F.sum(F.coalesce("receita", F.lit(0))).cast("long").alias("receita_total"),
        F.avg("nota").alias("nota_media"))
    return per_actor.join(names, "person_id").select(
        "person_id", "person", "n_filmes", "receita_total", "nota_media")


def _rated_films(rows: DataFrame, group: F.Column) -> DataFrame:
    return rows.groupBy(group.alias("grupo"), "filme_id").agg(
        F.max("filme_nota_media").alias("nota"))


def subgenre_rating(feeds: DataFrame) -> DataFrame:
    rows = feeds_of(feeds, "terror_psicologico_misterio")
    tipo = (F.when(F.col("label") == "terror_psicologico_misterio", PSYCHOLOGICAL_MYSTERY)
            .when(F.col("label") == "terror_psicologico", PSYCHOLOGICAL))
    films = _rated_films(rows.filter(tipo.isNotNull()), tipo)
    return films.groupBy(F.col("grupo").alias("tipo_filme")).agg(
        F.count(F.lit(1)).alias("n_filmes"), F.avg("nota").alias("nota_media"))


def certificate_rating(feeds: DataFrame, films: DataFrame) -> DataFrame:
    rows = feeds_of(feeds, "terror_classificacao")
    tipo = (F.when(F.col("label") == "terror_pg13", CERT_PG13).when(F.col("label") == "terror_r", CERT_R))
    per_film = _rated_films(rows.filter(tipo.isNotNull()), tipo)
    votes = latest_films(films.select("id", "vote_count", "fetched_at")).select(
        F.col("id").alias("filme_id"), "vote_count")
    joined = per_film.join(votes, "filme_id", "left")
    return joined.groupBy(F.col("grupo").alias("tipo_classificacao")).agg(
        F.count(F.lit(1)).alias("n_filmes"), F.avg("nota").alias("nota_media"),
        F.sum(F.coalesce("vote_count", F.lit(0))).cast("long").alias("total_votos"))


def director_comparison(feeds: DataFrame, person_ids: Sequence[int] | None = None) -> DataFrame:
    rows = feeds_of(feeds, "mestres_suspense").filter(F.col("person_id").isNotNull())
    per_film = rows.groupBy("person_id", "filme_id").agg(
        F.max("filme_nota_media").alias("nota"), F.max("filme_votos").alias("votos"))
    per_person = per_film.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_filmes"), F.avg("nota").alias("nota_media"),
        F.sum(F.coalesce("votos", F.lit(0))).cast("long").alias("total_votos"))
    if person_ids:
        chosen = per_person.filter(F.col("person_id").isin(*person_ids))
    else:
        chosen = top_k(per_person, [F.desc("n_filmes"), F.asc("person_id")], 2, None)
    names = rows.groupBy("person_id").agg(F.min("person").alias("person"))
    # ``chosen`` has at most two rows.
    total = chosen.agg(F.sum("total_votos").alias("__all"))
    out = chosen.join(names, "person_id").crossJoin(F.broadcast(total))
    return out.select("person_id", "person", "n_filmes", "nota_media", "total_votos",
                      F.when(F.col("__all") > 0, F.col("total_votos") / F.col("__all")).alias("share_votos"))


def adaptation_rating(feeds: DataFrame) -> DataFrame:
    rows = feeds_of(feeds, "adaptacoes_literarias")
    films = rows.groupBy("filme_id").agg(
        F.max(F.coalesce(F.col("label") == "adaptacoes", F.lit(False))).alias("adapt"),
        F.max("filme_nota_media").alias("nota"))
    tipo = F.when(F.col("adapt"), ADAPTATION).otherwise(ORIGINAL)
    return films.groupBy(tipo.alias("tipo")).agg(
        F.count(F.lit(1)).alias("n_filmes"), F.avg("nota").alias("nota_media"))


def adaptation_flag(feeds: DataFrame, phrases: Sequence[str] = ()) -> DataFrame:
    return film_model.adaptation_flags(feeds, phrases)


def table_row_counts(spark: SparkSession, root: str, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    parts = [read_table(spark, root, t).agg(F.count(F.lit(1)).alias("linhas")).select(
        F.lit(t).alias("tabela"), "linhas") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stacked(reports: Sequence[DataFrame]) -> DataFrame:
    """Key reports as one table; they are logged and hold one row for each audited table."""
    rows = reduce(DataFrame.unionByName, reports).collect()
    for row in rows:
        log.info("key audit %s", row.asDict())
    return reports[0].sparkSession.createDataFrame(rows, reports[0].schema)


def audit_keys(spark: SparkSession, root: str, unique_root: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Key audit of each raw table, and each table with one row per key, written under ``unique_root``."""
    reports, unique = [], {}
    for name, keys in KEYED_TABLES:
        unique[name], report = write_unique(read_table(spark, root, name), f"{unique_root.rstrip('/')}/{name}", name, list(keys))
        reports.append(report)
    return _stacked(reports), unique


def refined_film_model(trusted: DataFrame, feeds: DataFrame, refined_root: str, database: str = "refinado") -> DataFrame:
    """Build, audit and publish the eight model tables; returns their key audit.

    Every table is first written to a folder of this load, with one row for each key, and later
    tables read it there.  The audit is kept beside them as ``auditoria_chaves``.  Only when all
    tables are complete does the catalogue's ``database`` point to them, so a query by name never
    meets a table with repeated keys or a load that is half done.  The wide view for
    dashboards is ``vw_filmes_analise``.
    """
    spark, reports = trusted.sparkSession, []
    load = f"{refined_root.rstrip('/')}/carga={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"

    def stage(name: str, df: DataFrame) -> DataFrame:
        written, report = write_unique(df, f"{load}/{name}", name, film_model.MODEL_KEYS[name])
        reports.append(report)
        return written

    tables = film_model.build_model(trusted, feeds, stage)
    report = _stacked(reports)
    sink_parquet(report, load, "auditoria_chaves")
    for name in (*tables, "auditoria_chaves"):
        catalog_register_folder(spark, database, name, f"{load}/{name}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.vw_filmes_analise AS {film_model.ANALYSIS_VIEW_SQL.format(db=database)}")
    return report


def dashboard_answers(feeds: DataFrame, films: DataFrame) -> DataFrame:
    """The six answers stacked in one long table: question, group, measure, value."""
    def long(df: DataFrame, question: str, group: str, measures: Sequence[str]) -> DataFrame:
        return df.select(F.lit(question).alias("pergunta"), F.col(group).cast("string").alias("grupo"),
                         F.explode(F.array(*[F.struct(F.lit(m).alias("medida"),
                                                      F.col(m).cast("double").alias("valor"))
                                             for m in measures])).alias("m")).select(
            "pergunta", "grupo", "m.medida", "m.valor")

    parts = [
        long(female_leads_by_decade(feeds), "female_leads_by_decade", "decada", ["n_filmes"]),
        long(actor_revenue(feeds), "actor_revenue", "person_id", ["n_filmes", "receita_total", "nota_media"]),
        long(subgenre_rating(feeds), "subgenre_rating", "tipo_filme", ["n_filmes", "nota_media"]),
        long(certificate_rating(feeds, films), "certificate_rating", "tipo_classificacao",
             ["n_filmes", "nota_media", "total_votos"]),
        long(director_comparison(feeds), "director_comparison", "person_id",
             ["n_filmes", "nota_media", "total_votos", "share_votos"]),
        long(adaptation_rating(feeds), "adaptation_rating", "tipo", ["n_filmes", "nota_media"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def film_lake_end_to_end(spark: SparkSession, root: str, lake_root: str,
                         ingest_date: dt.date | None = None) -> DataFrame:
    """Land the raw extracts, clean both sources into the trusted zone, write the refined
    model, and answer the six dashboard questions from the written trusted feeds."""
    ingest_date = ingest_date or dt.date.today()
    docs = read_table(spark, root, "feed_documents")
    plan = feed_jobs.land_raw_zone(docs)
    feed_jobs.write_landed_files(plan, f"{lake_root}/raw")
    files = feed_jobs.read_landed_files(spark, f"{lake_root}/raw/Raw").select(
        F.regexp_extract("path", r"(Raw/TMDB/JSON/.*)$", 1).alias("target_path"), "body")
    landed = files.join(plan.select("target_path", "path"), "target_path").join(
        docs.select("path", "landed_at"), "path").select("path", "landed_at", "body")
    trusted_path = feed_jobs.write_trusted_feeds(landed, f"{lake_root}/trusted")
    movies = trusted_movies(read_table(spark, root, "movie_credits"))
    movies_path = write_trusted_movies(movies, f"{lake_root}/trusted", ingest_date)
    feed_rows = spark.read.parquet(trusted_path).select(*feed_jobs.FEED_COLUMNS)
    movie_rows = spark.read.parquet(movies_path).drop("year", "month", "day")
    refined_film_model(movie_rows, feed_rows, f"{lake_root}/refined")  # its audit is published with the model
    return dashboard_answers(feed_rows, read_table(spark, root, "api_films"))


# Jobs over a folder of tables ------------------------------------------------------------


def _feeds(spark, root):
    return trusted_feeds(read_table(spark, root, "feed_documents"))


def female_leads_by_decade_job(spark: SparkSession, root: str) -> DataFrame:
    return female_leads_by_decade(_feeds(spark, root))


def actor_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return actor_revenue(_feeds(spark, root))


def subgenre_rating_job(spark: SparkSession, root: str) -> DataFrame:
    return subgenre_rating(_feeds(spark, root))


def certificate_rating_job(spark: SparkSession, root: str) -> DataFrame:
    return certificate_rating(_feeds(spark, root), read_table(spark, root, "api_films"))


def director_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    return director_comparison(_feeds(spark, root))


def adaptation_rating_job(spark: SparkSession, root: str) -> DataFrame:
    return adaptation_rating(_feeds(spark, root))


def adaptation_flag_job(spark: SparkSession, root: str) -> DataFrame:
    return adaptation_flag(_feeds(spark, root))


def table_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return table_row_counts(spark, root)


def validate_keys_job(spark: SparkSession, root: str, unique_root: str | None = None) -> DataFrame:
    """Audit the raw tables' keys, and leave each table with one row per key under ``unique_root``."""
    return audit_keys(spark, root, unique_root or work_path(spark, "unique"))[0]


def refined_film_model_job(spark: SparkSession, root: str, refined_root: str | None = None) -> DataFrame:
    trusted, feeds = film_model.model_inputs(spark, root, reuse=True)
    return refined_film_model(trusted, feeds, refined_root or work_path(spark, "refined"))


def analysis_view_job(spark: SparkSession, root: str, refined_root: str | None = None) -> DataFrame:
    """Publish the refined model, then read the dashboard's wide view by its name in the catalogue."""
    refined_film_model_job(spark, root, refined_root)
    return spark.table("refinado.vw_filmes_analise")


def film_lake_end_to_end_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    return film_lake_end_to_end(spark, root, lake_root or work_path(spark, "lake"))
