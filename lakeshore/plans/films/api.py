"""The film API extract, restated as joins over fetched films and credits.

Instead of one HTTP call per film, the six analysis cohorts, the female-lead
check, filmographies and career summaries are joins and aggregates over the
``api_films`` and ``api_credits`` tables.  Films fetched more than once are
reduced to their latest fetch with a ``max_by`` aggregate (combined
map-side); per-film and per-person choices (the lead, a person's name) are
``min_by`` aggregates too, so a very prolific person never lands in one task
as a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.dates import parse_iso_date
from lakeshore.functions.numbers import exact_mean, exact_ratio
from lakeshore.operators.rank import keep_best, keep_least, number_within_groups
from lakeshore.session import work_path
from lakeshore.sources.sinks import sink_json_chunked
from lakeshore.sources.tables import read_table

HORROR = 27
THRILLER = 53
MYSTERY = 9648

# Pairs of contrasting cohorts compared by the delta report (base, other).
COHORT_PAIRS = (("anos_80", "anos_2020"), ("terror_pg13", "terror_r"),
                ("originais", "adaptacoes"), ("terror_psicologico", "terror_psicologico_misterio"))

NOVEL_KEYWORD = "based on novel or book"
PSYCHOLOGICAL_KEYWORD = "psychological"


def latest_films(films: DataFrame) -> DataFrame:
    """One row per film id: the latest fetch (rows tied there are identical)."""
    return keep_best(films, ["id"], [F.col("fetched_at")])


def film_version_history(films: DataFrame) -> DataFrame:
    """Every version of each film's record, with the time it was valid and the fetches it covers."""
    fetches = films.dropDuplicates(["id", "fetched_at"])
    in_time = Window.partitionBy("id").orderBy("fetched_at")
    record = F.struct(*[c for c in films.columns if c not in ("id", "fetched_at")])
    changed = F.lag("fetched_at").over(in_time).isNull() | ~record.eqNullSafe(F.lag(record).over(in_time))
    numbered = fetches.withColumn("changed", changed.cast("int")).withColumn("versao", F.sum("changed").over(in_time).cast("int"))
    shown = ["title", "release_date", "certification", "vote_average", "vote_count", "budget", "revenue"]
    versions = numbered.groupBy("id", "versao").agg(
        F.min("fetched_at").alias("valido_de"), F.count("*").alias("n_coletas"),
        F.min_by(F.struct(*shown), "fetched_at").alias("record"))
    until = F.lead("valido_de").over(Window.partitionBy("id").orderBy("versao"))
    return versions.select("id", "versao", "valido_de", until.alias("valido_ate"), "n_coletas", "record.*")


def best_film_record(films: DataFrame) -> DataFrame:
    """One row per id: most voted, then best rated, then highest revenue, then latest fetch."""
    return keep_best(films, ["id"], [F.col("vote_count"), F.col("vote_average"), F.col("revenue"),
                                     F.col("fetched_at")])


def certificate_class(c: F.Column) -> F.Column:
    """First matching rule maps certification text to the model's class."""
    low = F.lower(c)
    return (F.when(c == "terror_pg13", "PG-13").when(c == "terror_r", "R")
            .when(low.contains("pg"), "PG-13").when(low.contains("r"), "R")
            .when(low.contains("g"), "G").otherwise("Não Classificado"))


def film_certificate_class(films: DataFrame) -> DataFrame:
    latest = latest_films(films.select("id", "certification", "fetched_at"))
    return latest.select("id", "certification",
                         certificate_class(F.col("certification")).alias("classificacao_indicativa"))


def _film_rows(latest: DataFrame) -> DataFrame:
    return latest.select(F.col("id").alias("film_id"), "title",
                         parse_iso_date(F.col("release_date")).alias("release_date"),
                         "vote_average", "vote_count", "genre_ids", "keywords", "certification",
                         "budget", "revenue", "runtime")


def filter_cohorts(films: DataFrame, credits: DataFrame) -> DataFrame:
    """(cohort, film) for every analysis cohort whose rule a film meets, in one scan."""
    novel = (credits.filter(F.col("job") == "Novel").select(F.col("film_id")).distinct()
             .withColumn("has_novel", F.lit(True)))
    rows = _film_rows(latest_films(films)).join(novel, "film_id", "left")
    horror = F.array_contains("genre_ids", HORROR)
    d = F.col("release_date")
    has_novel = F.coalesce(F.col("has_novel"), F.lit(False))
    novel_kw = F.coalesce(F.array_contains("keywords", NOVEL_KEYWORD), F.lit(False))
    psych = horror & F.coalesce(F.array_contains("keywords", PSYCHOLOGICAL_KEYWORD), F.lit(False))
    rules = [
        ("anos_80", horror & d.between(F.lit("1980-01-01").cast("date"), F.lit("1989-12-31").cast("date"))),
        ("anos_2020", horror & d.between(F.lit("2020-01-01").cast("date"), F.lit("2024-12-31").cast("date"))),
        ("terror_pg13", horror & (F.col("certification") == "PG-13")),
        ("terror_r", horror & (F.col("certification") == "R")),
        ("adaptacoes", has_novel),
        ("originais", horror & ~novel_kw & ~has_novel),
        ("terror_psicologico", psych),
        ("terror_psicologico_misterio", psych & F.array_contains("genre_ids", MYSTERY)),
    ]
    labels = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                      lambda x: x.isNotNull())
    return rows.select(F.explode(labels).alias("cohort"), "film_id", "title", "release_date",
                       "vote_average", "vote_count")


def film_leads(credits: DataFrame) -> DataFrame:
    """Each film's lead: its Acting credit with the smallest billing order, then person id."""
    cast = credits.filter(F.col("department") == "Acting").select(
        "film_id", "billing_order", "person_id", "credit_id", "name", "gender")
    return keep_least(cast, ["film_id"], [
        F.col("billing_order").isNull(), F.col("billing_order"), F.col("person_id"),
        F.col("credit_id")]).select("film_id", F.col("name").alias("nome_protagonista"),
                                    F.col("gender").alias("lead_gender"))


def female_lead_films(films: DataFrame, credits: DataFrame) -> DataFrame:
    leads = film_leads(credits).filter(F.col("lead_gender") == 1)
    rows = _film_rows(latest_films(films))
    return rows.join(leads, "film_id").select(
        "film_id", "title", "release_date", "vote_average", "vote_count", "nome_protagonista")


def cohort_stats(cohorts: DataFrame, female_leads: DataFrame) -> DataFrame:
    """Film count, mean rating counting unrated as 0 (3 places), total votes per cohort."""
    decades = F.col("cohort").isin("anos_80", "anos_2020")
    led = cohorts.join(female_leads.select("film_id").withColumn("__led", F.lit(True)), "film_id", "left")
    kept = led.filter(~decades | F.col("__led").isNotNull())
    rating = F.coalesce(F.col("vote_average"), F.lit(0.0)).cast("decimal(38,6)")
    agg = kept.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("quantidade_filmes"), F.sum(rating).alias("__s"),
        F.sum("vote_count").cast("long").alias("total_votos"))
    return agg.select("cohort", "quantidade_filmes",
                      exact_mean(F.col("__s"), F.col("quantidade_filmes"), 6, 3).cast("double")
                      .alias("nota_media"), "total_votos")


def cohort_delta(stats: DataFrame) -> DataFrame:
    """Differences between each pair of contrasting cohorts; a missing cohort reads as 0."""
    spark = stats.sparkSession
    pairs = spark.createDataFrame(list(COHORT_PAIRS), "base string, other string")
    s = stats.select("cohort", "quantidade_filmes", "nota_media")
    b = s.select(F.col("cohort").alias("base"), F.col("quantidade_filmes").alias("bq"),
                 F.col("nota_media").alias("bm"))
    o = s.select(F.col("cohort").alias("other"), F.col("quantidade_filmes").alias("oq"),
                 F.col("nota_media").alias("om"))
    # ``stats`` has one row per cohort, a fixed handful.
    joined = pairs.join(F.broadcast(b), "base", "left").join(F.broadcast(o), "other", "left")
    bq = F.coalesce(F.col("bq"), F.lit(0)).cast("long")
    oq = F.coalesce(F.col("oq"), F.lit(0)).cast("long")
    bm = F.coalesce(F.col("bm"), F.lit(0.0)).cast("decimal(20,3)")
    om = F.coalesce(F.col("om"), F.lit(0.0)).cast("decimal(20,3)")
    growth = F.when(bq == 0, F.lit(0.0)).otherwise(exact_ratio((oq - bq) * 100, bq, 2).cast("double"))
    return joined.select("base", "other", (oq - bq).alias("diferenca_quantidade"),
                         F.round(om - bm, 3).cast("double").alias("diferenca_nota_media"),
                         growth.alias("aumento_percentual"))


def horror_filmography_roi(films: DataFrame, credits: DataFrame) -> DataFrame:
    """Each actor's horror films with money fields and return on investment."""
    horror = _film_rows(latest_films(films)).filter(F.array_contains("genre_ids", HORROR))
    acting = credits.filter(F.col("department") == "Acting").select(
        "person_id", "film_id", "billing_order", "credit_id", "name", "character")
    per_pair = keep_least(acting, ["person_id", "film_id"], [
        F.col("billing_order").isNull(), F.col("billing_order"), F.col("credit_id")])
    joined = per_pair.join(horror, "film_id")
    roi = F.when((F.col("budget") > 0) & (F.col("revenue") > 0),
                 exact_ratio((F.col("revenue") - F.col("budget")) * 100, F.col("budget"), 2).cast("double"))
    return joined.select("person_id", "name", "film_id", "title", "release_date", "vote_average",
                         "vote_count", "character", "revenue", "budget", "runtime", roi.alias("roi"))


def career_summary(filmography: DataFrame) -> DataFrame:
    """Per actor: film count, mean non-zero rating, money totals and most-voted film."""
    rated = F.when(F.col("vote_average").isNotNull() & (F.col("vote_average") != 0),
                   F.col("vote_average").cast("decimal(38,6)"))
    popular_rank = F.when(F.col("vote_count") > 0, F.struct(F.col("vote_count"), -F.col("film_id")))
    agg = filmography.groupBy("person_id").agg(
        F.min("name").alias("name"),
        F.count(F.lit(1)).alias("quantidade_filmes"),
        F.sum(rated).alias("__rs"), F.count(rated).alias("__rn"),
        F.sum("revenue").cast("long").alias("total_bilheteria"),
        F.sum("budget").cast("long").alias("total_orcamento"),
        F.max_by("title", popular_rank).alias("__popular"),
        F.max(popular_rank).alias("__has_popular"))
    return agg.select(
        "person_id", "name", "quantidade_filmes",
        F.coalesce(exact_mean(F.col("__rs"), F.col("__rn"), 6, 2).cast("double"), F.lit(0.0))
        .alias("nota_media"),
        "total_bilheteria", "total_orcamento",
        (F.col("total_bilheteria") - F.col("total_orcamento")).alias("lucro_total"),
        F.when(F.col("__has_popular").isNotNull(), F.col("__popular")).otherwise(F.lit("N/A"))
        .alias("filme_mais_popular"))


def director_thriller_films(films: DataFrame, credits: DataFrame) -> DataFrame:
    """Dated thriller or mystery films per director, numbered newest first."""
    rows = _film_rows(latest_films(films)).filter(
        F.arrays_overlap("genre_ids", F.array(F.lit(THRILLER), F.lit(MYSTERY)))
        & F.col("release_date").isNotNull())
    directing = credits.filter(F.col("job") == "Director").select("person_id", "film_id", "credit_id", "name")
    qualifying = directing.join(rows.select("film_id"), "film_id", "left_semi")
    names = qualifying.groupBy("person_id").agg(F.min_by("name", "credit_id").alias("name"))
    pairs = qualifying.select("person_id", "film_id").distinct()
    joined = pairs.join(names, "person_id").join(rows, "film_id")
    numbered = number_within_groups(joined, ["person_id"], [F.desc("release_date"), F.asc("film_id")])
    return numbered.select("person_id", "name", "film_id", "title", "release_date", "vote_average",
                           "vote_count", "genre_ids", "posicao")


def nest_filmographies(director_films: DataFrame) -> DataFrame:
    """One document per director: dated films newest first, and their count."""
    item = F.struct("posicao", "film_id", "title", "release_date", "vote_average")
    grouped = director_films.groupBy("person_id").agg(
        F.min("name").alias("name"), F.sort_array(F.collect_list(item)).alias("__items"))
    films = F.transform("__items", lambda x: F.struct(
        x["film_id"].alias("film_id"), x["title"].alias("title"),
        x["release_date"].alias("release_date"), x["vote_average"].alias("vote_average")))
    return grouped.select("person_id", "name", F.size("__items").alias("quantidade_filmes"),
                          films.alias("filmes"))


def publish_documents(df: DataFrame, raw_root: str, dataset: str, max_records: int = 100) -> bool:
    """Write documents as chunked JSON under the raw zone; nothing for empty input."""
    return sink_json_chunked(df, f"{raw_root.rstrip('/')}/TMDB/JSON/{dataset}", max_records)


def cohort_extract(films: DataFrame, credits: DataFrame) -> dict[str, DataFrame]:
    """The six analyses as document tables, keyed by dataset name."""
    cohorts = filter_cohorts(films, credits)
    leads = female_lead_films(films, credits)
    decade_films = cohorts.filter(F.col("cohort").isin("anos_80", "anos_2020")).join(
        leads.select("film_id", "nome_protagonista"), "film_id").withColumn(
        "protagonista_feminina", F.lit(True))
    roi = horror_filmography_roi(films, credits)
    careers = career_summary(roi)
    films_struct = F.struct("film_id", "title", "release_date", "vote_average", "vote_count",
                            "character", "revenue", "budget", "runtime", "roi")
    actor_docs = roi.groupBy("person_id").agg(
        F.sort_array(F.collect_list(films_struct)).alias("filmografia_terror")).join(careers, "person_id")
    by_label = {
        "protagonista_feminina": decade_films,
        "terror_classificacao": cohorts.filter(F.col("cohort").isin("terror_pg13", "terror_r")),
        "adaptacoes_literarias": cohorts.filter(F.col("cohort").isin("adaptacoes", "originais")),
        "terror_psicologico_misterio": cohorts.filter(
            F.col("cohort").isin("terror_psicologico", "terror_psicologico_misterio")),
    }
    docs = {"atores_terror_moderno": actor_docs,
            "mestres_suspense": nest_filmographies(director_thriller_films(films, credits))}
    docs.update(by_label)
    return docs


# Jobs over a folder of tables ------------------------------------------------------------


def _films(spark, root):
    return read_table(spark, root, "api_films")


def _credits(spark, root):
    return read_table(spark, root, "api_credits")


def film_version_history_job(spark: SparkSession, root: str) -> DataFrame:
    return film_version_history(read_table(spark, root, "api_films"))


def best_film_record_job(spark: SparkSession, root: str) -> DataFrame:
    return best_film_record(_films(spark, root))


def film_certificate_class_job(spark: SparkSession, root: str) -> DataFrame:
    return film_certificate_class(_films(spark, root))


def filter_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_cohorts(_films(spark, root), _credits(spark, root))


def female_lead_films_job(spark: SparkSession, root: str) -> DataFrame:
    return female_lead_films(_films(spark, root), _credits(spark, root))


def cohort_stats_job(spark: SparkSession, root: str) -> DataFrame:
    films, credits = _films(spark, root), _credits(spark, root)
    return cohort_stats(filter_cohorts(films, credits), female_lead_films(films, credits))


def cohort_delta_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_delta(cohort_stats_job(spark, root))


def horror_filmography_roi_job(spark: SparkSession, root: str) -> DataFrame:
    return horror_filmography_roi(_films(spark, root), _credits(spark, root))


def career_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return career_summary(horror_filmography_roi_job(spark, root))


def director_thriller_films_job(spark: SparkSession, root: str) -> DataFrame:
    return director_thriller_films(_films(spark, root), _credits(spark, root))


def nest_filmographies_job(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Director documents; also published as JSON with at most 100 records per file."""
    docs = nest_filmographies(director_thriller_films_job(spark, root))
    sink_json_chunked(docs, out_path or work_path(spark, "mestres_suspense"), 100)
    return docs


def cohort_extract_job(spark: SparkSession, root: str, raw_root: str | None = None) -> DataFrame:
    """Build the six analyses and publish them; report the records per dataset."""
    raw_root = raw_root or work_path(spark, "raw")
    docs = cohort_extract(_films(spark, root), _credits(spark, root))
    counts = []
    for dataset, df in docs.items():
        written = spark.read.schema(df.schema).json(f"{raw_root}/TMDB/JSON/{dataset}") \
            if publish_documents(df, raw_root, dataset) else spark.createDataFrame([], df.schema)
        counts.append(written.agg(F.count(F.lit(1)).alias("registros")).select(
            F.lit(dataset).alias("dataset"), "registros"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL (DuckDB dialect) stating each answer over the raw tables ---------------

LATEST_FILMS_SQL = """
SELECT * FROM api_films QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
"""

_ISO_DATE_SQL = ("CASE WHEN regexp_full_match(trim(release_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                 "THEN try_strptime(trim(release_date), '%Y-%m-%d')::DATE END")

FILM_CERTIFICATE_CLASS_SQL = f"""
SELECT id, certification,
       CASE WHEN certification = 'terror_pg13' THEN 'PG-13' WHEN certification = 'terror_r' THEN 'R'
            WHEN lower(certification) LIKE '%pg%' THEN 'PG-13' WHEN lower(certification) LIKE '%r%' THEN 'R'
            WHEN lower(certification) LIKE '%g%' THEN 'G' ELSE 'Não Classificado' END
           AS classificacao_indicativa
FROM ({LATEST_FILMS_SQL})
"""

BEST_FILM_RECORD_SQL = """
SELECT * FROM api_films
QUALIFY row_number() OVER (PARTITION BY id ORDER BY vote_count DESC, vote_average DESC, revenue DESC,
                                                    fetched_at DESC) = 1
"""

FEMALE_LEAD_FILMS_SQL = f"""
WITH lead AS (SELECT film_id, name, gender FROM api_credits WHERE department = 'Acting'
              QUALIFY row_number() OVER (PARTITION BY film_id
                                         ORDER BY billing_order NULLS LAST, person_id, credit_id) = 1)
SELECT f.id AS film_id, f.title, {_ISO_DATE_SQL} AS release_date, f.vote_average, f.vote_count,
       lead.name AS nome_protagonista
FROM ({LATEST_FILMS_SQL}) f JOIN lead ON lead.film_id = f.id WHERE lead.gender = 1
"""

FILTER_COHORTS_SQL = f"""
WITH f AS (SELECT id AS film_id, title, {_ISO_DATE_SQL} AS release_date, vote_average, vote_count,
                  list_contains(genre_ids, 27) AS horror, list_contains(genre_ids, 9648) AS mystery,
                  coalesce(list_contains(keywords, 'based on novel or book'), false) AS novel_kw,
                  coalesce(list_contains(keywords, 'psychological'), false) AS psych, certification,
                  id IN (SELECT film_id FROM api_credits WHERE job = 'Novel') AS novel
           FROM ({LATEST_FILMS_SQL}))
SELECT 'anos_80' AS cohort, film_id, title, release_date, vote_average, vote_count FROM f
  WHERE horror AND release_date BETWEEN DATE '1980-01-01' AND DATE '1989-12-31'
UNION ALL SELECT 'anos_2020', film_id, title, release_date, vote_average, vote_count FROM f
  WHERE horror AND release_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
UNION ALL SELECT 'terror_pg13', film_id, title, release_date, vote_average, vote_count FROM f
  WHERE horror AND certification = 'PG-13'
UNION ALL SELECT 'terror_r', film_id, title, release_date, vote_average, vote_count FROM f
  WHERE horror AND certification = 'R'
UNION ALL SELECT 'adaptacoes', film_id, title, release_date, vote_average, vote_count FROM f WHERE novel
UNION ALL SELECT 'originais', film_id, title, release_date, vote_average, vote_count FROM f
  WHERE horror AND NOT novel_kw AND NOT novel
UNION ALL SELECT 'terror_psicologico', film_id, title, release_date, vote_average, vote_count FROM f
  WHERE horror AND psych
UNION ALL SELECT 'terror_psicologico_misterio', film_id, title, release_date, vote_average, vote_count FROM f
  WHERE horror AND psych AND mystery
"""

HORROR_FILMOGRAPHY_ROI_SQL = f"""
WITH f AS ({LATEST_FILMS_SQL}),
     c AS (SELECT * FROM api_credits WHERE department = 'Acting'
           QUALIFY row_number() OVER (PARTITION BY person_id, film_id
                                      ORDER BY billing_order NULLS LAST, credit_id) = 1)
SELECT c.person_id, c.name, f.id AS film_id, f.title, {_ISO_DATE_SQL} AS release_date, f.vote_average,
       f.vote_count, c.character, f.revenue, f.budget, f.runtime,
       CASE WHEN f.budget > 0 AND f.revenue > 0 THEN
            sign(f.revenue - f.budget) * ((2 * abs(f.revenue - f.budget)::HUGEINT * 10000 + f.budget)
                                          // (2 * f.budget)) / 100.0 END AS roi
FROM c JOIN f ON c.film_id = f.id WHERE list_contains(f.genre_ids, 27)
"""

DIRECTOR_THRILLER_FILMS_SQL = f"""
WITH f AS (SELECT *, {_ISO_DATE_SQL} AS rd FROM ({LATEST_FILMS_SQL})),
     q AS (SELECT c.person_id, c.film_id, c.credit_id, c.name FROM api_credits c JOIN f ON c.film_id = f.id
           WHERE c.job = 'Director' AND (list_contains(f.genre_ids, 53) OR list_contains(f.genre_ids, 9648))
             AND f.rd IS NOT NULL),
     n AS (SELECT person_id, arg_min(name, credit_id) AS name FROM q GROUP BY person_id),
     p AS (SELECT DISTINCT person_id, film_id FROM q)
SELECT p.person_id, n.name, f.id AS film_id, f.title, f.rd AS release_date, f.vote_average, f.vote_count,
       f.genre_ids, row_number() OVER (PARTITION BY p.person_id ORDER BY f.rd DESC, f.id)::INT AS posicao
FROM p JOIN n USING (person_id) JOIN f ON f.id = p.film_id
"""

COHORT_STATS_SQL = f"""
WITH c AS (SELECT * FROM ({FILTER_COHORTS_SQL})
           WHERE cohort NOT IN ('anos_80', 'anos_2020')
              OR film_id IN (SELECT film_id FROM ({FEMALE_LEAD_FILMS_SQL})))
SELECT cohort, count(*) AS quantidade_filmes,
       ((2 * sum(round(coalesce(vote_average, 0) * 1000000)::HUGEINT) + count(*) * 1000)
        // (2 * count(*) * 1000)) / 1000.0 AS nota_media,
       sum(vote_count)::BIGINT AS total_votos
FROM c GROUP BY cohort
"""

CAREER_SUMMARY_SQL = f"""
WITH r AS ({HORROR_FILMOGRAPHY_ROI_SQL}),
     s AS (SELECT person_id, min(name) AS name, count(*) AS quantidade_filmes,
                  sum(round(vote_average * 1000000)::HUGEINT)
                      FILTER (WHERE vote_average IS NOT NULL AND vote_average <> 0) AS rs,
                  count(*) FILTER (WHERE vote_average IS NOT NULL AND vote_average <> 0) AS rn,
                  sum(revenue)::BIGINT AS total_bilheteria, sum(budget)::BIGINT AS total_orcamento,
                  arg_max(title, (vote_count, -film_id)) FILTER (WHERE vote_count > 0) AS popular
           FROM r GROUP BY person_id)
SELECT person_id, name, quantidade_filmes,
       CASE WHEN rn > 0 THEN ((2 * rs + rn * 10000) // (2 * rn * 10000)) / 100.0 ELSE 0.0 END AS nota_media,
       total_bilheteria, total_orcamento, total_bilheteria - total_orcamento AS lucro_total,
       coalesce(popular, 'N/A') AS filme_mais_popular
FROM s
"""

COHORT_DELTA_SQL = f"""
WITH s AS ({COHORT_STATS_SQL}),
     p(base, other) AS (VALUES ('anos_80', 'anos_2020'), ('terror_pg13', 'terror_r'),
                               ('originais', 'adaptacoes'), ('terror_psicologico', 'terror_psicologico_misterio')),
     j AS (SELECT p.base, p.other, coalesce(b.quantidade_filmes, 0) AS bq, coalesce(o.quantidade_filmes, 0) AS oq,
                  coalesce(b.nota_media, 0)::DECIMAL(20,3) AS bm, coalesce(o.nota_media, 0)::DECIMAL(20,3) AS om
           FROM p LEFT JOIN s b ON b.cohort = p.base LEFT JOIN s o ON o.cohort = p.other)
SELECT base, other, oq - bq AS diferenca_quantidade, (om - bm)::DOUBLE AS diferenca_nota_media,
       CASE WHEN bq = 0 THEN 0.0
            ELSE sign(oq - bq) * ((2 * abs(oq - bq) * 10000 + bq) // (2 * bq)) / 100.0 END AS aumento_percentual
FROM j
"""
