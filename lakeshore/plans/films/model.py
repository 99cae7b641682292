"""The refined film model: reconcile CSV and API films, build dimensions and facts.

Every surrogate key is a dense number assigned by range partitioning plus
per-partition offsets (see ``operators.rank.number_rows``), never by a
single-partition window.  Attribute choices per key (first non-null by
source priority, most frequent value) are struct ``min_by`` aggregates,
combined map-side.  Each source resolves to films through its own id column:
CSV rows through the CSV id, API rows through the API id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import date_key, decade_of, month_name_pt, parse_iso_date
from lakeshore.functions.text import alnum_key, stopword_key, strip_py
from lakeshore.operators.clean import explode_delimited
from lakeshore.operators.quality import validate_keys
from lakeshore.operators.rank import dense_keys, keep_least
from lakeshore.plans.films.feeds import KNOWN_DATASETS, feeds_of
from lakeshore.plans.films.movies import DEFAULTS, trusted_movies

# Dataset priority when several feeds describe one film (first wins).
FEED_PRIORITY = ("atores_terror_moderno", "mestres_suspense", "terror_classificacao",
                 "adaptacoes_literarias", "terror_psicologico_misterio", "protagonista_feminina")

# Lower-case title phrases that mark a literary adaptation; empty by default.
ADAPTATION_PHRASES: tuple[str, ...] = ()


def csv_film_id(c: F.Column) -> F.Column:
    """The CSV film id without its leading ``tt``, as an integer."""
    return F.regexp_replace(c, "^tt", "").try_cast("long")


def _priority(c: F.Column) -> F.Column:
    return F.array_position(F.array(*[F.lit(d) for d in FEED_PRIORITY]), c)


def _ranked(feeds: DataFrame) -> DataFrame:
    return feeds.withColumns({
        "__p": _priority(F.col("dataset")),
        "__date": parse_iso_date(F.col("filme_data_lancamento"))})


def _first(c: str) -> F.Column:
    """The first non-null value by source priority, as an aggregate over ``_ranked`` rows."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(
        F.col("__p"), F.col("path"), F.col("label"), F.col(c))))


def feed_film_merge(feeds: DataFrame) -> DataFrame:
    """One row per API film; each attribute is its first non-null value by source priority."""
    merged = _ranked(feeds).groupBy("filme_id").agg(
        _first("filme_titulo").alias("titulo"), _first("__date").alias("data_lancamento"),
        _first("filme_nota_media").alias("nota_media"), _first("filme_orcamento").alias("orcamento"),
        _first("filme_receita").alias("receita"))
    return merged.select("filme_id", "titulo", "data_lancamento",
                         F.year("data_lancamento").alias("ano"), "nota_media", "orcamento", "receita")


def csv_films(trusted: DataFrame) -> DataFrame:
    return trusted.select(
        csv_film_id(F.col("id_filme")).alias("id_filme_movies"), "titulo_principal", "titulo_original",
        "ano_lancamento", "tempo_minutos", "nota_media", "numero_votos").distinct()


def film_title_reconcile(trusted: DataFrame, merged: DataFrame) -> DataFrame:
    """Full outer match of CSV films and API films on (title key, year); CSV values win.

    Spark can split a title that very many films share in a left or an anti join, but not
    in a full outer join, so API films without a match are added by themselves.
    """
    # As the element of an array the key is worked out once for each film, not for each row that names one.
    # Both joins read the films, which are therefore gathered from their credits only once.
    left = persist_table("filmes_csv", csv_films(trusted).select(
        "*", F.explode(F.array(stopword_key(F.col("titulo_principal")))).alias("__k")))
    right = merged.select(F.col("filme_id").alias("id_filme_tmdb"), F.col("titulo").alias("api_titulo"),
                          F.col("ano").alias("api_ano"), F.col("nota_media").alias("api_nota"),
                          stopword_key(F.col("titulo")).alias("__ak"))
    cond = (left["__k"] == right["__ak"]) & (left["ano_lancamento"] == right["api_ano"])
    joined = left.join(right, cond, "left").unionByName(right.join(left, cond, "left_anti"), allowMissingColumns=True)
    out = joined.select(
        "id_filme_movies", "id_filme_tmdb",
        F.coalesce("titulo_principal", "api_titulo").alias("titulo_principal"),
        F.coalesce("titulo_original", "api_titulo").alias("titulo_original"),
        F.coalesce("ano_lancamento", "api_ano").alias("ano_lancamento"),
        "tempo_minutos",
        F.coalesce("nota_media", "api_nota").alias("nota_media"),
        F.coalesce("numero_votos", F.lit(0)).alias("numero_votos"))
    return out.filter(F.col("titulo_principal").isNotNull())


def film_ambiguous_matches(trusted: DataFrame, merged: DataFrame) -> DataFrame:
    """Title keys and years that match more than one film on either side.

    Reconciliation keeps every matching pair, so a key shared by several CSV
    films or several API films multiplies rows; this audit lists those keys
    with how many films each side holds.
    """
    left = csv_films(trusted).select(stopword_key(F.col("titulo_principal")).alias("chave"),
                                     F.col("ano_lancamento").alias("ano"), "id_filme_movies")
    right = merged.select(stopword_key(F.col("titulo")).alias("chave"), "ano", "filme_id")
    csv_counts = left.filter(F.col("chave").isNotNull() & F.col("ano").isNotNull()).groupBy("chave", "ano").agg(
        F.countDistinct("id_filme_movies").alias("n_csv"))
    api_counts = right.filter(F.col("chave").isNotNull() & F.col("ano").isNotNull()).groupBy("chave", "ano").agg(
        F.countDistinct("filme_id").alias("n_api"))
    both = csv_counts.join(api_counts, ["chave", "ano"])
    return both.filter((F.col("n_csv") > 1) | (F.col("n_api") > 1)).select(
        "chave", F.col("ano").cast("int").alias("ano"), "n_csv", "n_api")


def film_match_flags(trusted: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per CSV film, whether each API feed holds a film with the same simple key and year."""
    films = trusted.select(csv_film_id(F.col("id_filme")).alias("id_filme_movies"), "ano_lancamento",
                           alnum_key(F.col("titulo_principal")).alias("chave")).distinct()
    dated = feeds.select("dataset", alnum_key(F.col("filme_titulo")).alias("chave"),
                         F.year(parse_iso_date(F.col("filme_data_lancamento"))).alias("ano_lancamento"))
    present = dated.filter(F.col("chave").isNotNull() & F.col("ano_lancamento").isNotNull()).groupBy(
        "chave", "ano_lancamento").agg(*[
            F.max(F.col("dataset") == d).alias(f"em_{d}") for d in KNOWN_DATASETS])
    joined = films.join(present, ["chave", "ano_lancamento"], "left")
    return joined.select("id_filme_movies", "ano_lancamento", "chave", *[
        F.coalesce(F.col(f"em_{d}"), F.lit(False)).alias(f"em_{d}") for d in KNOWN_DATASETS])


def split_genres(trusted: DataFrame) -> DataFrame:
    films = trusted.select(csv_film_id(F.col("id_filme")).alias("id_filme_movies"), "genero")
    return explode_delimited(films, "genero", ",", "nome_genero")


def dim_genre(trusted: DataFrame) -> DataFrame:
    names = explode_delimited(trusted.select("genero"), "genero", ",", "nome_genero").distinct()
    return dense_keys(names, [F.asc("nome_genero")], "sk_genero").select("nome_genero", "sk_genero")


def bridge_film_genre(trusted: DataFrame) -> DataFrame:
    return split_genres(trusted).distinct()


def dim_director(feeds: DataFrame) -> DataFrame:
    directors = feeds_of(feeds, "mestres_suspense").filter(F.col("person_id").isNotNull()).select(
        F.col("person_id").alias("id_diretor"), F.col("person").alias("nome_diretor")).distinct()
    keyed = dense_keys(directors, [F.asc("id_diretor"), F.asc_nulls_first("nome_diretor")], "sk_diretor")
    return keyed.select("id_diretor", "nome_diretor", "sk_diretor")


def dim_date(trusted: DataFrame, feeds: DataFrame) -> DataFrame:
    feed_dates = feeds.select(parse_iso_date(F.col("filme_data_lancamento")).alias("d"))
    csv_dates = trusted.select(F.make_date(F.col("ano_lancamento"), F.lit(1), F.lit(1)).alias("d"))
    days = feed_dates.unionByName(csv_dates).filter(F.col("d").isNotNull()).distinct()
    d = F.col("d")
    return days.select(
        date_key(d).alias("sk_data"), d.alias("data_completa"), F.year(d).alias("ano"),
        F.month(d).alias("mes_numero"), month_name_pt(d).alias("mes_nome"),
        F.dayofmonth(d).alias("dia"), F.concat(F.lit("T"), F.quarter(d)).alias("trimestre"),
        F.concat(decade_of(F.year(d)).cast("string"), F.lit("s")).alias("decada"))


def most_frequent(rows: DataFrame, key: str, attrs: dict[str, str]) -> DataFrame:
    """Most frequent non-null value of each attribute per key, ties to the smallest value."""
    stacked = rows.select(key, F.explode(F.array(*[
        F.struct(F.lit(out).alias("a"),
                 (F.col(src) if dict(rows.dtypes)[src] == "string" else F.lit(None)).cast("string").alias("s"),
                 (F.col(src) if dict(rows.dtypes)[src] != "string" else F.lit(None)).cast("long").alias("n"))
        for out, src in attrs.items()])).alias("v")).select(key, "v.a", "v.s", "v.n")
    present = stacked.filter(F.col("s").isNotNull() | F.col("n").isNotNull())
    counts = present.groupBy(key, "a", "s", "n").agg(F.count(F.lit(1)).alias("c"))
    best = counts.groupBy(key, "a").agg(F.min_by(F.struct("s", "n"), F.struct(-F.col("c"), "n", "s")).alias("b"))
    return best.groupBy(key).agg(*[
        F.max(F.when(F.col("a") == out, F.col("b.s" if dict(rows.dtypes)[src] == "string" else "b.n")))
        .alias(out) for out, src in attrs.items()])


def dim_artist(trusted: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row per trimmed artist name from the CSV and the actor feed; namesakes merge."""
    csv_rows = trusted.select(
        strip_py(F.col("nome_artista")).alias("nome_artista"), "profissao", "genero_artista",
        "ano_nascimento", "ano_falecimento",
        F.regexp_replace("titulos_mais_conhecidos", "tt", "").alias("titulos")).filter(
        F.length("nome_artista") > 0)
    modes = most_frequent(csv_rows, "nome_artista", {
        "tipo_artista": "profissao", "genero_artista_padrao": "genero_artista",
        "ano_nascimento": "ano_nascimento", "ano_falecimento": "ano_falecimento",
        "titulos_mais_conhecidos": "titulos"}).withColumn("__csv", F.lit(True))
    feed_people = feeds_of(feeds, "atores_terror_moderno").select(
        strip_py(F.col("person")).alias("nome_artista"), "person_id").filter(
        F.length("nome_artista") > 0).groupBy("nome_artista").agg(F.min("person_id").alias("id_artista"))
    names = modes.select("nome_artista").unionByName(feed_people.select("nome_artista")).distinct()
    keyed = dense_keys(names, [F.asc("nome_artista")], "sk_artista")
    joined = keyed.join(modes, "nome_artista", "left").join(feed_people, "nome_artista", "left")
    from_csv = F.col("__csv").isNotNull()
    return joined.select(
        "sk_artista", "id_artista", "nome_artista",
        F.when(from_csv, F.col("tipo_artista")).otherwise(F.lit("Ator")).alias("tipo_artista"),
        F.when(from_csv, F.col("genero_artista_padrao")).otherwise(F.lit("Masculino"))
        .alias("genero_artista_padrao"),
        F.col("ano_nascimento").cast("int").alias("ano_nascimento"),
        F.col("ano_falecimento").cast("int").alias("ano_falecimento"),
        "titulos_mais_conhecidos")


def adaptation_flags(feeds: DataFrame, phrases: Sequence[str] = ADAPTATION_PHRASES) -> DataFrame:
    """Per film of the adaptation feed: adaptation by cohort label or title phrase; never null."""
    rows = feeds_of(feeds, "adaptacoes_literarias")
    title = F.lower(F.col("filme_titulo"))
    by_phrase = F.lit(False)
    for p in phrases:
        by_phrase = by_phrase | F.coalesce(title.contains(p.lower()), F.lit(False))
    hit = (F.coalesce(F.col("label") == "adaptacoes", F.lit(False)) | by_phrase)
    return rows.groupBy("filme_id").agg(F.max(hit).alias("baseado_em_adaptacao"))


def dim_film(trusted: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row per reconciled film with its keys and feed-derived attributes.

    A film is a pair of CSV id and API id.  Where CSV rows of one film disagree on
    its title, year, runtime or rating, the row with the most votes describes it.
    """
    ids = ["id_filme_movies", "id_filme_tmdb"]
    films = keep_least(film_title_reconcile(trusted, feed_film_merge(feeds)), ids, [
        -F.col("numero_votos"), F.col("titulo_principal"), F.col("titulo_original"), F.col("ano_lancamento"),
        -F.col("tempo_minutos"), F.col("nota_media")])
    keyed = dense_keys(films, [F.asc_nulls_last(F.coalesce("id_filme_tmdb", "id_filme_movies")),
                               *[F.asc_nulls_first(c) for c in ids]], "sk_filme")
    cert = feeds_of(feeds, "terror_classificacao").groupBy("filme_id").agg(F.min("label").alias("__cl"))
    psych = feeds_of(feeds, "terror_psicologico_misterio").groupBy("filme_id").agg(
        F.min("label").alias("__psy"))
    female = feeds_of(feeds, "protagonista_feminina").groupBy("filme_id").agg(F.min("label").alias("__fem"))
    adapt = adaptation_flags(feeds)
    tmdb = F.col("id_filme_tmdb")
    out = (keyed.join(cert.withColumnRenamed("filme_id", "id_filme_tmdb"), "id_filme_tmdb", "left")
           .join(psych.withColumnRenamed("filme_id", "id_filme_tmdb"), "id_filme_tmdb", "left")
           .join(female.withColumnRenamed("filme_id", "id_filme_tmdb"), "id_filme_tmdb", "left")
           .join(adapt.withColumnRenamed("filme_id", "id_filme_tmdb"), "id_filme_tmdb", "left"))
    return out.select(
        "sk_filme", "id_filme_movies", tmdb, "titulo_principal", "titulo_original", "ano_lancamento",
        "tempo_minutos", "nota_media", "numero_votos",
        F.lit(None).cast("long").alias("orcamento"), F.lit(None).cast("long").alias("receita"),
        F.when(F.col("__cl") == "terror_pg13", "PG-13").when(F.col("__cl") == "terror_r", "R")
        .otherwise("Não Classificado").alias("classificacao_indicativa"),
        F.when(F.col("__psy").contains("psicologico"), "Terror Psicológico").alias("categoria_terror"),
        F.coalesce(F.col("baseado_em_adaptacao"), F.lit(False)).alias("baseado_em_stephen_king"),
        F.when(F.col("__fem") == "anos_80", "1980s").when(F.col("__fem") == "anos_2020", "2020s")
        .alias("decada_protagonista_feminina"))


def fact_participation(trusted: DataFrame, feeds: DataFrame, films: DataFrame,
                       artists: DataFrame) -> DataFrame:
    """One row per (film, artist): character, lead flag and the credit's artist gender.

    Leads are the artists with a named character; the actor feed lists only leads.
    """
    csv_rows = trusted.select(
        csv_film_id(F.col("id_filme")).alias("id_filme_movies"),
        strip_py(F.col("nome_artista")).alias("nome_artista"), "personagem", "genero_artista")
    csv_keys = films.filter(F.col("id_filme_movies").isNotNull()).groupBy("id_filme_movies").agg(
        F.min("sk_filme").alias("sk_filme"))
    csv_part = csv_rows.join(csv_keys, "id_filme_movies").select(
        "sk_filme", "nome_artista", "personagem", F.col("genero_artista").alias("genero"), F.lit(1).alias("__src"))
    api_keys = films.filter(F.col("id_filme_tmdb").isNotNull()).groupBy("id_filme_tmdb").agg(
        F.min("sk_filme").alias("sk_filme"))
    api_rows = feeds_of(feeds, "atores_terror_moderno").select(
        F.col("filme_id").alias("id_filme_tmdb"), strip_py(F.col("person")).alias("nome_artista"))
    api_part = api_rows.join(api_keys, "id_filme_tmdb").select(
        "sk_filme", "nome_artista", F.lit("Personagem Principal").alias("personagem"),
        F.lit("Masculino").alias("genero"), F.lit(2).alias("__src"))
    both = csv_part.unionByName(api_part).join(
        artists.select("nome_artista", "sk_artista"), "nome_artista")
    one = keep_least(both.select("sk_filme", "sk_artista", "__src", "personagem", "genero"),
                     ["sk_filme", "sk_artista"], [F.col("__src"), F.col("personagem"), F.col("genero")])
    lead = ~F.coalesce(F.trim("personagem"), F.lit("")).isin("", DEFAULTS["personagem"])
    return one.select("sk_filme", "sk_artista", "personagem", lead.alias("is_protagonista"),
                      F.col("genero").alias("genero_artista_participacao"))


def fact_film(feeds: DataFrame, films: DataFrame, directors: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per film: director, release-date key, final rating, votes and money.

    Money comes from the actor feed, as does the rating of films with money there.
    Votes are those of the CSV, or the most that any feed has for films without.
    The release date is the first valid one by feed priority, else 1 January of the year.
    """
    has_money = (F.col("filme_orcamento") > 0) | (F.col("filme_receita") > 0)

    def most_of_actors(c: str, when: F.Column = F.lit(True)) -> F.Column:
        return F.max(F.when((F.col("dataset") == "atores_terror_moderno") & when, F.col(c)))

    of_feeds = _ranked(feeds).groupBy(F.col("filme_id").alias("id_filme_tmdb")).agg(
        most_of_actors("filme_orcamento").alias("orcamento"), most_of_actors("filme_receita").alias("receita"),
        most_of_actors("filme_nota_media", has_money).alias("__nota_feed"),
        F.max("filme_votos").alias("__votos"), _first("__date").alias("__d"))
    director_of = feeds_of(feeds, "mestres_suspense").join(
        directors, (F.col("person_id") == F.col("id_diretor"))
        & F.col("person").eqNullSafe(F.col("nome_diretor"))).groupBy(F.col("filme_id").alias("id_filme_tmdb")).agg(
        F.min("sk_diretor").alias("sk_diretor"))
    base = films.drop("orcamento", "receita").join(of_feeds, "id_filme_tmdb", "left").join(
        director_of, "id_filme_tmdb", "left")
    release = F.coalesce(F.col("__d"), F.make_date(F.col("ano_lancamento"), F.lit(1), F.lit(1)))
    keyed = base.withColumn("__key", date_key(release)).join(
        dates.select(F.col("sk_data").alias("__key")).withColumn("__known", F.lit(True)), "__key", "left")
    orcamento = F.coalesce("orcamento", F.lit(0)).cast("long")
    receita = F.coalesce("receita", F.lit(0)).cast("long")
    return keyed.select(
        "sk_filme", F.coalesce("sk_diretor", F.lit(0)).alias("sk_diretor"),
        F.when(F.col("__known"), F.col("__key")).otherwise(F.lit(0)).alias("sk_data_lancamento"),
        F.coalesce("__nota_feed", "nota_media", F.lit(0.0)).alias("nota_media_final"),
        F.coalesce(F.when(F.col("numero_votos") > 0, F.col("numero_votos")), "__votos", F.lit(0)).cast("long").alias("numero_votos"),
        orcamento.alias("orcamento"), receita.alias("receita"), (receita - orcamento).alias("lucro"))


def persist_table(name: str, df: DataFrame) -> DataFrame:
    """Default materialization: keep a table in memory or on local disk for reuse."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def build_model(trusted: DataFrame, feeds: DataFrame,
                keep: Callable[[str, DataFrame], DataFrame] = persist_table) -> dict[str, DataFrame]:
    """The eight refined tables, keyed by their published names.

    Each dimension is materialized once through ``keep`` before the facts and
    the bridge read it: persisted for a single query, or written to the
    refined zone and read back by the pipeline, so no dimension is recomputed
    for every table that uses it.
    """
    films = keep("dim_filme", dim_film(trusted, feeds))
    genres = keep("dim_genero", dim_genre(trusted))
    directors = keep("dim_diretor", dim_director(feeds))
    artists = keep("dim_artista", dim_artist(trusted, feeds))
    dates = keep("dim_data", dim_date(trusted, feeds))
    bridge = bridge_film_genre(trusted).join(
        films.filter(F.col("id_filme_movies").isNotNull()).select("id_filme_movies", "sk_filme"),
        "id_filme_movies").join(genres, "nome_genero").select("sk_filme", "sk_genero").distinct()
    return {
        "dim_filme": films, "dim_data": dates, "dim_diretor": directors, "dim_artista": artists,
        "dim_genero": genres, "ponte_filme_genero": keep("ponte_filme_genero", bridge),
        "fato_participacao": keep("fato_participacao", fact_participation(trusted, feeds, films, artists)),
        "fato_filme": keep("fato_filme", fact_film(feeds, films, directors, dates)),
    }


# Natural keys checked before each table is written.
MODEL_KEYS = {
    "dim_filme": ["sk_filme"], "dim_data": ["sk_data"], "dim_diretor": ["sk_diretor"],
    "dim_artista": ["sk_artista"], "dim_genero": ["sk_genero"],
    "ponte_filme_genero": ["sk_filme", "sk_genero"], "fato_participacao": ["sk_filme", "sk_artista"],
    "fato_filme": ["sk_filme"],
}


def analysis_view(model: dict[str, DataFrame]) -> DataFrame:
    """The dashboard's wide view at film x genre x artist grain."""
    f = model["fato_filme"]
    film = model["dim_filme"].select("sk_filme", "ano_lancamento", "titulo_principal", "categoria_terror",
                                     "classificacao_indicativa", "baseado_em_stephen_king")
    director = model["dim_diretor"].select("sk_diretor", "nome_diretor")
    genres = model["ponte_filme_genero"].join(model["dim_genero"], "sk_genero").select("sk_filme", "nome_genero")
    cast = model["fato_participacao"].join(model["dim_artista"].select("sk_artista", "nome_artista"),
                                           "sk_artista").select(
        "sk_filme", "nome_artista", "genero_artista_participacao", "is_protagonista")
    view = (f.join(film, "sk_filme").join(director, "sk_diretor", "left")
            .join(genres, "sk_filme", "left").join(cast, "sk_filme", "left"))
    return view.select(
        "sk_filme", "nota_media_final", "orcamento", "receita", "lucro", "numero_votos", "ano_lancamento",
        "titulo_principal", "categoria_terror", "classificacao_indicativa", "baseado_em_stephen_king",
        "nome_diretor", "nome_genero", "nome_artista", "genero_artista_participacao", "is_protagonista")


# The same view over the published tables, for the catalogue.
ANALYSIS_VIEW_SQL = """
SELECT f.sk_filme, f.nota_media_final, f.orcamento, f.receita, f.lucro, f.numero_votos,
       d.ano_lancamento, d.titulo_principal, d.categoria_terror, d.classificacao_indicativa,
       d.baseado_em_stephen_king, r.nome_diretor, g.nome_genero, a.nome_artista,
       p.genero_artista_participacao, p.is_protagonista
FROM {db}.fato_filme f
JOIN {db}.dim_filme d ON d.sk_filme = f.sk_filme
LEFT JOIN {db}.dim_diretor r ON r.sk_diretor = f.sk_diretor
LEFT JOIN ({db}.ponte_filme_genero b JOIN {db}.dim_genero g ON g.sk_genero = b.sk_genero) ON b.sk_filme = f.sk_filme
LEFT JOIN ({db}.fato_participacao p JOIN {db}.dim_artista a ON a.sk_artista = p.sk_artista) ON p.sk_filme = f.sk_filme
"""


def film_decade_trends(films: DataFrame, facts: DataFrame, genres: DataFrame) -> DataFrame:
    """Films, ratings, box office and profit per release decade and genre.

    ``genres`` names the genres of CSV films; a film counts once in each of its
    genres, and under null without any.  Unrated films (0) count in no mean.
    """
    rated = F.col("nota_media_final") > 0
    votes = F.sum(F.when(rated, F.col("numero_votos")))
    joined = facts.join(films.select("sk_filme", "id_filme_movies", "ano_lancamento"), "sk_filme").join(
        genres, "id_filme_movies", "left")
    return joined.groupBy(decade_of(F.col("ano_lancamento")).cast("int").alias("decada"), "nome_genero").agg(
        F.count("*").alias("n_filmes"), F.avg(F.when(rated, F.col("nota_media_final"))).alias("nota_media"),
        (F.sum(F.when(rated, F.col("nota_media_final") * F.col("numero_votos"))) / F.when(votes > 0, votes)).alias(
            "nota_ponderada"),
        F.sum("receita").alias("receita_total"), F.sum("lucro").alias("lucro_total"))


def coverage_report(model: dict[str, DataFrame]) -> DataFrame:
    """Films able to answer each dashboard question, and the rows of every model table."""
    film = model["dim_filme"].drop("orcamento", "receita")
    fact = model["fato_filme"].select("sk_filme", "sk_diretor", "receita", "nota_media_final")
    joined = film.join(fact, "sk_filme", "left")
    questions = joined.agg(
        F.count_if(F.col("decada_protagonista_feminina").isNotNull()).alias("q_protagonista_por_decada"),
        F.count_if(F.col("receita") > 0).alias("q_receita_atores"),
        F.count_if(F.col("categoria_terror").isNotNull()).alias("q_subgenero_psicologico"),
        F.count_if(F.col("classificacao_indicativa").isin("PG-13", "R")).alias("q_classificacao"),
        F.count_if(F.col("sk_diretor") > 0).alias("q_diretores"))
    items = questions.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(c).cast("long").alias("quantidade")) for c in questions.columns
    ])).alias("r")).select("r.item", "r.quantidade")
    tables = [df.agg(F.count(F.lit(1)).cast("long").alias("quantidade")).select(
        F.lit(f"linhas_{name}").alias("item"), "quantidade") for name, df in model.items()]
    out = items
    for t in tables:
        out = out.unionByName(t)
    return out


def model_inputs(spark: SparkSession, root: str, reuse: bool = False, columns: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Trusted movie rows, if asked only some ``columns`` of them, and trusted feed rows; kept for reuse when many tables read them."""
    from lakeshore.plans.films.feeds import trusted_feeds
    from lakeshore.sources.tables import read_table
    movies = trusted_movies(read_table(spark, root, "movie_credits"), columns)
    feed_rows = trusted_feeds(read_table(spark, root, "feed_documents"))
    if not reuse:
        return movies, feed_rows
    return (movies.persist(StorageLevel.MEMORY_AND_DISK), feed_rows.persist(StorageLevel.MEMORY_AND_DISK))


def validate_model(model: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in model.items():
        report = validate_keys(df, name, MODEL_KEYS[name])
        out = report if out is None else out.unionByName(report)
    return out


# Jobs over a folder of tables ------------------------------------------------------------


def feed_film_merge_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_film_merge(model_inputs(spark, root)[1])


def film_title_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    trusted, feeds = model_inputs(spark, root)
    return film_title_reconcile(trusted, feed_film_merge(feeds))


def film_ambiguous_matches_job(spark: SparkSession, root: str) -> DataFrame:
    trusted, feeds = model_inputs(spark, root)
    return film_ambiguous_matches(trusted, feed_film_merge(feeds))


def film_match_flags_job(spark: SparkSession, root: str) -> DataFrame:
    trusted, feeds = model_inputs(spark, root)
    return film_match_flags(trusted, feeds)


def dim_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_genre(model_inputs(spark, root, columns=["genero"])[0])


def bridge_film_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return bridge_film_genre(model_inputs(spark, root)[0])


def dim_director_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_director(model_inputs(spark, root)[1])


def dim_date_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_date(*model_inputs(spark, root, columns=["ano_lancamento"]))


def dim_artist_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_artist(*model_inputs(spark, root, reuse=True))


def dim_film_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_film(*model_inputs(spark, root, reuse=True))


def fact_participation_job(spark: SparkSession, root: str) -> DataFrame:
    trusted, feeds = model_inputs(spark, root, reuse=True)
    films = persist_table("dim_filme", dim_film(trusted, feeds))
    return fact_participation(trusted, feeds, films, dim_artist(trusted, feeds))


def fact_film_job(spark: SparkSession, root: str) -> DataFrame:
    trusted, feeds = model_inputs(spark, root, reuse=True)
    films = persist_table("dim_filme", dim_film(trusted, feeds))
    return fact_film(feeds, films, dim_director(feeds), dim_date(trusted, feeds))


def film_decade_trends_job(spark: SparkSession, root: str) -> DataFrame:
    trusted, feeds = model_inputs(spark, root, reuse=True)
    films = persist_table("dim_filme", dim_film(trusted, feeds))
    facts = fact_film(feeds, films, dim_director(feeds), dim_date(trusted, feeds))
    return film_decade_trends(films, facts, bridge_film_genre(trusted))


def coverage_report_job(spark: SparkSession, root: str) -> DataFrame:
    return coverage_report(build_model(*model_inputs(spark, root, reuse=True)))
