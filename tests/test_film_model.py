"""Films, credits and feeds of the refined model on small rows (all invented for the tests)."""

from __future__ import annotations

import pytest

from lakeshore.plans.films import model

MOVIES = ("id_filme string, titulo_principal string, titulo_original string, ano_lancamento int, tempo_minutos int, "
          "genero string, nota_media double, numero_votos int, genero_artista string, personagem string, nome_artista string, "
          "ano_nascimento int, ano_falecimento int, profissao string, titulos_mais_conhecidos string")
FEEDS = ("path string, dataset string, label string, person string, person_id long, filme_id long, filme_titulo string, "
         "filme_data_lancamento string, filme_nota_media double, filme_votos long, filme_orcamento long, filme_receita long")


def movie(film, title, votes=10, runtime=90, artist="Ana", character="Eva", genres="Drama"):
    return (film, title, title, 2001, runtime, genres, 6.0, votes, "Feminino", character, artist, 1970, 0, "actor", "N/A")


def feed(dataset, film, title, date, votes=None, label=None, person=None, person_id=None, budget=None, revenue=None):
    return ("p", dataset, label, person, person_id, film, title, date, 7.0, votes, budget, revenue)


@pytest.fixture(scope="module")
def tables(spark):
    trusted = spark.createDataFrame([
        movie("tt9876543210", "Fog", genres="Drama,Horror"),
        movie("tt9876543210", "Fog", votes=20, runtime=95, artist="Bo", character="N/A", genres="Drama,Horror"),
        movie("tt0000002", "Alone", artist="Cid", character=" ")], MOVIES)
    feeds = spark.createDataFrame([
        feed("terror_classificacao", 5, "The Fog", "2001-05-06", 3, label="terror_r"),
        feed("mestres_suspense", 6, "Night", "1999-02-03", 8, person="Di", person_id=1),
        feed("atores_terror_moderno", 6, "Night", "", 9, person="Ed", person_id=2, budget=40, revenue=100),
        feed("adaptacoes_literarias", 7, "Undated", "", label="originais")], FEEDS)
    films = model.dim_film(trusted, feeds).persist()
    yield trusted, feeds, films
    films.unpersist()


def test_one_row_per_film_described_by_its_most_voted_row(tables):
    rows = {(r.id_filme_movies, r.id_filme_tmdb): (r.tempo_minutos, r.numero_votos, r.classificacao_indicativa)
            for r in tables[2].collect()}
    assert tables[2].count() == 4 and rows == {
        (9876543210, 5): (95, 20, "R"), (2, None): (90, 10, "Não Classificado"),
        (None, 6): (None, 0, "Não Classificado"), (None, 7): (None, 0, "Não Classificado")}


def test_facts_have_real_votes_and_release_dates(tables):
    trusted, feeds, films = tables
    facts = model.fact_film(feeds, films, model.dim_director(feeds), model.dim_date(trusted, feeds))
    rows = {(r.id_filme_movies, r.id_filme_tmdb): (r.sk_data_lancamento, r.numero_votos, r.sk_diretor, r.lucro)
            for r in facts.join(films.select("sk_filme", "id_filme_movies", "id_filme_tmdb"), "sk_filme").collect()}
    assert rows == {(9876543210, 5): (20010506, 20, 0, 0), (2, None): (20010101, 10, 0, 0),
                    (None, 6): (19990203, 9, 1, 60), (None, 7): (0, 0, 0, 0)}


def test_only_named_characters_are_leads_and_long_ids_keep_their_cast(tables):
    trusted, feeds, films = tables
    artists = model.dim_artist(trusted, feeds)
    rows = model.fact_participation(trusted, feeds, films, artists).join(artists, "sk_artista").collect()
    assert {r.nome_artista: r.is_protagonista for r in rows} == {"Ana": True, "Bo": False, "Cid": False, "Ed": True}


def test_decade_trends_count_a_film_once_in_each_genre(spark):
    films = spark.createDataFrame([(1, 10, 1999), (2, 20, 1991), (3, None, None)],
                                  "sk_filme int, id_filme_movies long, ano_lancamento int")
    facts = spark.createDataFrame([(1, 8.0, 30, 5, 1), (2, 5.0, 10, 7, -2), (3, 0.0, 4, 0, 0)],
                                  "sk_filme int, nota_media_final double, numero_votos long, receita long, lucro long")
    genres = spark.createDataFrame([(10, "A"), (10, "B"), (20, "A")], "id_filme_movies long, nome_genero string")
    assert sorted(map(tuple, model.film_decade_trends(films, facts, genres).collect()), key=str) == [
        (1990, "A", 2, 6.5, 7.25, 12, -1), (1990, "B", 1, 8.0, 8.0, 5, 1), (None, None, 1, None, None, 0, 0)]


def test_credits_are_read_once_to_match_films(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    credits = [movie("tt1", "The Fog", artist=a) for a in "abc"] + [movie("tt2", "Alone")]
    trusted = spark.createDataFrame(credits, MOVIES).mapInPandas(counted, MOVIES)
    merged = model.feed_film_merge(spark.createDataFrame([
        feed("mestres_suspense", 6, "Fog", "2001-02-03"), feed("mestres_suspense", 7, "Other", "2001-02-03")], FEEDS))
    films = model.film_title_reconcile(trusted, merged).collect()
    assert {(r.id_filme_movies, r.id_filme_tmdb) for r in films} == {(1, 6), (2, None), (None, 7)}
    assert read.value == len(credits)


def test_title_keys_are_made_once_for_each_film(spark):
    trusted = spark.createDataFrame([movie("tt1", "The Fog", artist=a) for a in "abc"] + [movie("tt2", "?")], MOVIES)
    merged = model.feed_film_merge(spark.createDataFrame([feed("mestres_suspense", 6, "Fog", "2001-02-03")], FEEDS))
    films = model.film_title_reconcile(trusted, merged)
    assert sorted((r.id_filme_movies, r.id_filme_tmdb) for r in films.collect()) == [(1, 6), (2, None)]
    # Below the step that leaves one row for each film no title is searched for stop words.
    assert "the|a|an" not in films._jdf.queryExecution().optimizedPlan().toString().rsplit("Aggregate", 1)[1]
