"""Film lake rules on small made-up documents and rows (all values invented for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from lakeshore.plans.films import api, dashboard, feeds, model, movies

LANDED = dt.datetime(2024, 5, 3, 10, 0, 0)


def film(i, title, date="2001-01-01", rating=6.0, **extra):
    return {"id": i, "title": title, "release_date": date, "vote_average": rating, **extra}


def documents(spark, docs):
    rows = [(f"raw/tmdb/json/2024/05/03/{name}", LANDED, body) for name, body in docs]
    return spark.createDataFrame(rows, "path string, landed_at timestamp_ntz, body string")


def sample_docs():
    actors = [{"ator": "Ana", "id": 1, "filmografia_terror": [
        film(10, "Night", vote_count=5, revenue=100, budget=40), film(None, "No id"),
        film(11, "Later", date="", vote_count=1, revenue=0, budget=0)]},
        {"ator": "Bo", "id": 2, "filmografia_terror": []}]
    directors = [{"diretor": "Cid", "id": 7, "nome": "Cid", "popularidade": 1.0,
                  "filmografia_suspense_misterio": [film(20, "Fog", vote_count=9, genre_ids=[53])]}]
    cohorts = {"terror_pg13": {"filmes": [film(30, "Mild")]}, "terror_r": {"filmes": [film(30, "Mild"),
                                                                                      film(31, "Hard")]}}
    missing_key = {"adaptacoes": {"filmes": [film(40, "Book")]}}
    return [
        ("atores_terror_moderno_aaa.json", json.dumps(actors, indent=2)),
        ("mestres_suspense_bbb.json", json.dumps(directors, indent=2)),
        ("terror_classificacao_ccc.json", json.dumps(cohorts, indent=2)),
        ("adaptacoes_literarias_ddd.json", json.dumps(missing_key, indent=2)),
        # Deliberately broken documents, made up for the test.
        ("terror_classificacao_eee.json", json.dumps({"erro": "limite excedido"})),
        ("terror_psicologico_misterio_fff.json", '{"terror_psicologico": {"filmes": [ {"id": 1'),
        ("outra_coisa_ggg.json", json.dumps([{"id": 1}])),
    ]


def test_flatten_feeds_shapes_and_bad_documents(spark):
    rows = feeds.trusted_feeds(documents(spark, sample_docs())).collect()
    got = sorted((r.dataset, r.label, r.person_id, r.filme_id) for r in rows)
    assert got == sorted([
        ("atores_terror_moderno", None, 1, 10), ("atores_terror_moderno", None, 1, 11),
        ("mestres_suspense", None, 7, 20),
        ("terror_classificacao", "terror_pg13", None, 30), ("terror_classificacao", "terror_r", None, 30),
        ("terror_classificacao", "terror_r", None, 31), ("adaptacoes_literarias", "adaptacoes", None, 40)])
    later = [r for r in rows if r.filme_id == 11][0]
    assert later.filme_data_lancamento == "" and later.filme_receita == 0


def test_land_raw_zone_writes_exact_bodies_and_reruns_in_place(spark, scratch):
    docs = documents(spark, sample_docs())
    plan = feeds.land_raw_zone(docs)
    assert plan.count() == 6
    feeds.write_landed_files(plan, scratch)
    feeds.write_landed_files(plan, scratch)
    back = feeds.read_landed_files(spark, scratch).collect()
    assert len(back) == 6
    bodies = {name: body for name, body in sample_docs()}
    for row in back:
        assert "/Raw/TMDB/JSON/" in row.path and "/2024/05/03/" in row.path
        assert row.body == bodies[row.path.rsplit("/", 1)[1]]


def test_reconcile_matches_normalized_titles_by_year(spark):
    trusted = spark.createDataFrame([
        ("tt0000001", "The Red Door!", "The Red Door!", 1990, 90, 7.0, 10),
        ("tt0000002", "The Red Door!", "The Red Door!", 1995, 80, 6.0, 5)],
        "id_filme string, titulo_principal string, titulo_original string, ano_lancamento int, "
        "tempo_minutos int, nota_media double, numero_votos int")
    merged = spark.createDataFrame([(500, "red door", dt.date(1990, 3, 1), 1990, 8.0, None, None),
                                    (501, "Other", dt.date(1990, 3, 1), 1990, 5.0, None, None)],
                                   "filme_id long, titulo string, data_lancamento date, ano int, "
                                   "nota_media double, orcamento long, receita long")
    rows = model.film_title_reconcile(trusted, merged).collect()
    got = sorted([(r.id_filme_movies, r.id_filme_tmdb, r.nota_media, r.numero_votos) for r in rows],
                 key=repr)
    assert got == sorted([(1, 500, 7.0, 10), (2, None, 6.0, 5), (None, 501, 5.0, 0)], key=repr)


def test_trusted_movies_null_markers_casts_and_defaults(spark):
    raw = spark.createDataFrame([
        ("tt1", " Title\t", "Orig", "1999", "95.0", "\\N", "6.3", "10", "Feminino", "\\N", "Ana",
         "\\N", "", "\\N", "tt1,tt2"),
        ("tt1", " Title\t", "Orig", "1999", "95.0", "\\N", "6.3", "10", "Feminino", "\\N", "Ana",
         "\\N", "", "\\N", "tt1,tt2"),
        ("tt2", "No year", "No year", "\\N", "80", "Drama", "x", "1", "Masculino", "Rei", "Bo",
         "1950", "2000", "actor", "\\N")],
        ", ".join(f"{c} string" for c in movies.RAW_COLUMNS))
    rows = movies.trusted_movies(raw).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.titulo_principal == " Title\t" and r.tempo_minutos == 95 and r.genero == "Desconhecido"
    assert r.personagem == "N/A" and r.ano_nascimento == 0 and r.ano_falecimento == 0 and r.nota_media == 6.3


def test_artist_known_titles_unpacks_ids(spark):
    raw = spark.createDataFrame([("Ana ", "tt0000001, tt0000002,x,\\N"), ("Ana", "tt0000002"), ("", "tt9")],
                                "nomeArtista string, titulosMaisConhecidos string")
    got = sorted((r.nome_artista, r.id_filme) for r in movies.artist_known_titles(raw).collect())
    assert got == [("Ana", 1), ("Ana", 2)]


def test_cohort_means_count_unrated_as_zero_and_careers_skip_them(spark):
    cohorts = spark.createDataFrame([("terror_r", 1, 8.0, 10), ("terror_r", 2, 0.0, 0),
                                     ("anos_80", 3, 5.0, 1)],
                                    "cohort string, film_id long, vote_average double, vote_count long")
    leads = spark.createDataFrame([], "film_id long")
    stats = {r.cohort: (r.quantidade_filmes, r.nota_media) for r in api.cohort_stats(cohorts, leads).collect()}
    assert stats == {"terror_r": (2, 4.0)}
    filmography = spark.createDataFrame([(1, "Ana", 1, "A", 8.0, 10, 100, 40), (1, "Ana", 2, "B", 0.0, 0, 0, 0)],
                                        "person_id long, name string, film_id long, title string, "
                                        "vote_average double, vote_count long, revenue long, budget long")
    career = api.career_summary(filmography).first()
    assert career.nota_media == 8.0 and career.filme_mais_popular == "A" and career.lucro_total == 60


def test_cohort_delta_always_four_rows(spark):
    stats = spark.createDataFrame([("anos_80", 16, 4.733, 1), ("anos_2020", 32, 6.757, 1)],
                                  "cohort string, quantidade_filmes long, nota_media double, total_votos long")
    got = {(r.base, r.other): (r.diferenca_quantidade, r.diferenca_nota_media, r.aumento_percentual)
           for r in api.cohort_delta(stats).collect()}
    assert got[("anos_80", "anos_2020")] == (16, 2.024, 100.0)
    assert got[("terror_pg13", "terror_r")] == (0, 0.0, 0.0)
    assert len(got) == 4


def test_dashboard_questions_on_feed_rows(spark):
    rows = feeds.trusted_feeds(documents(spark, sample_docs()))
    cert = {r.tipo_classificacao: r.n_filmes for r in dashboard.certificate_rating(
        rows, spark.createDataFrame([], "id long, vote_count long, fetched_at timestamp_ntz")).collect()}
    assert cert == {dashboard.CERT_PG13: 1, dashboard.CERT_R: 2}
    adapt = {r.tipo: r.n_filmes for r in dashboard.adaptation_rating(rows).collect()}
    assert adapt == {dashboard.ADAPTATION: 1}
    flags = {r.filme_id: r.baseado_em_adaptacao for r in model.adaptation_flags(rows, ["book"]).collect()}
    assert flags == {40: True}


def test_dim_artist_merges_namesakes(spark):
    trusted = spark.createDataFrame([
        ("tt1", "Ana ", "actress", "Feminino", 1950, 0, "tt1,tt2"),
        ("tt2", "Ana", "actress", "Feminino", 1950, 0, "tt3"),
        ("tt3", "Ana", "writer", "Feminino", 1950, 0, "tt3")],
        "id_filme string, nome_artista string, profissao string, genero_artista string, ano_nascimento int, "
        "ano_falecimento int, titulos_mais_conhecidos string")
    actors = [{"ator": "Ana", "id": 1, "filmografia_terror": [film(10, "Night")]},
              {"ator": "Dee", "id": 4, "filmografia_terror": [film(12, "Dawn")]},
              {"ator": "Bo", "id": 2, "filmografia_terror": []}]
    feed_rows = feeds.trusted_feeds(documents(spark, [("atores_terror_moderno_x.json", json.dumps(actors))]))
    dim = {r.nome_artista: r for r in model.dim_artist(trusted, feed_rows).collect()}
    assert set(dim) == {"Ana", "Dee"}
    assert dim["Ana"].tipo_artista == "actress" and dim["Ana"].titulos_mais_conhecidos == "3"
    assert dim["Ana"].id_artista == 1 and dim["Dee"].tipo_artista == "Ator"
    assert dim["Dee"].genero_artista_padrao == "Masculino" and dim["Dee"].ano_nascimento is None
    assert sorted(r.sk_artista for r in dim.values()) == [1, 2]


def test_movie_rows_are_dealt_out_before_repeats_are_removed(spark):
    raw = spark.createDataFrame([["tt1", "Fog", "Fog", "2001"] + ["Drama, Horror"] * 11] * 3, movies.RAW_SCHEMA)
    trusted = movies.trusted_movies(raw)
    dates = model.dim_date(trusted, feeds.trusted_feeds(documents(spark, sample_docs())))
    for table in (trusted, model.bridge_film_genre(trusted), dates):
        plan = table._jdf.queryExecution().executedPlan().toString()
        # The lowest step that holds rows in memory comes after the lowest exchange.
        assert plan.rindex("Exchange") > plan.rindex("Aggregate")
    assert trusted.count() == 1 and model.bridge_film_genre(trusted).count() == 2


def _film_tables(spark, root):
    rows = [[f"tt{i % 4}", "Fog", "Fog", year, "90", genres] + ["x"] * 9 for i, (year, genres) in enumerate([
        ("2001", "Drama, Horror"), ("2001", "Horror"), ("1999", "\\N"), ("\\N", "Western"), ("1999", "Drama, Horror")] * 2)]
    spark.createDataFrame(rows, movies.RAW_SCHEMA).write.parquet(f"{root}/movie_credits.parquet")
    documents(spark, sample_docs()).limit(0).write.parquet(f"{root}/feed_documents.parquet")
    return str(root)


def test_dates_compare_years_only(spark, tmp_path):
    dates = model.dim_date_job(spark, _film_tables(spark, tmp_path))
    assert "nomeArtista" not in dates._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["sk_data"] for r in dates.collect()) == [19990101, 20010101]


def test_genres_compare_genre_lists_only(spark, tmp_path, monkeypatch):
    given, dense_keys = [], model.dense_keys
    monkeypatch.setattr(model, "dense_keys", lambda rows, *order: given.append(rows) or dense_keys(rows, *order))
    genres = model.dim_genre_job(spark, _film_tables(spark, tmp_path))
    assert "nomeArtista" not in given[0]._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, genres.collect())) == [("Desconhecido", 1), ("Drama", 2), ("Horror", 3)]
