"""People, versions and rejected extracts of the film lake on small rows (all invented for the tests)."""

from __future__ import annotations

import datetime as dt

from lakeshore.plans.films import api, feeds, people

FILMS = "id long, title string, release_date string, certification string, vote_average double, vote_count long, budget long, revenue long, keywords array<string>, fetched_at timestamp"
CREDITS = "film_id long, person_id long, name string, department string, job string"
TRUSTED = "id_filme string, titulo_principal string, ano_lancamento int, nome_artista string, profissao string, ano_nascimento int, ano_falecimento int"


def day(n):
    return dt.datetime(2024, 1, n)


def film(film_id, title, at, votes=1, keywords=("a",), released="2001-02-03"):
    return (film_id, title, released, None, 5.0, votes, None, 7, list(keywords), day(at))


def test_versions_start_when_a_record_changes(spark):
    rows = [film(1, "Fog", 1), film(1, "Fog", 1), film(1, "Fog", 2), film(1, "Fog", 3, keywords="b"), film(1, "Fog", 4), film(2, "Elm", 9)]
    got = api.film_version_history(spark.createDataFrame(rows, FILMS)).orderBy("id", "versao").collect()
    assert [tuple(r)[:5] for r in got] == [
        (1, 1, day(1), day(3), 2), (1, 2, day(3), day(4), 1), (1, 3, day(4), None, 1), (2, 1, day(9), None, 1)]


def test_people_of_both_sources(spark):
    films = spark.createDataFrame([film(1, "Fog", 1), film(2, "Fog", 1), film(3, "Elm", 1, released="soon")], FILMS)
    credits = spark.createDataFrame([
        (1, 10, " ANA ", "Acting", "Actor"), (1, 10, " ANA ", "Acting", "Actor"), (2, 11, "ana", "Acting", "Actor"),
        (2, 10, "Ana", "Acting", "Actor"), (1, 12, "Bo", "Directing", "Director"), (3, 13, "Cid", "Acting", "Actor")], CREDITS)
    trusted = spark.createDataFrame([
        ("tt1", "Fog", 2001, "Ana", "actor", 1970, None), ("tt2", "Elm", 2001, " Ana", "writer", 1970, None),
        ("tt1", "Fog", 2001, "Bo", None, None, None), ("tt2", "Elm", 2001, "Cid", "actor", None, None), ("tt2", "Elm", 2001, " ", "x", 1, 2)], TRUSTED)
    links = people.artist_person_links(trusted, films, credits).collect()
    assert sorted(map(tuple, links)) == [("ana", 10, 2, 2), ("ana", 11, 1, 2)]
    assert sorted(map(tuple, people.film_people_directory(trusted, credits).collect()), key=str) == sorted([
        ("csv", None, "Ana", "actor", 1970, None, 2, None), ("csv", None, "Bo", None, None, None, 1, None),
        ("csv", None, "Cid", "actor", None, None, 1, None), ("api", 10, " ANA ", None, None, None, 2, 0),
        ("api", 11, "ana", None, None, None, 1, 0), ("api", 12, "Bo", None, None, None, 1, 1),
        ("api", 13, "Cid", None, None, None, 1, 0)], key=str)


def test_every_document_is_trusted_or_quarantined(spark):
    good = '[{"ator": "Ana", "id": 1, "filmografia_terror": [{"id": 5, "title": "Fog"}]}]'
    bodies = {"a": good, "b": good + " [1]", "c": good[:-1], "d": '{"erro": "limite"}', "e": "[]", "f": None, "g": "", "h": good + "] x", "i": good + ", 1"}
    rows = [(f"in/atores_terror_moderno_{k}.json", day(1), v) for k, v in bodies.items()] + [("in/outros_1.json", day(1), good)]
    docs = spark.createDataFrame(rows, "path string, landed_at timestamp, body string")
    got = {r["path"][:-5].rsplit("_", 1)[1]: (r["motivo"], r["mensagem"]) for r in feeds.feed_quarantine(docs).collect()}
    assert got == {k: ("json inválido", None) for k in "bcfghi"} | {"d": ("erro", "limite"), "e": ("vazio", None), "1": ("dataset desconhecido", None)}
    assert [r["path"] for r in feeds.trusted_feeds(docs).select("path").collect()] == ["in/atores_terror_moderno_a.json"]
