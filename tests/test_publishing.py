"""Audited publishing, the catalogue's view, and landed files read back (rows invented for the tests)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lakeshore.operators.quality import count_violations, validate_keys, write_unique
from lakeshore.plans.films import dashboard, feeds, model
from tests.helpers import bag
from tests.test_film_model import FEEDS, MOVIES, feed, movie


def test_repeated_keys_are_reported_and_never_written(spark, scratch):
    rows = [(1, "b", 5), (1, "a", 9), (None, "x", 0), (None, "x", 0), (2, "c", None)]
    df = spark.createDataFrame(rows, "k int, v string, n int")
    written, report = write_unique(df, os.path.join(scratch, "t"), "t", ["k"])
    assert bag(written.collect()) == bag([(1, "a", 9), (None, "x", 0), (2, "c", None)])
    assert report.collect() == validate_keys(df, "t", ["k"]).collect()
    pairs = df.select("k", "v")
    assert write_unique(pairs, os.path.join(scratch, "p"), "p", ["k", "v"])[0].count() == 4


def test_model_is_published_by_name(spark, scratch, monkeypatch):
    trusted = spark.createDataFrame([movie("tt1", "Fog", genres="Drama,Horror"), movie("tt1", "Fog", artist="Bo"),
                                     movie("tt2", "Alone", genres="N/A")], MOVIES)
    rows = spark.createDataFrame([feed("mestres_suspense", 6, "Night", "1999-02-03", 8, person="Di", person_id=1)], FEEDS)
    first = dashboard.refined_film_model(trusted, rows, scratch, "teste_refinado")
    assert {r.tabela: r.linhas_excedentes for r in first.collect()} == dict.fromkeys(model.MODEL_KEYS, 0)
    view = spark.table("teste_refinado.vw_filmes_analise")
    expected = model.analysis_view({name: spark.table(f"teste_refinado.{name}") for name in model.MODEL_KEYS})
    assert view.columns == expected.columns and bag(view.collect()) == bag(expected.collect()) and view.count() >= 4

    # A build that repeats a key is published without the repeat, and the audit tells of it.
    build = model.dim_genre
    monkeypatch.setattr(model, "dim_genre", lambda t: build(t).unionByName(build(t)))
    dashboard.refined_film_model(trusted, rows, scratch, "teste_refinado")
    audit = {r.tabela: r.chaves_repetidas for r in spark.table("teste_refinado.auditoria_chaves").collect()}
    genres = spark.table("teste_refinado.dim_genero")
    assert audit["dim_genero"] == genres.count() == genres.select("sk_genero").distinct().count() > 0
    spark.sql("DROP DATABASE teste_refinado CASCADE")


def test_raw_tables_are_handed_on_with_one_row_per_key(spark, sf001, scratch):
    report, unique = dashboard.audit_keys(spark, sf001, scratch)
    for row in report.collect():
        written = spark.read.parquet(os.path.join(scratch, row.tabela))
        keys = row.chave.split(",")
        assert written.count() == written.select(*keys).distinct().count() == row.chaves_distintas
        assert unique[row.tabela].columns == spark.read.parquet(os.path.join(sf001, f"{row.tabela}.parquet")).columns


def test_landed_files_give_the_rows_of_their_documents(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "feed_documents.parquet"))
    plan = feeds.land_raw_zone(documents).select("path", "target_path")
    wanted = feeds.trusted_feeds(documents).join(plan, "path").withColumn("path", F.col("target_path")).drop("target_path")
    assert bag(feeds.routed_feeds_job(spark, sf001).collect()) == bag(wanted.collect())


def test_bodies_with_text_around_their_json_give_no_rows(spark):
    film = '{"adaptacoes": {"filmes": [{"id": 7, "vote_average": 6}, {"id": null}]}}'
    bodies = [film, film + " x", film + "]", film + ",1", "[" + film + "]", film[:-1], "", None, '{"erro": null, ' + film[1:]]
    docs = spark.createDataFrame([(f"a/adaptacoes_literarias_{i}.json", b) for i, b in enumerate(bodies)], "path string, body string")
    assert [(r.path[-6], r.filme_id, r.filme_nota_media) for r in feeds.trusted_feeds(docs).collect()] == [("0", 7, 6.0)]


def test_rules_on_rows_share_one_scan(spark, scratch):
    spark.createDataFrame([(1, None), (None, None), (3, 4)], "a int, b int").write.parquet(scratch + "/t")
    table = spark.read.parquet(scratch + "/t")
    counts = count_violations([("a", "nn", table, ["a"]), ("b", "nn", table, ["b"]), ("big", "expr", table, F.col("a") > 2)])
    assert {r.regra: r.violacoes for r in counts.collect()} == {"a": 1, "b": 2, "big": 1}
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
