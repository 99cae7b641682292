"""Exactly-once incremental processing, sink round trips and seeded generators."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

from pyspark.sql import functions as F

from lakeshore.operators.generate import enrich_synthetic, sample_from_pool
from lakeshore.plans.films import feeds
from lakeshore.sources.files import scan_csv_headerless, scan_json_multiline
from lakeshore.streaming import feeds as stream


def made_up_docs(spark, start, n):
    # Made-up cohort documents, one film each.
    rows = []
    for i in range(start, start + n):
        body = json.dumps({"terror_r": {"filmes": [{"id": i, "title": f"T{i}", "release_date": "2001-02-03",
                                                      "vote_average": 5.0}]}})
        rows.append((f"raw/tmdb/json/2024/05/03/terror_classificacao_{i:05d}.json",
                     dt.datetime(2024, 5, 3) + dt.timedelta(minutes=i), body))
    return spark.createDataFrame(rows, "path string, landed_at timestamp_ntz, body string")


def test_stream_resumes_without_loss_or_duplicates(spark, scratch):
    incoming, table, checkpoint = (os.path.join(scratch, p) for p in ("in", "table", "ckpt"))
    made_up_docs(spark, 0, 5).write.mode("append").parquet(incoming)
    stream.run_until_caught_up(spark, incoming, table, checkpoint, max_files_per_batch=1)
    made_up_docs(spark, 5, 4).write.mode("append").parquet(incoming)
    stream.run_until_caught_up(spark, incoming, table, checkpoint, max_files_per_batch=1)
    stream.run_until_caught_up(spark, incoming, table, checkpoint)
    got = Counter(r.filme_id for r in stream.read_trusted_table(spark, table).collect())
    assert got == Counter(range(9))


def test_replayed_batch_replaces_its_own_output(spark, scratch):
    table = os.path.join(scratch, "table")
    write = stream.write_batch(table)
    docs = made_up_docs(spark, 0, 3)
    write(docs, 0)
    write(made_up_docs(spark, 3, 2), 1)
    write(docs, 0)
    got = Counter(r.filme_id for r in stream.read_trusted_table(spark, table).collect())
    assert got == Counter(range(5))


def test_multiline_json_and_banner_text_readers(spark, scratch):
    path = os.path.join(scratch, "m.json")
    with open(path, "w", encoding="utf-8") as out:
        json.dump([{"id": 1, "title": "A"}, {"id": 2, "title": "B"}], out, indent=2)
    rows = scan_json_multiline(spark, path, feeds.FILM_ENTRY).collect()
    assert [(r.id, r.title) for r in rows] == [(1, "A"), (2, "B")]
    names = os.path.join(scratch, "names.txt")
    with open(names, "w", encoding="utf-8") as out:
        out.write("=====\n=  NOMES\n=====\nAna\nBo\n")
    got = [r.nome for r in scan_csv_headerless(spark, names, ["nome"], sep="\t", comment="=").collect()]
    assert got == ["Ana", "Bo"]


def test_enrichment_shares_and_repeatability(spark):
    n = 20000
    people = enrich_synthetic(spark.range(n).withColumnRenamed("id", "k"), "k", seed=40)
    shares = {r.escolaridade: r.c / n for r in people.groupBy("escolaridade").agg(F.count("*").alias("c")).collect()}
    for label, p in (("Fundamental", 0.33), ("Medio", 0.4422), ("Superior", 0.2278)):
        assert abs(shares[label] - p) <= 4 * math.sqrt(p * (1 - p) / n)
    years = people.agg(F.min("ano_nascimento"), F.max("ano_nascimento")).first()
    assert (years[0], years[1]) == (1945, 2010)
    again = enrich_synthetic(spark.range(n).withColumnRenamed("id", "k"), "k", seed=40)
    assert people.exceptAll(again).count() == 0
    other = enrich_synthetic(spark.range(n).withColumnRenamed("id", "k"), "k", seed=41)
    assert people.exceptAll(other).count() > 0


def test_sample_from_pool_laws(spark):
    pool = spark.createDataFrame([(f"nome{i}",) for i in range(50)] + [(None,), ("nome1",)], "nome string")
    n = 100000
    sample = sample_from_pool(spark, pool, "nome", n, seed=7)
    counts = {r.nome: r.c for r in sample.groupBy("nome").agg(F.count("*").alias("c")).collect()}
    assert set(counts) == {f"nome{i}" for i in range(50)}
    assert all(abs(c - n / 50) <= 6 * math.sqrt(n / 50) for c in counts.values())
    assert sample.select("id").distinct().count() == n
    assert sample.exceptAll(sample_from_pool(spark, pool, "nome", n, seed=7)).count() == 0
    assert sample.exceptAll(sample_from_pool(spark, pool, "nome", n, seed=8)).count() > 0


def test_text_and_routed_readers(spark, scratch):
    from lakeshore.sources.files import scan_route_by_file, scan_text
    lines = os.path.join(scratch, "lines.txt")
    with open(lines, "w", encoding="utf-8") as out:
        out.write("um\ndois\n\ntrês\n")
    assert [r.value for r in scan_text(spark, lines).collect()] == ["um", "dois", "", "três"]
    folder = os.path.join(scratch, "routed")
    os.makedirs(folder)
    for name, rows in (("orders_open.json", [{"id": 1}, {"id": 2}]), ("orders_done.json", [{"id": 3}])):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            json.dump(rows, out, indent=2)
    from pyspark.sql import types as T
    routed = scan_route_by_file(spark, folder, {"open": "_open", "done": "_done"},
                                T.StructType([T.StructField("id", T.LongType())]))
    assert sorted(r.id for r in routed["open"].collect()) == [1, 2]
    assert [r.id for r in routed["done"].collect()] == [3]
