"""Reusable operators against brute-force Python answers on small built rows."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.quality import count_violations, validate_keys
from lakeshore.operators.rank import keep_best, keep_least, number_rows, top_k, top_k_per_group
from lakeshore.plans.apps import patch_rows
from lakeshore.plans.documents import best_n_mean, exact_median, top_k_sum
from lakeshore.sources.files import split_overflow


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_number_rows_is_dense_and_ordered(spark, partitions):
    rng = random.Random(partitions)
    values = [(rng.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(values, "v int, k int")
    got = number_rows(df, [F.desc("v"), F.asc("k")], "pos", partitions).collect()
    expected = {k: i + 1 for i, (v, k) in enumerate(sorted(values, key=lambda t: (-t[0], t[1])))}
    assert sorted(r.pos for r in got) == list(range(1, 501))
    assert all(expected[r.k] == r.pos for r in got)


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "v int")
    assert number_rows(df, ["v"]).count() == 0


def test_keep_best_and_least_with_nulls_and_a_hot_key(spark):
    rows = [(1, None, "a"), (1, 5, "b"), (1, 3, "c")] + [(2, i % 7, f"x{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "k int, v int, t string")
    best = {r.k: r.t for r in keep_best(df, ["k"], [F.col("v"), F.col("t")]).collect()}
    least = {r.k: r.t for r in keep_least(df, ["k"], [F.col("v").isNull(), F.col("v"), F.col("t")]).collect()}
    assert best[1] == "b"
    assert best[2] == max((t for k, v, t in rows if k == 2 and v == 6))
    assert least[1] == "c"
    assert least[2] == min((t for k, v, t in rows if k == 2 and v == 0))


def test_top_k_numbers_rows(spark):
    df = spark.createDataFrame([(i % 5, i) for i in range(20)], "v int, k int")
    got = top_k(df, [F.desc("v"), F.asc("k")], 3).collect()
    assert [(r.posicao, r.k) for r in got] == [(1, 4), (2, 9), (3, 14)]
    per = top_k_per_group(df, ["v"], [F.asc("k")], 2).collect()
    assert sorted((r.v, r.k) for r in per) == sorted((v, k) for v in range(5) for k in (v, v + 5))


def test_count_violations_finds_planted_rules(spark):
    parents = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id int")
    children = spark.createDataFrame([(10, 1, "a"), (11, 3, "b"), (12, None, "c"), (12, 1, "c")],
                                     "cid int, pid int, name string")
    out = {r.regra: r.violacoes for r in count_violations([
        ("pk_parent", "pk", parents, ["id"]),
        ("pk_child", "pk", children, ["cid"]),
        ("nn_pid", "nn", children, ["pid"]),
        ("fk_pid", "fk", children, ["pid"], parents, ["id"]),
        ("fd_name", "fd", children, ["cid"], ["pid"]),
        ("expr_a", "expr", children, F.col("name") == "a"),
    ]).collect()}
    assert out == {"pk_parent": 2, "pk_child": 1, "nn_pid": 1, "fk_pid": 1, "fd_name": 1, "expr_a": 1}


def test_validate_keys_counts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (3, "c"), (None, None)],
                               "a int, b string")
    row = validate_keys(df, "t", ["a", "b"]).first()
    assert (row.linhas, row.chaves_distintas, row.chaves_repetidas, row.linhas_excedentes) == (6, 4, 2, 2)
    assert row.chave == "a,b"


def test_patch_rows_overwrites_with_nulls(spark):
    df = spark.createDataFrame([("1", "A", "4.5"), ("2", "4.1", "x")], "ordinal string, c string, r string")
    fixes = spark.createDataFrame([("2", "B", None)], "ordinal string, c string, r string")
    got = {r.ordinal: (r.c, r.r) for r in patch_rows(df, "ordinal", fixes).collect()}
    assert got == {"1": ("A", "4.5"), "2": ("B", None)}


def test_split_overflow_folds_extra_fields(spark):
    # Made-up box-office lines for the test.
    lines = ["Name One,10.00,3,3.33,Film,5.00", "Doe, Jr.,20.00,4,5.00,Other,10.00", "Short,1.00"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = df.select(*[c.alias(f"f{i}") for i, c in enumerate(split_overflow(F.col("value"), 6))]).collect()
    assert tuple(got[0]) == ("Name One", "10.00", "3", "3.33", "Film", "5.00")
    assert tuple(got[1]) == ("Doe, Jr.", "20.00", "4", "5.00", "Other", "10.00")
    assert tuple(got[2])[:2] == ("Short", "1.00") and got[2][5] is None


def test_exact_median_matches_statistics(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), float(rng.randint(0, 30))) for _ in range(301)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in exact_median(df, "g", "v", "m").collect()}
    for g in ("a", "b", None):
        assert got[g] == statistics.median([v for k, v in rows if k == g])


def test_best_n_mean_and_top_k_sum(spark):
    marks = spark.createDataFrame([(1, 3.0), (1, 5.0), (1, 7.0), (1, 2.0), (1, 5.0), (2, 9.0), (3, None)],
                                  "k int, q double")
    got = {r.k: (r.melhores, r.media) for r in best_n_mean(marks, "k", "q", 3).collect()}
    assert got == {1: ([7.0, 5.0, 5.0], 5.67), 2: ([9.0], 3.0)}
    lengths = spark.createDataFrame([(v,) for v in [10, 8, 8, 7, 6, 4, 2, None, 12]], "n long")
    rows = top_k_sum(lengths, "n", 5).collect()
    assert sorted(r.n for r in rows) == [6, 8, 8, 10, 12] and {r.soma for r in rows} == {44}


def test_number_within_groups_matches_brute_force(spark):
    from lakeshore.operators.rank import number_within_groups
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), rng.randint(0, 20), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, v int, k int")
    got = {r.k: r.pos for r in number_within_groups(df, ["g"], [F.desc("v"), F.asc("k")], "pos").collect()}
    for g in (1, 2, 3, None):
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))
        assert [got[r[2]] for r in members] == list(range(1, len(members) + 1))


def test_cleaning_operators(spark):
    from lakeshore.operators.clean import (apply_null_policy, coerce_types, explode_delimited,
                                           project_rename, union_distinct)
    raw = spark.createDataFrame([("1", " Drama, Horror ,,", "\\N", "9.0"), ("2", "", "x", "7.5"),
                                 ("\\N", "Comedy", "y", "n/a")], "idText string, g string, note string, n string")
    renamed = project_rename(raw, {"idText": "id"}, drop=["note"])
    assert renamed.columns == ["id", "g", "n"]
    cleaned = apply_null_policy(renamed, required=["id"], markers=["\\N"], text_columns=["id", "g"])
    typed = coerce_types(cleaned, {"id": "int", "n": "whole"})
    got = sorted(tuple(r) for r in typed.collect())
    assert got == [(1, " Drama, Horror ,,", 9), (2, None, None)]
    genres = explode_delimited(typed, "g", ",", "genre").collect()
    assert sorted((r.id, r.genre) for r in genres) == [(1, "Drama"), (1, "Horror")]
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(2,), (3,), (3,)], "x int")
    assert sorted(r.x for r in union_distinct([a, b]).collect()) == [1, 2, 3]
