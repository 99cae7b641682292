import os
import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from lakeshore.llm.languages import best_path, identify_languages


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = identify_languages(docs).where("held_out").join(docs.where("lang is not null and length(text) > 20"), "doc_id")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 200 and right / total > 0.98


def test_odd_texts_and_mixed_languages(spark):
    rng = random.Random(1)
    words = {"en": ["the", "lake", "with", "shore", "and"], "ru": ["озеро", "берег", "вода"], "el": ["λίμνη", "νερό"]}
    text = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    rows = [(i, text(lang, 50), lang) for i, lang in enumerate(list(words) * 20)]
    rows += [(100, None, None), (101, "", "en"), (102, "12 --- !!", "en"), (103, text("en", 40) + " " + text("ru", 60), None),
             (104, "…€", None), (105, text("el", 1), None), (106, "漢字", None), (None, text("ru", 9), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as score")
    got = {r["doc_id"]: r for r in identify_languages(docs).collect()}
    assert len(got) == len(rows)
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows[:60])
    assert [got[i]["lang_pred"] for i in (100, 101, 102, 104)] == ["und"] * 4
    assert (got[103]["span_langs"], got[103]["span_words"], got[103]["lang_pred"]) == (["en", "ru"], [40, 60], "ru")
    assert got[105]["lang_pred"] == "el" and got[106]["lang_pred"] in words and got[None]["lang_pred"] == "ru"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert identify_languages(docs).first()["lang_pred"] == "und"
    assert identify_languages(docs.limit(0)).count() == 0


def test_best_path_beats_every_other(spark):
    rng = np.random.default_rng(2)
    for _ in range(60):
        scores = rng.normal(size=(6, 3)) * 3
        value = lambda p: sum(scores[i, x] for i, x in enumerate(p)) - 2.5 * sum(a != b for a, b in zip(p, p[1:]))
        assert np.isclose(value(best_path(scores, 2.5)), max(map(value, product(range(3), repeat=6))))
