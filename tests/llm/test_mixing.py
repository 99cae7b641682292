import os
import random

import numpy as np
import pytest

from lakeshore.llm import mixing


def targets(sizes, share=1.5, repeats=2, weights=(5, 2, 1)):
    """Share out by weight, cut what is above the limit, and share that out again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    found, left = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    while left > 1e-6:
        free = [s for s in names if found[s] < repeats * sizes[s] - 1e-9]
        total = sum(weight[s] for s in free)
        for s in free:
            found[s] += left * weight[s] / total
        left = sum(max(0.0, found[s] - repeats * sizes[s]) for s in free)
        found = {s: min(t, repeats * sizes[s]) for s, t in found.items()}
    return found


def write(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(6).write.parquet(
        os.path.join(folder, "documents.parquet"))


def test_sources_reach_their_targets(spark, scratch):
    rng = random.Random(2)
    rows = [(i, rng.choice(["big"] * 8 + ["a", "b", "é", None, "tiny"]), " \t".join(["w x"] * rng.choice([0, 1, 30, 200, 2500])))
            for i in range(900)]
    rows += [(1000, "empty", None), (1001, "empty", " \n"), (1002, "long", "x " * 60_000)]
    write(spark, scratch, rows)
    found = mixing.mixed_documents(spark, scratch).collect()
    size = {doc: len([w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]) for doc, _, text in rows}
    assert {r["doc_id"]: r["size"] for r in found} == size and len(found) == len(rows)
    source = {doc: s for doc, s, _ in rows}
    sizes = {s: sum(size[d] for d in size if source[d] == s) for s in set(source.values())}
    wanted = targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        s = source[r["doc_id"]]
        taken[s] += r["taken"]
        assert r["source_size"] == sizes[s] and r["target"] == pytest.approx(wanted[s])
        assert 0 <= r["taken"] <= 2 * r["size"]
    assert all(abs(taken[s] - wanted[s]) <= 1 for s in sizes)
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mixed_documents(spark, scratch).collect()))


def test_empty_table(spark, scratch):
    write(spark, scratch, [])
    assert mixing.mixed_documents(spark, scratch).count() == 0


def test_shards_split_all_blocks_fairly():
    quotas = np.array([5000, 0, 1, 700, 2499])
    dealt = [mixing.blocks_of_shard(quotas, 41, shard, seed=3) for shard in range(41)]
    ends = np.zeros(5, int)
    for first, count in dealt:
        assert (first == ends).all() and abs(count.sum() - quotas.sum() / 41) < 2
        ends = first + count
    assert (ends == quotas).all()
    assert max(count[0] for _, count in dealt) < 160  # about 122 each


def test_mix_keeps_documents_and_fills_shards(spark):
    rows = [(i, "ab"[i % 7 == 0], 10 + i % 5, "own") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, shard string").selectExpr("*", "1 as key", "2 as turn")
    goals = spark.createDataFrame([("a", sum(r[2] for r in rows if r[1] == "a"), 40_000.0), ("b", sum(r[2] for r in rows if r[1] == "b"), 2000.0)],
                                  "source string, source_size long, target double")
    mix = mixing.mix_sources(docs, goals, ["doc_id"], shard_words=8000).toPandas()
    assert mix.groupby("source")["words"].sum().to_dict() == {"a": 40_000, "b": 2000}
    assert (mix["words"] < mix["size"]).sum() <= 2 and mix["key"].eq(1).all()
    assert len(mix.drop_duplicates(["doc_id", "copy"])) == len(mix)
    shards = mix.groupby("shard")
    assert len(shards) == 6 and shards["words"].sum().between(6500, 7500).all()
    assert all(sorted(own["place"]) == list(range(1, len(own) + 1)) for _, own in shards)
    assert mix[mix["source"] == "b"]["shard"].nunique() == 6
