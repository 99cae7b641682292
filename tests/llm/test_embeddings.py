import numpy as np

from lakeshore.llm import embeddings
from lakeshore.llm.embeddings import near_duplicate_vectors


def expected(rows, similarity=0.9):
    ok = [i for i, (_, v) in enumerate(rows) if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    data = np.array([rows[i][1] for i in ok], float)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    linked = data @ data.T >= similarity
    np.fill_diagonal(linked, False)
    links, root = dict(zip(ok, linked.sum(1))), {i: rows[i][0] for i in range(len(rows))}
    for _ in range(len(ok)):
        for at, i in enumerate(ok):
            root[i] = min([root[i], *(root[ok[j]] for j in np.flatnonzero(linked[at]))])
    return sorted((v, int(links.get(i, 0)), root[i], v == root[i]) for i, (v, _) in enumerate(rows))


def vectors(rng):
    base = rng.normal(size=(70, 16))
    data = np.concatenate([base + rng.normal(size=base.shape) * s for s in (0, 0.3, 0.4, 0.5)] + [base[:1] + rng.normal(size=(60, 16)) * 0.05])
    ids = rng.permutation(2000)[:len(data)]
    return [(int(i), [float(x) for x in v.astype("f4")]) for i, v in zip(ids, data)]


def test_matches_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 50)
    monkeypatch.setattr(embeddings, "SAMPLE", 200)
    rows = vectors(np.random.default_rng(9))
    rows += [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] * 16), (3004, [float("inf")] * 16),
             (3005, [1e30] * 16), (3006, [1e-30] * 16), (rows[0][0], rows[0][1])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as label", "2 as row").repartition(3)
    assert sorted(map(tuple, near_duplicate_vectors(frame).collect())) == expected(rows)


def test_links_of_many_exact_copies(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(6000, 8))
    data[:, 0] = -abs(data[:, 0])
    data[::3] = np.eye(8)[0]
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r["n_links"] for r in near_duplicate_vectors(frame).collect()}
    assert got == dict(enumerate(links.tolist()))


def test_vectors_travel_a_few_times_only(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 50)
    data = np.random.default_rng(3).normal(size=(3000, 16))
    frame = embeddings.directed_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>"))
    meetings = embeddings._meetings(frame, len(data), 16)
    assert meetings.count() == embeddings.GROUPS * len(data)
    assert meetings.select("low", "high").distinct().count() == embeddings.GROUPS * (embeddings.GROUPS + 1) // 2


def test_no_vectors(spark):
    frame = spark.createDataFrame([(5, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in near_duplicate_vectors(frame).collect()] == [(5, 0, 5, True)]
    assert near_duplicate_vectors(frame.limit(0)).count() == 0
