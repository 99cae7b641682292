import random

import pytest

from lakeshore.llm import lines
from lakeshore.llm.lines import drop_repeated_lines


def expected(rows, similarity=0.8):
    lines = [(doc, at, set(line.split(" "))) for doc, text in rows if text is not None for at, line in enumerate(text.split("\n"))]
    filled = sorted((x for x in lines if x[2] != {""}), key=lambda x: x[:2])
    gone = {(d, a) for i, (d, a, w) in enumerate(filled) if any(len(w & v) >= similarity * len(w | v) - 1e-9 for _, _, v in filled[:i])}
    return {doc: None if text is None else "\n".join(x for at, x in enumerate(text.split("\n")) if (doc, at) not in gone)
            for doc, text in rows}


@pytest.mark.parametrize("similarity", [0.7, 0.8])
def test_removes_what_comparing_all_lines_removes(spark, similarity):
    rng = random.Random(6)
    words = [f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(2000)]
    pool = [rng.choices(words, k=rng.choice([3, 5, 6, 10, 30, 120])) for _ in range(30)]
    rows = []
    for doc in rng.sample(range(500), 60):
        lines = []
        for _ in range(rng.randint(1, 8)):
            line = list(rng.choice(pool)) if rng.random() < 0.6 else rng.choices(words, k=rng.randint(1, 25))
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                line[rng.randrange(len(line))] = rng.choice(words)
            lines.append(("  " if rng.random() < 0.1 else " ").join(line))
        rows.append((doc, "\n".join(lines)))
    rows += [(600, None), (601, ""), (602, "\n\n"), (603, "a b c d e"), (604, "e d c b a\nx"), (605, "a b c d e f\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as at", "'k' as `set`", "2 as n_lines")
    got = drop_repeated_lines(docs.repartition(3), similarity).collect()
    assert {r["doc_id"]: r["text"] for r in got} == expected(rows, similarity) and len(got) == len(rows)
    assert {r["at"] for r in got} == {1}
    assert {r["doc_id"]: (r["n_lines"], r["n_removed"]) for r in got if r["doc_id"] >= 600} == {
        600: (0, 0), 601: (1, 0), 602: (3, 0), 603: (1, 0), 604: (2, 1), 605: (2, 1)}


def test_rows_without_or_with_repeated_ids(spark):
    line = "one two three four five six"
    rows = [(None, line), (None, line), (2, line), (2, line), (3, line)]
    got = sorted(map(tuple, drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).select(
        "doc_id", "text").collect()), key=str)
    assert got == sorted([(None, line), (None, line), (2, line), (2, line), (3, "")], key=str)


def test_short_lines_count_too(spark):
    rows = [(1, "All rights reserved.\n\none two three four"), (2, "All rights reserved.\n\none two three four five"), (3, "All rights")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: rows[0][1], 2: "", 3: "All rights"}


def test_lines_that_share_only_rare_neighbours_are_not_looked_up(spark, monkeypatch):
    found, candidates = [], lines._candidates
    monkeypatch.setattr(lines, "_candidates", lambda *given: found.append(candidates(*given)) or found[-1])
    common = [f"c{i}" for i in range(200)]
    rows = [(100 + i, " ".join(common)) for i in range(3)]
    rows += [(doc, " ".join(["rare", "rarer", *common[doc * 30:doc * 30 + 30]])) for doc in range(6)]
    rows += [(50, rows[-1][1] + " more")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed > 0")
    assert sorted(r["doc_id"] for r in got.collect()) == [50, 101, 102]
    assert sum(pairs.count() for pairs in found) == 1


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
