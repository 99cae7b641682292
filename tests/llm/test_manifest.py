import os
import random
import zlib
from hashlib import sha256

from lakeshore.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_and_siblings(leaves, at):
    """The root of a tree by levels, and what stands left and right of one leaf on the way there."""
    steps = []
    while len(leaves) > 1:
        run = at - at % 8
        steps.append(("".join(leaves[run:at]), "".join(leaves[at + 1:run + 8])))
        leaves, at = [h(*leaves[i:i + 8]) for i in range(0, len(leaves), 8)], at // 8
    return leaves[0], steps


def expected(rows):
    def leaf(row, lower=False):
        row = dict(row, text=row["text"].translate({c: c + 32 for c in range(65, 91)}) if lower and row["text"] else row["text"])
        return h(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in ("doc_id", "source", "lang", "n_chars", "text")))

    trees = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        trees.setdefault(row["lang"], []).append(row)
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = [root_and_siblings([leaf(r) for r in trees[lang]], 0)[0] for lang in langs]
    found = []
    for i, lang in enumerate(langs):
        root, above = root_and_siblings(subroots, i)
        leaves = [leaf(r) for r in trees[lang]]
        for at, row in enumerate(trees[lang]):
            steps = root_and_siblings(leaves, at)[1] + above
            node = leaf(row, lower=zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0)
            for left, right in steps:
                node = h(left, node, right)
            found.append((row["doc_id"], leaves[at], subroots[i], root, h(*(a + b for a, b in steps)), node, node == root))
    return sorted(found)


def test_audit_matches_trees_built_by_levels(spark, scratch):
    rng = random.Random(1)
    langs = ["en"] * 5000 + [None] * 9 + ["de"] * 8 + ["é"] * 65 + ["z", ""] + [f"x{i}" for i in range(9)]
    rows = [{"doc_id": doc, "text": rng.choice([None, "", "All lower", "ÀÉ Title", "none", "x" * 5000]), "lang": lang,
             "source": rng.choice([None, "a", "ß"]), "n_chars": rng.choice([None, 7])}
            for doc, lang in zip(rng.sample(range(-5, 10**6), len(langs)), langs)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(5).write.parquet(
        os.path.join(scratch, "documents.parquet"))
    assert sorted(map(tuple, manifest.audited_documents(spark, scratch).collect())) == expected(rows)


def test_positions_follow_the_order_of_completion():
    for leaves in (1, 2, 8, 9, 63, 64, 65, 500, 512):
        height = manifest.height_of(leaves)
        level = [str(i) for i in range(leaves)]
        log = list(manifest.completed(level, height))
        for depth in range(height + 1):
            assert [log[manifest.position(depth, i, leaves, height)] for i in range(len(level))] == level
            level = [h(*level[i:i + 8]) for i in range(0, len(level), 8)]


def test_odd_rows_and_clashing_names(spark):
    rows = spark.createDataFrame([(1, h("a"), "x", 0), (1, h("a"), "x", 0), (None, h("b"), "x", 0), (2, h("c"), None, 0)],
                                 "doc_id long, leaf string, lang string, tree int")
    rows = rows.selectExpr("*", "'p' as proof", "3 as at", "4 as total", "5 as node", "6 as part", "7 as row")
    found = manifest.proven(rows, "lang", ["doc_id"]).select("*", manifest.fold(manifest.F.col("leaf"), manifest.F.col("proof")).alias("folded"))
    assert found.count() == 4 and found.where("folded = root").count() == 4
    assert found.columns == [*(c for c in rows.columns if c != "proof"), "subroot", "root", "proof", "folded"]
    assert manifest.proven(rows.limit(0), "lang", ["doc_id"]).count() == 0
