import os
import random
import re
import zlib
from collections import Counter

from lakeshore.llm.spelling import document_spellings, group_spellings, near_words

LOWER = {c: c + 32 for c in range(65, 91)}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, c in enumerate(a) if c != b[i]), len(a))
    return a != b and (a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:])


def expected(counts, ratio=10):
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts.get(form[w], 0)) for w, n in counts.items())


def found(df):
    return sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in df.collect())


def words_alike(rng, count, letters="abé"):
    words = {"".join(rng.choices(letters, k=rng.randint(7, 12))) for _ in range(count)}
    for word in list(words)[:count // 2]:
        at = rng.randrange(len(word))
        words |= {word[:at] + word[at + 1:], word + "a", "b" + word, word[:at] + "z" + word[at + 1:]}
    return sorted(w for w in words if len(w) > 6)


def test_groups_match_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    counts = {w: rng.choice([2, 3, 20, 25, 300, 4000, 50_000]) for w in words_alike(rng, 300)}
    counts |= {"a" * k: 10 ** (k % 5) + 1 for k in range(7, 40)}
    counts |= {"ab" * 5000: 2, "ab" * 4999 + "a": 30, "ab" * 2000 + "z" + "ab" * 2999 + "b": 2}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").selectExpr("*", "1 as text", "2 as node", "3 as root")
    assert found(group_spellings(words)) == expected(counts)


def test_words_of_documents(spark, scratch):
    rng = random.Random(5)
    words = [w.title() if rng.random() < 0.3 else w for w in words_alike(rng, 40, "abcdé")]
    rows = [(i, " ".join(rng.choices(words, k=200)).replace(" a", "-a")) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "short ÀÀÀÀÀÀÀ àÀÀÀÀÀÀ ÀÀÀÀÀÀÀ 1234567"), (103, "x" * 100_000 + " " + "x" * 100_000)]
    counts = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{doc}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 31 == 0 else run] += 1
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    assert found(document_spellings(spark, scratch)) == expected({w: n for w, n in counts.items() if len(w) > 6 and n > 1})


def test_empty_table(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert group_spellings(empty).count() == 0 and near_words(empty).count() == 0
