import hashlib
import random

from lakeshore.llm import repeats
from lakeshore.llm.repeats import drop_repeats


def expected(rows, width=50):
    first = {}
    texts = {doc: (text or "").encode() for doc, text in rows}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - width + 1):
            first.setdefault(texts[doc][i:i + width], doc)
    out = []
    for doc, _ in rows:
        text = texts[doc]
        gone = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if first[text[i:i + width]] < doc:
                gone[i:i + width] = b"\x01" * width
        kept = bytes(c for c, g in zip(text, gone) if not g)
        out.append((doc, len(text), sum(gone), len([r for r in bytes(gone).split(b"\x00") if r]),
                    hashlib.sha256(kept).hexdigest(), kept))
    return sorted(out)


def corpus(rng):
    word = lambda: "".join(rng.choices(["th", "on", "é", "re", "in", "ñ"], k=rng.randint(1, 3)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(rng.randint(8, 60)) for _ in range(6)]
    rows = []
    for doc in rng.sample(range(1000), 60):
        parts = [text(rng.randint(0, 80))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            cut = rng.randint(0, len(passage) // 2)
            parts += [passage[cut:len(passage) - rng.randint(0, 20)], text(rng.randint(0, 30))]
        rows.append((doc, " ".join(parts)))
    rows += [(2001, None), (2002, ""), (2003, "x" * 49), (2004, "x" * 50), (2005, "x" * 3000), (2006, "y" + "x" * 2000),
             (2007, "from " * 900), (2008, "rom " + "from " * 300), (1999, rows[0][1]), (2009, rows[1][1])]
    return rows


def test_matches_every_window_comparison(spark):
    rows = corpus(random.Random(11))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as part", "2 as gone").repartition(5)
    assert sorted(map(tuple, drop_repeats(docs).collect())) == expected(rows)


def test_small_slices_and_parts(spark, monkeypatch):
    rows = corpus(random.Random(12))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    monkeypatch.setattr(repeats, "PART", 3000)
    got = sorted(map(tuple, drop_repeats(docs, with_text=False).drop("kept").collect()))
    assert got == [r[:5] for r in expected(rows)]


def test_long_text_crosses_slices():
    rng = random.Random(13)
    passage = bytes(rng.choices(b"abcdefgh ", k=5000))
    import numpy as np
    data = np.frombuffer(bytes(rng.choices(b"abcdefgh ", k=repeats.SLICE - 2500)) + passage + b"end" * 40, np.uint8)
    found = repeats._first_digits(data, np.array([len(data)]), np.array([7]), 50)
    starts = np.concatenate([np.arange(s, s + c) for s, c in zip(found["start"], found["count"])])
    assert np.array_equal(np.sort(starts), np.arange(len(data) - 49))


def test_empty_table(spark):
    assert drop_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
