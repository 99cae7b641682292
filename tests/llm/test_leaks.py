import random

import numpy as np
import pyarrow as pa

from lakeshore.llm.leaks import Counts, _numbered, common_subsequence, find_leaks


def test_finds_copied_and_reworded_items_only(spark):
    rng = random.Random(10)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 4))) for _ in range(4000)]
    text = lambda n: " ".join(words[rng.randrange(rng.choice([40, 4000]))] for _ in range(n))
    items = [(i, text(rng.choice([12, 25, 40, 150]))) for i in range(40)]
    docs, planted = [], set()
    for doc in range(400):
        body = [text(rng.randint(0, 300))]
        if doc % 4 == 0:
            item, passage = rng.choice(items)
            passage = passage.split()
            for _ in range(len(passage) // 10):
                passage[rng.randrange(len(passage))] = rng.choice(words)
            body += [" ".join(passage).upper() + ".", text(rng.randint(0, 100))]
            planted.add((doc, item))
        docs.append((doc, "\n".join(body), "x"))
    docs += [(1000, None, "x"), (1001, "", "x"), (1002, "…", "x"), (0, docs[0][1], "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(4)
    items += [(100, None), (101, "")]
    got = {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == planted


def test_finds_an_item_that_a_third_of_the_documents_hold(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 4))) for _ in range(4000)]
    text = lambda n: " ".join(words[rng.randrange(rng.choice([40, 4000]))] for _ in range(n))
    items = [(i, text(25)) for i in range(40)]
    reworded = items[1][1].split()
    reworded[::6] = ["other"] * len(reworded[::6])
    for held in (items[0][1], " ".join(reworded)):
        docs = [(doc, f"{text(100)} {held if doc % 3 == 0 else ''} {text(100)}") for doc in range(300)]
        found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
        item = 0 if held == items[0][1] else 1
        assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(doc, item) for doc in range(0, 300, 3)}


def test_answers_have_to_be_there(spark):
    question = "which deep cold lake lies between the two oldest mountain ranges of that country"
    docs = spark.createDataFrame([(1, f"{question} it is Baikal"), (2, question), (3, "nothing else here")], "doc_id long, text string")
    items = spark.createDataFrame([(7, question, "Baikal")], "item_id long, text string, answer string")
    assert [(r["doc_id"], r["item_id"]) for r in find_leaks(docs, items, common=1.0).collect()] == [(1, 7)]


def test_numbers_tell_items_and_answers_apart(spark):
    question = "a farmer sells {} sheep and {} goats at the market how many animals are left of the herd"
    items = [(1, question.format(12, 30), "58"), (2, question.format(45, 7), "48"), (3, "17 + 25 * 3 - 8 =", "84"), (4, "16 + 21 * 5 - 9 =", "112")]
    docs = [(1, question.format(12, 30) + " 58"), (2, question.format(12, 30) + " 61"), (3, question.format(45, 7) + " 48"),
            (4, question.format(99, 98) + " 58 48"), (5, "they wrote 17 + 25 * 3 - 8 = 84 on the wall")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string, answer string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 1), (3, 2), (5, 3)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert find_leaks(docs.limit(0), items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0


def test_common_subsequence():
    rng = np.random.default_rng(4)
    for _ in range(50):
        a, b = rng.integers(0, 5, rng.integers(0, 12)), rng.integers(-1, 5, rng.integers(0, 12))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_subsequence(a, b) == table[-1, -1]


def test_words_are_numbered_for_many_texts_at_once():
    numbers = {w.encode(): i for i, w in enumerate(["a", "abcdefgh", "abcdefghi", "abcdefghijklmnopq", "é", "12", "zzzzzzzzz"])}
    texts = ["A abcdefg abcdefgh,abcdefghi abcdefghij", None, "", "...", "\x00abcdefghijklmnopq é", "12", "zzzzzzzz zzzzzzzzz 123 a"]
    found, ends = _numbered(pa.array(texts), numbers)
    assert [part.tolist() for part in np.split(found, ends)] == [
        [0, -1, 1, 2, -1], [], [], [], [3, 4], [5], [-1, 6, -1, 0], []]


def test_frequent_words_are_multiplied_together():
    rng = np.random.default_rng(5)
    halves = np.sort(rng.integers(0, 1000, 20000))
    words = np.where(rng.random(20000) < 0.9, rng.integers(0, 20, 20000), rng.integers(20, 2000, 20000))
    vectors = rng.normal(size=(2000, 4))
    counts = Counts.of(words, halves, 2000)
    assert len(counts.words) < 3000
    expected = np.zeros((1000, 4))
    np.add.at(expected, halves, vectors[words])
    assert np.allclose(counts.by_half(vectors), expected[counts.halves])
    into, expected = np.zeros((2000, 4)), np.zeros((2000, 4))
    rows = rng.normal(size=(len(counts.halves), 4))
    np.add.at(expected, words, rows[np.searchsorted(counts.halves, halves)])
    counts.by_word(rows, into)
    assert np.allclose(into, expected)
