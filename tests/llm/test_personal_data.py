import hashlib
import random
import re

from lakeshore.llm.personal_data import KINDS, find_personal_data, known_formats

# All addresses and numbers below are made up for the tests.
PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain(text):
    def right(kind, s):
        digits = [int(c) for c in s if c in "0123456789"]
        if kind == 1:
            return all(int(p) <= 255 for p in s.split("."))
        if kind == 2:
            total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
            return 13 <= len(digits) <= 19 and total % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    return [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if right(k, m[0])]


def test_known_formats_match_plain_patterns():
    rng = random.Random(8)
    parts = ["a@b.c", "@", ".", "x.y@", "-", " ", "1", "25", "255", "256", "4111 1111 1111 1111", "+1 (234) 555-6789", "+", "é", "\n",
             "00.1.2.3", "4111-1111-1111-1111", "(", "0", "ab", "%_a@b-.com", "1.2.3.4"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert known_formats(text) == plain(text), text
    known_formats("a" * 1_000_000 + "@" + "1" * 1_000_000)


def test_documents(spark):
    rows = [(1, "é mail x.1@mail.example.com or 10.0.0.1"), (2, None), (3, ""), (2, "+1 (234) 555-6789"), (None, "no data")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row")).collect()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    spans = {t: ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in plain(t or "")) for _, t in rows}
    assert sorted(((r["doc_id"], r["spans"], r["base_sha256"]) for r in got), key=str) == sorted(
        ((i, spans[t], digest(spans[t])) for i, t in rows), key=str)
    assert [tuple(r)[1:5] for r in got if r["doc_id"] == 1] == [(1, 1, 0, 0)]


def test_contexts_of_known_formats_find_other_numbers(spark):
    rows = [(i, f"some text. Call me: +1 (234) 555-{1000 + i} now") for i in range(60)]
    rows += [(100 + i, f"order no {100000 + i} and the year 2024") for i in range(60)]
    rows += [(200, "please Call me: 555-98-7654321, thanks"), (201, "order no 7654321")]
    got = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[200]["spans"], got[200]["n_phone"], got[200]["n_found"]) == ("phone:16:30", 0, 1)
    assert got[201]["spans"] == "" and not any(got[100 + i]["n_found"] for i in range(60))


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
