import random

import xxhash

from lakeshore.llm.fingerprints import close_pairs, near_duplicates
from lakeshore.llm.links import connected


def expected(rows, shingle=3, distance=3):
    def bits(text):
        words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
                 .translate({i: " " for i in range(9, 14)}).split(" ") if w]
        if not words:
            return 0
        grams = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(doc, bits(text)) for doc, text in rows]
    group = {f: {f} for _, f in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= distance and group[a] is not group[b]:
                group[a] |= group[b]
                for f in group[a]:
                    group[f] = group[a]
    return sorted((doc, f"{f:016x}", min(d for d, g in prints if g in group[f])) for doc, f in prints)


def test_groups_match_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(25):
        text = rng.choices(words, k=rng.choice([1, 2, 3, 80, 400]))
        for _ in range(rng.randint(1, 4)):
            rows.append((len(rows), " ".join(text)))
            text[rng.randrange(len(text))] = rng.choice(words)
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "ÉCOLE Mixed Case x"), (904, "école mixed case x"),
             (905, "One"), (906, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as bits", "2 as root")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == expected(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_close_pairs_finds_every_pair_within_the_distance(spark):
    rng = random.Random(5)
    values = {0, -1, 1 << 62}
    for _ in range(60):
        v = rng.getrandbits(64)
        values.add(v - (1 << 64) if v >> 63 else v)
        for _ in range(3):
            v ^= 1 << rng.randrange(64)
            values.add(v - (1 << 64) if v >> 63 else v)
    got = {tuple(r) for r in close_pairs(spark.createDataFrame([(v,) for v in values], "bits long")).collect()}
    mask = (1 << 64) - 1
    assert got == {(a, b) for a in values for b in values if a < b and ((a ^ b) & mask).bit_count() <= 3}


def test_connected_follows_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    rows = chain + star + [(200, 200), (None, 5), (300, 301), (301, 300)]
    got = {r["node"]: r["root"] for r in connected(
        spark.createDataFrame(rows, "x long, y long"), "x", "y").collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 300: 300, 301: 300}
