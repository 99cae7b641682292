"""Removal of lines that repeat or nearly repeat an earlier line of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.frames import hold, read, store

#: Words are counted in so many buckets (a power of two), which bounds what the driver and every task hold.
BUCKETS = 1 << 16
#: At most so many numbers of 64 bits tell tasks which rows are asked for.
MARKS = 1 << 17


def _lines(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))


def _bucket(word: Column) -> Column:
    return word.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def word_rarity(docs: DataFrame) -> Column:
    """For each bucket of words how common it is in all texts, on a scale of quarter doublings."""
    words = docs.where("doc_id is not null").select(F.explode(F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")).alias("word"))
    counts = words.groupBy(_bucket(F.xxhash64("word")).alias("bucket")).count()
    scale = [0] * BUCKETS
    for bucket, common in counts.select("bucket", F.round(4 * F.log2("count")).cast("int")).collect():
        scale[bucket] = common
    return F.split(F.lit(",".join(map(str, scale))), ",").cast("array<int>")


def _words(line: Column, rarity: Column) -> Column:
    """The different words of a line as numbers that sort by rarity, then by hash."""
    hashes = F.transform(F.split(line, " "), lambda w: F.xxhash64(w))
    return F.sort_array(F.array_distinct(F.transform(hashes, lambda h: F.shiftleft(
        F.get(rarity, _bucket(h)).cast("long"), 55).bitwiseOR(F.shiftrightunsigned(h, 9)))))


def _bit(number: Column) -> Column:
    """A number of 64 bits with only that bit set which the lowest six bits of ``number`` name."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(F.lit(63)).cast("int"))


def _odd() -> Column:
    """64 bits that tell of the ``words`` of a line whether an odd number of them falls in each of 64 classes.

    Each word that only one of two lines has changes one bit, so lines never differ in fewer words than in these bits.
    """
    return F.aggregate("words", F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(_bit(w)))


def _rarest(similarity: float) -> Column:
    """A short hash for each of the rarest ``words`` of a line, as many as similar lines need to share two neighbours.

    A word that only one of two lines has parts at most two such pairs of it, and one of the
    other line.  So parted are at most ``2 * (1 - similarity)`` pairs for each word of a line, and the
    first pair that is whole stands among one more than that in both lines.
    """
    n = F.size("words")
    needed = F.least(F.floor(2 * (1 - similarity) * n + 1e-9).cast("int") + 1, n - 1)
    # A set so small that one more word is too much difference can only match its equals, which share its row.
    needed = F.when(n >= similarity * (n + 1) - 1e-9, needed).otherwise(0)
    return F.transform(F.slice("words", F.lit(1), F.when(needed > 0, needed + 1).otherwise(0)), lambda w: F.hash(w))


def _may_be_similar(similarity: float) -> Column:
    """Whether line ``b`` can be similar to the earlier line ``a``, given the places of two neighbours that both have.

    Lines that differ in too many words mostly show it in their ``odd`` bits, before their words are looked up.
    """
    c = F.col
    shared = F.ceil((c("n_a") + c("n_b")) * (similarity / (1 + similarity)) - 1e-9)
    possible = F.least("place_a", "place_b") + F.least(c("n_a") - c("place_a"), c("n_b") - c("place_b"))
    return ((c("first_a") < c("first_b")) & (F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b") - 1e-9)
            & (possible >= shared)
            & (F.bit_count(c("odd_a").bitwiseXOR(c("odd_b"))) <= (c("n_a") + c("n_b")) * ((1 - similarity) / (1 + similarity)) + 1e-9))


def similar_to_earlier(docs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``first``: the places of lines that are similar to an earlier line with other words.

    ``sets`` has one row for each set of words: its ``first`` line, its size ``n``, its ``odd`` bits and its
    ``rarest`` words in order.  Two similar sets share two neighbours among those.  Lines are first compared
    with the earliest line for each, which settles nearly all lines of a large group of near
    copies.  Only the others are compared with the lines between.
    """
    line = F.struct("doc_id", "at")
    both = F.shiftleft(F.col("word").cast("long"), 32).bitwiseOR(F.get("rarest", F.col("place") + 1).cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))
    rows = sets.select("first.doc_id", "first.at", "n", "odd", "rarest", F.posexplode("rarest").alias("place", "word")).where(
        "place < size(rarest) - 1").select("doc_id", "at", "n", "odd", "place", both.alias("words"))
    # Most neighbours stand in one line only, which their bare numbers tell.
    repeated = hold(rows.groupBy("words").count().where("count > 1").select("words"))
    rows = store(rows.where(_marked(repeated, F.xxhash64("words"))).join(repeated, "words"))
    earliest = rows.groupBy("words").agg(F.count("*").alias("lines"), F.min(F.struct("doc_id", "at", "n", "odd", "place")).alias("a"))
    shared = store(rows.join(earliest, "words").where(line > F.struct("a.doc_id", "a.at")).select(
        "words", "lines", F.struct("a.doc_id", "a.at").alias("first_a"), F.col("a.n").alias("n_a"), F.col("a.odd").alias("odd_a"),
        F.col("a.place").alias("place_a"), line.alias("first_b"), F.col("n").alias("n_b"), F.col("odd").alias("odd_b"),
        F.col("place").alias("place_b")))
    settled = hold(_verified(docs, _candidates(shared, similarity), similarity))
    later = shared.where("lines > 2").select("words", "first_b", "n_b", "odd_b", "place_b")
    between = later.select("words", *[F.col(f"{c}_b").alias(f"{c}_a") for c in ("first", "n", "odd", "place")])
    others = _candidates(between.join(later.join(settled.withColumnRenamed("first", "first_b"), "first_b", "left_anti"), "words"), similarity)
    return settled.unionByName(_verified(docs, others, similarity))


def _candidates(pairs: DataFrame, similarity: float) -> DataFrame:
    """``first_a, first_b, apart``: the lines that may be similar, each pair once, and how different their ``odd`` bits are."""
    apart = F.bit_count(F.col("odd_a").bitwiseXOR(F.col("odd_b"))) / (F.col("n_a") + F.col("n_b"))
    return hold(pairs.where(_may_be_similar(similarity)).select("first_a", "first_b", apart.alias("apart")).distinct())


def _named(df: DataFrame, side: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{c}_{side}") for c in df.columns])


def _marked(rows: DataFrame, number: Column) -> Column:
    """Whether a row may have one of the numbers that ``rows`` have; keeps nearly all others out of a join.

    Each number sets one bit, of at most ``MARKS`` times 64.
    """
    size = min(MARKS, max(1, rows.count() // 8))
    bucket = F.pmod(F.shiftright(number, 6), F.lit(size)).cast("int")
    marks = [0] * size
    for at, bits in rows.groupBy(bucket.alias("bucket")).agg(F.bit_or(_bit(number)).alias("bits")).collect():
        marks[at] = bits
    return F.get(F.split(F.lit(",".join(map(str, marks))), ",").cast("array<long>"), bucket).bitwiseAND(_bit(number)) != 0


def _asked_for(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """``line, text``: the lines of the documents that are in ``asked``, once for each row that has them."""
    lines = _lines(docs).select(F.struct("doc_id", "at").alias("line"), F.col("line").alias("text"))
    return lines.where(_marked(asked, F.xxhash64("line.doc_id", "line.at"))).join(asked, "line")


def _verified(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """``first``: the later lines of those pairs whose words reach the Jaccard similarity.

    Each later line is checked against its likeliest candidate first, which is enough for
    nearly all copies, so few words have to travel for the other pairs.
    """
    sides = [pairs.select(F.col(side).alias("line")).distinct() for side in ("first_a", "first_b")]
    asked = hold(sides[0].unionByName(sides[1]).distinct())
    words = hold(_asked_for(docs, asked).select(F.col("line").alias("first"), F.array_distinct(
        F.transform(F.split("text", " "), lambda w: F.xxhash64(w))).alias("words")))
    shared = F.size(F.array_intersect("words_a", "words_b"))

    def similar(some: DataFrame) -> DataFrame:
        return some.join(_named(words, "a"), "first_a").join(_named(words, "b"), "first_b").where(
            shared >= similarity * (F.size("words_a") + F.size("words_b") - shared) - 1e-9).select("first_b").distinct()

    found = hold(similar(pairs.groupBy("first_b").agg(F.min_by("first_a", "apart").alias("first_a"))))
    others = similar(pairs.join(found, "first_b", "left_anti"))
    return found.unionByName(others).select(F.col("first_b").alias("first"))


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, at``: every line (numbered from 0) that repeats an earlier one.

    A line repeats another if the Jaccard similarity of their sets of words reaches
    ``similarity``.  Earlier is a smaller doc_id, or the same one and a smaller line
    number.  Lines are judged against all lines of the input, also removed ones.
    Lines without words repeat nothing.
    """
    if similarity < 0.7:
        raise ValueError("lines that are less than 0.7 similar may share no two neighbours")
    rarity = word_rarity(docs)
    # Exploding an array of one keeps Spark from working the words out anew for each column.
    lines = store(_lines(docs).where("trim(line) != ''").select(
        "doc_id", "at", F.explode(F.array(_words(F.col("line"), rarity))).alias("words")).select(
        "doc_id", "at", F.struct(F.xxhash64("words").alias("one"), F.xxhash64(F.lit(1), "words").alias("two")).alias("set"),
        F.size("words").alias("n"), _odd().alias("odd"), _rarest(similarity).alias("rarest")))
    sets = store(lines.groupBy("set").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("lines"),
        F.first(F.struct("n", "odd", "rarest")).alias("line")).select("set", "first", "lines", "line.*"))
    preceded = similar_to_earlier(docs, sets, similarity).withColumn("preceded", F.lit(True))
    removed = sets.select("set", "first", "lines").join(preceded, "first", "left").where("lines > 1 or preceded")
    return lines.select("set", "doc_id", "at").join(removed, "set").where(
        F.col("preceded").isNotNull() | (F.struct("doc_id", "at") > F.col("first"))).select("doc_id", "at")


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents without repeated lines, with ``n_lines`` and ``n_removed`` added.

    Of lines whose sets of words are similar, only the earliest stays (see
    ``repeated_lines``), however short they are.  Lines without words stay.  Spaces separate words.  A document that loses all its
    lines keeps its row with an empty text.  Null texts stay null and have no lines;
    rows without a doc_id stay as they are; rows that repeat a doc_id count as one
    document.  Columns of the input that are called n_lines or n_removed are replaced.
    """
    gone = hold(repeated_lines(docs, similarity).groupBy("doc_id").agg(F.array_sort(F.collect_set("at")).alias("gone_lines")))
    docs = docs.drop("n_lines", "n_removed")
    # Only the texts that may lose lines have to travel.
    loses = _marked(gone, F.xxhash64("doc_id"))
    gone = gone.withColumnRenamed("doc_id", "gone_from")
    both = docs.where(loses).join(gone, F.col("doc_id") == F.col("gone_from"), "left").drop("gone_from").unionByName(
        docs.where(~loses).withColumn("gone_lines", F.lit(None).cast("array<int>")))
    lines = F.split("text", "\n")
    return both.withColumns({
        "n_lines": F.coalesce(F.size(lines), F.lit(0)), "n_removed": F.coalesce(F.size("gone_lines"), F.lit(0)),
        "text": F.when(F.col("gone_lines").isNull(), F.col("text")).otherwise(F.array_join(_without(lines, "gone_lines"), "\n"))}).drop(
        "gone_lines")


def _without(lines: Column, gone: str) -> Column:
    """The stretches between the sorted positions ``gone``, so that no line is looked up."""
    before = F.concat(F.array(F.lit(-1)), gone)
    stretches = lambda every: F.transform(
        F.arrays_zip(before.alias("a"), F.concat(gone, F.array(F.size(every))).alias("b")),
        lambda gap: F.slice(every, gap["a"] + 2, gap["b"] - gap["a"] - 1))
    # As the element of an array the lines are split once, not for each stretch.
    return F.flatten(F.get(F.transform(F.array(lines), stretches), F.lit(0)))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, text, n_lines, n_removed`` for the ``documents`` table under ``root``."""
    return drop_repeated_lines(read(spark, root, "documents").select("doc_id", "text"))
