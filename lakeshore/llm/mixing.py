"""Mixing sources to target weights, dealt to shards that each hold a fair share of every source."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.frames import hold, join_few, parts_for, read, running_totals
from lakeshore.operators.rank import number_rows

#: Sources are dealt in so many colours at most, which bounds what every task holds.
COLOURS = 4096
#: Blocks of each shard, and the most shards.
BLOCKS, MOST_SHARDS = 1024, 100_000

SPACE = r"[^\x20\x09-\x0D]+"


def key_of(source: Column) -> Column:
    """A text for each source, in the order of its code points, null last."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("~"))


def source_targets(sizes: DataFrame, share: float, repeats: int) -> DataFrame:
    """Add ``target`` to ``source_size`` and ``weight``: each source's part of ``share`` times all sizes.

    Parts follow the weights, but none exceeds ``repeats`` times its source; what is left over goes
    to the other sources by weight.  So each target is the lesser of that limit and weight times one
    common level, which rises until no further source is full.
    """
    sizes = hold(sizes.withColumn("most", F.col("source_size") * repeats))
    wanted = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("most") <= level * F.col("weight")
        used, free = sizes.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (wanted - (used or 0)) / free if free else math.inf
        if higher <= level * (1 + 1e-12) or math.isinf(higher):
            break
        level = higher
    part = F.least(F.col("most").cast("double"), F.lit(float(level)) * F.col("weight")) if free else F.col("most").cast("double")
    return sizes.withColumn("target", part).drop("most")


def blocks_of_shard(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The first block of each colour that a shard gets, and how many.

    All shards are split into halves until one is left.  Each half draws its blocks from those of
    both without replacement, so every shard finds its own by itself and no block is dealt twice.
    """
    first, low, high = np.zeros_like(quotas), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        draw = int(quotas.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng((seed, low, high)).multivariate_hypergeometric(quotas, draw, method="marginals")
        if shard < middle:
            quotas, high = left, middle
        else:
            first, quotas, low = first + left, quotas - left, middle
    return first, quotas


def _dealt(spark: SparkSession, quotas: np.ndarray, shards: int, seed: int) -> DataFrame:
    """``colour, rank, shard``: where every block goes."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                first, count = blocks_of_shard(quotas, shards, shard, seed)
                some = np.flatnonzero(count)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), shard)), pa.array(some), pa.array(first[some]),
                                                  pa.array(count[some])], names=["shard", "colour", "first", "n"])

    ranges = spark.range(shards).mapInArrow(deal, "shard long, colour long, first long, n long")
    return ranges.select("shard", "colour", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("rank"))


def _step(quota: int) -> int:
    """A factor without a common divisor that spreads neighbouring blocks far apart."""
    step = max(1, round(quota * 0.618))
    while math.gcd(step, quota) > 1:
        step += 1
    return step


def mix_sources(docs: DataFrame, targets: DataFrame, order: Sequence[str], repeats: int = 2, shard_words: int = 1 << 24,
                seed: int = 0) -> DataFrame:
    """The documents of a mix: the columns of ``docs`` with ``copy, words, shard, place`` added.

    ``docs`` has the columns ``source`` and ``size``, a number of words; ``targets`` has ``source``, ``source_size`` and
    ``target`` for every source.  Each source's documents are put in a random order that depends only on ``seed`` and
    the columns ``order``, which should tell documents apart, and are taken from the front, again from the start
    after the last, until their words reach the target.  They stay whole but for the last of each
    source, of which only the first ``words`` count.  What is taken is cut into blocks, whose order is
    permuted, and each shard gets blocks of all sources and shuffles its documents (``place``, from 1).
    Documents without words are never taken; repeated rows are documents of their own; null is a
    source like any other.  Columns of the input that are called copy, words, shard or place are replaced.
    """
    spark = docs.sparkSession
    colour = F.pmod(F.xxhash64("key"), F.lit(COLOURS))
    earlier = Window.partitionBy("colour").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    sources = hold(targets.select(key_of(F.col("source")).alias("key"), "source_size", F.round("target").cast("long").alias("wanted"))
                   .withColumn("colour", colour).withColumn("offset", F.coalesce(F.sum("wanted").over(earlier), F.lit(0))))
    rows = docs.drop("copy", "words", "shard", "place").select(
        key_of(F.col("source")).alias("key"), "size", F.xxhash64(F.lit(seed), *order).alias("turn"), F.struct("*").alias("row"))
    rows = running_totals(rows, "key", ["turn", *[f"row.{c}" for c in order], "size"], F.col("size"))

    words = np.zeros(COLOURS, np.int64)  # at most one number for each colour
    for r in sources.groupBy("colour").agg(F.sum("wanted").alias("wanted")).collect():
        words[r["colour"]] = r["wanted"]
    shards = min(MOST_SHARDS, parts_for(int(words.sum()), shard_words))
    block = parts_for(int(words.sum()), BLOCKS * shards)
    quotas = -(-words // block)
    colours = spark.createDataFrame([(c, int(q), _step(int(q))) for c, q in enumerate(quotas) if q], "colour long, quota long, step long")

    start = lambda copy: F.lit(copy) * F.col("source_size") + F.col("before")
    copies = F.array(*[F.struct(F.lit(c).alias("copy"), (start(c) + F.col("offset")).alias("at"),
                                F.least("size", F.col("wanted") - start(c)).alias("words")) for c in range(repeats)])
    taken = join_few(rows, sources, "key").select("row", "turn", "colour", F.inline(copies)).where("words > 0")
    placed = taken.join(F.broadcast(colours), "colour").withColumn(
        "rank", F.pmod(F.floor(F.col("at") / block) * F.col("step"), F.col("quota")))
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64("turn", "copy", "shard"), "at")
    return placed.join(_dealt(spark, quotas, shards, seed), ["colour", "rank"]).select(
        "row.*", "copy", "words", "shard", F.row_number().over(shuffled).alias("place"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each row of the ``documents`` table under ``root`` a mix of its sources takes.

    ``doc_id, size, source_size, target, taken``, in words.  Sources weigh 5, 2, 1, 5, 2, 1 and so on by name, null last; the
    mix is half as large again as the table, and nothing is taken more than twice.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(SPACE)), F.lit(0)).cast("long")
    docs = hold(read(spark, root, "documents").select("doc_id", "source", words.alias("size"), F.monotonically_increasing_id().alias("row_id")))
    sizes = number_rows(docs.groupBy("source").agg(F.sum("size").alias("source_size")), [key_of(F.col("source"))], "number", kind="long")
    weight = F.element_at(F.array(*map(F.lit, (5, 2, 1))), ((F.col("number") - 1) % 3 + 1).cast("int"))
    targets = hold(source_targets(sizes.select("source", "source_size", weight.alias("weight")), share=1.5, repeats=2))
    taken = mix_sources(docs, targets, ["doc_id"]).groupBy("row_id").agg(F.sum("words").alias("taken"))
    own = targets.select(key_of(F.col("source")).alias("key"), "source_size", "target")
    return join_few(docs.withColumn("key", key_of(F.col("source"))), own, "key").join(taken, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
