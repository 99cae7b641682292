"""Near-duplicate documents by 64-bit fingerprints of their word shingles."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.frames import hold, read
from lakeshore.llm.links import connected

#: Lower-cases A-Z and leaves every other byte of UTF-8 text alone.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: The lower bit of every two-bit segment.
SEGMENTS = 0x5555555555555555
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority vote, bit by bit, over the XXH64 (seed 42) of all word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    last = (ends[shingle - 1:] - 1).tolist() or [len(joined)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, last)),
                         np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        octets = hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every whole text, as a signed 64-bit number."""
    @F.pandas_udf("long")
    def bits(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in text], dtype="int64")

    return docs.select("doc_id", bits("text").alias("bits"))


def _segment_counts(bits: Column) -> Column:
    """The number of ones in each two-bit segment, written as 00, 01 or 11.

    So written, the Manhattan distance of two count vectors is the number of
    differing bits of the results, and it never exceeds that of the originals.
    """
    shifted = F.shiftrightunsigned(bits, 1)
    either = bits.bitwiseOR(shifted).bitwiseAND(F.lit(SEGMENTS))
    return either.bitwiseOR(F.shiftleft(bits.bitwiseAND(shifted).bitwiseAND(F.lit(SEGMENTS)), 1))


def _grid_masks(distance: int) -> list[int]:
    """Sides of the grid cells in which two counts within ``distance`` must meet.

    The segments form ``distance + 3`` bands.  Counts that differ by no more than
    ``distance`` in all agree exactly on three bands at least, so one cell for each
    choice of three bands finds them.
    """
    bands = [sum(3 << 2 * int(s) for s in band) for band in np.array_split(np.arange(32), distance + 3)]
    masks = (a | b | c for a, b, c in combinations(bands, 3))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """``a, b``: pairs of different fingerprints (``bits``) that differ in few bits."""
    counted = prints.select("bits").distinct().withColumn("counts", _segment_counts(F.col("bits")))
    cells = counted.select("bits", "counts", F.posexplode(F.array(*[
        F.col("counts").bitwiseAND(F.lit(m)) for m in _grid_masks(distance)])).alias("side", "cell"))
    left, right = (cells.select("side", "cell", F.col("bits").alias(n), F.col("counts").alias(f"{n}_counts"))
                   for n in "ab")
    near = left.join(right, ["side", "cell"]).where(
        (F.col("a") < F.col("b"))
        & (F.bit_count(F.col("a_counts").bitwiseXOR(F.col("b_counts"))) <= distance)
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
    return near.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id``: each document with its near-duplicate group.

    Documents link when their fingerprints differ in at most ``distance`` bits, and
    ``component_id`` is the smallest doc_id reachable over links.  Texts that are
    null or hold no word have fingerprint zero, which links like any other; a text
    of fewer words than a shingle counts as one shingle.  Repeated rows keep one
    result row each.  Rows without a doc_id take part, but never name a group.
    Copies share one fingerprint, so only different fingerprints are ever compared.
    """
    prints = hold(fingerprints(docs, shingle))
    roots = connected(close_pairs(prints, distance), "a", "b")
    groups = (prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
              .join(roots, F.col("bits") == F.col("node"), "left")
              .select("bits", "first", F.coalesce("root", "bits").alias("root")))
    named = groups.join(groups.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(named.select("bits", "component_id"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table under ``root``."""
    return near_duplicates(read(spark, root, "documents"))
