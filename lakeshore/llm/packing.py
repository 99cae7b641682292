"""Packing tokenised documents into training sequences of one length."""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.frames import hold, read

END_OF_DOCUMENT = 1
#: Words that a task remembers.
REMEMBERED = 1 << 19

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


#: White space before a space: the two may be one token.
GAP = re.compile(r"\s ")
#: How the vocabulary splits text into words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Letters up to here belong to the Latin script, on which all versions of Unicode agree.
LATIN = "\u024f"


def _rank_file(path: str) -> tiktoken.Encoding | None:
    """The same vocabulary as merge ranks, which encode single words faster, if it lies beside ``path``."""
    path = os.path.splitext(path)[0] + ".tiktoken"
    if not os.path.exists(path):
        return None
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class Words(dict):
    """Ids of single words, each with the space before it, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], list[int]], ranks: tiktoken.Encoding | None):
        super().__init__()
        self.encode, self.ranks = encode, ranks

    def __missing__(self, word: str) -> bytes:
        fast = self.ranks and word and len(word) < 100 and max(word) <= LATIN
        ids = self.ranks.encode_ordinary(" " + word) if fast else self.encode(" " + word)
        self[word] = found = array("I", ids).tobytes()
        return found


class Encoder:
    """Token ids of whole texts, looking up words that were seen before.

    A byte-level tokenizer never joins a character with a space after it, so a text
    whose spaces all follow a visible character has the ids of its words one after
    the other, each word with the space before it.  Other texts are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.words = Words(self.ids, _rank_file(path))

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as unsigned 32-bit numbers."""
        if GAP.search(text):
            return array("I", self.ids(text)).tobytes()
        if len(self.words) > REMEMBERED:
            self.words.clear()
        first, *others = text.split(" ")
        return array("I", self.ids(first)).tobytes() + b"".join(map(self.words.__getitem__, others))


@cache
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def pieces(docs: DataFrame, tokenizer: str, capacity: int, with_ids: bool) -> DataFrame:
    """Each document's ids and its end mark, cut wherever a full sequence is reached."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        end = array("I", [END_OF_DOCUMENT]).tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                raw = encoder.encode(text or "") + end
                for at in range(0, len(raw), 4 * capacity):
                    part = raw[at:at + 4 * capacity]
                    rows.append((doc, at // 4, len(part) // 4, zlib.crc32(part), len(raw) // 4,
                                 np.frombuffer(part, np.int32) if with_ids else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.list_(pa.int32())])],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """How often to use which combination of lengths, so that every length is used up.

    Lengths are placed longest first, each into the pack with the most room left, or
    into a new one where it fits in none.  Packs with the same content are counted,
    not listed, so the work grows with the number of different lengths only.
    """
    open_packs: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max(open_packs, default=0)
            if room < length:
                room, content, packs = capacity, (), left
            else:
                content, packs = open_packs[room].pop()
            used = min(left, packs)
            left -= used
            if content and packs > used:
                open_packs[room].append((content, packs - used))
            elif content and not open_packs[room]:
                del open_packs[room]
            open_packs.setdefault(room - length, []).append(((*content, length), used))
    return [pack for room in sorted(open_packs) for pack in open_packs[room]]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """``length, first, last, sequence_id, offset``: where the pieces of each length go by their rank."""
    rank: dict[int, int] = {}
    slots, sequence = [], 0
    for content, packs in patterns:
        offset = 0
        for length in content:
            first = rank.get(length, 0)
            slots.append((length, first, first + packs - 1, sequence, offset))
            rank[length], offset = first + packs, offset + length
        sequence += packs
    return slots


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048,
                   with_ids: bool = True) -> DataFrame:
    """Assign every token of every document to one place in a training sequence.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset`` and its ``ids`` (null without ``with_ids``).  Documents
    longer than a sequence are cut at every ``capacity`` tokens; the rest go whole.
    A null or empty text is one piece that holds only the end mark.  Repeated rows
    and rows without a doc_id are packed like all others.

    Only the histogram of lengths, at most ``capacity`` numbers, reaches the driver.
    Pieces of one length are ranked by counting them per partition, so a length that
    a third of all pieces have is still ranked by many tasks.
    """
    spark = docs.sparkSession
    cut = hold(pieces(docs, tokenizer or default_tokenizer(), capacity, with_ids)).withColumn(
        "part", F.spark_partition_id())
    counts = hold(cut.groupBy("length", "part").agg(F.count("*").alias("n")))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(_slots(packing_patterns(histogram, capacity)),
                                  "length long, first long, last long, sequence long, offset long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = cut.withColumn("own", F.row_number().over(own) - 1).join(offsets, ["length", "part"]).withColumn(
        "rank", F.col("own") + F.col("ahead"))
    # The slots grow with the number of different lengths, not with the documents.
    return ranked.join(F.broadcast(slots), "length").where("rank between first and last").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset", "ids")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of the ``documents`` table under ``root`` is packed."""
    return pack_documents(read(spark, root, "documents"), with_ids=False).drop("ids")
