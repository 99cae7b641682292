"""Spelling variants of one word, found by walking a trie of all words with one edit.

The trie is a table of edges.  Of each path only the nodes count at which words part or
end, so an edge may bear several letters.  All words walk it at once: a state is a word,
how much of it is read, a node and, as the edit is made in the first step, one edit; each
round joins the states with the edges that leave their nodes.  Two words with one edit
between them agree in the first or the last half, so a word starts half-way down its own
path, where few words are left, and once more in the trie of all words reversed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.frames import hold, read, store

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Letters of words, and the fewest that a word has.
LETTERS, SHORTEST = "[A-Za-zÀ-ÿ]", 7


def _nodes(text: str, back: bool) -> tuple[np.ndarray, np.ndarray]:
    """A number for each prefix with at least half of a word's letters, and the letter after it, 0 at the end."""
    letters = np.append(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 0).astype(np.uint64)
    values = (letters[:-1] + np.uint64(2)) * np.uint64(0xBF58476D1CE4E5B9)
    values = np.append(np.uint64(back), values ^ (values >> np.uint64(29)))
    powers = np.multiply.accumulate(np.full(len(values), 0x94D049BB133111EB, np.uint64))
    half = (len(text) - 1) // 2
    return np.cumsum(values * powers)[half:].view(np.int64), letters[half:].astype(np.int32)


def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_nodes(text, back) for text, back in zip(batch["text"].to_pylist(), batch["back"].to_pylist())]
        counts = np.array([len(nodes) for nodes, _ in found], int)
        last = np.cumsum(counts)
        if len(found):
            starts = np.array([(len(text) - 1) // 2 for text in batch["text"].to_pylist()])
            read = np.arange(last[-1]) - np.repeat(last - counts - starts, counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch["id"].to_numpy(), counts)), pa.array(read, pa.int32()),
                 *(pa.array(np.concatenate(column)) for column in zip(*found))], names=["id", "read", "node", "letter"])


def _piece(text: str, start: Column, length: Column) -> Column:
    """``length`` letters of a text after the first ``start``."""
    return F.substring(F.col(text), start + 1, length)


def trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``text, back, read, node, ends`` for every node on the lower half of each word's path, and the edges.

    An edge has ``node, letter, label, child, found, next``: the letters that it bears, the first
    of them, the word that ends at its child, if any, and the letters with which edges leave that.
    """
    texts = hold(words.select(F.explode(F.array(
        F.struct(F.col("word").alias("text"), F.lit(False).alias("back")),
        F.struct(F.reverse("word").alias("text"), F.lit(True).alias("back")))).alias("word")).select(
        "word.*", F.monotonically_increasing_id().alias("id")))
    every = store(texts.mapInArrow(prefixes, "id long, read int, node long, letter int"))
    parting = every.groupBy("node").agg(F.min("letter").alias("least"), F.max("letter").alias("most")).where(
        "least = 0 or least != most").select("node", (F.col("least") == 0).alias("ends"))
    paths = store(every.join(parting, "node").groupBy("id").agg(F.array_sort(F.collect_list(
        F.struct("read", "node", "ends"))).alias("path")).join(texts, "id").select("text", "back", "path"))
    steps = paths.select("text", F.explode(F.arrays_zip(
        F.col("path").alias("top"), F.slice("path", 2, F.size("path")).alias("end"))).alias("step")).where("step.end is not null").select(
        "text", "step.*")
    edges = store(steps.select(
        F.col("top.node").alias("node"), _piece("text", F.col("top.read"), F.lit(1)).alias("letter"),
        _piece("text", F.col("top.read"), F.col("end.read") - F.col("top.read")).alias("label"), F.col("end.node").alias("child"),
        F.when(F.col("end.ends"), F.substring("text", F.lit(1), F.col("end.read"))).alias("found")).distinct())
    onward = edges.groupBy(F.col("node").alias("child")).agg(F.array_join(F.collect_set("letter"), "").alias("next"))
    return paths.select("text", "back", F.inline("path")), store(edges.join(onward, "child", "left"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``: all pairs of different words, in both orders, with one letter inserted, deleted or replaced."""
    states, edges = trie(words)
    at, long = F.col("read"), F.length("label")
    ahead = _piece("text", at, F.lit(1))  # empty at the end of the word
    rest = F.substring("label", F.lit(2), long)
    # Each pair is found once: from the shorter word, or from the one with the smaller letter.
    edits = F.array(F.when((ahead != "") & (F.col("letter") > ahead) & (rest == _piece("text", at + 1, long - 1)), at + long),
                    F.when((F.col("letter") != ahead) & (rest == _piece("text", at, long - 1)), at + long - 1))
    done = (at == F.length("text")) & F.col("found").isNotNull()
    useful = done | ((ahead != "") & F.contains("next", ahead))
    reached = []
    frontier = store(states.join(edges, "node").select(
        "text", "back", "child", "found", "next", F.explode(F.array_compact(edits)).alias("read")).where(useful))
    while not frontier.isEmpty():
        reached.append(frontier.where(done).select("text", "back", "found"))
        going = frontier.where(ahead != "").select("text", "back", "read", F.col("child").alias("node"))
        frontier = store(going.join(edges, "node").where((ahead == F.col("letter")) & (_piece("text", at, long) == F.col("label"))).select(
            "text", "back", "child", "found", "next", (at + long).alias("read")).where(useful))
    if not reached:
        return words.select("word", F.col("word").alias("near")).limit(0)
    forth = lambda name: F.when(F.col("back"), F.reverse(name)).otherwise(F.col(name))
    # Nodes are known by their numbers, so the words that they led to are compared once more.
    pairs = hold(reduce(DataFrame.unionByName, reached).select(forth("text").alias("word"), forth("found").alias("near")).distinct().where(
        F.levenshtein("word", "near", 1) == 1))
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def group_spellings(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for words with their frequencies ``n``.

    A word's ``form`` is the most frequent of the words with one letter inserted, deleted or replaced,
    the smallest in code-point order among equals, if it is at least ``ratio`` (over 1) times as frequent; else
    null.  ``root`` is where following the forms ends, the word itself if it has none.  ``n_near``
    counts the words that near.  Words must be different and not null; an empty table has no rows.
    """
    words = hold(words.select("word", "n"))
    other = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = near_words(words).join(other, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    found = hold(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is so much more frequent that chains are short, and each round doubles what a word looks ahead.
    longest = math.log(max(2, words.agg(F.max("n")).first()[0] or 0), ratio) + 1
    for _ in range(math.ceil(math.log2(longest)) + 1):
        roots = hold(roots)
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def misspelt_words(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each longer word occurs, after one letter of every 31st was dropped by a checksum.

    The checksum is that of the doc_id and the word, so the same word loses the same letter throughout a document.
    """
    lower = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{SHORTEST},}}+"), F.lit(0))).alias("run")).select(
        F.translate("run", CAPITALS, CAPITALS.lower()).alias("run"), F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), F.translate(
            "run", CAPITALS, CAPITALS.lower()))).alias("sum"))
    at = (F.col("sum") % F.length("run")).cast("int")
    cut = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    word = F.when(F.col("sum") % 31 == 0, cut).otherwise(F.col("run"))
    return lower.groupBy(word.alias("word")).agg(F.count("*").alias("n")).where((F.length("word") >= SHORTEST) & (F.col("n") >= 2))


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of the ``documents`` table under ``root``."""
    return group_spellings(misspelt_words(read(spark, root, "documents")))
