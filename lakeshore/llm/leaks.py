"""Benchmark passages in training documents, also where their wording was changed."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.frames import read
from lakeshore.llm.languages import WORDS

#: Letters in lower case, and digits; all other ASCII characters separate words.
WORDS_AND_NUMBERS = bytes(c if 48 <= c <= 57 else WORDS[c] for c in range(256))
#: Words in half a passage; dimensions of the latent space; benchmark items searched at once.
HALF, RANK, ITEMS = 32, 256, 5000
#: Words multiplied at a time.
CHUNK = 1 << 14
#: Bytes of text whose words are looked up at a time.
SLICE = 1 << 22
#: Words that stand in more than one of so many half passages are counted in a full matrix, which is faster for them.
DENSE = 256


class Items(NamedTuple):
    ids: list[int]
    words: list[np.ndarray]  # numbers of each item's words
    answers: list[np.ndarray]
    numbers: dict[bytes, int]


def _split(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORDS_AND_NUMBERS).split()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with about ``SLICE`` bytes of text at a time, so that long texts don't meet in memory."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *np.flatnonzero(np.diff(size // SLICE)) + 1, len(size)]
        yield from (batch.slice(a, b - a) for a, b in pairwise(cuts) if a < b)


def _numbered(texts: pa.Array, numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The number of every word of all texts, or -1 if no item has it, and where each text ends among them.

    Eight bytes are compared at a time: they are all of a short word, and rule out most long ones.
    """
    raw = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    joined = b" ".join([*raw, b" " * 8]).translate(WORDS_AND_NUMBERS)
    inside = np.frombuffer(joined, np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    edges = np.append(0, edges) if inside[0] else edges
    start, length = edges[::2], edges[1::2] - edges[::2]
    heads = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))[start]
    heads &= np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)[np.minimum(length, 8)]
    words = sorted((int.from_bytes(word[:8], "little"), number if len(word) <= 8 else -1) for word, number in numbers.items())
    known, number = np.array([w for w, _ in words], np.uint64), np.array([n for _, n in words], np.int32)
    # Of words with the same first eight bytes the last is the one that has no more, if there is one.
    place = np.searchsorted(known, heads, side="right") - 1
    same = known[place] == heads
    found = np.where(same & (length <= 8), number[place], np.int32(-1))
    longer = np.flatnonzero(same & (length > 8))
    found[longer] = [numbers.get(joined[a:a + n], -1) for a, n in zip(start[longer].tolist(), length[longer].tolist())]
    return found, np.searchsorted(start, np.cumsum([len(text) + 1 for text in raw]))


def _items(rows: list) -> Items:
    texts = [(r["item_id"], _split(r["text"]), _split(r["answer"])) for r in rows]
    numbers = {w: i for i, w in enumerate(sorted({w for _, text, answer in texts for w in (*text, *answer)}))}
    number = lambda words: np.array([numbers[w] for w in words], np.int32)
    texts = [t for t in texts if t[1]]
    return Items([i for i, _, _ in texts], [number(t) for _, t, _ in texts], [number(a) for _, _, a in texts], numbers)


def _halves(found: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of known words, the half passages that they stand in, and the first half of each text.

    Halves are numbered through all texts, with a gap after each.
    """
    sizes = np.diff(ends, prepend=0)
    first = np.cumsum(sizes // HALF + 2) - sizes // HALF - 2
    at = np.flatnonzero(found >= 0)
    text = np.repeat(np.arange(len(ends)), sizes)[at]
    return at, (at - (ends - sizes)[text]) // HALF + first[text], first


def _chunks(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Known words and their half passages, of as many whole texts as it takes to have ``CHUNK`` words."""
    kept, size, last = [], 0, 0
    for batch in _slices(batches):
        found, ends = _numbered(batch["text"], numbers)
        at, halves, first = _halves(found, ends)
        both, upto, start = np.stack([found[at], halves + last]), np.searchsorted(at, ends), 0
        last += int(first[-1] + len(found) // HALF + 2)
        while (text := np.searchsorted(upto, start + CHUNK - size)) < len(upto):
            yield tuple(np.concatenate([*kept, both[:, start:upto[text]]], axis=1))
            kept, size, start = [], 0, upto[text]
        kept.append(both[:, start:])
        size += both.shape[1] - start
    if size:
        yield tuple(np.concatenate(kept, axis=1))


def word_weights(docs: DataFrame, items: Items, common: float) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each benchmark word, never 0, and whether it is common.

    A word weighs its inverse frequency in the passages of all documents or in the
    items, whichever is more: an item that many documents hold makes its own words
    frequent there, but not in the benchmark.  For the same reason only words that are
    frequent in both are common.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(items.numbers)
        total = np.zeros(n + 1, np.int64)
        for batch in _slices(batches):
            found, ends = _numbered(batch["text"], items.numbers)
            at, halves, _ = _halves(found, ends)
            pairs = np.sort(halves * n + found[at])
            total[:n] += np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] % n, minlength=n)
            total[n] += np.count_nonzero(np.diff(halves, prepend=-1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n + 1)), pa.array(total)], names=["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(len(items.numbers) + 1)
    seen[rows["word"]] = rows["n"]
    held = np.bincount(np.concatenate([np.unique(words) for words in items.words]), minlength=len(items.numbers))
    frequencies = ((seen[:-1], max(seen[-1], 1)), (held, len(items.words)))
    weights = np.max([np.log((total + 1) / (n + 1)) + 0.1 for n, total in frequencies], axis=0)
    return np.maximum(weights, 0.1), np.all([n > max(common * total, 1) for n, total in frequencies], axis=0)


def _sums(rows: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the rows of each group; ``groups`` is sorted."""
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])[:len(groups)])
    return groups[starts], np.add.reduceat(rows, starts, axis=0) if len(starts) else rows


class Counts(NamedTuple):
    """How often each word stands in each half passage: a full matrix for frequent words, single entries for others."""
    halves: np.ndarray
    frequent: np.ndarray  # the words of the matrix
    matrix: np.ndarray
    words: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, halves: np.ndarray, n: int) -> Counts:
        """Counts of words with numbers below ``n``; ``halves`` is sorted."""
        opens = np.append(True, halves[1:] != halves[:-1])
        row, rows = np.cumsum(opens) - 1, np.count_nonzero(opens)
        often = np.bincount(words, minlength=n) * DENSE > rows
        frequent = np.flatnonzero(often)
        inside = often[words]
        cells = row[inside] * len(frequent) + (np.cumsum(often) - 1)[words[inside]]
        matrix = np.bincount(cells, minlength=rows * len(frequent)).reshape(rows, len(frequent)).astype(np.float32)
        return cls(halves[opens], frequent, matrix, words[~inside], row[~inside])

    def by_half(self, vectors: np.ndarray) -> np.ndarray:
        """Sum of the word vectors of every half."""
        out = self.matrix @ vectors[self.frequent]
        row, sums = _sums(vectors[self.words], self.rows)
        out[row] += sums
        return out

    def by_word(self, rows: np.ndarray, into: np.ndarray) -> None:
        """Add to every word the rows of the halves that it stands in."""
        into[self.frequent] += self.matrix.T @ rows
        order = np.argsort(self.words, kind="stable")
        word, sums = _sums(rows[self.rows[order]], self.words[order])
        into[word] += sums


def _passages(words: np.ndarray, halves: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the word vectors of every passage, which is two neighbouring halves, by its first half."""
    counts = Counts.of(words, halves, len(vectors))
    at, half = counts.halves, counts.by_half(vectors)
    first = np.union1d(at, at - 1)
    out = np.zeros((len(first), vectors.shape[1]), vectors.dtype)
    out[np.searchsorted(first, at)] += half
    out[np.searchsorted(first, at - 1)] += half
    return first, out


def latent_space(docs: DataFrame, items: Items, weights: np.ndarray) -> np.ndarray:
    """Word vectors in the leading singular directions of all TF-IDF passages, by one randomised power step.

    The benchmark's own passages count as much as all documents together, so their
    directions are kept.  Each task adds up its share of the product; what reaches
    the driver has one row for each benchmark word.
    """
    n = len(weights)
    start = np.random.default_rng(3).normal(size=(n, RANK)).astype(np.float32)
    weighted = (weights[:, None] * start).astype(np.float32)

    def multiply(words: np.ndarray, halves: np.ndarray, into: np.ndarray) -> None:
        for at in range(0, len(words), CHUNK):
            counts = Counts.of(words[at:at + CHUNK], halves[at:at + CHUNK], n)
            half = counts.by_half(weighted)
            # Each half is in two passages, with the half before it and with the one after it.
            both, next_to = 2 * half, np.flatnonzero(np.diff(counts.halves) == 1)
            both[next_to] += half[next_to + 1]
            both[next_to + 1] += half[next_to]
            counts.by_word(both, into)

    def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n, RANK), np.float32)
        for words, halves in _chunks(batches, items.numbers):
            multiply(words, halves, total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n)), pa.array(list(total), pa.list_(pa.float32()))],
                                         names=["word", "row"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.array(rows["row"].combine_chunks().flatten()).reshape(len(rows), RANK).sum(0)
        return pa.table({"word": rows["word"][:1], "row": pa.array([total], pa.list_(pa.float32()))})

    schema = "word long, row array<float>"
    found = docs.select("text").mapInArrow(product, schema).groupBy("word").applyInArrow(add, schema).toArrow()
    total = np.zeros((n, RANK))
    if len(found):
        total[found["word"].to_numpy()] = np.array(found["row"].combine_chunks().flatten()).reshape(len(found), RANK)
    own = np.zeros((n, RANK), np.float32)
    multiply(np.concatenate(items.words), np.repeat(3 * np.arange(len(items.words)), [len(w) for w in items.words]), own)
    total = weights[:, None] * (total / max(np.linalg.norm(total), 1e-9) + own / max(np.linalg.norm(own), 1e-9))
    return (weights[:, None] * np.linalg.qr(total)[0]).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, all of ``a`` at once as the bits of a number."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    everywhere = (1 << len(a)) - 1
    row = everywhere
    for word in b.tolist():
        match = row & places.get(word, 0)
        row = (row + match | row - match) & everywhere
    return len(a) - row.bit_count()


def _find(docs: DataFrame, items: Items, common: float, similarity: float, shared: float) -> DataFrame:
    weights, frequent = word_weights(docs, items, common)
    vectors = latent_space(docs, items, weights)
    pieces = [(i, part) for i, words in enumerate(items.words) for part in np.array_split(words, -(-len(words) // (2 * HALF)))]
    wanted = _unit(np.array([vectors[p].sum(0) for _, p in pieces]))
    owner = np.array([i for i, _ in pieces])
    known = docs.sparkSession.sparkContext.broadcast((items, frequent, vectors, wanted, owner))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, frequent, vectors, wanted, owner = known.value
        rare = [own[~frequent[own]] for own in items.words]
        is_number = np.zeros(len(frequent) + 1, bool)
        is_number[[i for word, i in items.numbers.items() if word.isdigit()]] = True
        figures = [own[is_number[own]] for own in items.words]
        present = np.zeros(len(frequent) + 1, bool)  # the last place is for words of no item
        for batch in _slices(batches):
            docs, best = batch["doc_id"].to_pylist(), {}
            words, ends = _numbered(batch["text"], items.numbers)
            at, halves, starts = _halves(words, ends)
            # A block has all words of the passages that start in it.
            cuts = [*halves[::CHUNK] - 1, halves[-1] + 1] if len(at) else []
            for low, high in pairwise(cuts):
                a, b = np.searchsorted(halves, [low, high + 1])
                first, passages = _passages(words[at[a:b]], halves[a:b], vectors)
                own_block = (first >= low) & (first < high)
                first, cosines = first[own_block], _unit(passages[own_block]) @ wanted.T
                for p, q in zip(*np.nonzero(cosines >= similarity)):
                    item, text = int(owner[q]), int(np.searchsorted(starts, first[p] + 1, side="right")) - 1
                    begin, own = int(ends[text - 1]) if text else 0, items.words[item]
                    start = begin + int(first[p] - starts[text]) * HALF
                    region = words[max(begin, start - len(own)):min(ends[text], start + 2 * HALF + len(own))]
                    # A common subsequence has no more words than occur in both, which rules out most candidates.
                    present[region] = True
                    possible = all(np.count_nonzero(present[part]) >= shared * len(part) - 1e-9 for part in (rare[item], figures[item], own))
                    present[region] = False
                    if not possible:
                        continue
                    share = common_subsequence(own, region) / len(own)
                    if len(rare[item]):  # common words alone agree by chance
                        share = min(share, common_subsequence(rare[item], region[(region >= 0) & ~frequent[region]]) / len(rare[item]))
                    if len(figures[item]):  # items of one form differ only in their numbers
                        share = min(share, common_subsequence(figures[item], region[is_number[region]]) / len(figures[item]))
                    if share >= shared and np.isin(items.answers[item], region).all():
                        best[text, item] = max(best.get((text, item), (0.0, 0.0)), (share, float(cosines[p, q])))
            rows = [(docs[text], items.ids[i], share, cosine) for (text, i), (share, cosine) in best.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, [pa.int64()] * 2 + [pa.float64()] * 2)],
                names=["doc_id", "item_id", "shared", "cosine"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        search, "doc_id long, item_id long, shared double, cosine double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, common: float = 0.02, similarity: float = 0.35,
               shared: float = 0.6) -> DataFrame:
    """``doc_id, item_id, shared, cosine``: which documents hold which benchmark items.

    Passages of the documents and the items meet in a latent space of their TF-IDF
    vectors; passages with a cosine of at least ``similarity`` are candidates.  A
    candidate holds the item if a common subsequence has at least the share ``shared``
    of the item's words, also of those that are not common and of its numbers, and, where the benchmark has an ``answer``,
    all its words are there too.  Common words are those in more than the share ``common`` of all passages
    and of all items.  Documents or items that are null or have no words match nothing,
    and every row that repeats a document has rows of its own.

    The benchmark is the smaller side: ``ITEMS`` of its items are searched at a time, so
    what each task holds is bounded, and each such block is compared with all documents.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    rows = benchmark.select("item_id", "text", answer.cast("string").alias("answer")).toLocalIterator()
    blocks = [items for part in batched(rows, ITEMS) if (items := _items(part)).ids]
    if not blocks:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, shared double, cosine double")
    return reduce(DataFrame.unionByName, (_find(docs, items, common, similarity, shared) for items in blocks))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Items of the ``benchmark`` table in the ``documents`` table under ``root``."""
    return find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))
