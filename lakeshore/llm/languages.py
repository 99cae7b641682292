"""Language identification of whole texts, with the spans of mixed-language ones."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.frames import read

#: Letters in lower case; all other ASCII characters separate words.
WORDS = bytes(c if 97 <= c <= 122 or c > 127 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
#: First bytes of UTF-8 characters by script: Latin, Greek, Cyrillic, Armenian and Hebrew, Arabic, South Asian, Kana, Han, Hangul.
SCRIPTS = ((0x61, 0x7A), (0xCE, 0xCF), (0xD0, 0xD3), (0xD4, 0xD7), (0xD8, 0xDF), (0xE0, 0xE1), (0xE3, 0xE3), (0xE4, 0xE9),
           (0xEA, 0xED))
SCRIPT_OF = np.zeros(256, np.uint8)
for _number, (_low, _high) in enumerate(SCRIPTS):
    SCRIPT_OF[_low:_high + 1] = _number
#: Buckets for the byte strings that words consist of; bytes of text scored at a time.
BUCKETS, SLICE = 1 << 17, 1 << 20
NOT_A_CANDIDATE, LEAST = -20.0, -6.0

RESULT = "doc_id long, held_out boolean, lang_pred string, score double, span_langs array<string>, span_words array<int>"


class Model(NamedTuple):
    langs: list[str]
    weights: np.ndarray  # bucket x language: log probability
    scripts: np.ndarray  # script x language: 0 for a candidate


def _grams(data: np.ndarray) -> np.ndarray:
    """Buckets of the three- and four-byte strings that start at each byte; 0 where they would join two words."""
    gap = data == 32
    wide = np.zeros(len(data) + 3, np.uint32)
    wide[:len(data)] = data
    n = len(data)
    three = wide[:n] | wide[1:n + 1] << 8 | wide[2:n + 2] << 16
    four = three | wide[3:n + 3] << 24
    out = np.stack([three * np.uint32(0x9E3779B1), (four ^ four >> 15) * np.uint32(0x85EBCA77)])
    out = (out >> np.uint32(15)).astype(np.int64)
    out[out == 0] = 1
    joins = np.append(gap[1:], True)
    out[0, joins] = 0
    out[1, joins | np.append(gap[2:], [True, True])[:n]] = 0
    return out


def _word_starts(data: np.ndarray) -> np.ndarray:
    letters = data != 32
    return np.flatnonzero(letters & ~np.append(False, letters[:-1]))


def word_scores(text: bytes, model: Model) -> np.ndarray:
    """Log probability of each language for each word by itself."""
    data = np.frombuffer(b" " + text.translate(WORDS) + b" ", np.uint8)
    found = []
    at = 0
    while at < len(data) - 1:
        stop = min(at + SLICE, len(data))
        if stop < len(data):  # end at a space, so that no word is cut
            gap = np.flatnonzero(data[at + 1:stop] == 32)
            stop = at + 2 + int(gap[-1]) if len(gap) else stop
        piece = data[at:stop]
        starts = _word_starts(piece)
        if len(starts):
            grams = _grams(piece)
            own = model.weights[grams[0]] + model.weights[grams[1]]
            scores = np.add.reduceat(own, np.maximum(starts - 1, 0), axis=0)
            found.append(scores + model.scripts[SCRIPT_OF[piece[starts]]])
        at = stop - 1
    if not found:
        return np.zeros((0, len(model.langs)))
    scores = np.concatenate(found).astype(float)
    scores -= scores.max(1, keepdims=True)
    return np.maximum(scores - np.log(np.exp(scores).sum(1, keepdims=True)), LEAST)


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word that maximises the scores less ``penalty`` for each switch."""
    if not len(scores):
        return np.zeros(0, int)
    main = int(scores.sum(0).argmax())
    gain = np.cumsum(scores - scores[:, main:main + 1], axis=0)
    lowest = np.minimum.accumulate(np.vstack([np.zeros(gain.shape[1]), gain[:-1]]), axis=0)
    if (gain - lowest).max() <= penalty:  # no stretch gains what a switch costs
        return np.full(len(scores), main)
    steps, value = np.zeros(scores.shape, np.int32), scores[0].copy()
    stay = np.arange(scores.shape[1])
    for i in range(1, len(scores)):
        top = int(value.argmax())
        switch = value < value[top] - penalty
        steps[i] = np.where(switch, top, stay)
        value = np.where(switch, value[top] - penalty, value) + scores[i]
    path = np.zeros(len(scores), int)
    path[-1] = value.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = steps[i, path[i]]
    return path


def identify(text: str | None, model: Model, penalty: float) -> tuple[str, float, list[str], list[int]]:
    """Main language, its share of the words, and the spans of the text by language and number of words."""
    if not text or not model.langs or not (text.isascii() or any(c.isalpha() for c in text)):
        return "und", 0.0, [], []
    path = best_path(word_scores(text.encode("utf-8", "replace"), model), penalty)
    if not len(path):
        return "und", 0.0, [], []
    words = np.bincount(path, minlength=len(model.langs))
    cuts = np.flatnonzero(np.append(True, path[1:] != path[:-1]))
    return (model.langs[words.argmax()], float(words.max() / len(path)), [model.langs[p] for p in path[cuts]],
            np.diff(np.append(cuts, len(path))).tolist())


def held_out(doc_id: Column) -> Column:
    """Documents that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, sample: int) -> Model:
    """Learn languages from about ``sample`` documents with a ``lang`` that are not held out.

    The sample is drawn by a hash of the doc_id; its byte strings are counted in a
    fixed number of buckets per language, which is all that reaches the driver.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    share = min(1.0, sample / max(1, labelled.select("doc_id").where("doc_id is not null").count() or 1))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: dict[str, np.ndarray] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                own = totals.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                data = np.frombuffer(b" " + text.encode("utf-8", "replace").translate(WORDS) + b" ", np.uint8)
                for at in range(0, len(data), SLICE):
                    piece = data[at:at + SLICE]
                    own[:BUCKETS] += np.bincount(_grams(piece).ravel(), minlength=BUCKETS)
                    own[BUCKETS:] += np.bincount(SCRIPT_OF[piece[_word_starts(piece)]], minlength=len(SCRIPTS))
            for lang, own in totals.items():
                own[0] = 0
                at = np.flatnonzero(own)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(own[at])],
                                                 names=["lang", "at", "n"])

    rows = drawn.select("lang", "text").mapInArrow(count, "lang string, at long, n long").groupBy("lang", "at").agg(
        F.sum("n").alias("n")).toPandas()
    langs = sorted(set(rows["lang"]))
    counts = np.zeros((BUCKETS + len(SCRIPTS), len(langs)))
    counts[rows["at"], [langs.index(x) for x in rows["lang"]]] = rows["n"]
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    weights = np.log(grams / grams.sum(0))
    weights -= weights.mean(1, keepdims=True) if langs else 0
    weights[0] = 0
    allowed = np.where(scripts >= 0.01 * scripts.sum(0), 0.0, NOT_A_CANDIDATE)
    return Model(langs, weights.astype(np.float32), allowed.astype(np.float32))


def identify_languages(docs: DataFrame, sample: int = 10_000, penalty: float = 12.0) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, span_langs, span_words`` for every document.

    The script of a word narrows the languages it may be in, the byte strings of the
    word score those, and the best path through all words of the text pays
    ``penalty`` for each switch of language.  ``lang_pred`` is the language of most
    words and ``score`` their share.  Texts that are null or have no letter are
    ``und`` with score 0, as are all texts where nothing could be learned.  Ties go
    to the language that sorts first.  ``lang`` and ``doc_id`` take part in training
    only.  The model is small: one number for each bucket and language.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(tuple(train(docs, sample)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Model(*model.value)
        for batch in batches:
            found = [identify(text, known, penalty) for text in batch["text"].to_pylist()]
            columns = zip(zip(*found), (pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], *(pa.array(c, t) for c, t in columns)],
                names=["doc_id", "held_out", "lang_pred", "score", "span_langs", "span_words"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"),
                       "text").mapInArrow(predict, RESULT)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of the ``documents`` table under ``root``."""
    return identify_languages(read(spark, root, "documents"))
