"""Byte strings that repeat across documents, found by a depth-limited radix sort.

Every position of the corpus starts a suffix, and only its first ``width`` bytes
matter.  The suffixes are told apart digit by digit, most significant first, and only
those that still share a group go on to the next digit:

1. The first digit is the least-hashed short string inside the ``width`` bytes.
   Neighbouring suffixes mostly share it, so a run of them travels as one item,
   together with a hash of all the bytes that the run covers.  Equal hashes settle
   the whole run at once.
2. Where one digit has several continuations, the last digit, a hash of the full
   ``width`` bytes, settles each suffix by itself.

Items travel as packed arrays, one row for each task and range of digits.  A task
sends only the smallest document that holds an item and settles the others itself,
so a passage that a third of all documents share costs one item a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.frames import hold, parts_for, read, text_bytes

#: Length of the string that the first digit hashes.
GRAM = 20
#: Bytes hashed at a time, bytes of text whose items are settled together, and bytes of text for each part.
SLICE, BATCH, PART = 1 << 20, 1 << 25, 1 << 24
LONGEST_RUN = 255

PACKED = "gone boolean, part int, n int, items binary"
FIELDS = {"key": ("u8", 8), "rest": ("u8", 5), "doc": ("i8", 8), "start": ("i8", 8), "count": ("u2", 2)}


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd multiplier, those of its inverse modulo 2**64, and a value for each byte."""
    base, n = 0x9E3779B97F4A7C15, SLICE + 4096
    up, down = (np.full(n, v, np.uint64) for v in (base, pow(base, -1, 1 << 64)))
    up[0] = down[0] = 1
    values = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64) | np.uint64(1)
    return np.multiply.accumulate(up), np.multiply.accumulate(down), values


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _sums(data: np.ndarray) -> np.ndarray:
    up, _, values = _powers()
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=out[1:])
    return out


def _runs(data: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes that share a first digit: ``key, rest, at, count``.

    ``ends`` are the positions in ``data`` at which documents end.
    """
    n = len(data) - width + 1
    down, sums = _powers()[1], _sums(data)
    least = _mix((sums[GRAM:] - sums[:-GRAM]) * down[:len(data) - GRAM + 1])
    reach, span = width - GRAM + 1, 1
    while 2 * span <= reach:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if reach > span:
        least = np.minimum(least[:span - reach], least[reach - span:])
    crossing = np.zeros(n + 1, np.int32)
    np.add.at(crossing, np.clip(ends - width + 1, 0, n), 1)
    np.add.at(crossing, np.clip(ends, 0, n), -1)
    inside = np.cumsum(crossing[:n]) == 0
    opens = np.ones(n, bool)
    opens[1:] = least[1:] != least[:-1]
    opens[ends[(ends > 0) & (ends < n)]] = True
    opens[1:] |= inside[1:] != inside[:-1]
    edges = np.flatnonzero(opens)
    longest = np.diff(np.append(edges, n))
    if longest.max(initial=0) > LONGEST_RUN:  # long periodic text
        edges = np.concatenate([np.arange(a, a + c, LONGEST_RUN) for a, c in zip(edges, longest)])
    count = np.diff(np.append(edges, n))
    edges, count = edges[inside[edges]], count[inside[edges]]
    return _mix(least[edges]), (sums[edges + count - 1 + width] - sums[edges]) * down[edges], edges, count


def _each(data: np.ndarray, at: np.ndarray, count: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """The last digit of every suffix in the given runs."""
    down, sums = _powers()[1], _sums(data)
    every = np.repeat(at - np.cumsum(count) + count, count) + np.arange(count.sum())
    key = _mix((sums[every + width] - sums[every]) * down[every])
    return key, np.zeros(len(key), np.uint64), every, np.ones(len(key), np.int64)


def _pack(gone: bool, part: int, items: dict[str, np.ndarray]) -> dict:
    """Arrays as compressed byte planes: sorted keys and small numbers take little room so."""
    raw = b"".join(items[f].astype(kind).view(np.uint8).reshape(-1, int(kind[1]))[:, -keep:].T.tobytes()
                   for f, (kind, keep) in FIELDS.items() if f in items)
    return {"gone": gone, "part": part, "n": len(items["doc"]), "items": pa.compress(raw, "zstd", asbytes=True)}


def _unpack(rows: pa.Table, fields: tuple[str, ...]) -> dict[str, np.ndarray]:
    found = {f: [np.zeros(0, FIELDS[f][0])] for f in fields}
    size = sum(FIELDS[f][1] for f in fields)
    for n, packed in zip(rows["n"].to_pylist(), rows["items"].to_pylist()):
        raw = np.frombuffer(pa.decompress(packed, n * size, "zstd", asbytes=True), np.uint8)
        for f in fields:
            kind, keep = FIELDS[f]
            octets = np.zeros((n, int(kind[1])), np.uint8)
            octets[:, -keep:] = raw[:n * keep].reshape(keep, n).T
            found[f].append(octets.view(kind).ravel())
            raw = raw[n * keep:]
    return {f: np.concatenate(v) for f, v in found.items()}


SENT, PLACE = tuple(FIELDS), ("doc", "start", "count")
ARROW = pa.schema([("gone", pa.bool_()), ("part", pa.int32()), ("n", pa.int32()), ("items", pa.binary())])


def _by_document(gone: bool, items: dict[str, np.ndarray], parts: int) -> Iterator[dict]:
    part = items["doc"] % parts
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[p]:cuts[p + 1]]
        yield _pack(gone, int(p), {f: items[f][own] for f in PLACE})


def _settle(items: dict[str, np.ndarray]) -> tuple[dict, np.ndarray, np.ndarray]:
    """Items sorted by digit; which have an equal in a smaller document; which digits go on in several ways."""
    order = np.lexsort((items["doc"], items["rest"], items["key"]))
    items = {f: v[order] for f, v in items.items()}
    key, rest = items["key"], items["rest"]
    new_key = np.ones(len(key), bool)
    new_key[1:] = key[1:] != key[:-1]
    new = new_key.copy()
    new[1:] |= rest[1:] != rest[:-1]
    group, digit = np.cumsum(new) - 1, np.cumsum(new_key) - 1
    repeated = items["doc"] > items["doc"][new][group]
    return items, repeated, np.bincount(digit[new])[digit] > 1


def _send(items: dict[str, np.ndarray], parts: int) -> Iterator[dict]:
    items, repeated, _ = _settle(items)
    yield from _by_document(True, {f: items[f][repeated] for f in PLACE}, parts)
    items = {f: v[~repeated] for f, v in items.items()}
    digits = (items["key"] >> np.uint64(32)).astype(np.int64) * parts >> 32
    cuts = np.searchsorted(digits, np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(cuts)):
        yield _pack(False, int(p), {f: v[cuts[p]:cuts[p + 1]] for f, v in items.items()})


def _joined(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and where each ends."""
    raw = [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([len(t) for t in raw], dtype=np.int64)


def _first_digits(data: np.ndarray, ends: np.ndarray, docs: np.ndarray, width: int) -> dict[str, np.ndarray]:
    found = []
    for at in range(0, len(data) - width + 1, SLICE):
        piece = data[at:at + SLICE + width - 1]
        key, rest, start, count = _runs(piece, ends[(ends >= at) & (ends <= at + len(piece))] - at, width)
        found.append((key, rest, start + at, count))
    if not found:
        return {f: np.zeros(0, kind) for f, (kind, _) in FIELDS.items()}
    key, rest, start, count = (np.concatenate(x) for x in zip(*found))
    owner = np.searchsorted(ends, start, side="right")
    begins = np.append(0, ends[:-1])
    return {"key": key, "rest": rest & ~np.uint64(0xFFFFFF), "doc": docs[owner], "start": start - begins[owner],
            "count": count.astype(np.uint16)}


def _merge(found: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """All items in one set of arrays; empties the list, so that they are in memory once."""
    merged = {f: np.concatenate([x.pop(f) for x in found]) for f in FIELDS}
    found.clear()
    return merged


def _table(rows: Iterator[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), ARROW)


def repeated_spans(docs: DataFrame, width: int, parts: int) -> DataFrame:
    """Packed runs of suffixes whose first ``width`` bytes also start in a smaller document."""
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            data, ends = _joined(batch["text"])
            found.append(_first_digits(data, ends, batch["doc_id"].to_numpy(zero_copy_only=False), width))
            size += len(data)
            del data, ends
            if size >= BATCH:
                yield from _table(_send(_merge(found), parts)).to_batches(16)
                size = 0
        if found:
            yield from _table(_send(_merge(found), parts)).to_batches(16)

    def settle(rows: pa.Table) -> pa.Table:
        done = rows.filter(rows["gone"])
        items, repeated, split = _settle(_unpack(rows.filter(pc.invert(rows["gone"])), SENT))
        pick = lambda which: {f: items[f][which] for f in PLACE}
        return pa.concat_tables([done, _table(_by_document(True, pick(repeated), parts)),
                                 _table(_by_document(False, pick(split & ~repeated), parts))])

    def last(texts: pa.Table, rows: pa.Table) -> pa.Table:
        asked = _unpack(rows, PLACE)
        order = np.argsort(asked["doc"], kind="stable")
        asked = {f: v[order] for f, v in asked.items()}
        found = []
        for doc, text in zip(texts["doc_id"].to_pylist(), texts["text"].cast(pa.large_binary()).to_pylist()):
            a, b = np.searchsorted(asked["doc"], [doc, doc + 1])
            if a == b or not text:
                continue
            data = np.frombuffer(text, np.uint8)
            start, count = asked["start"][a:b], asked["count"][a:b].astype(np.int64)
            slices = start // SLICE
            for s in np.unique(slices):
                at, own = int(s) * SLICE, slices == s
                piece = data[at:at + SLICE + LONGEST_RUN + width]
                key, rest, begin, one = _each(piece, start[own] - at, count[own], width)
                found.append({"key": key, "rest": rest, "doc": np.full(len(key), doc), "start": begin + at, "count": one})
        return _table(_send(_merge(found), parts) if found else iter(()))

    texts = docs.select("doc_id", "text")
    runs = hold(texts.mapInArrow(first, PACKED).groupBy("part").applyInArrow(settle, PACKED))
    undecided = _with_part(texts, parts).groupBy("part").cogroup(
        runs.where("not gone").groupBy("part")).applyInArrow(last, PACKED)
    return runs.where("gone").unionByName(undecided.groupBy("part").applyInArrow(settle, PACKED))


def _with_part(texts: DataFrame, parts: int) -> DataFrame:
    return texts.withColumn("part", F.pmod("doc_id", F.lit(parts)).cast("int"))


def _cut(text: bytes, start: np.ndarray, count: np.ndarray, width: int) -> tuple[int, int, bytes]:
    """Bytes removed, their maximal runs, and what is left."""
    depth = np.zeros(len(text) + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, start + count + width - 1, -1)
    covered = np.cumsum(depth[:-1]) > 0
    spans = int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())
    return int(covered.sum()), spans, np.frombuffer(text, np.uint8)[~covered].tobytes()


def drop_repeats(docs: DataFrame, width: int = 50, with_text: bool = True) -> DataFrame:
    """Remove every byte of a ``width``-byte string that also starts in a document with a smaller doc_id.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for each
    document: ``kept`` holds the remaining bytes, which may split a character, or
    null without ``with_text``.
    Strings are compared as UTF-8 on the input, never across documents; null and
    empty texts have zero bytes, and texts under ``width`` bytes stay whole.  Rows
    without a doc_id are left out, and rows that repeat a doc_id have to repeat its
    text: they count as one document and each keeps its result row.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    parts = parts_for(text_bytes(docs), PART)
    spans = repeated_spans(docs, width, parts)

    def finish(texts: pa.Table, rows: pa.Table) -> pa.Table:
        gone = _unpack(rows, PLACE)
        order = np.argsort(gone["doc"], kind="stable")
        gone = {f: v[order] for f, v in gone.items()}
        out = []
        for doc, text in zip(texts["doc_id"].to_pylist(), texts["text"].cast(pa.large_binary()).to_pylist()):
            text, (a, b) = text or b"", np.searchsorted(gone["doc"], [doc, doc + 1])
            removed, spans, kept = _cut(text, gone["start"][a:b], gone["count"][a:b].astype(np.int64), width) if b > a \
                else (0, 0, text)
            out.append((doc, len(text), removed, spans, hashlib.sha256(kept).hexdigest(),
                        kept if with_text else None))
        return pa.Table.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 6, (pa.int64(),) * 4 + (pa.string(), pa.binary()))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return _with_part(docs, parts).groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(
        finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_text_removal(spark: SparkSession, root: str) -> DataFrame:
    """What ``drop_repeats`` takes from each row of the ``documents`` table under ``root``."""
    return drop_repeats(read(spark, root, "documents"), with_text=False).drop("kept")
