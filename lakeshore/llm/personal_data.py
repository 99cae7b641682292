"""Personal data in texts: fixed formats first, then what stands where those stand."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.frames import hold, read

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
#: From a digit to the end of its word.
NUMBERED = re.compile(r"[0-9]\S*+")
QUOTES = "\"'`()[]{}<>,.;:!?*#$%&"

Span = tuple[int, int, int]
MENTIONS = "array<struct<kind:int,first:int,last:int,value:long,context:string>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def known_formats(text: str) -> list[Span]:
    """``kind, start, end`` of every e-mail and IP address, card and phone number, in that order."""
    found = [(0, a, b) for a, b in _emails(text)]
    if not DIGIT.search(text):
        return found
    found += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return found


def _numbered_words(text: str, taken: list[Span], digits: int) -> Iterator[tuple[int, int]]:
    """Words with many digits that no known format covers."""
    taken = sorted((a, b) for _, a, b in taken)
    i = 0
    for m in NUMBERED.finditer(text):
        start, end = m.span()
        while start and not text[start - 1].isspace():
            start -= 1
        start += len(text[start:end]) - len(text[start:end].lstrip(QUOTES))
        end -= len(text[start:end]) - len(text[start:end].rstrip(QUOTES))
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if len(DIGIT.findall(text, start, end)) >= digits and not (i < len(taken) and taken[i][0] < end):
            yield start, end


def mentions(docs: DataFrame, digits: int) -> DataFrame:
    """``doc_id, row, found``: known formats (``kind`` 0 to 3) and other numbered words (-1) with the two words before."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("first", pa.int32()), ("last", pa.int32()), ("value", pa.int64()),
                                   ("context", pa.string())]))
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                text = text or ""
                found = known_formats(text)
                if found or DIGIT.search(text):
                    found += [(-1, a, b) for a, b in _numbered_words(text, found, digits)]
                rows.append([{"kind": k, "first": a, "last": b, "value": _stable_hash(text[a:b]),
                              "context": " ".join(text[max(0, a - 60):a].lower().split()[-2:]).rstrip(QUOTES)}
                             for k, a, b in found])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], names=["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, f"doc_id long, found {MENTIONS}")


def _stable_hash(value: str) -> int:
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(value.encode("utf-8", "replace")) - (1 << 63)


def trusted_contexts(mentioned: DataFrame, rounds: int, support: int, confidence: float) -> DataFrame:
    """``context, kind``: words before which nearly everything numbered is personal data of one kind.

    Contexts and the values that they precede form a graph.  Values in known formats
    start with belief 1, others with 0.  In each round a context is believed by the
    mean belief of its different values, and an unknown value by its best context;
    ``support`` believed values are needed, so chance neighbours never count.
    """
    edges = hold(mentioned.where("context != ''").groupBy("context", "value").agg(F.max("kind").alias("kind")))
    known = F.when(F.col("kind") >= 0, 1.0)
    beliefs = edges.withColumn("belief", F.coalesce(known, F.lit(0.0)))
    for _ in range(rounds):
        # Smoothed by one doubtful value; contexts without enough believed values have no say.
        contexts = beliefs.groupBy("context").agg(
            (F.sum("belief") / (F.count("*") + 1)).alias("trust"), F.sum("belief").alias("believed"),
            F.mode(F.when(F.col("kind") >= 0, F.col("kind")), True).alias("of_kind")).where(F.col("believed") >= support)
        values = edges.where("kind < 0").join(contexts, "context").groupBy("value").agg(F.max("trust").alias("best"))
        beliefs = edges.join(values, "value", "left").withColumn("belief", F.coalesce(known, "best", F.lit(0.0)))
    return contexts.where((F.col("trust") >= confidence) & F.col("of_kind").isNotNull()).select(
        "context", F.col("of_kind").alias("new_kind"))


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["first"].cast("string"), s["last"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, digits: int = 6, rounds: int = 3, support: int = 10,
                       confidence: float = 0.8) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_found`` for every document.

    Known formats count under their kind, and ``base_sha256`` digests their places.
    Words of at least ``digits`` digits in contexts where such formats usually stand
    are added to ``spans`` and counted in ``n_found``.  Spans are ``kind:start:end`` in
    characters, ordered by kind and start.  Null and empty texts have none; every row
    keeps its result row, also where ids are null or repeat.
    """
    found = hold(mentions(docs, digits)).withColumn("row", F.monotonically_increasing_id())
    each = found.select("row", F.explode("found").alias("m")).select("row", "m.*")
    trusted = trusted_contexts(each, rounds, support, confidence)
    new = each.where("kind < 0").join(trusted, "context").groupBy(F.col("row").alias("of_row")).agg(
        F.collect_list(F.struct(F.col("new_kind").alias("kind"), "first", "last")).alias("new"))
    place = lambda m: F.struct(m["kind"].alias("kind"), m["first"].alias("first"), m["last"].alias("last"))
    base = F.transform(F.filter("found", lambda m: m["kind"] >= 0), place)
    rows = found.join(new, F.col("row") == F.col("of_row"), "left").withColumn("base", base)
    count = lambda kind: F.size(F.filter("base", lambda m: m["kind"] == kind)).cast("long")
    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return rows.select("doc_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                       _joined(F.when(F.col("new").isNull(), F.col("base")).otherwise(F.concat("base", "new"))).alias("spans"),
                       F.coalesce(F.size("new"), F.lit(0)).cast("long").alias("n_found"))


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the ``documents`` table under ``root``."""
    return find_personal_data(read(spark, root, "documents"))
