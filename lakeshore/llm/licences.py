"""Licences of files, from their own notices or from the directories above them."""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.frames import hold

#: How common licences are named in notices and licence files.
TEMPLATES = {
    "Apache-2.0": "licensed under the apache license version 2.0",
    "MIT": "released under the mit license",
    "GPL-3.0": "licensed under the gnu general public license version 3",
    "GPL-2.0": "licensed under the gnu general public license version 2",
    "LGPL-3.0": "licensed under the gnu lesser general public license version 3",
    "MPL-2.0": "subject to the terms of the mozilla public license version 2.0",
    "BSD-3-Clause": "governed by a bsd style license",
    "CC-BY-4.0": "licensed under cc by 4.0",
    "CC-BY-SA-4.0": "licensed under cc by-sa 4.0",
    "CC-BY-NC-4.0": "licensed under cc by-nc 4.0",
}
#: Names of files whose licence holds for everything below their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"
#: What stands between words, beside the full stops at their ends.
GAPS = r"""[\s,;:!?*#$%&()\[\]{}<>/|"']+"""


def _split(text: Column) -> Column:
    return F.split(text, GAPS)


def _words(line: Column) -> Column:
    """The different words of a lower-case line."""
    return F.array_distinct(F.array_remove(F.transform(_split(line), lambda w: F.rtrim(w, F.lit("."))), ""))


def _signs_of_a_match(templates: dict[str, str], idf: dict[str, float], similarity: float) -> set[str]:
    """Words of which every line that is similar enough to a template holds at least one.

    A line reaches the similarity only if the squared weights of the words it shares
    with the template have at least the share ``similarity`` squared of the template's.
    Words that are too light for that all together need a rarer one beside them.
    """
    needed = set()
    for text in templates.values():
        words = sorted(set(text.split()), key=lambda w: (idf[w], w))
        lightest, enough = 0.0, similarity ** 2 * sum(idf[w] ** 2 for w in words) - 1e-9
        for word in words:
            lightest += idf[word] ** 2
            if lightest >= enough:
                needed.add(word)
    return needed


def notices(files: DataFrame, templates: dict[str, str], similarity: float) -> DataFrame:
    """``path, licence, match``: the licence whose template is most like any line of a file.

    Lines and templates are sparse vectors of their words, weighted by how rare each
    template word is among all words of all files.  Words that no template has weigh
    as much as the rarest one.  Ties go to the licence that sorts first.
    """
    vocabulary = sorted({w for text in templates.values() for w in text.split()})
    known = F.array(*map(F.lit, vocabulary)).cast("array<string>")
    lines = files.select("path", F.explode(F.split(F.lower("text"), "\n")).alias("line"))
    words = files.select(F.explode(_split(F.lower("text"))).alias("word")).select(F.rtrim("word", F.lit(".")).alias("word"))
    counts = words.groupBy(F.when(F.col("word").isin(vocabulary), F.col("word")).alias("word")).count()
    seen = {r["word"]: r["count"] for r in counts.collect()}  # one row for each template word, and one for all others
    total = sum(seen.values()) + 1
    idf = {w: log(total / (seen.get(w, 0) + 1)) + 1 for w in vocabulary}
    rarest = max(idf.values(), default=0.0)
    signs = [F.contains("line", F.lit(w)) for w in sorted(_signs_of_a_match(templates, idf, similarity))]
    # Exploding an array of one keeps Spark from splitting the line anew for each template.
    likely = lines.where(reduce(Column.__or__, signs, F.lit(False))).select(
        "path", F.explode(F.array(_words(F.col("line")))).alias("words"))

    def squares(weights: dict[str, float]) -> Column:
        return sum((F.when(F.array_contains("shared", w), weights[w] ** 2).otherwise(0.0) for w in sorted(weights)), F.lit(0.0))

    measured = likely.select("path", F.size("words").alias("n"), F.explode(F.array(F.array_intersect("words", known))).alias(
        "shared")).withColumn("own", squares(idf) + (F.col("n") - F.size("shared")) * rarest ** 2)
    cosines = []
    for name, text in sorted(templates.items()):
        weights = {w: idf[w] for w in text.split()}
        length = sum(w ** 2 for w in weights.values())
        cosines.append(F.struct(F.lit(name).alias("licence"), (squares(weights) / F.sqrt(F.col("own") * length)).alias("match")))
    scored = measured.select("path", F.inline(F.array(*cosines))).where(F.col("match") >= similarity)
    best = F.min_by(F.struct("licence", "match"), F.struct(-F.col("match"), "licence"))
    return scored.groupBy("path").agg(best.alias("best")).select("path", "best.*")


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, "^(.*)/[^/]*$", 1)


def scan_licences(files: DataFrame, templates: dict[str, str] | None = None, similarity: float = 0.7) -> DataFrame:
    """The files without their text, with ``licence``, ``match`` and ``inherited_from`` added.

    A file has the licence of its own notice, or else that of the licence file in the
    nearest directory above it, named in ``inherited_from``.  Files with neither have
    null in all three.  Of several licence files in one directory, the best match
    counts, then the licence that sorts first.  Null and empty texts have no notice
    but can inherit; a null path has neither.  Rows that repeat a path share the best
    notice among them.  Input columns with the names of the results are replaced.
    """
    own = hold(notices(files, TEMPLATES if templates is None else templates, similarity).withColumnRenamed("path", "own_path"))
    named = own.where(F.regexp_extract("own_path", "([^/]*)$", 1).rlike(LICENCE_FILE)).groupBy(
        _folder(F.col("own_path")).alias("above")).agg(
        F.min(F.struct((-F.col("match")).alias("worse"), F.col("licence"))).getField("licence").alias("theirs"))
    folders = files.where("path is not null").select(_folder(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(named, "above").groupBy("folder").agg(
        F.max_by(F.struct("above", "theirs"), F.length("above")).alias("nearest"))
    kept = files.drop("text", "licence", "match", "inherited_from").withColumn("of_folder", _folder(F.col("path")))
    return kept.join(own, F.col("path") == F.col("own_path"), "left").join(
        nearest, F.col("of_folder") == F.col("folder"), "left").withColumns({
            "inherited_from": F.when(F.col("licence").isNull(), F.col("nearest.above")),
            "licence": F.coalesce("licence", "nearest.theirs")}).drop("own_path", "of_folder", "folder", "nearest")
