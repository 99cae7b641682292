"""URL filtering by rules and by path templates learned per host."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.frames import hold, read

#: Host and path prefix, and what to do with the urls below it.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z in lower case, and the path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits the host or a domain above it and the start of the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, prefix = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + prefix))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _known_shape(path: Column) -> Column:
    """Path segments, with those that hold a digit replaced by ``*`` and their file ending."""
    return F.transform(F.split(path, "/"), lambda s: F.when(
        s.rlike("[0-9]"), F.concat(F.lit("*"), F.regexp_extract(s, r"(\.[A-Za-z]+)$", 1))).otherwise(s))


def path_templates(urls: DataFrame, children: int, share: float, least: int) -> DataFrame:
    """``host, shape, template, good, bad, pages``: the template of every path shape of every host.

    ``shape`` is the path with numbered segments replaced.  A further segment becomes
    ``*`` where its parent has over ``children`` different ones and this one holds
    less than ``share`` of the parent's pages: it names an item, not a section.
    Segments whose pages are all labelled stay as they are if their parent has fewer
    than ``least`` of them: a few exceptions say nothing about the others.
    """
    shapes = hold(urls.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count_if(F.col("verdict") == "allow").alias("good"),
        F.count_if(F.col("verdict") == "block").alias("bad")))
    nodes = shapes.select("host", "shape", "pages", (F.col("good") + F.col("bad")).alias("labelled"), F.posexplode("shape").alias("depth", "segment")).withColumn(
        "parent", F.xxhash64(F.slice("shape", F.lit(1), F.col("depth"))))
    counted = nodes.groupBy("host", "depth", "parent", "segment").agg(
        F.sum("pages").alias("n"), (F.sum("labelled") == F.sum("pages")).alias("decided"))
    parents = counted.groupBy("host", "depth", "parent").agg(
        F.count("*").alias("kinds"), F.sum("n").alias("all"), F.count_if("decided").alias("all_decided"))
    items = counted.join(parents, ["host", "depth", "parent"]).where(
        (F.col("kinds") > children) & (F.col("n") < share * F.col("all")) & (F.col("segment") != "")
        & (~F.col("decided") | (F.col("all_decided") >= least))).select(
        "host", "depth", "parent", "segment", F.lit("*").alias("star"))
    general = nodes.join(items, ["host", "depth", "parent", "segment"], "left").groupBy("host", "shape").agg(
        F.array_sort(F.collect_list(F.struct("depth", F.coalesce("star", "segment").alias("segment")))).alias("path"))
    return shapes.join(general.select("host", "shape", F.col("path.segment").alias("template")), ["host", "shape"])


def template_purity(templates: DataFrame, least: int, apart: float, weight: float) -> DataFrame:
    """``host, template, purity``: the smoothed share of blocked pages among the labelled ones.

    Sections of one host that hold the same kind of pages are pooled if each has
    ``least`` labelled pages and its blocked share is within ``apart`` standard
    errors of the pooled one.  A template without labels takes those of the same
    template on other hosts if at least ``least`` hosts have some and it names a
    section.  The share is smoothed towards one half by ``weight`` pages, so a template
    without any labels is neither good nor bad.
    """
    branches = templates.groupBy("host", "template").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).withColumn(
        "labelled", F.col("good") + F.col("bad")).withColumn("kind", F.slice("template", 3, F.size("template")))
    group = Window.partitionBy("host", "kind")
    enough = F.col("labelled") >= least
    pooled = branches.withColumns({
        "all_bad": F.sum(F.when(enough, F.col("bad"))).over(group),
        "all_labelled": F.sum(F.when(enough, F.col("labelled"))).over(group)})
    mean = F.col("all_bad") / F.col("all_labelled")
    error = F.sqrt(mean * (1 - mean) / F.col("labelled"))
    similar = F.coalesce(enough & (F.abs(F.col("bad") / F.col("labelled") - mean) <= apart * error), F.lit(False))
    bad = F.when(similar, F.col("all_bad")).otherwise(F.col("bad"))
    labelled = F.when(similar, F.col("all_labelled")).otherwise(F.col("labelled"))
    names_section = F.exists("template", lambda s: (s != "") & ~F.startswith(s, F.lit("*")))
    elsewhere = branches.where((F.col("labelled") > 0) & names_section).groupBy("template").agg(
        F.sum("bad").alias("bad_elsewhere"), F.sum("labelled").alias("labelled_elsewhere"), F.count("*").alias("hosts")).where(
        F.col("hosts") >= least).drop("hosts")
    own = pooled.select("host", "template", bad.alias("bad"), labelled.alias("labelled")).join(elsewhere, "template", "left")
    found = lambda name: F.when(F.col("labelled") == 0, F.coalesce(f"{name}_elsewhere", F.lit(0))).otherwise(F.col(name))
    return own.select("host", "template", ((found("bad") + weight / 2) / (found("labelled") + weight)).alias("purity"))


def filter_urls(pages: DataFrame, rules: dict[str, str] | None = None, children: int = 50, share: float = 0.02,
                least: int = 5, apart: float = 2.0, weight: float = 4.0, reject: float = 0.8) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` for every page's url.

    The longest rule that fits decides.  The urls that rules decide are the labelled
    examples for the others: per host, paths are generalised to templates, sections
    with similar shares of blocked pages are pooled, templates without examples take
    those of other hosts, and a template is blocked when its smoothed blocked share
    reaches ``reject``.  Null urls and those without
    ``://`` have an empty host and path, form a template of their own, and are
    allowed unless labelled pages say otherwise.  Each row keeps its result row, also
    where urls or page ids repeat.

    Counts are combined per host and path shape before anything is joined, so a host
    with a third of all pages costs no more than its number of shapes.
    """
    rules = RULES if rules is None else rules
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumns({
        "rule": matching_rule(F.col("host"), F.col("path"), rules), "shape": _known_shape(F.col("path"))})
    verdict = F.lit(None).cast("string")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(decision)).otherwise(verdict)
    urls = urls.withColumn("verdict", verdict)
    templates = path_templates(urls, children, share, least)
    judged = templates.select("host", "shape", "template").join(
        template_purity(templates, least, apart, weight), ["host", "template"])
    return urls.join(judged, ["host", "shape"]).select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("purity") >= reject, "block").otherwise("allow")).alias("verdict"),
        F.array_join("template", "/").alias("template"), "purity")


def filtered_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts for the urls of the ``pages`` table under ``root``."""
    return filter_urls(read(spark, root, "pages"))
