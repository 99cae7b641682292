"""Raw-zone landing and the trusted feed table for the film API extracts.

Each landed document is one row (``path``, ``landed_at``, ``body``).  A body is
parsed once, into a variant, from which each dataset's films are taken with a
declared type: one scan, no schema inference pass, and a malformed, partial or
error document simply yields no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.session import is_local, local_path, work_path
from lakeshore.sources.files import scan_route_by_file
from lakeshore.sources.sinks import sink_parquet
from lakeshore.sources.tables import read_table

# The six datasets the extract publishes.
KNOWN_DATASETS = ("atores_terror_moderno", "mestres_suspense", "protagonista_feminina",
                  "terror_classificacao", "adaptacoes_literarias", "terror_psicologico_misterio")

# Cohort keys inside each cohort-shaped dataset.
COHORT_KEYS = {
    "protagonista_feminina": ("anos_80", "anos_2020"),
    "terror_classificacao": ("terror_pg13", "terror_r"),
    "adaptacoes_literarias": ("adaptacoes", "originais"),
    "terror_psicologico_misterio": ("terror_psicologico", "terror_psicologico_misterio"),
}

FILM_ENTRY = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("release_date", T.StringType()), T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()), T.StructField("budget", T.LongType()),
    T.StructField("revenue", T.LongType()),
])
FILMS = f"array<{FILM_ENTRY.simpleString()}>"

# Where person-shaped datasets have the person's name and films.
PERSON_KEYS = {"atores_terror_moderno": ("ator", "filmografia_terror"),
               "mestres_suspense": ("diretor", "filmografia_suspense_misterio")}

FEED_COLUMNS = ["path", "dataset", "label", "person", "person_id", "filme_id", "filme_titulo",
                "filme_data_lancamento", "filme_nota_media", "filme_votos", "filme_orcamento",
                "filme_receita"]


def file_name_of(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def dataset_of(file_name: F.Column) -> F.Column:
    """The file name up to its last ``_``."""
    return F.regexp_extract(file_name, r"^(.*)_[^_]*$", 1)


def with_dataset(docs: DataFrame) -> DataFrame:
    return docs.withColumn("file_name", file_name_of(F.col("path"))).withColumn(
        "dataset", dataset_of(F.col("file_name")))


def land_raw_zone(docs: DataFrame) -> DataFrame:
    """Landing plan: where each known document goes, its body unchanged."""
    named = with_dataset(docs).filter(F.col("dataset").isin(*KNOWN_DATASETS))
    landed_date = F.to_date(F.col("landed_at"))
    return named.select(
        "path", "dataset", "file_name", landed_date.alias("landed_date"),
        F.concat(F.lit("Raw/TMDB/JSON/"), F.col("dataset"), F.lit("/"),
                 F.date_format(landed_date, "yyyy/MM/dd"), F.lit("/"), F.col("file_name"))
        .alias("target_path"),
        "body", F.length("body").cast("int").alias("n_chars"))


def write_landed_files(landing: DataFrame, root: str) -> None:
    """Write each body, byte for byte, as one file at ``root/target_path``.

    Every task opens the target file system itself (local, HDFS or object
    store through Arrow) and overwrites the same names on a rerun or a retried
    task, so landing is idempotent.
    """
    base = root.rstrip("/")

    def write_partition(rows):
        from pyarrow import fs
        if is_local(base):
            filesystem, prefix = fs.LocalFileSystem(), local_path(base)
        else:
            filesystem, prefix = fs.FileSystem.from_uri(base)
        for row in rows:
            target = f"{prefix}/{row.target_path}"
            filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
            with filesystem.open_output_stream(target) as out:
                out.write(row.body.encode("utf-8"))

    landing.select("target_path", "body").foreachPartition(write_partition)


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Read landed JSON files back whole: one row per file with its path and text."""
    return (spark.read.text(root, wholetext=True, recursiveFileLookup=True).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")))


def duplicate_landings(docs: DataFrame) -> DataFrame:
    """Extract bodies landed more than once: digest, copies, first and last landing."""
    digests = docs.select("path", "landed_at", F.sha1(F.col("body").cast("binary")).alias("sha1"))
    return digests.groupBy("sha1").agg(
        F.count(F.lit(1)).alias("copias"),
        F.min_by("path", F.struct("landed_at", "path")).alias("primeiro_path"),
        F.max_by("path", F.struct("landed_at", "path")).alias("ultimo_path")).filter(F.col("copias") > 1)


def late_landings(docs: DataFrame) -> DataFrame:
    """Extracts that landed on a later day than the date folder they were filed under."""
    folder = F.to_date(F.regexp_extract("path", r"/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$", 1), "yyyy/MM/dd")
    dated = docs.select("path", folder.alias("data_pasta"), F.to_date("landed_at").alias("data_chegada"))
    return dated.filter(F.col("data_chegada") > F.col("data_pasta")).withColumn(
        "dias_atraso", F.datediff("data_chegada", "data_pasta"))


def is_json(body: F.Column) -> F.Column:
    """Whether a text as a whole is one JSON value.

    Spark's JSON functions ignore what follows the first value.  As an element of an
    array, the text has to leave that array open for the elements after it.
    """
    length = lambda rest: F.json_array_length(F.concat(F.lit("["), body, F.lit(rest)))
    return F.coalesce((length("]") == 1) & (length(",0]") == 2), F.lit(False))


def _has_error() -> F.Column:
    return F.coalesce(F.array_contains(F.json_object_keys("body"), "erro"), F.lit(False))


def feed_quarantine(docs: DataFrame) -> DataFrame:
    """Documents that give no trusted rows, with the reason (``motivo``) and their unchanged body."""
    used = flatten_feeds(docs).select("path").distinct()
    known = F.coalesce(F.col("dataset").isin(*KNOWN_DATASETS), F.lit(False))
    reason = (F.when(~known, "dataset desconhecido").when(~is_json(F.col("body")), "json inválido")
              .when(_has_error(), "erro").otherwise("vazio"))
    return with_dataset(docs).join(used, "path", "left_anti").withColumn("motivo", reason).select(
        "path", "dataset", "landed_at", "motivo",
        F.when(F.col("motivo") == "erro", F.get_json_object("body", "$.erro")).alias("mensagem"), "body")


def _entry_cols(entry: F.Column) -> list[F.Column]:
    return [entry["id"].alias("filme_id"), entry["title"].alias("filme_titulo"),
            entry["release_date"].alias("filme_data_lancamento"),
            entry["vote_average"].alias("filme_nota_media"), entry["vote_count"].alias("filme_votos"),
            entry["budget"].alias("filme_orcamento"), entry["revenue"].alias("filme_receita")]


def _film_groups(dataset: str) -> F.Column:
    """``label, person, person_id, filmes`` of one document of a dataset."""
    def group(label, person, person_id, films):
        return F.struct(label.cast("string").alias("label"), person.cast("string").alias("person"),
                        person_id.cast("long").alias("person_id"), films.alias("filmes"))

    if dataset in PERSON_KEYS:
        name, films = PERSON_KEYS[dataset]
        people = F.try_variant_get("doc", "$[0]", f"array<struct<{name}:string,id:bigint,{films}:{FILMS}>>")
        return F.transform(people, lambda p: group(F.lit(None), p[name], p["id"], p[films]))
    return F.array(*[group(F.lit(key), F.lit(None), F.lit(None), F.try_variant_get("doc", f"$[0].{key}.filmes", FILMS))
                     for key in COHORT_KEYS[dataset]])


def flatten_feeds(docs: DataFrame, keep: list[str] = ()) -> DataFrame:
    """One row per film entry per document, for all six dataset shapes."""
    carry = ["path", "dataset", *keep]
    # The parser ignores what follows the first value, so the body is parsed as the first of two elements,
    # the second being its length.  Exploding an array of one keeps Spark from parsing anew for each use.
    size = F.length("body")
    parsed = with_dataset(docs).filter(F.col("dataset").isin(*KNOWN_DATASETS)).select(
        *carry, size.alias("__size"), F.explode(F.array(F.try_parse_json(F.concat(
            F.lit("["), "body", F.lit(","), size.cast("string"), F.lit("]"))))).alias("doc"))
    whole = (F.try_variant_get("doc", "$[1]", "int") == F.col("__size")) & F.try_variant_get("doc", "$[2]", "variant").isNull()
    usable = whole & F.try_variant_get("doc", "$[0].erro", "variant").isNull()
    groups = F.coalesce(*[F.when(usable & (F.col("dataset") == d), _film_groups(d)) for d in KNOWN_DATASETS])
    entries = parsed.select(*carry, F.inline(groups)).select(
        *carry, "label", "person", "person_id", F.explode("filmes").alias("e"))
    return entries.filter("e.id is not null").select(
        *carry, "label", "person", "person_id", *_entry_cols(F.col("e"))).select(*FEED_COLUMNS, *keep)


def routed_feeds(spark: SparkSession, raw_root: str) -> DataFrame:
    """The trusted feed rows of landed files, each dataset read with its own schema by file name.

    ``path`` is that of the file.  Files that are not valid JSON give no rows.
    """
    film = T.ArrayType(FILM_ENTRY)
    fields = [T.StructField("id", T.LongType())]
    fields += [T.StructField(c, t) for name, films in PERSON_KEYS.values() for c, t in ((name, T.StringType()), (films, film))]
    fields += [T.StructField(key, T.StructType([T.StructField("filmes", film)])) for keys in COHORT_KEYS.values() for key in keys]
    fields += [T.StructField("erro", T.StringType()), T.StructField("_corrupt_record", T.StringType())]
    routes = scan_route_by_file(spark, raw_root, {d: f"/{d}_" for d in KNOWN_DATASETS}, T.StructType(fields))
    parts = []
    for dataset, rows in routes.items():
        null = F.lit(None)
        if dataset in PERSON_KEYS:
            name, films = PERSON_KEYS[dataset]
            groups = [(null, F.col(name), F.col("id"), F.col(films))]
        else:
            groups = [(F.lit(key), null, null, F.col(f"{key}.filmes")) for key in COHORT_KEYS[dataset]]
        group = F.array(*[F.struct(label.cast("string").alias("label"), person.cast("string").alias("person"),
                                   person_id.cast("long").alias("person_id"), films.alias("filmes"))
                          for label, person, person_id, films in groups])
        parts.append(rows.filter("_corrupt_record is null and erro is null").select(
            F.col("file_path").alias("path"), F.lit(dataset).alias("dataset"), F.inline(group)))
    entries = reduce(DataFrame.unionByName, parts).select(
        "path", "dataset", "label", "person", "person_id", F.explode("filmes").alias("e"))
    return entries.filter("e.id is not null").select("*", *_entry_cols(F.col("e"))).select(*FEED_COLUMNS)


def trusted_feeds(docs: DataFrame) -> DataFrame:
    return flatten_feeds(docs)


def write_trusted_feeds(docs: DataFrame, trusted_root: str) -> str:
    """One trusted Parquet table per dataset, under the document's landing date.

    Partition overwrite is dynamic: a rerun replaces only the dates it lands.
    """
    rows = flatten_feeds(docs, keep=["landed_at"])
    dated = rows.withColumns({
        "year": F.year("landed_at"), "month": F.month("landed_at"), "day": F.dayofmonth("landed_at")
    }).drop("landed_at")
    path = f"{trusted_root.rstrip('/')}/tmdb"
    (dated.repartition("dataset", "year", "month", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("dataset", "year", "month", "day").parquet(path))
    return path


def feeds_of(feeds: DataFrame, *datasets: str) -> DataFrame:
    return feeds.filter(F.col("dataset").isin(*datasets))




# Jobs over a folder of tables ------------------------------------------------------------


def _docs(spark, root):
    return read_table(spark, root, "feed_documents")


def land_raw_zone_job(spark: SparkSession, root: str, raw_root: str | None = None) -> DataFrame:
    """Land every known document under the raw zone and return the landing rows."""
    landing = land_raw_zone(_docs(spark, root))
    write_landed_files(landing, raw_root or work_path(spark, "raw"))
    return landing


def duplicate_landings_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_landings(_docs(spark, root))


def late_landings_job(spark: SparkSession, root: str) -> DataFrame:
    return late_landings(_docs(spark, root))


def feed_quarantine_job(spark: SparkSession, root: str, quarantine_root: str | None = None) -> DataFrame:
    """Replace the quarantine table and return its rows without the bodies."""
    path = sink_parquet(feed_quarantine(_docs(spark, root)), quarantine_root or work_path(spark), "quarantine")
    return spark.read.parquet(path).drop("body")


def trusted_feeds_job(spark: SparkSession, root: str, trusted_root: str | None = None) -> DataFrame:
    """Write the trusted table per dataset and landing date, and return its rows."""
    docs = _docs(spark, root)
    path = write_trusted_feeds(docs, trusted_root or work_path(spark, "trusted"))
    return spark.read.schema(flatten_feeds(docs).schema).parquet(path).select(*FEED_COLUMNS)


def routed_feeds_job(spark: SparkSession, root: str, raw_root: str | None = None) -> DataFrame:
    """Land every known document as a file, then read the files back as trusted feed rows.

    ``path`` is the place of the file in the raw zone.
    """
    raw_root = raw_root or work_path(spark, "raw")
    write_landed_files(land_raw_zone(_docs(spark, root)), raw_root)
    return routed_feeds(spark, raw_root).withColumn("path", F.regexp_extract("path", r"(Raw/TMDB/JSON/.*)$", 1))


# Reference SQL (DuckDB dialect) over the raw table ------------------------------------

DUPLICATE_LANDINGS_SQL = """
SELECT sha1(body) AS sha1, count(*) AS copias, arg_min(path, (landed_at, path)) AS primeiro_path,
       arg_max(path, (landed_at, path)) AS ultimo_path
FROM feed_documents GROUP BY 1 HAVING count(*) > 1
"""

LATE_LANDINGS_SQL = """
SELECT path, data_pasta, data_chegada, datediff('day', data_pasta, data_chegada) AS dias_atraso
FROM (SELECT path, try_strptime(regexp_extract(path, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1),
                                '%Y/%m/%d')::DATE AS data_pasta,
             landed_at::DATE AS data_chegada
      FROM feed_documents)
WHERE data_chegada > data_pasta
"""
