"""Readers for delimited text, plain text and multi-line JSON, and catalogue helpers.

Schemas are declared, never inferred, so a read is one pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators.rank import number_rows


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
             null_token: str | None = None, header: bool = True) -> DataFrame:
    """Every headered CSV file under ``path``; ``"`` quoting; optional null token."""
    reader = (spark.read.schema(schema).option("header", header).option("sep", sep)
              .option("quote", '"').option("escape", '"').option("recursiveFileLookup", True))
    if null_token is not None:
        reader = reader.option("nullValue", null_token)
    return reader.csv(path)


def scan_csv_encoded(spark: SparkSession, path: str, schema: T.StructType | None, sep: str = ";",
                     encoding: str = "ISO-8859-1") -> DataFrame:
    """A headered CSV in a legacy encoding (Latin-1 by default), header names decoded.

    Without a schema, columns keep the decoded header names, all as text.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


def scan_csv_headerless(spark: SparkSession, path: str, columns: Sequence[str], sep: str = ",",
                        comment: str | None = None) -> DataFrame:
    """A CSV without header: banner lines starting with ``comment`` are skipped and
    columns are named by position."""
    reader = spark.read.schema(text_schema(columns)).option("header", False).option("sep", sep)
    if comment:
        reader = reader.option("comment", comment)
    return reader.csv(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text."""
    return spark.read.text(path)


def scan_json_multiline(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Pretty-printed JSON files: a top-level array gives one row per element."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def scan_route_by_file(spark: SparkSession, path: str, routes: dict[str, str],
                       schema: T.StructType, fmt: str = "json") -> dict[str, DataFrame]:
    """Split the rows of all files under a folder by a substring of their path, kept as ``file_path``."""
    df = spark.read.schema(schema).format(fmt).option("multiLine", fmt == "json").option("recursiveFileLookup", True).load(path)
    tagged = df.withColumn("file_path", F.col("_metadata.file_path"))
    return {name: tagged.filter(F.col("file_path").contains(part)) for name, part in routes.items()}


def numbered_lines(spark: SparkSession, path: str, name: str = "line_no") -> DataFrame:
    """Lines of text files with their position, in file order (path, then offset).

    Lines are ordered by file, split start and position inside the split, then
    numbered with the distributed numbering operator, so no single task reads
    all lines.
    """
    lines = spark.read.text(path).select(
        F.col("value"), F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__seq"))
    numbered = number_rows(lines, [F.asc("__file"), F.asc("__block"), F.asc("__seq")], name, kind="long")
    return numbered.select(F.col(name).cast("long").alias(name), "value")


def split_overflow(line: Column, n_fields: int, sep: str = ",") -> list[Column]:
    """Fields of a delimited line whose first field may contain unquoted separators.

    When a line has more than ``n_fields`` fields, the last ``n_fields - 1``
    are the values and the leading ones, joined again by ``sep``, form the
    first field.  Every field is trimmed.
    """
    parts = F.split(line, sep.replace("|", "\\|").replace(".", "\\."), -1)
    size = F.size(parts)
    tail = n_fields - 1
    first = F.when(size > n_fields, F.array_join(F.slice(parts, 1, size - tail), sep)).otherwise(
        F.element_at(parts, 1))
    fields = [F.trim(first)]
    for i in range(tail):
        from_end = F.try_element_at(parts, F.lit(-(tail - i)).cast("int"))
        positional = F.try_element_at(parts, F.lit(i + 2).cast("int"))
        fields.append(F.trim(F.when(size >= n_fields, from_end).otherwise(positional)))
    return fields


def catalog_external_table(spark: SparkSession, database: str, table: str, ddl_columns: str,
                           path: str, sep: str = ",") -> DataFrame:
    """Create a database and an external headered-CSV table over ``path``; return it."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
    spark.sql(f"CREATE TABLE {database}.{table} ({ddl_columns}) USING csv "
              f"OPTIONS (header 'true', sep '{sep}') LOCATION '{path}'")
    return spark.table(f"{database}.{table}")


def catalog_register_folder(spark: SparkSession, database: str, table: str, path: str,
                            fmt: str = "parquet") -> DataFrame:
    """Make written files queryable by name, discovering ``key=value`` partitions.

    A table of that name is replaced; its files stay.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
    spark.catalog.createTable(f"{database}.{table}", path=path, source=fmt)
    if any(column.isPartition for column in spark.catalog.listColumns(f"{database}.{table}")):
        spark.catalog.recoverPartitions(f"{database}.{table}")
    return spark.table(f"{database}.{table}")


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as a temporary view and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
