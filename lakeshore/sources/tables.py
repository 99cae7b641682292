"""Reading the lake's Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table (a file or a folder of parts) under ``root``."""
    return spark.read.parquet(table_path(root, name))


def scan_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """A multi-file Parquet table under one or more paths."""
    return spark.read.parquet(*paths)
