"""Reading the forum tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadworks.session import use_utc

FORUM_TABLES = ("source_posts", "source_comments", "staged_posts", "posts", "comments", "authors")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of ``root``; Parquet carries its own schema, so nothing is inferred."""
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
