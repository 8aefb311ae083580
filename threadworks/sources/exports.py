"""Reading the exported post listings and comment nodes with declared schemas.

Exports arrive as JSON lines (one post snapshot or comment fetch per line) or as
Parquet; either way the schema is declared, never inferred, so a malformed line
yields nulls in a permissive read instead of a changed schema. ``load_post_lines`` stores
such lines, and posts that lack an id or a time, as rejects with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadworks.operators.extract import reject_bad_posts
from threadworks.schemas import SOURCE_COMMENTS, SOURCE_POSTS
from threadworks.session import use_utc

REJECTED_LINES = T.StructType([T.StructField("reason", T.StringType()), T.StructField("raw_line", T.StringType()), *SOURCE_POSTS.fields])


def _read(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    use_utc(spark)
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.format(fmt).load(path)


def read_source_posts(spark: SparkSession, path: str, community: str | None = None, fmt: str = "json") -> DataFrame:
    """Post snapshots of the export at ``path``, optionally of one community (matched exactly)."""
    df = _read(spark, path, SOURCE_POSTS, fmt)
    return df if community is None else df.where(F.col("community") == F.lit(community))


def read_source_comments(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Comment fetches of the export at ``path``."""
    return _read(spark, path, SOURCE_COMMENTS, fmt)


def read_post_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The posts of a JSON-lines export that can be extracted, and all other lines as REJECTED_LINES.

    A line that is no JSON object is ``malformed`` and kept as it stands. A field of the wrong type
    is null and leaves the line's other fields as they are.
    """
    use_utc(spark)
    lines = spark.read.text(path)
    # Any object is a map of texts; a line that is cut off or holds another value gives none.
    is_object = F.from_json("value", "map<string,string>").isNotNull()
    parsed = lines.select("value", is_object.alias("is_object"), F.from_json("value", SOURCE_POSTS).alias("post"))
    good, bad = reject_bad_posts(parsed.where("is_object").select("post.*"))
    bad = bad.select(F.col("reject_reason").alias("reason"), F.lit(None).cast("string").alias("raw_line"), *SOURCE_POSTS.fieldNames())
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in SOURCE_POSTS.fields]
    malformed = parsed.where("NOT is_object").select(F.lit("malformed").alias("reason"), F.col("value").alias("raw_line"), *nothing)
    return good, bad.unionByName(malformed)


def load_post_lines(spark: SparkSession, path: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Store an export's posts under ``<out>/posts`` and its rejected lines under ``<out>/rejects``; returns both as stored."""
    stored = []
    for name, rows, schema in zip(("posts", "rejects"), read_post_lines(spark, path), (SOURCE_POSTS, REJECTED_LINES), strict=True):
        rows.write.mode("overwrite").parquet(f"{out}/{name}")
        stored.append(spark.read.schema(schema).parquet(f"{out}/{name}"))
    return tuple(stored)
