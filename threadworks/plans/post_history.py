"""Every version of a post that the day files bring, with the dates between which it held.

Landing keeps a post's first state; this table keeps all of them. Each arrival of day files
adds the versions that begin with it, in a folder of its own that a repeated run replaces. A
version ends where the post's next one begins, so adding one closes the latest without rewriting it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from threadworks.operators.loads import read_stored
from threadworks.schemas import STAGED_POSTS

STATE = ("title", "body", "category", "upvotes", "num_comments")
VERSIONS = T.StructType([*(STAGED_POSTS[c] for c in ("id", "ds", *STATE)), T.StructField("arrival", T.DateType())])

POST_HISTORY_SQL = """
WITH state AS (
    SELECT id, ds, struct_pack(title, body, category, upvotes, num_comments) AS s FROM staged_posts
    QUALIFY row_number() OVER (PARTITION BY id, ds ORDER BY row_num DESC) = 1
), compared AS (
    SELECT *, lag(ds) OVER w AS before, lag(s) OVER w AS old FROM state WINDOW w AS (PARTITION BY id ORDER BY ds)
), begun AS (
    SELECT * FROM compared WHERE before IS NULL OR s.title IS DISTINCT FROM old.title OR s.body IS DISTINCT FROM old.body
        OR s.category IS DISTINCT FROM old.category OR s.upvotes IS DISTINCT FROM old.upvotes OR s.num_comments IS DISTINCT FROM old.num_comments
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, ds AS valid_from, lead(ds) OVER w AS valid_to,
       s.title AS title, s.body AS body, s.category AS category, s.upvotes AS upvotes, s.num_comments AS num_comments
FROM begun WINDOW w AS (PARTITION BY id ORDER BY ds)
"""


def _versions(spark: SparkSession, path: str) -> DataFrame:
    rows = read_stored(spark, path, VERSIONS)
    return spark.createDataFrame([], VERSIONS) if rows is None else rows


def add_day_files(staged: DataFrame, path: str, arrival: date) -> None:
    """Add the versions that begin in ``staged``, the rows of one or more day files; ``arrival`` is their first date.

    Files come in ascending dates. Within a file a post's last row counts. Rows without an id are left out.
    """
    spark = staged.sparkSession
    last = staged.where("id IS NOT NULL").groupBy("id", "ds").agg(F.max(F.struct("row_num", *STATE)).alias("r"))
    found = last.select("id", "ds", F.struct(*[f"r.{c}" for c in STATE]).alias("state"), F.lit(True).alias("is_new"))
    stored = _versions(spark, path).where(F.col("arrival") < F.lit(arrival)).join(staged.select("id"), "id", "left_semi")
    latest = stored.groupBy("id").agg(F.max(F.struct("ds", *STATE)).alias("r"))
    latest = latest.select("id", "r.ds", F.struct(*[f"r.{c}" for c in STATE]).alias("state"), F.lit(False).alias("is_new"))
    in_order = Window.partitionBy("id").orderBy("ds")
    rows = found.unionByName(latest).withColumn("before", F.lag(F.struct("state")).over(in_order))
    begun = rows.where(F.col("is_new") & ~F.col("state").eqNullSafe(F.col("before")["state"]))
    begun.select("id", "ds", "state.*").write.mode("overwrite").parquet(f"{path.rstrip('/')}/arrival={arrival.isoformat()}")


def post_history(spark: SparkSession, path: str) -> DataFrame:
    """(id, version, valid_from, valid_to, state): one row per version; the latest has no ``valid_to``."""
    in_order = Window.partitionBy("id").orderBy("ds")
    return _versions(spark, path).select(
        "id", F.row_number().over(in_order).alias("version"), F.col("ds").alias("valid_from"), F.lead("ds").over(in_order).alias("valid_to"), *STATE
    )


def posts_on(history: DataFrame, day: date) -> DataFrame:
    """Every post as it was on a date; posts that came later are left out."""
    return history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.lit(day) < F.col("valid_to"))))
