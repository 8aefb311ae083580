"""Daily totals per topic that any dashboard range is summed from, kept current as data arrives.

Every arrival stores what it changes in the totals, not the totals themselves: the difference
between what its posts, and the posts that its comments are on, add up to with and without it.
A late comment so corrects the row of its post's date, and the totals are the sum of all
changes. An arrival writes only folders under its own name and reads only those before
it, so repeating it changes nothing. Posts and comment counts are looked up by the ids it names.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadworks.functions.dates import date_of
from threadworks.operators.loads import read_stored
from threadworks.session import cut_lineage

MEASURES = ("posts", "upvotes", "reported_comments", "stored_comments", "answered_posts", "first_comment_delay_s")


def _table(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in (*fields, ("arrival", T.DateType()))])


_TEXT, _LONG, _TIME = T.StringType(), T.LongType(), T.TimestampType()
POSTS = _table(("post_id", _TEXT), ("created_at", _TIME), ("category", _TEXT), ("upvotes", _LONG), ("num_comments", _LONG))
COMMENTED = _table(("post_id", _TEXT), ("comments", _LONG), ("first_at", _TIME))
CHANGES = _table(
    ("post_date", T.DateType()), ("category", _TEXT), *((m, T.DoubleType() if m == "first_comment_delay_s" else _LONG) for m in MEASURES)
)

ROLLUPS_SQL = """
WITH c AS (SELECT post_id, count(*) AS n, min(created_at) AS first_at FROM comments GROUP BY post_id)
SELECT CAST(timezone('UTC', p.created_at) AS DATE) AS post_date, category, count(*) AS posts,
       CAST(sum(upvotes) AS BIGINT) AS upvotes, CAST(sum(num_comments) AS BIGINT) AS reported_comments,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS stored_comments, count(n) AS answered_posts,
       coalesce(sum(epoch(first_at) - epoch(p.created_at)), 0) AS first_comment_delay_s
FROM posts p LEFT JOIN c USING (post_id) GROUP BY 1, 2
"""


class DashboardRollups:
    """The stored totals under ``root``; arrivals come in ascending order and one at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.posts, self.commented, self.changes = (f"{root.rstrip('/')}/{name}" for name in ("posts", "commented", "changes"))

    def _stored(self, path: str, schema: T.StructType) -> DataFrame:
        rows = read_stored(self.spark, path, schema)
        return self.spark.createDataFrame([], schema) if rows is None else rows

    def refresh(self, posts: DataFrame, comments: DataFrame, arrival: date) -> None:
        """Bring posts and comments into the totals. ``arrival`` names the batch, by its first date.

        A post that is already stored is left out. Comments are counted as they come: the same
        comment in two different arrivals counts twice.
        """
        def store(rows: DataFrame, path: str) -> DataFrame:
            rows.write.mode("overwrite").parquet(f"{path}/arrival={arrival.isoformat()}")
            return self.spark.read.schema(rows.schema).parquet(f"{path}/arrival={arrival.isoformat()}")

        earlier = F.col("arrival") < F.lit(arrival)
        old_posts = self._stored(self.posts, POSTS).where(earlier).drop("arrival")
        old_commented = self._stored(self.commented, COMMENTED).where(earlier).drop("arrival")
        new_posts = posts.select(*old_posts.columns).dropDuplicates(["post_id"]).join(old_posts.select("post_id"), "post_id", "left_anti")
        new_posts = store(new_posts, self.posts)
        counts = comments.groupBy("post_id").agg(F.count("*").alias("comments"), F.min("created_at").alias("first_at"))
        counts = store(counts.where("post_id IS NOT NULL"), self.commented)

        # One row per post of the arrival and per stored post with a new comment, with its comments before and now.
        touched = cut_lineage(new_posts.select("post_id").union(counts.select("post_id")).distinct())
        known = old_posts.join(touched, "post_id", "left_semi").withColumn("is_new", F.lit(False))
        known = known.unionByName(new_posts.withColumn("is_new", F.lit(True)))
        before = old_commented.join(touched, "post_id", "left_semi").groupBy("post_id").agg(
            F.sum("comments").alias("n_before"), F.min("first_at").alias("first_before")
        )
        rows = known.join(before, "post_id", "left").join(counts, "post_id", "left")
        n_before, n_new = F.coalesce("n_before", F.lit(0)), F.coalesce("comments", F.lit(0))
        delay = lambda first: F.coalesce(first.cast("double") - F.col("created_at").cast("double"), F.lit(0.0))
        with_it = [F.lit(1), F.col("upvotes"), F.col("num_comments"), n_before + n_new, (n_before + n_new > 0).cast("int"), delay(F.least("first_before", "first_at"))]
        without = [F.lit(1), F.col("upvotes"), F.col("num_comments"), n_before, (n_before > 0).cast("int"), delay(F.col("first_before"))]
        change = [
            F.sum(F.when(F.col("is_new"), a).otherwise(a - b)).cast(CHANGES[m].dataType).alias(m)
            for m, a, b in zip(MEASURES, with_it, without, strict=True)
        ]
        store(rows.groupBy(date_of("created_at").alias("post_date"), "category").agg(*change), self.changes)

    def totals(self) -> DataFrame:
        """One row per post date and category, a missing category being one of its own."""
        sums = [F.sum(m).alias(m) for m in MEASURES]
        return self._stored(self.changes, CHANGES).groupBy("post_date", "category").agg(*sums)


def range_metrics(totals: DataFrame, start, end) -> DataFrame:
    """Posts, mean upvotes, comments per post (reported and stored) and mean delay to the first comment of a date range."""
    rows = totals.where(F.col("post_date").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))
    sums = rows.agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES])
    per = lambda measure, base: F.try_divide(F.col(measure).cast("double"), F.col(base).cast("double"))
    return sums.select(
        "posts", per("upvotes", "posts").alias("avg_upvotes"), per("reported_comments", "posts").alias("reported_ratio"),
        per("stored_comments", "posts").alias("stored_ratio"), "answered_posts", per("first_comment_delay_s", "answered_posts").alias("avg_delay_s"),
    )


def range_topics(totals: DataFrame, start, end) -> DataFrame:
    """(category, posts) of a date range, most posts first."""
    rows = totals.where(F.col("post_date").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")) & F.col("category").isNotNull())
    return rows.groupBy("category").agg(F.sum("posts").alias("posts")).orderBy(F.desc("posts"), "category")
