"""Queries over the exported post snapshots (``source_posts``).

A post id can have several snapshots (later retrievals with moved scores) and verbatim
repeats. "Latest snapshot" is a ``max`` over a struct that leads with
``retrieved_utc``: an ordinary partial aggregate, so a post with many snapshots never
forms one large group the way a window over the id would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadworks.functions.dates import date_of, epoch_to_ts

SNAPSHOT_COLUMNS = (
    "id", "community", "title", "selftext", "link_flair_text", "author",
    "created_utc", "score", "num_comments", "url", "retrieved_utc",
)


TEXT_COLUMNS = ("title", "selftext", "url")


def latest_post_snapshots(source_posts: DataFrame, texts: tuple[str, ...] = TEXT_COLUMNS) -> DataFrame:
    """One row per post id: its snapshot with the largest ``retrieved_utc``, plus the snapshot count.

    ``texts`` names the text columns to carry along. They come last in the ordering, so rows
    chosen without them have the same other columns.
    """
    rest = [c for c in SNAPSHOT_COLUMNS if c not in ("id", "retrieved_utc", *TEXT_COLUMNS)]
    rest += texts
    return (
        source_posts.groupBy("id")
        .agg(F.max(F.struct("retrieved_utc", *rest)).alias("s"), F.count(F.lit(1)).alias("snapshots"))
        .select("id", "s.*", "snapshots")
        .select(*[c for c in SNAPSHOT_COLUMNS if c in texts or c not in TEXT_COLUMNS], "snapshots")
    )


def score_drift(source_posts: DataFrame) -> DataFrame:
    """For posts with two or more retrievals: score and reported count at the first and last one."""
    rows = source_posts.select(*SNAPSHOT_COLUMNS).distinct()
    return (
        rows.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.count_distinct("retrieved_utc").alias("retrievals"),
            F.min(F.struct("retrieved_utc", "score", "num_comments")).alias("first"),
            F.max(F.struct("retrieved_utc", "score", "num_comments")).alias("last"),
        )
        .where(F.col("retrievals") >= 2)
        .select(
            "id", "snapshots",
            F.col("first.score").alias("first_score"), F.col("last.score").alias("last_score"),
            F.col("first.num_comments").alias("first_num_comments"),
            F.col("last.num_comments").alias("last_num_comments"),
            ((F.col("last.retrieved_utc") - F.col("first.retrieved_utc")) / 3600.0).alias("hours"),
        )
    )


def newest_posts(source_posts: DataFrame, community: str, n: int = 50) -> DataFrame:
    """The ``n`` newest posts of one community as a newest-first listing shows them."""
    latest = latest_post_snapshots(source_posts.where(F.col("community") == F.lit(community)))
    w = Window.orderBy(F.desc("created_utc"), F.asc("id"))
    return (
        latest.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("rank", "id", "title", epoch_to_ts("created_utc").alias("created_at"), "score", "num_comments")
    )


def community_daily_summary(source_posts: DataFrame, flat_comments: DataFrame) -> DataFrame:
    """Per (community, UTC day): posts, their mean score, comments and distinct commenters.

    ``flat_comments`` is the resolved comment tree with ``root_post_id``, ``author_id``
    and ``created_utc``; each comment belongs to the community of its root post.
    """
    latest = latest_post_snapshots(source_posts, texts=()).select("id", "community", "created_utc", "score")
    post_events = latest.select(
        "community", date_of(epoch_to_ts("created_utc")).alias("day"),
        F.lit(1).alias("is_post"), "score", F.lit(None).cast("string").alias("author_id"),
    )
    comment_events = flat_comments.join(
        latest.select(F.col("id").alias("root_post_id"), "community"), "root_post_id"
    ).select(
        "community", date_of(epoch_to_ts("created_utc")).alias("day"),
        F.lit(0).alias("is_post"), F.lit(None).cast("long").alias("score"), "author_id",
    )
    return (
        post_events.unionByName(comment_events)
        .groupBy("community", "day")
        .agg(
            F.sum("is_post").cast("long").alias("posts"),
            F.avg("score").alias("mean_score"),
            F.sum(1 - F.col("is_post")).cast("long").alias("comments"),
            F.count_distinct("author_id").alias("distinct_commenters"),
        )
    )


LATEST_POST_SNAPSHOTS_CHECK_SQL = """
SELECT id, COUNT(*) AS snapshots, MAX(retrieved_utc) AS retrieved_utc FROM source_posts GROUP BY id
"""

SCORE_DRIFT_SQL = """
WITH r AS (SELECT DISTINCT * FROM source_posts),
g AS (SELECT id, COUNT(*) AS snapshots, COUNT(DISTINCT retrieved_utc) AS k,
             arg_min(score, retrieved_utc) AS first_score, arg_max(score, retrieved_utc) AS last_score,
             arg_min(num_comments, retrieved_utc) AS first_num_comments,
             arg_max(num_comments, retrieved_utc) AS last_num_comments,
             (MAX(retrieved_utc) - MIN(retrieved_utc)) / 3600.0 AS hours
      FROM r GROUP BY id)
SELECT id, snapshots, first_score, last_score, first_num_comments, last_num_comments, hours FROM g WHERE k >= 2
"""
