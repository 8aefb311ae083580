"""The seven dashboard metrics over a selected, inclusive range of UTC dates.

They are taken over base rows, never as averages of daily averages. Every range filter
is a plain timestamp range on ``created_at``, so it reaches the Parquet scan as pushed
filters (and row-group pruning). Results are one row, or one row per date or rank, so
only small aggregates travel after the first partial aggregation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadworks.functions.dates import as_date, date_of, known_author, seconds_between, ts_in_range


def _posts_in(posts: DataFrame, start, end) -> DataFrame:
    return posts.where(ts_in_range("created_at", start, end))


def _combine(*rows: DataFrame) -> DataFrame:
    """Merge single-row results that each fill some columns into one row, without a join."""
    cols: list[str] = []
    types = {}
    for r in rows:
        for f in r.schema.fields:
            if f.name not in types:
                cols.append(f.name)
                types[f.name] = f.dataType
    filled = [
        r.select(*[(F.col(c) if c in r.columns else F.lit(None).cast(types[c])).alias(c) for c in cols])
        for r in rows
    ]
    merged = filled[0]
    for r in filled[1:]:
        merged = merged.unionByName(r)
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def total_posts(posts: DataFrame, start, end) -> DataFrame:
    """Posts created in the range; 0 when none (including an empty range)."""
    return _posts_in(posts, start, end).agg(F.count(F.lit(1)).alias("posts"))


def date_range(spark: SparkSession, start, end, name: str = "post_date") -> DataFrame:
    """One row per date from ``start`` to ``end``; no rows when ``end`` is before ``start``."""
    s, e = as_date(start), as_date(end)
    if e < s:
        return spark.range(0).select(F.lit(s).alias(name))
    return spark.range(1).select(F.explode(F.sequence(F.lit(s), F.lit(e))).alias(name))


def post_frequency(posts: DataFrame, start, end) -> DataFrame:
    """Posts created on each date of the range, 0 on dates without posts."""
    counts = (
        _posts_in(posts, start, end)
        .groupBy(date_of("created_at").alias("post_date"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    days = date_range(posts.sparkSession, start, end)
    return days.join(counts, "post_date", "left").select(
        "post_date", F.coalesce("posts", F.lit(0).cast("long")).alias("posts")
    )


def upvotes_per_post(posts: DataFrame, start, end) -> DataFrame:
    """Number of posts in the range and their mean upvotes (null when none)."""
    return _posts_in(posts, start, end).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("upvotes").alias("avg_upvotes")
    )


def most_common_topics(posts: DataFrame, start, end, k: int = 5) -> DataFrame:
    """The ``k`` categories with most posts in the range, ranked; ties broken by category."""
    counts = (
        _posts_in(posts, start, end)
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    w = Window.orderBy(F.desc("posts"), F.asc("category"))
    return _top_k(counts, w, k).select("rank", "category", "posts")


def _top_k(counts: DataFrame, w: Window, k: int) -> DataFrame:
    # A global window over a top-k filter: Catalyst plans it as a per-partition limit
    # followed by one small final sort of at most k rows per partition.
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def comment_to_post_ratio(posts: DataFrame, comments: DataFrame, start, end) -> DataFrame:
    """Reported and stored comments per post over posts created in the range."""
    p = _posts_in(posts, start, end).select("post_id", "num_comments")
    stored = comments.select("post_id").join(p.select("post_id"), "post_id", "left_semi")
    rows = p.select(F.lit(1).alias("is_post"), "num_comments").unionByName(
        stored.select(F.lit(0).alias("is_post"), F.lit(None).cast("long").alias("num_comments"))
    )
    return rows.agg(
        F.sum("is_post").alias("posts"),
        F.sum("num_comments").alias("reported"),
        F.sum(1 - F.col("is_post")).alias("stored"),
    ).select(
        F.coalesce("posts", F.lit(0).cast("long")).alias("posts"),
        F.try_divide(F.col("reported").cast("double"), F.col("posts")).alias("reported_ratio"),
        F.try_divide(F.coalesce("stored", F.lit(0)).cast("double"), F.col("posts")).alias("stored_ratio"),
    )


def top_answerers(comments: DataFrame, authors: DataFrame, start, end, k: int = 5) -> DataFrame:
    """The ``k`` known authors with most comments in the range, with user names; ties by id."""
    counts = (
        comments.where(ts_in_range("created_at", start, end) & known_author("author_id"))
        .groupBy("author_id")
        .agg(F.count(F.lit(1)).alias("comments"))
    )
    w = Window.orderBy(F.desc("comments"), F.asc("author_id"))
    top = _top_k(counts, w, k)
    # The top list has at most k rows, so it is the side that is broadcast: first to cut
    # the authors table down to those ids, then to attach the names.
    names = (
        authors.select("author_id", "username")
        .join(F.broadcast(top.select("author_id")), "author_id", "left_semi")
        .groupBy("author_id")
        .agg(F.first("username", ignorenulls=True).alias("username"))
    )
    return (
        top.join(F.broadcast(names), "author_id", "left")
        .select("rank", "author_id", "username", "comments")
    )


def time_to_first_comment(posts: DataFrame, comments: DataFrame, start, end) -> DataFrame:
    """Unweighted mean delay to the first comment over answered posts created in the range."""
    p = _posts_in(posts, start, end).select("post_id", "created_at")
    first = (
        comments.select("post_id", "created_at")
        .join(p.select("post_id"), "post_id", "left_semi")
        .groupBy("post_id")
        .agg(F.min("created_at").alias("first_at"))
    )
    return (
        p.join(first, "post_id")
        .agg(
            F.count(F.lit(1)).alias("answered_posts"),
            F.avg(seconds_between("created_at", "first_at").cast("double")).alias("avg_delay_s"),
        )
    )


def dashboard_summary(posts: DataFrame, comments: DataFrame, authors: DataFrame, start, end, k: int = 5) -> DataFrame:
    """All seven dashboard metrics for one date range, in one row."""
    post_metrics = _posts_in(posts, start, end).agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.count_distinct(date_of("created_at")).alias("active_days"),
        F.avg("upvotes").alias("avg_upvotes"),
        F.try_divide(F.sum("num_comments").cast("double"), F.count(F.lit(1))).alias("comment_to_post_ratio"),
    )
    topics = most_common_topics(posts, start, end, k).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "category"))), lambda x: x["category"]).alias("top_topics")
    )
    answerers = top_answerers(comments, authors, start, end, k).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "author_id"))), lambda x: x["author_id"]).alias("top_answerers")
    )
    return _combine(
        post_metrics,
        topics,
        answerers,
        time_to_first_comment(posts, comments, start, end).select(F.col("avg_delay_s").alias("avg_time_to_first_comment_s")),
    ).select(
        "total_posts", "active_days", "avg_upvotes", "top_topics", "comment_to_post_ratio",
        "top_answerers", "avg_time_to_first_comment_s",
    )


def _sql_range(start, end) -> str:
    s, e = as_date(start), as_date(end) + _dt.timedelta(days=1)
    return f"created_at >= TIMESTAMPTZ '{s} 00:00:00+00' AND created_at < TIMESTAMPTZ '{e} 00:00:00+00'"


def total_posts_sql(start, end) -> str:
    return f"SELECT COUNT(*) AS posts FROM posts WHERE {_sql_range(start, end)}"


def post_frequency_sql(start, end) -> str:
    return f"""
SELECT CAST(d.post_date AS DATE) AS post_date, COALESCE(c.posts, 0) AS posts
FROM (SELECT unnest(generate_series(DATE '{as_date(start)}', DATE '{as_date(end)}', INTERVAL 1 DAY)) AS post_date) d
LEFT JOIN (SELECT CAST(timezone('UTC', created_at) AS DATE) AS post_date, COUNT(*) AS posts
           FROM posts WHERE {_sql_range(start, end)} GROUP BY 1) c
ON CAST(d.post_date AS DATE) = c.post_date
"""


def upvotes_per_post_sql(start, end) -> str:
    return f"SELECT COUNT(*) AS posts, AVG(upvotes) AS avg_upvotes FROM posts WHERE {_sql_range(start, end)}"


def most_common_topics_sql(start, end, k: int = 5) -> str:
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY posts DESC, category COLLATE "binary" ASC) AS INTEGER) AS rank, category, posts
FROM (SELECT category, COUNT(*) AS posts FROM posts
      WHERE {_sql_range(start, end)} AND category IS NOT NULL GROUP BY category) c
QUALIFY rank <= {k}
"""


def comment_to_post_ratio_sql(start, end) -> str:
    return f"""
WITH p AS (SELECT post_id, num_comments FROM posts WHERE {_sql_range(start, end)})
SELECT (SELECT COUNT(*) FROM p) AS posts,
       (SELECT SUM(num_comments) FROM p) / NULLIF((SELECT COUNT(*) FROM p), 0) AS reported_ratio,
       (SELECT COUNT(*) FROM comments WHERE post_id IN (SELECT post_id FROM p))
         / NULLIF((SELECT COUNT(*) FROM p), 0) AS stored_ratio
"""


def top_answerers_sql(start, end, k: int = 5) -> str:
    return f"""
WITH c AS (SELECT author_id, COUNT(*) AS comments FROM comments
           WHERE {_sql_range(start, end)} AND author_id <> 'Unknown' GROUP BY author_id),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY comments DESC, author_id ASC) AS INTEGER) AS rank, author_id, comments
      FROM c QUALIFY rank <= {k})
SELECT r.rank, r.author_id, (SELECT ANY_VALUE(username) FROM authors a WHERE a.author_id = r.author_id) AS username,
       r.comments
FROM r
"""


def time_to_first_comment_sql(start, end) -> str:
    return f"""
WITH p AS (SELECT post_id, created_at FROM posts WHERE {_sql_range(start, end)}),
f AS (SELECT post_id, MIN(created_at) AS first_at FROM comments GROUP BY post_id)
SELECT COUNT(*) AS answered_posts, AVG(epoch(f.first_at) - epoch(p.created_at)) AS avg_delay_s
FROM p JOIN f ON p.post_id = f.post_id
"""
