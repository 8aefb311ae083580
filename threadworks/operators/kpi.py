"""The daily KPI row of the forum dashboard, with the KPI query's join semantics kept exactly.

For UTC date ``d``: ``P`` = posts created on ``d``; ``T`` = known authors whose comments
dated ``d`` (on any post) rank at most 5, ties sharing a rank. The KPI query joins
posts to category counts, day totals, first-comment times, all comments and ``T``; the
inner joins leave one *surviving row* per (post in ``P`` with a category, comment on it,
of any date, by an author in ``T``). Four measures are taken over those rows, so they are
filtered and re-weighted by them; a date without surviving rows gets no KPI row at all.

Here the fan-out is never materialised. Comments are pre-aggregated to one row per
(post, author) with a count and an earliest time, joined once to the posts, and each
post gets a weight ``w(p)`` = its comments by authors in ``T`` of the post's date. The
weighted mean ``sum(w * delay) / sum(w)`` equals the mean over the fanned-out rows.
Post and comment bodies never enter a join (column pruning keeps them out of the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadworks.functions.dates import as_date, date_of, int_div, seconds_between, ts_in_range
from threadworks.operators.daily import category_daily_counts, daily_post_totals, top_commenters_daily
from threadworks.schemas import KPI_COLUMNS


def _sorted_map(key: str, value: str):
    """Map of the collected (key, value) entries, keys ascending; entries are unique per group."""
    return F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(key), F.col(value)))))


def kpi_daily(
    posts: DataFrame,
    comments: DataFrame,
    ds=None,
    top_k: int = 5,
    dates=None,
    as_loaded_daily: bool = False,
    rank_comments: DataFrame | None = None,
) -> DataFrame:
    """KPI rows for every date (``ds=None``), for the single UTC date ``ds``, or for a list of ``dates``.

    ``rank_comments`` may supply the comments used for ranking authors when the caller
    can read them more cheaply (a date-partitioned table read with partition pruning);
    by default it is ``comments``.

    ``as_loaded_daily`` gives each date's row as a daily load computes it right after
    that date's posts were loaded: the ranking of date ``d`` then only sees comments on
    posts created on or before ``d`` (later posts, and their comments, were not loaded yet).

    Columns: kpi_date, total_posts, avg_upvotes_per_post, most_common_topics,
    comment_to_post_ratio, avg_time_to_first_comment_s, category_counts, top_answerers.
    """
    p = posts.select("post_id", "category", "upvotes", "num_comments", "created_at")
    c = comments.select("post_id", "author_id", "created_at")
    rank_src = c if rank_comments is None else rank_comments.select("post_id", "author_id", "created_at")
    if as_loaded_daily:
        loaded = p.select("post_id", date_of("created_at").alias("_pd"))
        rank_src = c.join(loaded, "post_id").where(F.col("_pd") <= date_of("created_at")).drop("_pd")
    if ds is not None:
        p = p.where(ts_in_range("created_at", ds, ds))
        rank_src = rank_src.where(ts_in_range("created_at", ds, ds))
        # Comments of any date, but only on the day's posts.
        c = c.join(p.select("post_id"), "post_id", "left_semi")
    elif dates is not None:
        wanted = [as_date(d) for d in dates]
        # The plain range reaches the scan; the exact dates are checked within it.
        on_dates = ts_in_range("created_at", min(wanted), max(wanted)) & date_of("created_at").isin(wanted)
        p = p.where(on_dates)
        rank_src = rank_src.where(on_dates)
        c = c.join(p.select("post_id"), "post_id", "left_semi")
    p = p.withColumn("post_date", date_of("created_at"))

    # T per date. Its size is not bounded (ties), so the join below is left to AQE,
    # which broadcasts it at run time when it is small.
    top = top_commenters_daily(rank_src, top_k).select(
        F.col("comment_date").alias("post_date"), "author_id", F.col("comments").alias("t_comments")
    )

    per_author = c.groupBy("post_id", "author_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("created_at").alias("first_at")
    )
    answered = (
        p.select("post_id", "post_date", "category", "created_at")
        .join(per_author, "post_id")
        .join(top, ["post_date", "author_id"], "left")
    )
    per_post = (
        answered.groupBy("post_id", "post_date", "category", "created_at")
        .agg(
            F.min("first_at").alias("first_at"),
            F.sum(F.when(F.col("t_comments").isNotNull(), F.col("n")).otherwise(0)).alias("w"),
        )
        .where(F.col("category").isNotNull() & (F.col("w") > 0))
        .withColumn("delay_s", seconds_between("created_at", "first_at"))
    )

    # Summed per topic first, so the topics and the mean delay come from one pass over the joined rows.
    topics = (
        per_post.groupBy("post_date", "category")
        .agg(F.sum(F.col("w") * F.col("delay_s")).alias("weighted_s"), F.sum("w").alias("w"))
        .join(category_daily_counts(p), ["post_date", "category"])
        .groupBy("post_date")
        .agg(
            (F.sum("weighted_s") / F.sum("w")).alias("avg_time_to_first_comment_s"),
            F.array_sort(F.collect_list("category")).alias("most_common_topics"),
            _sorted_map("category", "posts").alias("category_counts"),
        )
    )
    answerers = (
        answered.where(F.col("t_comments").isNotNull() & F.col("category").isNotNull())
        .select("post_date", "author_id", "t_comments").distinct()
        .groupBy("post_date")
        .agg(_sorted_map("author_id", "t_comments").alias("top_answerers"))
    )
    totals = daily_post_totals(p).select(
        "post_date",
        F.col("num_posts").alias("total_posts"),
        F.col("avg_upvotes").alias("avg_upvotes_per_post"),
        int_div("total_comments", "num_posts").alias("comment_to_post_ratio"),
    )
    return (
        topics.join(totals, "post_date")
        .join(answerers, "post_date")
        .withColumnRenamed("post_date", "kpi_date")
        .select(*KPI_COLUMNS)
    )


# The KPI query written as the plain fan-out join it describes, for DuckDB over the same
# tables; the Spark version above computes it in weighted form, so each checks the other.
KPI_DAILY_SQL = """
WITH p AS (
  SELECT post_id, category, upvotes, num_comments, created_at,
         CAST(timezone('UTC', created_at) AS DATE) AS d FROM posts),
c AS (
  SELECT post_id, author_id, created_at, CAST(timezone('UTC', created_at) AS DATE) AS d FROM comments),
cat AS (SELECT d, category, COUNT(post_id) AS n FROM p GROUP BY d, category),
tot AS (SELECT d, SUM(num_comments) AS s, COUNT(DISTINCT post_id) AS np, AVG(upvotes) AS au
        FROM p GROUP BY d),
fc AS (SELECT post_id, MIN(created_at) AS f FROM c GROUP BY post_id),
tu AS (SELECT d, author_id, cnt FROM (
         SELECT d, author_id, COUNT(*) AS cnt, RANK() OVER (PARTITION BY d ORDER BY COUNT(*) DESC) AS rnk
         FROM c WHERE author_id <> 'Unknown' GROUP BY d, author_id) r
       WHERE rnk <= 5),
surv AS (
  SELECT p.d, p.category, epoch(fc.f) - epoch(p.created_at) AS delay, tu.author_id, tu.cnt, cat.n
  FROM p
  JOIN cat ON cat.category = p.category AND cat.d = p.d
  JOIN fc ON fc.post_id = p.post_id
  JOIN c ON c.post_id = p.post_id
  JOIN tu ON tu.author_id = c.author_id AND tu.d = p.d)
SELECT s.d AS kpi_date,
       ANY_VALUE(tot.np) AS total_posts,
       ANY_VALUE(tot.au) AS avg_upvotes_per_post,
       list_sort(list(DISTINCT s.category)) AS most_common_topics,
       CAST(CASE WHEN ANY_VALUE(tot.np) = 0 THEN 0
                 ELSE trunc(ANY_VALUE(tot.s) / ANY_VALUE(tot.np)) END AS BIGINT) AS comment_to_post_ratio,
       AVG(s.delay) AS avg_time_to_first_comment_s,
       map_from_entries(list_sort(list(DISTINCT struct_pack(k := s.category, v := s.n)))) AS category_counts,
       map_from_entries(list_sort(list(DISTINCT struct_pack(k := s.author_id, v := s.cnt)))) AS top_answerers
FROM surv s JOIN tot ON tot.d = s.d
GROUP BY s.d
"""
