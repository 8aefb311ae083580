"""Engagement analytics over the warehouse tables: per post, per author, per date.

Design rules for scale, applied throughout:

* Comments (the largest table) are aggregated to one row per (post, author) or per
  post *before* any join with posts, so a post with a huge thread or a prolific bot
  adds one row, not thousands, to the join.
* Top-k per group uses ``row_number``/``rank`` filtered by ``<= k``; Catalyst plans
  this as a group limit that runs before the window's shuffle.
* Existence tests are semi/anti joins, never collected id lists.
* Date grids are generated per key with ``sequence``/``explode``; no cartesian joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadworks.functions.dates import UNKNOWN, date_of, known_author, seconds_between


def _zero():
    return F.lit(0).cast("long")


def _comments_per_post_author(comments: DataFrame) -> DataFrame:
    return comments.groupBy("post_id", "author_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("created_at").alias("first_at")
    )


def _comments_per_post(comments: DataFrame) -> DataFrame:
    return comments.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("stored_comments"), F.min("created_at").alias("first_at")
    )


def post_engagement(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per post: stored comments, distinct known commenters, first-comment delay, poster replies, count gap."""
    pa = _comments_per_post_author(comments)
    p = posts.select("post_id", F.col("author_id").alias("op_id"), "created_at", "num_comments")
    joined = p.join(pa, "post_id", "left")
    return (
        joined.groupBy("post_id", "op_id", "created_at", "num_comments")
        .agg(
            F.coalesce(F.sum("n"), _zero()).alias("stored_comments"),
            F.count_distinct(F.when(known_author("author_id"), F.col("author_id"))).alias("distinct_commenters"),
            F.min("first_at").alias("first_at"),
            F.coalesce(
                F.sum(F.when((F.col("author_id") == F.col("op_id")) & (F.col("op_id") != UNKNOWN), F.col("n"))),
                _zero(),
            ).alias("op_comments"),
        )
        .select(
            "post_id",
            "stored_comments",
            "distinct_commenters",
            seconds_between("created_at", "first_at").alias("first_comment_delay_s"),
            "op_comments",
            (F.col("num_comments") - F.col("stored_comments")).alias("count_gap"),
        )
    )


def unanswered_posts_daily(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per post date: posts, those with no stored comment at all, and their share."""
    answered = comments.select("post_id").distinct().withColumn("answered", F.lit(1))
    return (
        posts.select("post_id", date_of("created_at").alias("post_date"))
        .join(answered, "post_id", "left")
        .groupBy("post_date")
        .agg(F.count(F.lit(1)).alias("posts"), F.count(F.when(F.col("answered").isNull(), 1)).alias("unanswered"))
        .withColumn("unanswered_share", F.col("unanswered") / F.col("posts"))
    )


def hourly_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Exactly 24 rows: posts and comments by UTC hour of day over the whole history."""
    events = posts.select(F.hour("created_at").alias("hour"), F.lit(1).alias("p")).unionByName(
        comments.select(F.hour("created_at").alias("hour"), F.lit(0).alias("p"))
    )
    counts = events.groupBy("hour").agg(
        F.sum("p").cast("long").alias("posts"), F.sum(1 - F.col("p")).cast("long").alias("comments")
    )
    hours = posts.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(counts, "hour", "left").select(
        "hour", F.coalesce("posts", _zero()).alias("posts"), F.coalesce("comments", _zero()).alias("comments")
    )


def _known_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """(author_id, created_at, is_post) for known authors of posts and comments."""
    return (
        posts.select("author_id", "created_at", F.lit(True).alias("is_post"))
        .unionByName(comments.select("author_id", "created_at", F.lit(False).alias("is_post")))
        .where(known_author("author_id"))
    )


def daily_active_authors(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per UTC date: distinct known authors active, and split into posters and commenters."""
    act = (
        _known_activity(posts, comments)
        .select(date_of("created_at").alias("activity_date"), "author_id", "is_post")
        .groupBy("activity_date", "author_id")
        .agg(F.max(F.col("is_post").cast("int")).alias("posted"), F.min(F.col("is_post").cast("int")).alias("only_posted"))
    )
    return act.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("active_authors"),
        F.count(F.when(F.col("posted") == 1, 1)).alias("posters"),
        F.count(F.when(F.col("only_posted") == 0, 1)).alias("commenters"),
    )


def new_authors_daily(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per UTC date: known authors active for the first time, and how many of them posted that day."""
    per_author = (
        _known_activity(posts, comments)
        .groupBy("author_id")
        .agg(
            F.min("created_at").alias("first_at"),
            F.min(F.when(F.col("is_post"), F.col("created_at"))).alias("first_post_at"),
        )
        .select(
            date_of("first_at").alias("first_date"),
            (date_of("first_post_at") == date_of("first_at")).alias("via_post"),
        )
    )
    return per_author.groupBy("first_date").agg(
        F.count(F.lit(1)).alias("new_authors"), F.count(F.when(F.col("via_post"), 1)).alias("new_via_post")
    )


def late_comment_lag(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments by whole days between their post's UTC date and their own; orphans left out."""
    per_post_day = comments.groupBy("post_id", date_of("created_at").alias("comment_date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    p = posts.select("post_id", date_of("created_at").alias("post_date"))
    return (
        per_post_day.join(p, "post_id")
        .select(F.datediff("comment_date", "post_date").alias("lag_days"), "post_id", "n")
        .groupBy("lag_days")
        .agg(F.sum("n").alias("comments"), F.count_distinct("post_id").alias("posts"))
    )


def author_activity(posts: DataFrame, comments: DataFrame, authors: DataFrame) -> DataFrame:
    """One profile row per author id found in any table, ``Unknown`` included."""
    act = (
        posts.select("author_id", "created_at", F.lit(1).alias("p"))
        .unionByName(comments.select("author_id", "created_at", F.lit(0).alias("p")))
        .groupBy("author_id")
        .agg(
            F.sum("p").cast("long").alias("posts"),
            F.sum(1 - F.col("p")).cast("long").alias("comments"),
            F.min("created_at").alias("first_active_at"),
            F.max("created_at").alias("last_active_at"),
        )
    )
    a = authors.select("author_id", "username", F.col("created_at").alias("account_created_at"))
    return a.join(act, "author_id", "full").select(
        "author_id", "username", "account_created_at",
        F.coalesce("posts", _zero()).alias("posts"), F.coalesce("comments", _zero()).alias("comments"),
        "first_active_at", "last_active_at",
    )


def op_reply_rate_daily(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per post date: posts, those where the (known) asker commented under their own post, and the share."""
    op_comments = comments.select("post_id", "author_id").distinct().withColumn("op_replied", F.lit(1))
    return (
        posts.select("post_id", "author_id", date_of("created_at").alias("post_date"))
        .join(op_comments, ["post_id", "author_id"], "left")
        .groupBy("post_date")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count(F.when((F.col("op_replied") == 1) & (F.col("author_id") != UNKNOWN), 1)).alias("op_replied"),
        )
        .withColumn("op_reply_share", F.col("op_replied") / F.col("posts"))
    )


def comment_length_daily(comments: DataFrame) -> DataFrame:
    """Per comment date: comments, mean and longest body in code points, and empty bodies."""
    n = F.length("body")
    return (
        comments.select(date_of("created_at").alias("comment_date"), n.alias("chars"))
        .groupBy("comment_date")
        .agg(
            F.count(F.lit(1)).alias("comments"),
            F.avg("chars").alias("avg_chars"),
            F.max("chars").cast("int").alias("max_chars"),
            F.count(F.when(F.col("chars") == 0, 1)).alias("empty_bodies"),
        )
    )


def answer_latency_by_category(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per category (null is a group): posts, answered posts, answered share, mean first-comment delay."""
    first = comments.groupBy("post_id").agg(F.min("created_at").alias("first_at"))
    return (
        posts.select("post_id", "category", "created_at")
        .join(first, "post_id", "left")
        .withColumn("delay", seconds_between("created_at", "first_at"))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count("first_at").alias("answered_posts"),
            F.avg(F.col("delay").cast("double")).alias("avg_first_comment_s"),
        )
        .select(
            "category", "posts", "answered_posts",
            (F.col("answered_posts") / F.col("posts")).alias("answered_share"),
            "avg_first_comment_s",
        )
    )


def top_answerers_by_category(posts: DataFrame, comments: DataFrame, k: int = 5) -> DataFrame:
    """Per category, the ``k`` known authors with most comments on its posts; ties by author id."""
    pa = (
        comments.where(known_author("author_id"))
        .groupBy("post_id", "author_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = (
        posts.where(F.col("category").isNotNull())
        .select("post_id", "category")
        .join(pa, "post_id")
        .groupBy("category", "author_id")
        .agg(F.sum("n").alias("comments"))
    )
    w = Window.partitionBy("category").orderBy(F.desc("comments"), F.asc("author_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", "rank", "author_id", "comments")
    )


def returning_commenters_weekly(comments: DataFrame) -> DataFrame:
    """Per Monday-based UTC week: known commenters, and those who also commented the week before."""
    weekly = (
        comments.where(known_author("author_id"))
        .select(F.to_date(F.date_trunc("week", "created_at")).alias("week_start"), "author_id")
        .distinct()
    )
    previous = weekly.select(F.date_add("week_start", 7).alias("week_start"), "author_id").withColumn("ret", F.lit(1))
    return (
        weekly.join(previous, ["week_start", "author_id"], "left")
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("commenters"), F.count("ret").alias("returning"))
    )


def author_retention_cohorts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per first active week of known authors: how many were active in each later week, up to the last one."""
    activity = posts.select("author_id", "created_at").unionByName(comments.select("author_id", "created_at"))
    # An author's weeks are bounded by the calendar, so they fit in one row however active the author is.
    authors = (
        activity.where(known_author("author_id") & F.col("created_at").isNotNull())
        .groupBy("author_id")
        .agg(F.array_sort(F.collect_set(F.to_date(F.date_trunc("week", "created_at")))).alias("weeks"))
    )
    active = (
        authors.select(F.col("weeks")[0].alias("cohort_week"), F.explode("weeks").alias("week"))
        .groupBy("cohort_week", "week")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per pair of weeks is left here.
    last_week = F.max("last").over(Window.partitionBy(F.lit(1)))
    cohorts = (
        active.groupBy("cohort_week")
        .agg(F.max("week").alias("last"), F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("by_week"))
        .withColumn("weeks", (F.date_diff(last_week, "cohort_week") / 7).cast("int"))
    )
    size = F.col("by_week")[F.col("cohort_week")]
    return (
        cohorts.select("cohort_week", F.explode(F.sequence(F.lit(0), F.col("weeks"))).alias("weeks_later"), "by_week")
        .withColumn("active_authors", F.coalesce(F.try_element_at("by_week", F.date_add("cohort_week", F.col("weeks_later") * 7)), _zero()))
        .select("cohort_week", "weeks_later", size.alias("cohort_authors"), "active_authors", (F.col("active_authors") / size).alias("retention"))
    )


def top_posts_daily(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC post date, the ``k`` most upvoted posts; ties broken by post id."""
    w = Window.partitionBy("post_date").orderBy(F.desc("upvotes"), F.asc("post_id"))
    return (
        posts.select(date_of("created_at").alias("post_date"), "post_id", "title", "upvotes")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("post_date", "rank", "post_id", "title", "upvotes")
    )


# A title word: a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def title_terms(title, min_chars: int = 1):
    """Distinct lower-cased words of a title with at least ``min_chars`` code points."""
    words = F.regexp_extract_all(F.lower(title), F.lit(WORD_PATTERN), 0)
    if min_chars > 1:
        words = F.filter(words, lambda w: F.length(w) >= min_chars)
    return F.array_distinct(words)


def trending_title_terms(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC post date, the ``k`` title words used by most posts; ties by term."""
    terms = (
        posts.where(F.col("title").isNotNull())
        .select(date_of("created_at").alias("post_date"), F.explode(title_terms(F.col("title"), 3)).alias("term"))
        .groupBy("post_date", "term")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    w = Window.partitionBy("post_date").orderBy(F.desc("posts"), F.asc("term"))
    return (
        terms.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("post_date", "rank", "term", "posts")
    )


def topic_trend_daily(posts: DataFrame) -> DataFrame:
    """Daily posts per category with a trailing seven-day total, zero-filled over the whole history.

    The date span is two scalars (first and last post date); each category row expands
    to that span with ``sequence``, so the grid costs categories x days rows, no join.
    """
    p = posts.select(date_of("created_at").alias("post_date"), "category")
    bounds = p.agg(F.min("post_date").alias("lo"), F.max("post_date").alias("hi")).first()
    counts = p.where(F.col("category").isNotNull()).groupBy("post_date", "category").agg(F.count(F.lit(1)).alias("posts"))
    if bounds is None or bounds["lo"] is None:
        return counts.select("post_date", "category", "posts", F.col("posts").alias("posts_7d")).limit(0)
    grid = (
        counts.select("category").distinct()
        .select("category", F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).alias("post_date"))
    )
    w = Window.partitionBy("category").orderBy("post_date").rowsBetween(-6, 0)
    return (
        grid.join(counts, ["post_date", "category"], "left")
        .withColumn("posts", F.coalesce("posts", _zero()))
        .withColumn("posts_7d", F.sum("posts").over(w))
        .select("post_date", "category", "posts", "posts_7d")
    )


def account_age_buckets(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Posts and mean upvotes by the asking account's age (whole days) at posting time."""
    a = authors.select("author_id", F.col("created_at").alias("account_at")).dropDuplicates(["author_id"])
    age = F.floor((F.unix_micros("created_at") - F.unix_micros("account_at")) / F.lit(86_400_000_000))
    bucket = (
        F.when(F.col("account_at").isNull(), "unknown")
        .when(age < 0, "invalid")
        .when(age < 30, "under_30d")
        .when(age < 365, "30d_to_1y")
        .when(age < 1825, "1y_to_5y")
        .otherwise("5y_plus")
    )
    return (
        posts.select("author_id", "created_at", "upvotes")
        .join(a, "author_id", "left")
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("upvotes").alias("avg_upvotes"))
    )


INTEGRITY_RULES = (
    "orphan_comments", "comments_before_post", "comment_authors_missing", "post_authors_missing",
    "null_category_posts", "reported_below_stored", "empty_comment_bodies",
)


def warehouse_integrity(posts: DataFrame, comments: DataFrame, authors: DataFrame) -> DataFrame:
    """Seven rows, one per cross-table rule, with the number of rows breaking it."""
    p = posts.select("post_id", "author_id", "category", "created_at", "num_comments")
    c = comments.select("post_id", "author_id", "body", "created_at")
    author_ids = authors.select("author_id").distinct()
    per_post = c.groupBy("post_id").agg(F.count(F.lit(1)).alias("stored"))
    # Counted per author first, so that one author's many comments never meet in one task.
    by_author = c.groupBy("author_id").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("body") == "", 1)).alias("empty"))
    with_post = c.select("post_id", F.col("created_at").alias("c_at")).join(
        p.select("post_id", F.col("created_at").alias("p_at")), "post_id", "left"
    )
    parts = [
        with_post.agg(
            F.count(F.when(F.col("p_at").isNull(), 1)).alias("a"),
            F.count(F.when(F.col("c_at") < F.col("p_at"), 1)).alias("b"),
        ).select(F.stack(F.lit(2), F.lit("orphan_comments"), "a", F.lit("comments_before_post"), "b").alias("rule", "violations")),
        by_author.join(author_ids, "author_id", "left_anti").agg(F.coalesce(F.sum("n"), _zero()).alias("v"))
        .select(F.lit("comment_authors_missing").alias("rule"), F.col("v").alias("violations")),
        p.join(author_ids, "author_id", "left_anti").agg(F.count(F.lit(1)).alias("v"))
        .select(F.lit("post_authors_missing").alias("rule"), F.col("v").alias("violations")),
        p.join(per_post, "post_id", "left").agg(
            F.count(F.when(F.col("category").isNull(), 1)).alias("a"),
            F.count(F.when(F.col("num_comments") < F.coalesce("stored", _zero()), 1)).alias("b"),
        ).select(F.stack(F.lit(2), F.lit("null_category_posts"), "a", F.lit("reported_below_stored"), "b").alias("rule", "violations")),
        by_author.agg(F.coalesce(F.sum("empty"), _zero()).alias("v"))
        .select(F.lit("empty_comment_bodies").alias("rule"), F.col("v").alias("violations")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


_UTC_DATE = "CAST(timezone('UTC', {c}) AS DATE)"


def _d(c: str) -> str:
    return _UTC_DATE.format(c=c)


POST_ENGAGEMENT_SQL = f"""
WITH pa AS (SELECT post_id, author_id, COUNT(*) AS n, MIN(created_at) AS first_at FROM comments GROUP BY 1, 2)
SELECT p.post_id,
       COALESCE(SUM(pa.n), 0)::BIGINT AS stored_comments,
       COUNT(DISTINCT CASE WHEN pa.author_id <> 'Unknown' THEN pa.author_id END) AS distinct_commenters,
       CAST(epoch(MIN(pa.first_at)) - epoch(ANY_VALUE(p.created_at)) AS BIGINT) AS first_comment_delay_s,
       COALESCE(SUM(CASE WHEN pa.author_id = p.author_id AND p.author_id <> 'Unknown' THEN pa.n END), 0)::BIGINT AS op_comments,
       (ANY_VALUE(p.num_comments) - COALESCE(SUM(pa.n), 0))::BIGINT AS count_gap
FROM posts p LEFT JOIN pa ON pa.post_id = p.post_id
GROUP BY p.post_id
"""

UNANSWERED_POSTS_DAILY_SQL = f"""
SELECT {_d('created_at')} AS post_date, COUNT(*) AS posts,
       COUNT(*) FILTER (WHERE post_id NOT IN (SELECT post_id FROM comments)) AS unanswered,
       COUNT(*) FILTER (WHERE post_id NOT IN (SELECT post_id FROM comments)) / COUNT(*) AS unanswered_share
FROM posts GROUP BY 1
"""

HOURLY_ACTIVITY_SQL = """
SELECT CAST(h.hour AS INTEGER) AS hour,
       (SELECT COUNT(*) FROM posts WHERE hour(timezone('UTC', created_at)) = h.hour) AS posts,
       (SELECT COUNT(*) FROM comments WHERE hour(timezone('UTC', created_at)) = h.hour) AS comments
FROM range(24) h(hour)
"""

DAILY_ACTIVE_AUTHORS_SQL = f"""
WITH a AS (
  SELECT {_d('created_at')} AS d, author_id, TRUE AS is_post FROM posts WHERE author_id <> 'Unknown'
  UNION ALL
  SELECT {_d('created_at')}, author_id, FALSE FROM comments WHERE author_id <> 'Unknown')
SELECT d AS activity_date, COUNT(DISTINCT author_id) AS active_authors,
       COUNT(DISTINCT author_id) FILTER (WHERE is_post) AS posters,
       COUNT(DISTINCT author_id) FILTER (WHERE NOT is_post) AS commenters
FROM a GROUP BY d
"""

NEW_AUTHORS_DAILY_SQL = f"""
WITH a AS (
  SELECT author_id, created_at, TRUE AS is_post FROM posts WHERE author_id <> 'Unknown'
  UNION ALL
  SELECT author_id, created_at, FALSE FROM comments WHERE author_id <> 'Unknown'),
f AS (SELECT author_id, {_d('MIN(created_at)')} AS first_date FROM a GROUP BY author_id)
SELECT f.first_date, COUNT(*) AS new_authors,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM a WHERE a.author_id = f.author_id AND a.is_post
                                      AND {_d('a.created_at')} = f.first_date)) AS new_via_post
FROM f GROUP BY f.first_date
"""

LATE_COMMENT_LAG_SQL = f"""
SELECT CAST({_d('c.created_at')} - {_d('p.created_at')} AS INTEGER) AS lag_days,
       COUNT(*) AS comments, COUNT(DISTINCT p.post_id) AS posts
FROM comments c JOIN posts p ON c.post_id = p.post_id GROUP BY 1
"""

AUTHOR_ACTIVITY_SQL = """
WITH a AS (
  SELECT author_id, created_at, 1 AS p FROM posts UNION ALL SELECT author_id, created_at, 0 FROM comments),
g AS (SELECT author_id, SUM(p)::BIGINT AS posts, SUM(1 - p)::BIGINT AS comments,
             MIN(created_at) AS first_active_at, MAX(created_at) AS last_active_at FROM a GROUP BY author_id)
SELECT COALESCE(au.author_id, g.author_id) AS author_id, au.username, au.created_at AS account_created_at,
       COALESCE(g.posts, 0)::BIGINT AS posts, COALESCE(g.comments, 0)::BIGINT AS comments,
       g.first_active_at, g.last_active_at
FROM authors au FULL OUTER JOIN g ON au.author_id = g.author_id
"""

OP_REPLY_RATE_DAILY_SQL = f"""
WITH r AS (
  SELECT p.post_id, {_d('p.created_at')} AS d,
         p.author_id <> 'Unknown' AND EXISTS (
           SELECT 1 FROM comments c WHERE c.post_id = p.post_id AND c.author_id = p.author_id) AS replied
  FROM posts p)
SELECT d AS post_date, COUNT(*) AS posts, COUNT(*) FILTER (WHERE replied) AS op_replied,
       COUNT(*) FILTER (WHERE replied) / COUNT(*) AS op_reply_share
FROM r GROUP BY d
"""

COMMENT_LENGTH_DAILY_SQL = f"""
SELECT {_d('created_at')} AS comment_date, COUNT(*) AS comments, AVG(length(body)) AS avg_chars,
       CAST(MAX(length(body)) AS INTEGER) AS max_chars, COUNT(*) FILTER (WHERE length(body) = 0) AS empty_bodies
FROM comments GROUP BY 1
"""

ANSWER_LATENCY_BY_CATEGORY_SQL = """
WITH f AS (SELECT post_id, MIN(created_at) AS first_at FROM comments GROUP BY post_id)
SELECT p.category, COUNT(*) AS posts, COUNT(f.first_at) AS answered_posts,
       COUNT(f.first_at) / COUNT(*) AS answered_share,
       AVG(epoch(f.first_at) - epoch(p.created_at)) AS avg_first_comment_s
FROM posts p LEFT JOIN f ON f.post_id = p.post_id GROUP BY p.category
"""

TOP_ANSWERERS_BY_CATEGORY_SQL = """
WITH c AS (
  SELECT p.category, c.author_id, COUNT(*) AS comments
  FROM comments c JOIN posts p ON p.post_id = c.post_id
  WHERE p.category IS NOT NULL AND c.author_id <> 'Unknown' GROUP BY 1, 2)
SELECT category, CAST(ROW_NUMBER() OVER (PARTITION BY category ORDER BY comments DESC, author_id) AS INTEGER) AS rank,
       author_id, comments
FROM c QUALIFY rank <= 5
"""

RETURNING_COMMENTERS_WEEKLY_SQL = """
WITH w AS (SELECT DISTINCT CAST(date_trunc('week', timezone('UTC', created_at)) AS DATE) AS week_start, author_id
           FROM comments WHERE author_id <> 'Unknown')
SELECT w.week_start, COUNT(*) AS commenters,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM w v WHERE v.author_id = w.author_id
                                      AND v.week_start = w.week_start - INTERVAL 7 DAY)) AS returning
FROM w GROUP BY w.week_start
"""

TOP_POSTS_DAILY_SQL = f"""
SELECT {_d('created_at')} AS post_date,
       CAST(ROW_NUMBER() OVER (PARTITION BY {_d('created_at')} ORDER BY upvotes DESC, post_id) AS INTEGER) AS rank,
       post_id, title, upvotes
FROM posts QUALIFY rank <= 10
"""

TOPIC_TREND_DAILY_SQL = f"""
WITH p AS (SELECT {_d('created_at')} AS d, category FROM posts),
days AS (SELECT CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS d FROM p),
cats AS (SELECT DISTINCT category FROM p WHERE category IS NOT NULL),
cnt AS (SELECT d, category, COUNT(*) AS n FROM p WHERE category IS NOT NULL GROUP BY 1, 2),
g AS (SELECT days.d, cats.category, COALESCE(cnt.n, 0) AS posts
      FROM days, cats LEFT JOIN cnt ON cnt.d = days.d AND cnt.category = cats.category)
SELECT d AS post_date, category, posts::BIGINT AS posts,
       SUM(posts) OVER (PARTITION BY category ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::BIGINT AS posts_7d
FROM g
"""

ACCOUNT_AGE_BUCKETS_SQL = """
WITH j AS (
  SELECT p.upvotes, a.created_at AS acct,
         floor((epoch_us(p.created_at) - epoch_us(a.created_at)) / 86400000000) AS age
  FROM posts p LEFT JOIN authors a ON a.author_id = p.author_id)
SELECT CASE WHEN acct IS NULL THEN 'unknown' WHEN age < 0 THEN 'invalid' WHEN age < 30 THEN 'under_30d'
            WHEN age < 365 THEN '30d_to_1y' WHEN age < 1825 THEN '1y_to_5y' ELSE '5y_plus' END AS bucket,
       COUNT(*) AS posts, AVG(upvotes) AS avg_upvotes
FROM j GROUP BY 1
"""

WAREHOUSE_INTEGRITY_SQL = """
SELECT 'orphan_comments' AS rule, COUNT(*) AS violations FROM comments WHERE post_id NOT IN (SELECT post_id FROM posts)
UNION ALL
SELECT 'comments_before_post', COUNT(*) FROM comments c JOIN posts p ON p.post_id = c.post_id WHERE c.created_at < p.created_at
UNION ALL
SELECT 'comment_authors_missing', COUNT(*) FROM comments WHERE author_id NOT IN (SELECT author_id FROM authors)
UNION ALL
SELECT 'post_authors_missing', COUNT(*) FROM posts WHERE author_id NOT IN (SELECT author_id FROM authors)
UNION ALL
SELECT 'null_category_posts', COUNT(*) FROM posts WHERE category IS NULL
UNION ALL
SELECT 'reported_below_stored', COUNT(*) FROM posts p
  LEFT JOIN (SELECT post_id, COUNT(*) AS n FROM comments GROUP BY post_id) s ON s.post_id = p.post_id
  WHERE p.num_comments < COALESCE(s.n, 0)
UNION ALL
SELECT 'empty_comment_bodies', COUNT(*) FROM comments WHERE body = ''
"""

TRENDING_TITLE_TERMS_SQL = f"""
WITH t AS (
  SELECT DISTINCT post_id, {_d('created_at')} AS d, unnest(regexp_extract_all(lower(title), '[\\p{{L}}\\p{{N}}]+')) AS term
  FROM posts WHERE title IS NOT NULL),
c AS (SELECT d, term, COUNT(DISTINCT post_id) AS posts FROM t WHERE length(term) >= 3 GROUP BY 1, 2)
SELECT d AS post_date, CAST(ROW_NUMBER() OVER (PARTITION BY d ORDER BY posts DESC, term COLLATE "binary") AS INTEGER) AS rank,
       term, posts
FROM c QUALIFY rank <= 10
"""

AUTHOR_RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT author_id, CAST(date_trunc('week', timezone('UTC', created_at)) AS DATE) AS w
           FROM (SELECT author_id, created_at FROM posts UNION ALL SELECT author_id, created_at FROM comments)
           WHERE author_id <> 'Unknown' AND created_at IS NOT NULL),
f AS (SELECT author_id, MIN(w) AS c FROM a GROUP BY author_id),
n AS (SELECT c, COUNT(*) AS size FROM f GROUP BY c),
g AS (SELECT c, size, unnest(range(0, CAST(((SELECT MAX(w) FROM a) - c) / 7 AS BIGINT) + 1)) AS k FROM n)
SELECT g.c AS cohort_week, CAST(g.k AS INTEGER) AS weeks_later, g.size AS cohort_authors,
       COUNT(a.author_id) AS active_authors, COUNT(a.author_id) / g.size AS retention
FROM g JOIN f ON f.c = g.c LEFT JOIN a ON a.author_id = f.author_id AND a.w = g.c + CAST(g.k * 7 AS INTEGER)
GROUP BY g.c, g.k, g.size
"""
