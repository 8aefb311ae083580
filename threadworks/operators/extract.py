"""One day's nested extract of a community's posts, each with all its comments.

Posts are the latest snapshots of the community's posts created on the UTC date ``ds``
(a pushed-down range on ``created_utc``). Comments are every source comment whose
reply chain reaches one of those posts, at any depth: the chains are resolved once
(``comment_tree.resolved_comment_tree``) and the day only semi-joins them by root post.
Each post's comments are collected into one ordered list, the extract's cell format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadworks.functions.dates import day_bounds, default_unknown, format_epoch
from threadworks.operators.comment_tree import distinct_source_comments
from threadworks.operators.source_posts import latest_post_snapshots
from threadworks.schemas import COMMENT_RECORD


def day_posts(source_posts: DataFrame, ds, community: str, limit: int | None = None, last_ds=None) -> DataFrame:
    """Latest snapshots of ``community``'s posts created on ``ds`` (UTC, whole seconds, both ends in).

    ``last_ds`` widens the day to the dates ``ds`` .. ``last_ds``, so a batch of days is
    extracted in one pass. With ``limit``, only posts among the community's ``limit``
    newest are kept, as a capped newest-first listing sees them: newer posts use up
    places too.
    """
    start, _ = day_bounds(ds)
    _, end = day_bounds(last_ds if last_ds is not None else ds)
    in_day = (F.col("created_utc") >= F.lit(float(start))) & (F.col("created_utc") < F.lit(float(end + 1)))
    community_posts = source_posts.where(F.col("community") == F.lit(community))
    if limit is None:
        return latest_post_snapshots(community_posts.where(in_day))
    w = Window.orderBy(F.desc("created_utc"), F.asc("id"))
    newest = latest_post_snapshots(community_posts).withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= limit)
    return newest.where(in_day).drop("_n")


def reject_bad_posts(posts: DataFrame, require_author: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split posts into extractable ones and rejects (no id, no post time, or no author if required)."""
    reason = F.when(F.col("id").isNull(), F.lit("missing_id")).when(F.col("created_utc").isNull(), F.lit("missing_time"))
    if require_author:
        reason = reason.when(F.col("author").isNull(), F.lit("missing_author"))
    tagged = posts.withColumn("reject_reason", reason)
    return tagged.where(F.col("reject_reason").isNull()).drop("reject_reason"), tagged.where(F.col("reject_reason").isNotNull())


def nest_comments(posts: DataFrame, tree: DataFrame, source_comments: DataFrame) -> DataFrame:
    """Attach to each post the ordered list of comments rooted at it (empty when none)."""
    rooted = tree.where("reaches_post").select(F.col("comment_id").alias("id"), F.col("value").alias("post_id"))
    rooted = rooted.join(posts.select(F.col("id").alias("post_id")), "post_id", "left_semi")
    # Only the posts' own comments are grouped with their bodies to drop repeated fetches; each brings its post along.
    comments = distinct_source_comments(source_comments.join(rooted, "id"), keep=("post_id",)).withColumnRenamed("id", "comment_id")
    record = F.struct(
        F.col("comment_id"),
        default_unknown(F.col("author.name")).alias("author"),
        default_unknown(F.col("author.id")).alias("author_id"),
        F.col("body"),
        format_epoch("created_utc").alias("created_utc"),
        F.col("score").alias("upvotes"),
    )
    lists = (
        comments.groupBy("post_id")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("created_utc").alias("t"), F.col("comment_id").alias("k"), record.alias("r")))).alias("l"))
        .select(F.col("post_id").alias("id"), F.transform("l", lambda x: x["r"]).alias("comments"))
    )
    empty = F.from_json(F.lit("[]"), T.ArrayType(COMMENT_RECORD))
    return posts.join(lists, "id", "left").withColumn("comments", F.coalesce("comments", empty))


def extract_day(
    source_posts: DataFrame,
    source_comments: DataFrame,
    tree: DataFrame,
    ds,
    community: str = "askplainly",
    limit: int | None = None,
    require_author: bool = False,
    last_ds=None,
) -> tuple[DataFrame, DataFrame]:
    """The day's extract rows (twelve columns, ``comments`` nested) and the rejected posts.

    A post without an id or a time lies in no day, so every run reports all such posts of the community.
    ``limit`` keeps only the newest ``limit`` posts of the listing, as a capped
    newest-first listing would; by default every post of the day is kept. ``last_ds``
    extracts every date from ``ds`` to ``last_ds`` in one pass (each post lies in one date).
    """
    _, undated = reject_bad_posts(source_posts.where(F.col("community") == F.lit(community)))
    posts = day_posts(source_posts, ds, community, limit, last_ds)
    good, rejects = reject_bad_posts(posts.where("id IS NOT NULL"), require_author)
    # These posts have an id and a time, so without that demand none is rejected and they need not be picked for it.
    rejects = rejects.select(*undated.columns).unionByName(undated) if require_author else undated
    shaped = good.select(
        "id", "title", F.col("selftext").alias("body"), F.col("link_flair_text").alias("category"),
        default_unknown(F.col("author.name")).alias("author"),
        default_unknown(F.col("author.id")).alias("author_id"),
        format_epoch(F.col("author.created_utc")).alias("author_createdAt"),
        format_epoch("created_utc").alias("post_created_utc"),
        F.col("score").alias("upvotes"), "num_comments", "url",
    )
    return nest_comments(shaped, tree, source_comments), rejects
