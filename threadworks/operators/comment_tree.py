"""Reply trees of the exported comments: resolve every comment to the post at its root.

A source comment names its parent as ``p_<post id>`` (top level) or ``c_<comment id>``
(a reply). Chains run hundreds deep, can break (a parent comment missing from the
export, a malformed parent) and can loop.

Resolution is pointer jumping over DataFrames. Every unresolved comment keeps a pointer
to an ancestor and the number of steps to it; each round replaces the pointer with the
ancestor's own pointer, so the distance covered doubles and a chain of depth ``d`` is
resolved in about ``log2(d)`` rounds, each one join of the still-unresolved rows
against all rows. Every round stores only the rows it followed in the shared checkpoint
folder, so resolved rows are written once, lineage stays short and a lost executor costs
one round. A round that resolves nothing proves the remaining chains loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadworks.functions.dates import epoch_to_ts
from threadworks.operators.source_posts import latest_post_snapshots
from threadworks.session import cut_lineage, fresh_dir

#: Unresolved rows that every task can hold; once no more are left, resolved rows need no shuffle.
FEW_OPEN = 200_000


def distinct_source_comments(source_comments: DataFrame, with_body: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per comment id; when fetches differ, the one with the greatest score wins.

    The body comes last in the ordering, so rows chosen without it have the same other columns.
    ``keep`` names further columns to carry along, which must be equal in all rows of an id.
    """
    rest = ["score", "parent_id", "created_utc", "author"] + (["body"] if with_body else [])
    chosen = source_comments.groupBy("id").agg(F.max(F.struct(*rest)).alias("r"), *[F.min(c).alias(c) for c in keep])
    return chosen.select("id", "r.*", *keep)


def follow_chains(state: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Follow every open row of ``(id, ptr, dist, kind, value)`` to the end of its chain.

    A row is open while ``kind`` is null: it is ``dist`` steps below the row ``ptr``, and takes that
    row's end. A pointer to no row ends in ``missing_parent``. Rows still open in the result loop.
    """
    spark = state.sparkSession
    base = fresh_dir(spark, "chains")
    schema = T.StructType([*state.schema.fields, T.StructField("round", T.IntegerType()), T.StructField("open", T.BooleanType())])

    def stored(rows: DataFrame, at: int) -> tuple[DataFrame, DataFrame, int]:
        """Store a round's rows; the newest state of every row, the rows still open and their number."""
        # Open rows lie in a folder of their own, so what has been followed further is not read again.
        rows.withColumn("open", F.col("kind").isNull()).write.partitionBy("open").parquet(f"{base}/round={at}")
        rounds = spark.read.schema(schema).parquet(base)
        still_open = rounds.where(F.col("open") & (F.col("round") == at)).select(*state.columns)
        return rounds.where(~F.col("open") | (F.col("round") == at)).select(*state.columns), still_open, still_open.count()

    newest, still_open, open_rows = stored(state, 0)
    for at in range(1, max_rounds + 1):
        if open_rows == 0:
            break
        ahead = newest.select(
            F.col("id").alias("a_id"), F.col("ptr").alias("a_ptr"), F.col("dist").alias("a_dist"),
            F.col("kind").alias("a_kind"), F.col("value").alias("a_value"),
        )
        if open_rows <= FEW_OPEN:
            wanted = still_open.select(F.col("ptr").alias("a_id"))
            ahead = F.broadcast(ahead.join(F.broadcast(wanted), "a_id", "left_semi"))
        found = F.col("a_id").isNotNull()
        stepped = still_open.join(ahead, F.col("ptr") == F.col("a_id"), "left").select(
            "id",
            F.when(found & F.col("a_kind").isNull(), F.col("a_ptr")).alias("ptr"),
            F.when(found, F.col("dist") + F.col("a_dist")).otherwise(F.col("dist")).alias("dist"),
            F.when(found, F.col("a_kind")).otherwise(F.lit("missing_parent")).alias("kind"),
            F.when(found, F.col("a_value")).otherwise(F.concat(F.lit("c_"), F.col("ptr"))).alias("value"),
        )
        before = open_rows
        newest, still_open, open_rows = stored(stepped, at)
        if open_rows == before:
            break
    else:
        if open_rows:
            raise RuntimeError(f"reply chains are still open after {max_rounds} rounds")
    return newest


def resolve_chains(nodes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Resolve ``(id, parent_id)`` rows to where their chain ends; further columns are carried along.

    Returns ``(comment_id, parent_comment_id, ..., kind, value, depth)``: ``kind`` is
    ``post`` (``value`` = root post id, ``depth`` = comments on the chain), or a break:
    ``missing_parent`` / ``bad_parent`` (``value`` = the parent_id text where it stops)
    or ``cycle`` (``value`` null).
    """
    pid = F.col("parent_id")
    is_post = pid.startswith("p_")
    is_reply = pid.startswith("c_")
    rest = F.substring(pid, 3, 1 << 30)
    base = nodes.select(
        F.col("id"),
        F.when(is_reply, rest).alias("parent_comment_id"),
        *[c for c in nodes.columns if c not in ("id", "parent_id")],
    )
    state = nodes.select(
        F.col("id"),
        F.when(is_reply, rest).alias("ptr"),
        F.lit(1).alias("dist"),
        F.when(is_post, F.lit("post")).when(~is_reply | pid.isNull(), F.lit("bad_parent")).alias("kind"),
        F.when(is_post, rest).when(~is_reply | pid.isNull(), pid).alias("value"),
    )
    state = follow_chains(state, max_rounds)
    resolved = state.select(
        "id",
        F.coalesce("kind", F.lit("cycle")).alias("kind"),
        F.when(F.col("kind").isNotNull(), F.col("value")).alias("value"),
        F.when(F.col("kind") == "post", F.col("dist")).cast("int").alias("depth"),
    )
    return base.join(resolved, "id").withColumnRenamed("id", "comment_id")


def resolved_comment_tree(source_comments: DataFrame, source_posts: DataFrame) -> DataFrame:
    """Every distinct source comment with its chain's end, kept for reuse by several queries.

    Columns: comment_id, parent_comment_id, kind, value, depth, author_id, created_utc,
    and ``reaches_post`` (its chain ends at a post id present in ``source_posts``).
    """
    comments = cut_lineage(distinct_source_comments(source_comments, with_body=False))
    chains = resolve_chains(comments.select("id", "parent_id", F.col("author.id").alias("author_id"), "created_utc"))
    post_ids = source_posts.select(F.col("id").alias("value")).distinct().withColumn("known_post", F.lit(True))
    tree = chains.join(post_ids, "value", "left").select(
        "comment_id", "parent_comment_id", "kind", "value", "depth", "author_id", "created_utc",
        ((F.col("kind") == "post") & F.col("known_post").isNotNull()).alias("reaches_post"),
    )
    return cut_lineage(tree)


def flatten_comment_tree(tree: DataFrame) -> DataFrame:
    """Comments whose chain reaches a known post: root post, parent comment and depth."""
    return tree.where("reaches_post").select(
        "comment_id", F.col("value").alias("root_post_id"), "parent_comment_id", "depth"
    )


def source_comment_orphans(tree: DataFrame) -> DataFrame:
    """Comments whose chain never reaches a known post, with the reason and where it breaks."""
    return tree.where(~F.col("reaches_post")).select(
        "comment_id",
        F.when(F.col("kind") == "post", F.lit("missing_post")).otherwise(F.col("kind")).alias("reason"),
        F.when(F.col("kind") == "post", F.concat(F.lit("p_"), F.col("value"))).otherwise(F.col("value")).alias("break_id"),
    )


def thread_depth_stats(tree: DataFrame, source_posts: DataFrame) -> DataFrame:
    """Per source post id: size and shape of its reply tree, zeros for posts without comments."""
    per_post = (
        tree.where("reaches_post")
        .groupBy(F.col("value").alias("post_id"))
        .agg(
            F.count(F.lit(1)).alias("comments"),
            F.count(F.when(F.col("depth") == 1, 1)).alias("top_level"),
            F.max("depth").alias("max_depth"),
            F.count_distinct("author_id").alias("distinct_authors"),
            F.max("created_utc").alias("last_utc"),
        )
    )
    zero = F.lit(0).cast("long")
    return (
        source_posts.select(F.col("id").alias("post_id")).distinct()
        .join(per_post, "post_id", "left")
        .select(
            "post_id",
            F.coalesce("comments", zero).alias("comments"),
            F.coalesce("top_level", zero).alias("top_level"),
            F.coalesce("max_depth", F.lit(0)).cast("int").alias("max_depth"),
            F.coalesce("distinct_authors", zero).alias("distinct_authors"),
            epoch_to_ts("last_utc").alias("last_comment_at"),
        )
    )


def reply_pairs(tree: DataFrame, source_posts: DataFrame) -> DataFrame:
    """Who replies to whom: comment author against the author of the post or comment it answers."""
    flat = tree.where("reaches_post")
    parents = tree.select(F.col("comment_id").alias("parent_comment_id"), F.col("author_id").alias("parent_author"))
    post_authors = latest_post_snapshots(source_posts, texts=()).select(
        F.col("id").alias("value"), F.col("author.id").alias("post_author")
    )
    return (
        flat.join(parents, "parent_comment_id", "left")
        .join(post_authors, "value", "left")
        .select(
            F.col("author_id").alias("from_author_id"),
            F.when(F.col("depth") == 1, F.col("post_author")).otherwise(F.col("parent_author")).alias("to_author_id"),
            "created_utc",
        )
        .where(F.col("from_author_id").isNotNull() & F.col("to_author_id").isNotNull())
        .groupBy("from_author_id", "to_author_id")
        .agg(F.count(F.lit(1)).alias("replies"), F.max("created_utc").alias("last_utc"))
        .select("from_author_id", "to_author_id", "replies", epoch_to_ts("last_utc").alias("last_reply_at"))
    )


def flat_comment_events(tree: DataFrame) -> DataFrame:
    """Resolved comments as (root_post_id, author_id, created_utc) for community summaries."""
    return tree.where("reaches_post").select(F.col("value").alias("root_post_id"), "author_id", "created_utc")


def best_answers(source_posts: DataFrame, source_comments: DataFrame) -> DataFrame:
    """Each post's direct comment with the greatest score; ties go to the earliest, then the smallest id.

    Comments by deleted accounts and removed or empty ones are no answers. Bodies are compared
    by hash until the answers are chosen; only theirs are read.
    """
    body = F.regexp_replace("body", r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    facts = source_comments.select(
        "id", "score", "parent_id", "created_utc", F.col("author.id").alias("author_id"),
        (~body.isin("", "[deleted]", "[removed]")).alias("has_text"), F.xxhash64("body").alias("body_hash"),
    )
    # The copy with the greatest score (then parent, then time) stands for a comment fetched more than once.
    comments = facts.groupBy("id").agg(F.max(F.struct(*[c for c in facts.columns if c != "id"])).alias("r")).select("id", "r.*")
    rank = F.struct(
        F.col("score").isNull(), -F.col("score"), F.col("created_utc").isNull(), "created_utc",
        F.col("id").alias("comment_id"), "author_id", "score", "body_hash",
    )
    best = (
        comments.where(F.col("parent_id").startswith("p_") & F.col("author_id").isNotNull() & F.col("has_text"))
        .groupBy(F.substring("parent_id", 3, 1 << 30).alias("post_id"))
        .agg(F.min(rank).alias("a"))
        .select("post_id", "a.comment_id", "a.author_id", "a.score", "a.body_hash")
    )
    titles = latest_post_snapshots(source_posts, texts=("title",)).select(F.col("id").alias("post_id"), "title")
    bodies = source_comments.select(F.col("id").alias("comment_id"), F.xxhash64("body").alias("body_hash"), "body")
    return (
        best.join(titles, "post_id")
        .join(bodies, ["comment_id", "body_hash"])
        .groupBy("post_id", "title", "comment_id", "author_id", "score")
        .agg(F.min("body").alias("body"))
        .select("post_id", "title", "comment_id", "author_id", "body", "score")
    )


BEST_ANSWERS_SQL = """
WITH p AS (SELECT id, arg_max(title, retrieved_utc) AS title FROM source_posts GROUP BY id),
c AS (SELECT * FROM source_comments QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY score DESC NULLS LAST,
                                                        parent_id DESC NULLS LAST, created_utc DESC NULLS LAST) = 1)
SELECT p.id AS post_id, p.title, c.id AS comment_id, c.author.id AS author_id, c.body, c.score
FROM c JOIN p ON c.parent_id = 'p_' || p.id
WHERE c.author.id IS NOT NULL AND trim(c.body, E' \\t\\r\\n') NOT IN ('', '[deleted]', '[removed]')
QUALIFY ROW_NUMBER() OVER (PARTITION BY p.id ORDER BY c.score DESC NULLS LAST, c.created_utc NULLS LAST, c.id) = 1
"""
