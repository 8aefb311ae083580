"""From staged day files to the raw table, and from raw rows to authors, posts and comments.

Landing keeps the first staged row of every post id (smallest ``(ds, row_num)``) and
never updates it: scores and comment cells freeze at their first write. Normalising
splits raw rows into the three warehouse tables, again first-write-wins per key.

Running one post date at a time in ascending order equals running all dates in one
batch ordered by post date, which is how the whole-table builds here are computed: one
shuffle per table on its key, with a partial ``min`` over an ordering struct choosing
each key's winner.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadworks.functions.cells import decode_cells
from threadworks.functions.dates import date_of, parse_time
from threadworks.operators.loads import first_row_per_key
from threadworks.schemas import RAW_POSTS
from threadworks.session import cut_lineage

RAW_COLUMNS = [f.name for f in RAW_POSTS.fields]


def land_rows(staged: DataFrame) -> DataFrame:
    """Raw rows of a batch of staged rows: one per id, its first staged row, times parsed."""
    first = first_row_per_key(staged, "id", ["ds", "row_num"])
    return first.select(
        "id", "title", "body", "category", "author", "author_id",
        parse_time("author_createdAt").alias("author_createdAt"),
        parse_time("post_created_utc").alias("post_created_utc"),
        "upvotes", "num_comments", "url", "comments",
        date_of(parse_time("post_created_utc")).alias("post_date"),
        "ds",
        "row_num",
    )


#: The columns that order the landed rows.
LANDED_ORDER = ("post_date", "ds", "row_num")


def decode_comment_cells(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record of every landed comments cell, decoded (see ``functions.cells``), with the columns ``keep``."""
    return decode_cells(raw, "comments", keep=("id", *keep)).withColumnRenamed("id", "post_id")


def _reject_reason():
    return (
        F.when(~F.col("ok"), F.lit("decode_error"))
        .when(
            F.col("comment_id").isNull() | F.col("author_id").isNull() | F.col("body").isNull()
            | F.col("created_utc").isNull() | parse_time("created_utc").isNull(),
            F.lit("missing_field"),
        )
    )


def comment_rejects(raw: DataFrame, decoded: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records normalisation cannot load, and posts whose cell holds no records, with one reason each.

    ``keep`` names columns of the landed row to carry along; ``decoded``, if given, must hold them.
    """
    decoded = decode_comment_cells(raw, keep) if decoded is None else decoded
    bad = decoded.select("post_id", "pos", _reject_reason().alias("reason"), *keep).where(F.col("reason").isNotNull())
    empty = (
        raw.select(F.col("id").alias("post_id"), *keep)
        .join(decoded.select("post_id").distinct(), "post_id", "left_anti")
        .select("post_id", F.lit(None).cast("int").alias("pos"), F.lit("no_records").alias("reason"), *keep)
    )
    return bad.unionByName(empty)


def loadable_comments(raw: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """Decoded records that pass every check, with the landed row's order keys (``LANDED_ORDER``), which ``decoded`` must hold."""
    decoded = decode_comment_cells(raw, LANDED_ORDER) if decoded is None else decoded
    return (
        decoded.where(_reject_reason().isNull() & F.col("post_id").isNotNull())
        .select(
            "comment_id", "post_id", "author_id", "author", "body",
            parse_time("created_utc").alias("created_at"),
            "post_date", "ds", "row_num", "pos",
        )
    )


def warehouse_posts(raw: DataFrame) -> DataFrame:
    """Posts rows of landed rows that carry a valid post time (ids are unique after landing)."""
    return raw.where(F.col("post_created_utc").isNotNull()).select(
        F.col("id").alias("post_id"), "title", "category", "body",
        F.col("post_created_utc").alias("created_at"), "author_id", "num_comments", "upvotes", "url",
        "post_date",
    )


def warehouse_comments(loadable: DataFrame) -> DataFrame:
    """One row per comment id: the record of the earliest landed row, then the earliest place in its cell."""
    first = first_row_per_key(loadable, "comment_id", ["post_date", "ds", "row_num", "pos"])
    return first.select(
        "comment_id", "post_id", "author_id", "body", "created_at", "post_date", date_of("created_at").alias("comment_date")
    )


def author_candidates(raw: DataFrame, loadable: DataFrame) -> DataFrame:
    """Posters (with account date) and commenters (no account date) with their ordering keys."""
    posters = raw.select(
        "author_id", F.col("author").alias("username"), F.col("author_createdAt").alias("created_at"),
        "post_date", F.lit(0).alias("priority"), F.col("post_created_utc").alias("event_at"),
    )
    commenters = loadable.select(
        "author_id", F.col("author").alias("username"), F.lit(None).cast("timestamp").alias("created_at"),
        "post_date", F.lit(1).alias("priority"), F.col("created_at").alias("event_at"),
    )
    return posters.unionByName(commenters).where(F.col("author_id").isNotNull())


def warehouse_authors(candidates: DataFrame) -> DataFrame:
    """One row per author id: the first candidate by post date, posters first, then time, then name."""
    first = first_row_per_key(
        candidates,
        "author_id",
        [
            F.col("post_date").isNull(), "post_date", "priority",
            F.col("event_at").isNull(), "event_at",
            F.col("username").isNull(), "username",
        ],
    )
    return first.select("author_id", "username", "created_at")


def staged_row_fault() -> Column:
    """Why a staged row cannot be loaded (the first failing rule), or null when it can."""
    author_time_ok = (F.col("author_createdAt") == "Unknown") | parse_time("author_createdAt").isNotNull()
    cell = F.regexp_replace(F.col("comments"), r"(?U)^\s+|\s+$", "")
    return (
        F.when(F.col("id").isNull() | (F.col("id") == ""), F.lit("missing_id"))
        .when(parse_time("post_created_utc").isNull(), F.lit("bad_post_time"))
        .when(~F.coalesce(author_time_ok, F.lit(False)), F.lit("bad_author_time"))
        .when(F.col("num_comments") < 0, F.lit("negative_count"))
        .when(~F.coalesce(cell.startswith("[") & cell.endswith("]"), F.lit(False)), F.lit("bad_comments_cell"))
    )


def validate_staged_rows(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into those that can be loaded, unchanged, and the others' places with a reason."""
    fault = staged_row_fault()
    return staged.where(fault.isNull()), staged.where(fault.isNotNull()).select("ds", "row_num", "id", fault.alias("reason"))


def load_audit(staged: DataFrame) -> DataFrame:
    """Per ``ds``: what became of its staged rows and of the comment records of its landed rows.

    staged_rows = quarantined + landed + skipped (id landed from an earlier row), and
    comment_records = rejected + loaded + repeated (id loaded from an earlier record).
    """
    good, _ = validate_staged_rows(staged)
    raw = cut_lineage(land_rows(good).select("id", "post_date", "ds", "row_num", "comments"))
    records = decode_comment_cells(raw).withColumn("rejected", _reject_reason().isNotNull())
    places = raw.select(F.col("id").alias("post_id"), "post_date", "ds", "row_num")
    records = records.select("post_id", "pos", "comment_id", "rejected").join(places, "post_id")
    first = records.where("NOT rejected").groupBy("comment_id").agg(F.min(F.struct("post_date", "ds", "row_num", "pos")).alias("r"))

    counts = (
        staged.groupBy("ds").agg(F.count("*").alias("staged_rows"), F.count(staged_row_fault()).alias("quarantined")),
        raw.groupBy("ds").agg(F.count("*").alias("landed")),
        records.groupBy("ds").agg(F.count("*").alias("comment_records"), F.count_if("rejected").alias("rejected")),
        first.groupBy(F.col("r.ds").alias("ds")).agg(F.count("*").alias("loaded")),
    )
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    total = merged.groupBy("ds").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in merged.columns if c != "ds"])
    return total.select(
        "ds", "staged_rows", "quarantined", "landed",
        (F.col("staged_rows") - F.col("quarantined") - F.col("landed")).alias("skipped"),
        "comment_records", "rejected", "loaded",
        (F.col("comment_records") - F.col("rejected") - F.col("loaded")).alias("repeated"),
    )
