"""Loading jobs: stage a day, land it, normalise it into the warehouse, store KPI rows.

Storage layout under a warehouse root (any Hadoop URI shared by the cluster)::

    <root>/raw_posts/post_date=.../        raw rows, insert-if-absent on id
    <root>/posts/post_date=.../            posts, insert-if-absent on post_id
    <root>/comments/comment_date=.../      comments, insert-if-absent on comment_id, sorted by their post's date
    <root>/authors/                        authors, insert-if-absent on author_id
    <root>/comment_rejects/post_date=.../  records that could not be loaded
    <root>/quarantine/                     staged rows that failed validation, with a reason
    <root>/kpi_daily/kpi_date=.../         one KPI row per date, replaced per run

Every step is idempotent: a re-run writes nothing new, and the KPI step replaces its
date's folder. Steps read only the partitions they need (partition pruning on
``post_date``), while key checks read just the key column of the whole table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadworks.functions.dates import as_date, date_of
from threadworks.operators import kpi, normalize
from threadworks.operators.loads import insert_if_absent, overwrite_partition, read_stored
from threadworks.schemas import AUTHORS, COMMENTS, KPI, KPI_COLUMNS, POSTS, RAW_POSTS
from threadworks.session import cut_lineage

RAW_WITH_ORDER = T.StructType(RAW_POSTS.fields + [T.StructField("row_num", T.LongType(), True)])
POSTS_STORED = T.StructType(POSTS.fields + [T.StructField("post_date", T.DateType(), True)])
COMMENTS_STORED = T.StructType(COMMENTS.fields + [T.StructField("post_date", T.DateType(), True), T.StructField("comment_date", T.DateType(), True)])
REJECTS = T.StructType([
    T.StructField("post_id", T.StringType(), True), T.StructField("pos", T.IntegerType(), True),
    T.StructField("reason", T.StringType(), True), T.StructField("post_date", T.DateType(), True),
])

QUARANTINE = T.StructType([
    T.StructField("ds", T.DateType(), True), T.StructField("row_num", T.LongType(), True),
    T.StructField("id", T.StringType(), True), T.StructField("reason", T.StringType(), True),
])


@dataclass(frozen=True)
class Warehouse:
    """Paths of the warehouse tables under one root folder."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def raw(self) -> str:
        return self.table("raw_posts")

    @property
    def posts(self) -> str:
        return self.table("posts")

    @property
    def comments(self) -> str:
        return self.table("comments")

    @property
    def authors(self) -> str:
        return self.table("authors")

    @property
    def rejects(self) -> str:
        return self.table("comment_rejects")

    @property
    def quarantine(self) -> str:
        return self.table("quarantine")

    @property
    def kpis(self) -> str:
        return self.table("kpi_daily")

    @property
    def stage(self) -> str:
        return self.table("stage")


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = read_stored(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def read_raw(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return _read(spark, wh.raw, RAW_WITH_ORDER)


def read_posts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return _read(spark, wh.posts, POSTS_STORED).select(*[f.name for f in POSTS.fields])


def read_comments(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return _read(spark, wh.comments, COMMENTS_STORED).select(*[f.name for f in COMMENTS.fields])


def read_dated_comments(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The comments with ``comment_date`` and their post's ``post_date``, by which the table is laid out."""
    return _read(spark, wh.comments, COMMENTS_STORED)


def read_authors(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return _read(spark, wh.authors, AUTHORS)


def read_kpis(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return _read(spark, wh.kpis, KPI).select(*KPI_COLUMNS)


def read_quarantine(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return _read(spark, wh.quarantine, QUARANTINE)


def stored_rows(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """All rows of the raw, posts, comments, authors and KPI tables as one table, to check a run as a whole.

    Columns that a table lacks are null in its rows.
    """
    raw = read_raw(spark, wh).select(
        F.col("id").alias("row_key"), "author_id", F.col("author").alias("username"), "title", "category", "body", "url",
        F.col("post_created_utc").alias("created_at"), "num_comments", "upvotes",
    )
    tables = {
        "posts": read_posts(spark, wh).withColumn("row_key", F.col("post_id")),
        "raw_posts": raw,
        "comments": read_comments(spark, wh).withColumnRenamed("comment_id", "row_key"),
        "authors": read_authors(spark, wh).withColumn("row_key", F.col("author_id")),
        "kpi_aggregates": read_kpis(spark, wh).withColumn("row_key", F.col("kpi_date").cast("string")).drop("kpi_date"),
    }
    rows = None
    for name, table in tables.items():
        table = table.withColumn("table_name", F.lit(name))
        rows = table if rows is None else rows.unionByName(table, allowMissingColumns=True)
    return rows.select(
        "table_name", "row_key", "post_id", "author_id", "username", "title", "category", "body", "url", "created_at",
        "num_comments", "upvotes", *[c for c in KPI_COLUMNS if c != "kpi_date"],
    )


def land_staged(staged: DataFrame, wh: Warehouse) -> DataFrame:
    """Insert the batch's first row of each post id not yet in the raw table; returns the new raw rows."""
    rows = normalize.land_rows(staged).select(*[f.name for f in RAW_WITH_ORDER.fields])
    return insert_if_absent(rows, wh.raw, "id", ["post_date"])


def land_valid_rows(staged: DataFrame, wh: Warehouse) -> DataFrame:
    """Land the staged rows that pass validation and quarantine the others; returns the new raw rows.

    Loading the same rows again changes neither table.
    """
    good, bad = normalize.validate_staged_rows(staged)
    # A quarantined row may lack any column, so the whole row as text is its key.
    bad = bad.withColumn("row_key", F.to_json(F.struct("ds", "row_num", "id", "reason"))).dropDuplicates(["row_key"])
    insert_if_absent(bad, wh.quarantine, "row_key")
    return land_staged(good, wh)


def normalize_raw(raw: DataFrame, wh: Warehouse) -> DataFrame:
    """Load landed rows into posts, authors and comments (insert-if-absent) and record rejects.

    Returns the comment rows this call appended. ``raw`` may hold one post date (the
    daily job) or many (a rebuild); winners are chosen by post date first either way.
    """
    raw = raw.where(F.col("post_date").isNotNull())
    decoded = normalize.decode_comment_cells(raw, normalize.LANDED_ORDER)
    loadable = normalize.loadable_comments(raw, decoded)
    rejects = normalize.comment_rejects(raw, decoded, keep=("post_date",)).where("post_id IS NOT NULL")
    insert_if_absent(normalize.warehouse_posts(raw), wh.posts, "post_id", ["post_date"])
    insert_if_absent(normalize.warehouse_authors(normalize.author_candidates(raw, loadable)), wh.authors, "author_id")
    insert_if_absent(rejects.fillna({"pos": -1}), wh.rejects, ["post_id", "pos"], ["post_date"])
    return insert_if_absent(normalize.warehouse_comments(loadable), wh.comments, "comment_id", ["comment_date"], ["post_date"])


def normalize_day(spark: SparkSession, wh: Warehouse, ds) -> DataFrame:
    """Normalise the landed rows of post date ``ds`` (only that partition is read)."""
    raw = read_raw(spark, wh).where(F.col("post_date") == F.lit(as_date(ds)))
    return normalize_raw(raw, wh)


def write_kpis_day(spark: SparkSession, wh: Warehouse, ds) -> None:
    """Recompute the KPI row of ``ds`` from the stored tables and replace that date's stored row.

    Posts come from the ``post_date=ds`` partition only and ranked comments from the
    ``comment_date=ds`` partition only. Comments on the day's posts can have any date; they stand
    together in each partition, so row-group statistics on ``post_date`` skip the others.
    """
    day = as_date(ds)
    posts = _read(spark, wh.posts, POSTS_STORED).where(F.col("post_date") == F.lit(day))
    stored_comments = _read(spark, wh.comments, COMMENTS_STORED)
    row = kpi.kpi_daily(
        posts.select(*[f.name for f in POSTS.fields]),
        stored_comments.where(F.col("post_date") == F.lit(day)),
        day,
        rank_comments=stored_comments.where(F.col("comment_date") == F.lit(day)),
    )
    overwrite_partition(row, wh.kpis, "kpi_date", day.isoformat())


def replace_kpi_dates(
    posts: DataFrame, comments: DataFrame, kpi_path: str, dates: DataFrame, as_loaded_daily: bool = False, rank_comments: DataFrame | None = None
) -> list:
    """Recompute the KPI rows of every date in ``dates`` (column ``d``) and replace them at ``kpi_path``.

    Rows are computed in one pass and written in one job with dynamic partition
    overwrite; a touched date whose recomputation yields no row gets an empty
    partition, so it loses its stored row. Only the set of touched dates (one value per
    day) reaches the driver.
    """
    touched = sorted({r["d"] for r in dates.where(F.col("d").isNotNull()).distinct().collect()})
    if not touched:
        return touched
    rows = cut_lineage(kpi.kpi_daily(posts, comments, dates=touched, as_loaded_daily=as_loaded_daily, rank_comments=rank_comments))
    present = {r["kpi_date"] for r in rows.select("kpi_date").collect()}
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("kpi_date").parquet(kpi_path)
    for d in touched:
        if d not in present:
            overwrite_partition(rows.where(F.lit(False)), kpi_path, "kpi_date", d.isoformat())
    return touched


def write_kpis_dates(spark: SparkSession, wh: Warehouse, dates: DataFrame) -> list:
    """Replace the stored KPI rows of the touched ``dates``, reading only those dates of the warehouse tables."""
    dates = dates.where(F.col("d").isNotNull()).distinct()
    touched = [r.d for r in dates.collect()]
    posts = _read(spark, wh.posts, POSTS_STORED).where(F.col("post_date").isin(touched))
    comments = _read(spark, wh.comments, COMMENTS_STORED)
    return replace_kpi_dates(
        posts, comments.where(F.col("post_date").isin(touched)), wh.kpis, spark.createDataFrame([(d,) for d in touched], "d date"),
        rank_comments=comments.where(F.col("comment_date").isin(touched)),
    )


def backfill_kpis(spark: SparkSession, wh: Warehouse, no_category: str = "NaN") -> list:
    """Rebuild the stored KPI rows of the whole history, with missing categories as the text ``no_category``.

    Stored dates are replaced too, so a date that no longer has posts or comments loses its row.
    """
    posts = read_posts(spark, wh).fillna({"category": no_category})
    comments = read_comments(spark, wh)
    dates = posts.select(date_of("created_at").alias("d")).union(comments.select(date_of("created_at")))
    return replace_kpi_dates(posts, comments, wh.kpis, dates.union(read_kpis(spark, wh).select("kpi_date")))
