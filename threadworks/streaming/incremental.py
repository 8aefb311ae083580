"""Structured Streaming jobs over arriving posts, comments and staged day files.

Every query saves its progress (and any aggregation state) in a checkpoint folder and
runs with ``trigger(availableNow=True)``: each run takes what is new since the last
one and stops, and a run restarted after a failure resumes from its checkpoint.

Sinks are exactly-once:

* Append-only results (deduplicated comments) use the Parquet file sink, whose commit
  log never repeats a batch.
* Running aggregates are emitted in ``update`` mode into ``foreachBatch``, which
  writes each micro-batch to its own ``batch_id=N`` folder with overwrite: a replayed
  batch replaces its own folder, and readers take the newest version of each key.
* Warehouse loads inside ``foreachBatch`` are insert-if-absent, so replays add nothing.

No watermark is used where every late row must still count; that state is
bounded by keys (posts, hours, ids), not by rows, and a RocksDB state store keeps it
on local disk instead of executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadworks.functions.dates import date_of, known_author
from threadworks.operators.loads import read_stored
from threadworks.plans import warehouse
from threadworks.plans.reply_index import ReplyIndex
from threadworks.plans.warehouse import Warehouse
from threadworks.schemas import COMMENTS, POSTS, SOURCE_COMMENTS, SOURCE_POSTS, STAGED_CSV, STAGED_POSTS
from threadworks.session import cut_lineage, use_utc

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prepare(spark: SparkSession) -> None:
    use_utc(spark)
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB)


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options) -> DataFrame:
    """A stream of the files under ``path``; a path naming a single file streams just that file."""
    _prepare(spark)
    reader = spark.readStream.schema(schema).options(**options)
    if path.rstrip("/").endswith(f".{fmt}"):
        parent, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", parent)
        path = f"{parent}/{name[:-1]}[{name[-1]}]"
    return reader.format(fmt).load(path)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _versioned_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def read_latest(spark: SparkSession, path: str, key: list[str], schema: T.StructType) -> DataFrame:
    """The newest version of every key written by a versioned sink."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType(), True)])
    df = read_stored(spark, path, full)
    if df is None:
        return spark.createDataFrame([], schema)
    rest = [c for c in schema.fieldNames() if c not in key]
    return (
        df.groupBy(*key)
        .agg(F.max(F.struct("batch_id", *rest)).alias("r"))
        .select(*key, *[F.col(f"r.{c}").alias(c) for c in rest])
    )


COMMENTS_BY_AUTHOR = T.StructType([
    T.StructField("post_id", T.StringType()), T.StructField("author_id", T.StringType()),
    T.StructField("comments", T.LongType()), T.StructField("last_comment_at", T.TimestampType()),
])


def stream_comment_counts(spark: SparkSession, comments_path: str, out: str, checkpoint: str) -> DataFrame:
    """Running per-post comment count, latest comment time and distinct known commenters.

    State and stored rows are per post and author, so none grows with a post's commenters.
    """
    stream = file_stream(spark, comments_path, COMMENTS)
    counts = stream.groupBy("post_id", "author_id").agg(
        F.count(F.lit(1)).alias("comments"), F.max("created_at").alias("last_comment_at")
    )
    _run(counts.writeStream.outputMode("update").foreachBatch(_versioned_sink(out)), checkpoint)
    return read_latest(spark, out, ["post_id", "author_id"], COMMENTS_BY_AUTHOR).groupBy("post_id").agg(
        F.sum("comments").alias("comments"),
        F.max("last_comment_at").alias("last_comment_at"),
        F.count(F.when(known_author("author_id"), 1)).alias("known_commenters"),
    )


HOURLY = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("comments", T.LongType())])


def stream_hourly_comment_counts(spark: SparkSession, comments_path: str, out: str, checkpoint: str) -> DataFrame:
    """Comments per UTC hour of ``created_at``; no watermark, so no comment is dropped as late."""
    stream = file_stream(spark, comments_path, COMMENTS)
    hourly = stream.groupBy(F.window("created_at", "1 hour")).agg(F.count(F.lit(1)).alias("comments")).select(
        F.col("window.start").alias("window_start"), "comments"
    )
    _run(hourly.writeStream.outputMode("update").foreachBatch(_versioned_sink(out)), checkpoint)
    return read_latest(spark, out, ["window_start"], HOURLY)


def stream_dedup_source_comments(spark: SparkSession, source_comments_path: str, out: str, checkpoint: str) -> DataFrame:
    """Each source comment id once; seen ids live in the checkpointed state across runs."""
    stream = file_stream(spark, source_comments_path, SOURCE_COMMENTS)
    _run(stream.dropDuplicates(["id"]).writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.schema(SOURCE_COMMENTS).parquet(out)


def stream_reply_index(
    spark: SparkSession, posts_path: str, comments_path: str, root: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Attach every exported comment to its question while posts and comments arrive in any order.

    Both streams are merged, so one batch number covers what arrived of each. A replayed batch
    replaces its own rows of the stored index.
    """
    options = {"maxFilesPerTrigger": str(max_files)} if max_files else {}
    posts = file_stream(spark, posts_path, SOURCE_POSTS, **options).select(
        F.lit(True).alias("is_post"), "id", F.lit(None).cast("string").alias("parent_id"), F.lit(None).cast("long").alias("score")
    )
    comments = file_stream(spark, comments_path, SOURCE_COMMENTS, **options).select(F.lit(False).alias("is_post"), "id", "parent_id", "score")
    index = ReplyIndex(spark, root)

    def load(batch: DataFrame, batch_id: int) -> None:
        index.add(batch.where("NOT is_post"), batch.where("is_post"), batch_id)

    _run(posts.unionByName(comments).writeStream.foreachBatch(load), checkpoint)
    return index.rows()


#: Questions without a comment in their first 24 hours, once the data has reached that deadline.
UNANSWERED_ALERTS_SQL = """
WITH clock AS (
    SELECT max(created_at) AS now FROM (SELECT created_at FROM posts UNION ALL SELECT created_at FROM comments)
), answers AS (
    SELECT post_id, min(created_at) AS first_at FROM comments GROUP BY post_id
), due AS (
    SELECT post_id, title, created_at, created_at + INTERVAL 24 HOUR AS alert_at FROM posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY created_at DESC NULLS LAST, title DESC NULLS LAST) = 1
)
SELECT post_id, title, created_at, alert_at
FROM due LEFT JOIN answers USING (post_id) CROSS JOIN clock
WHERE alert_at <= now AND (first_at IS NULL OR first_at > alert_at)
"""

POST_ANSWERS = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("post", T.StructType([T.StructField("created_at", T.TimestampType()), T.StructField("title", T.StringType())])),
    T.StructField("first_comment_at", T.TimestampType()), T.StructField("last_comment_at", T.TimestampType()),
])


def stream_unanswered_alerts(spark: SparkSession, posts_path: str, comments_path: str, out: str, checkpoint: str) -> DataFrame:
    """Posts that got no comment within 24 hours, as far as the posts and comments received tell.

    The state per post is its first and last comment time, so events may arrive in any order.
    The flags are derived from it when read: a late comment dated in time withdraws one.
    """
    posts = file_stream(spark, posts_path, POSTS).select(
        "post_id", F.struct("created_at", "title").alias("post"), F.lit(None).cast("timestamp").alias("commented_at")
    )
    comments = file_stream(spark, comments_path, COMMENTS).select(
        "post_id", F.lit(None).cast(POST_ANSWERS["post"].dataType).alias("post"), F.col("created_at").alias("commented_at")
    )
    answers = posts.unionByName(comments).groupBy("post_id").agg(
        F.max("post").alias("post"), F.min("commented_at").alias("first_comment_at"), F.max("commented_at").alias("last_comment_at")
    )
    _run(answers.writeStream.outputMode("update").foreachBatch(_versioned_sink(out)), checkpoint)

    latest = read_latest(spark, out, ["post_id"], POST_ANSWERS)
    now = latest.agg(F.max(F.greatest("post.created_at", "last_comment_at"))).first()[0]
    due = latest.where("post IS NOT NULL").select(
        "post_id", "post.title", "post.created_at", F.expr("post.created_at + INTERVAL 24 HOURS").alias("alert_at"), "first_comment_at"
    )
    unanswered = F.col("first_comment_at").isNull() | (F.col("first_comment_at") > F.col("alert_at"))
    return due.where((F.col("alert_at") <= F.lit(now)) & unanswered).drop("first_comment_at")


def stream_kpi_refresh(spark: SparkSession, posts_path: str, comments_path: str, root: str, checkpoint: str) -> DataFrame:
    """Keep stored KPI rows current while posts and comments arrive.

    Both streams are merged into one envelope stream, so one ``foreachBatch`` sees each
    micro-batch. It stores the batch's posts and comments as they came, in their own
    ``batch_id=N`` folders (a replayed batch overwrites its folder, so nothing is
    counted twice), then recomputes and replaces the KPI rows of every date the batch
    touches: dates of its posts, of its comments, and of those comments' posts.
    """
    posts = file_stream(spark, posts_path, POSTS)
    comments = file_stream(spark, comments_path, COMMENTS)
    p_struct = F.struct(*[F.col(f.name) for f in POSTS.fields])
    c_struct = F.struct(*[F.col(f.name) for f in COMMENTS.fields])
    merged = posts.select(p_struct.alias("p"), F.lit(None).cast(COMMENTS).alias("c")).unionByName(
        comments.select(F.lit(None).cast(POSTS).alias("p"), c_struct.alias("c"))
    )
    posts_dir, comments_dir, kpi_dir = (f"{root.rstrip('/')}/{n}" for n in ("posts", "comments", "kpi_daily"))

    def stored(path: str, schema: T.StructType) -> DataFrame:
        full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType(), True)])
        df = read_stored(spark, path, full)
        return spark.createDataFrame([], schema) if df is None else df.select(*schema.fieldNames())

    def load(batch: DataFrame, batch_id: int) -> None:
        new_posts = batch.where(F.col("p").isNotNull()).select("p.*")
        new_comments = batch.where(F.col("c").isNotNull()).select("c.*")
        new_posts.write.mode("overwrite").parquet(f"{posts_dir}/batch_id={batch_id}")
        new_comments.write.mode("overwrite").parquet(f"{comments_dir}/batch_id={batch_id}")
        all_posts, all_comments = stored(posts_dir, POSTS), stored(comments_dir, COMMENTS)
        written_posts = spark.read.schema(POSTS).parquet(f"{posts_dir}/batch_id={batch_id}")
        written_comments = spark.read.schema(COMMENTS).parquet(f"{comments_dir}/batch_id={batch_id}")
        touched = (
            written_posts.select(date_of("created_at").alias("d"))
            .unionByName(written_comments.select(date_of("created_at").alias("d")))
            .unionByName(
                written_comments.select("post_id").distinct()
                .join(all_posts.select("post_id", date_of("created_at").alias("d")), "post_id")
                .select("d")
            )
        )
        warehouse.replace_kpi_dates(all_posts, all_comments, kpi_dir, touched)

    _run(merged.writeStream.foreachBatch(load), checkpoint)
    return warehouse._read(spark, kpi_dir, warehouse.KPI).select(*warehouse.KPI_COLUMNS)


def ingest_new_days(spark: SparkSession, stage_root: str, wh: Warehouse, checkpoint: str, fmt: str = "csv", max_files: int | None = None) -> DataFrame:
    """Land staged day files as they arrive, normalise each batch and refresh touched KPI rows.

    ``fmt="csv"`` reads the staged CSV day folders (``ds`` from the folder name,
    rows numbered in the order of the file names); ``fmt="parquet"`` reads day files whose rows
    already carry ``ds`` and ``row_num``. Returns the raw table after the run.
    """
    from threadworks.sources.staging import CSV_READ, numbered_rows

    options = dict(CSV_READ) if fmt == "csv" else {}
    if max_files:
        options["maxFilesPerTrigger"] = str(max_files)
    if fmt == "csv":
        schema = T.StructType(STAGED_CSV.fields + [T.StructField("ds", T.DateType(), True)])
    else:
        schema = STAGED_POSTS
    stream = file_stream(spark, stage_root, schema, fmt, **options)
    if fmt == "csv":
        stream = stream.select("*", "_metadata.file_name")

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if "row_num" not in rows.columns:
            names = sorted(r.file_name for r in rows.select("file_name").distinct().collect())
            rows = numbered_rows(rows, names)
        ids = cut_lineage(rows.select("id").distinct())
        warehouse.land_staged(rows, wh)
        # Everything after landing starts from the stored rows of the batch's ids, not from those just
        # added: a batch replayed after a stop adds none, but may not have come further.
        raw = cut_lineage(warehouse.read_raw(spark, wh).join(ids, "id", "left_semi"))
        warehouse.normalize_raw(raw, wh)
        post_dates = [r.post_date for r in raw.where("post_date IS NOT NULL").select("post_date").distinct().collect()]
        comments = warehouse.read_dated_comments(spark, wh).where(F.col("post_date").isin(post_dates))
        comments = comments.join(ids.withColumnRenamed("id", "post_id"), "post_id", "left_semi")
        touched = raw.select(F.col("post_date").alias("d")).unionByName(comments.select(date_of("created_at").alias("d")))
        warehouse.write_kpis_dates(spark, wh, touched)

    _run(stream.writeStream.foreachBatch(load), checkpoint)
    return warehouse.read_raw(spark, wh).select(*[f.name for f in warehouse.RAW_POSTS.fields])
