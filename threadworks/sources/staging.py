"""The landing folder: one CSV day file set per date under ``<root>/ds=<date>/``.

CSV options are chosen so every text value round-trips exactly: the writer quotes every
field and never trims, quotes are escaped by doubling, and the reader accepts quoted
multi-line cells. A multi-line CSV file cannot be split by the reader, so a day is
written as many part files (one per task) rather than one large file.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadworks.functions.dates import as_date
from threadworks.operators.dashboard import date_range
from threadworks.schemas import STAGED_CSV

CSV_WRITE = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}

#: Most files of a date when many dates are written at once.
DAY_PARTS = 16


def day_folder(root: str, ds) -> str:
    """The object key prefix of a staged day: ``<root>/ds=YYYY-MM-DD``."""
    return f"{root.rstrip('/')}/ds={as_date(ds).isoformat()}"


def write_day_csv(extract: DataFrame, root: str, ds) -> str:
    """Write the day's twelve-column rows as headed CSV, replacing only that day's folder."""
    path = day_folder(root, ds)
    extract.select(*[f.name for f in STAGED_CSV.fields]).write.mode("overwrite").options(**CSV_WRITE).csv(path)
    return path


def read_day_csv(spark: SparkSession, root: str, ds) -> DataFrame:
    """Read one staged day with the declared schema; fails when the day was never written.

    Adds ``ds`` and ``row_num``, which follows the names of the day's part files and the row's
    place in its file.
    """
    path = day_folder(root, ds)
    df = spark.read.schema(STAGED_CSV).options(**CSV_READ).csv(path)
    return _with_position(df, F.lit(as_date(ds)))


def numbered_rows(rows: DataFrame, names: list[str]) -> DataFrame:
    """``rows`` as read from files, with ``row_num`` in place of ``file_name``; ``names`` are all files in order.

    Spark packs files into tasks by size, so the order in which it reads them is not that of their names.
    """
    # Within a task rows are numbered as they are read, and a multi-line CSV file is never split.
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    order = rows.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names)], "file_name string, file_order long")
    rows = rows.withColumn("place", place).join(F.broadcast(order), "file_name", "left")
    known = F.coalesce("file_order", F.raise_error(F.concat(F.lit("file without a place in the order: "), "file_name")).cast("long"))
    return rows.withColumn("row_num", F.shiftleft(known, 33) + F.col("place")).drop("file_name", "file_order", "place")


def _with_position(df: DataFrame, ds: Column) -> DataFrame:
    names = sorted({f.rsplit("/", 1)[-1] for f in df.inputFiles()})
    rows = numbered_rows(df.select("*", "_metadata.file_name"), names)
    return rows.select(ds.alias("ds"), "row_num", *[f.name for f in STAGED_CSV.fields])


def staged_days_report(staged: DataFrame, start, end) -> DataFrame:
    """For each date of ``[start, end]``: whether its day file exists, its rows and distinct post ids."""
    s, e = as_date(start), as_date(end)
    per_day = (
        staged.where(F.col("ds").between(F.lit(s), F.lit(e)))
        .groupBy("ds")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"))
    )
    days = date_range(staged.sparkSession, s, e, "ds")
    zero = F.lit(0).cast("long")
    return days.join(per_day, "ds", "left").select(
        "ds",
        F.col("rows").isNotNull().alias("present"),
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("distinct_ids", zero).alias("distinct_ids"),
    )


CONTENT_COLUMNS = [f.name for f in STAGED_CSV.fields if f.name != "id"]


def staged_duplicates(staged: DataFrame) -> DataFrame:
    """Post ids staged more than once: where, how many copies, and whether the copies disagree."""
    return (
        staged.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("ds").alias("files"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.min(F.struct("ds", "row_num", "upvotes")).alias("first"),
            F.max(F.struct("ds", "row_num", "upvotes")).alias("last"),
            F.count_distinct(F.struct(*CONTENT_COLUMNS)).alias("variants"),
        )
        .where(F.col("copies") > 1)
        .select(
            "id", "copies", "files", "first_ds", "last_ds",
            F.col("first.upvotes").alias("upvotes_first"), F.col("last.upvotes").alias("upvotes_last"),
            (F.col("variants") > 1).alias("differs"),
        )
    )


STAGED_DAYS_REPORT_SQL_TEMPLATE = """
SELECT CAST(d.ds AS DATE) AS ds, s.ds IS NOT NULL AS present, COALESCE(s.rows, 0) AS rows,
       COALESCE(s.distinct_ids, 0) AS distinct_ids
FROM (SELECT unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY)) AS ds) d
LEFT JOIN (SELECT ds, COUNT(*) AS rows, COUNT(DISTINCT id) AS distinct_ids FROM staged_posts GROUP BY ds) s
ON s.ds = CAST(d.ds AS DATE)
"""

STAGED_DUPLICATES_SQL = """
SELECT id, COUNT(*) AS copies, COUNT(DISTINCT ds) AS files, MIN(ds) AS first_ds, MAX(ds) AS last_ds,
       arg_min(upvotes, (ds, row_num)) AS upvotes_first, arg_max(upvotes, (ds, row_num)) AS upvotes_last,
       COUNT(DISTINCT (title, body, category, author, author_id, author_createdAt, post_created_utc,
                       upvotes, num_comments, url, comments)) > 1 AS differs
FROM staged_posts GROUP BY id HAVING COUNT(*) > 1
"""


def write_days_csv(rows: DataFrame, root: str, start, end) -> None:
    """Write rows of many dates (column ``ds``) at once, replacing the folder of every date from start to end.

    A date without rows gets a folder without rows, so nothing staged for it earlier remains.
    """
    present = {r["ds"] for r in rows.select("ds").distinct().collect()}
    day, last = as_date(start), as_date(end)
    while day <= last:
        if day not in present:
            write_day_csv(rows.limit(0), root, day)
        day += timedelta(days=1)
    # A task gets whole parts of dates, so a date has at most DAY_PARTS files.
    rows = rows.repartition("ds", F.pmod(F.xxhash64("id"), F.lit(DAY_PARTS)))
    rows.select(*[f.name for f in STAGED_CSV.fields], "ds").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("ds").options(**CSV_WRITE).csv(root)


def read_days_csv(spark: SparkSession, root: str, with_position: bool = False) -> DataFrame:
    """Read every staged day folder under ``root``; with ``ds`` (from the folder) and ``row_num`` if asked."""
    from pyspark.sql import types as T

    schema = T.StructType(STAGED_CSV.fields + [T.StructField("ds", T.DateType(), True)])
    df = spark.read.schema(schema).options(**CSV_READ).csv(root)
    if with_position:
        return _with_position(df, F.col("ds"))
    return df.select(*[f.name for f in STAGED_CSV.fields])


def staged_day_files(spark: SparkSession, root: str, start, end) -> DataFrame:
    """For each date of ``[start, end]``: whether its day folder holds files, how many and their bytes.

    Lists the files of ``<root>/ds=*`` with the binary-file source selecting only path
    and length, so file contents are never read.
    """
    s, e = as_date(start), as_date(end)
    try:
        files = (
            spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(f"{root.rstrip('/')}/ds=*")
            .select("path", "length")
        )
        per_day = (
            files.select(F.to_date(F.regexp_extract("path", r"/ds=(\d{4}-\d{2}-\d{2})/", 1)).alias("ds"), "length")
            .groupBy("ds")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
        )
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        per_day = None
    days = date_range(spark, s, e, "ds")
    zero = F.lit(0).cast("long")
    if per_day is None:
        return days.select("ds", F.lit(False).alias("present"), zero.alias("files"), zero.alias("bytes"))
    return days.join(per_day, "ds", "left").select(
        "ds",
        F.coalesce(F.col("files") > 0, F.lit(False)).alias("present"),
        F.coalesce("files", zero).alias("files"),
        F.coalesce("bytes", zero).alias("bytes"),
    )
