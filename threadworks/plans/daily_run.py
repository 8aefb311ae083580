"""The daily end-to-end job: extract, stage, land, normalise and store the day's KPI row.

``run_day`` is one re-runnable job for one date; ``run_days`` runs a range of dates in
ascending order. A single date keeps the reply trees of the source export in the warehouse's
stored index (``plans.reply_index``), so a run follows only comments that are new since the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadworks.functions.cells import encode_comments
from threadworks.functions.dates import as_date, epoch_to_ts as epoch_ts
from threadworks.operators.comment_tree import resolved_comment_tree
from threadworks.operators.extract import extract_day
from threadworks.operators.loads import overwrite_partition, read_stored
from threadworks.plans import warehouse
from threadworks.plans.reply_index import ReplyIndex
from threadworks.plans.warehouse import Warehouse
from threadworks.session import cut_lineage
from threadworks.sources.staging import read_day_csv, write_day_csv


def stage_extract(extract: DataFrame, stage_root: str, ds) -> str:
    """Write a day's extract as headed CSV under its date folder, comments as JSON text."""
    return write_day_csv(extract.withColumn("comments", encode_comments("comments")), stage_root, ds)


def run_day(
    spark: SparkSession,
    source_posts: DataFrame,
    source_comments: DataFrame,
    wh: Warehouse,
    ds,
    community: str = "askplainly",
    tree: DataFrame | None = None,
) -> None:
    """Extract, stage, land, normalise and replace the KPI row of one date."""
    if tree is None:
        index = ReplyIndex(spark, wh.table("reply_index"))
        index.add(source_comments, source_posts, index.next_batch())
        tree = index.tree()
    day = as_date(ds)
    extract, rejects = extract_day(source_posts, source_comments, tree, day, community)
    overwrite_partition(rejects.withColumn("ds", F.lit(day)), wh.table("extract_rejects"), "ds", day.isoformat())
    stage_extract(extract, wh.stage, day)
    warehouse.land_staged(read_day_csv(spark, wh.stage, day), wh)
    warehouse.normalize_day(spark, wh, day)
    warehouse.write_kpis_day(spark, wh, day)


def run_days(
    spark: SparkSession,
    source_posts: DataFrame,
    source_comments: DataFrame,
    wh: Warehouse,
    start,
    end,
    community: str = "askplainly",
) -> DataFrame:
    """Run every date from ``start`` to ``end`` in ascending order; returns the stored KPI table."""
    import datetime as dt

    tree = resolved_comment_tree(source_comments, source_posts)
    d, last = as_date(start), as_date(end)
    while d <= last:
        run_day(spark, source_posts, source_comments, wh, d, community, tree)
        d += dt.timedelta(days=1)
    return warehouse.read_kpis(spark, wh)


def run_days_batch(
    spark: SparkSession,
    source_posts: DataFrame,
    source_comments: DataFrame,
    wh: Warehouse,
    start,
    end,
    community: str = "askplainly",
) -> DataFrame:
    """The same stored tables as ``run_days`` (ascending daily runs), computed in one pass.

    Each post belongs to the extract of its creation date only, so landing and
    normalising all dates at once, with first-write order by date, equals loading them
    day by day; each KPI row is then taken as of right after its date's load
    (``as_loaded_daily``). Every date is staged in its own folder, as the daily job does.
    """
    from threadworks.operators.dashboard import date_range
    from threadworks.sources.staging import read_days_csv, write_days_csv

    tree = resolved_comment_tree(source_comments, source_posts)
    extract, rejects = extract_day(source_posts, source_comments, tree, start, community, last_ds=end)
    rejects = cut_lineage(rejects.withColumn("ds", F.to_date(epoch_ts("created_utc"))))
    stored = read_stored(spark, wh.table("extract_rejects"), rejects.schema)
    if stored is not None:
        old = stored.where(F.col("ds").between(F.lit(as_date(start)), F.lit(as_date(end)))).select("ds").distinct()
        for r in old.join(rejects, "ds", "left_anti").collect():  # one row per date
            overwrite_partition(rejects.limit(0), wh.table("extract_rejects"), "ds", r.ds.isoformat())
    rejects.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("ds").parquet(wh.table("extract_rejects"))
    write_days_csv(
        extract.withColumn("comments", encode_comments("comments")).withColumn("ds", F.to_date("post_created_utc")),
        wh.stage, start, end,
    )
    warehouse.land_staged(read_days_csv(spark, wh.stage, with_position=True), wh)
    warehouse.normalize_raw(warehouse.read_raw(spark, wh), wh)
    warehouse.replace_kpi_dates(
        warehouse.read_posts(spark, wh), warehouse.read_comments(spark, wh), wh.kpis,
        date_range(spark, start, end, "d"), as_loaded_daily=True,
    )
    return warehouse.read_kpis(spark, wh)
