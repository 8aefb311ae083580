"""Runnable jobs: each takes a SparkSession and the folder holding the forum tables.

A job reads the tables it needs from ``root`` (one Parquet file per table), pins the
session to UTC and returns the result DataFrame lazily; nothing is collected here.
Parameters take the defaults a daily dashboard uses; the range jobs default to the
whole history the tables cover.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadworks.functions.cells import encode_comments
from threadworks.functions.dates import date_of, epoch_to_ts, ts_in_range
from threadworks.operators import (
    approx, classify, comment_tree, daily, dashboard, engagement, extract, graph, kpi, normalize, related, similar,
    source_posts,
)
from threadworks.plans import daily_run, post_history, warehouse
from threadworks.plans.rollups import DashboardRollups
from threadworks.plans.warehouse import Warehouse
from threadworks.session import cut_lineage, fresh_dir
from threadworks.sources import jdbc, staging
from threadworks.sources.tables import read_table, read_tables, table_path
from threadworks.streaming import incremental

# The "selected timeline" of the range jobs: the whole span of the forum history.
RANGE_START = "2025-01-01"
RANGE_END = "2025-03-08"
# The date the single-date jobs run for when none is named.
SINGLE_DAY = "2025-01-11"


def _pc(spark: SparkSession, root: str):
    return read_tables(spark, root, "posts", "comments")


# Daily KPI row and its building blocks.

def kpi_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPI rows over the whole history, with the KPI query's join filtering and weighting."""
    posts, comments = _pc(spark, root)
    return kpi.kpi_daily(posts, comments).orderBy("kpi_date")


def category_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts per UTC creation date and category; a missing category is its own group."""
    return daily.category_daily_counts(read_table(spark, root, "posts"))


def first_comment_per_post(spark: SparkSession, root: str) -> DataFrame:
    """For every answered post: first comment time, delay in seconds, stored and reported counts."""
    return daily.first_comment_per_post(*_pc(spark, root))


def author_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Comments per known author and UTC comment date, on any post."""
    return daily.author_daily_counts(read_table(spark, root, "comments"))


def top_commenters_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC date, known authors ranked top 5 by comments written that day, ties included."""
    return daily.top_commenters_daily(read_table(spark, root, "comments"))


def daily_post_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per post date: reported comment total, distinct posts and mean upvotes."""
    return daily.daily_post_totals(read_table(spark, root, "posts"))


# Dashboard metrics over the selected range.

def total_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts created in the selected date range."""
    return dashboard.total_posts(read_table(spark, root, "posts"), RANGE_START, RANGE_END)


def post_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Posts per day of the selected range, zero on days without posts."""
    return dashboard.post_frequency(read_table(spark, root, "posts"), RANGE_START, RANGE_END)


def upvotes_per_post(spark: SparkSession, root: str) -> DataFrame:
    """Mean upvotes over posts of the selected range (base rows)."""
    return dashboard.upvotes_per_post(read_table(spark, root, "posts"), RANGE_START, RANGE_END)


def most_common_topics(spark: SparkSession, root: str) -> DataFrame:
    """The 5 categories with most posts in the selected range, ranked."""
    return dashboard.most_common_topics(read_table(spark, root, "posts"), RANGE_START, RANGE_END)


def comment_to_post_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Reported and stored comments per post over the selected range."""
    return dashboard.comment_to_post_ratio(*_pc(spark, root), RANGE_START, RANGE_END)


def top_answerers(spark: SparkSession, root: str) -> DataFrame:
    """The 5 known authors with most comments in the selected range, with user names."""
    comments, authors = read_tables(spark, root, "comments", "authors")
    return dashboard.top_answerers(comments, authors, RANGE_START, RANGE_END)


def time_to_first_comment(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean delay to the first comment over answered posts of the range."""
    return dashboard.time_to_first_comment(*_pc(spark, root), RANGE_START, RANGE_END)


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    """All seven dashboard metrics of the selected range in one row."""
    posts, comments, authors = read_tables(spark, root, "posts", "comments", "authors")
    return dashboard.dashboard_summary(posts, comments, authors, RANGE_START, RANGE_END)


# Engagement analytics.

def post_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per post: stored comments, distinct commenters, first-comment delay, poster replies, count gap."""
    return engagement.post_engagement(*_pc(spark, root))


def unanswered_posts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per post date: posts without any stored comment, and their share."""
    return engagement.unanswered_posts_daily(*_pc(spark, root))


def hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Posts and comments by UTC hour of day, 24 rows."""
    return engagement.hourly_activity(*_pc(spark, root))


def daily_active_authors(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC date: distinct known posters, commenters and both."""
    return engagement.daily_active_authors(*_pc(spark, root))


def new_authors_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC date: known authors active for the first time, and those who posted that day."""
    return engagement.new_authors_daily(*_pc(spark, root))


def late_comment_lag(spark: SparkSession, root: str) -> DataFrame:
    """Comments by whole days between their post's date and their own."""
    return engagement.late_comment_lag(*_pc(spark, root))


def author_activity(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per author id: counts, first and last activity, name and account date."""
    return engagement.author_activity(*read_tables(spark, root, "posts", "comments", "authors"))


def op_reply_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per post date: how often the asker comments under their own post."""
    return engagement.op_reply_rate_daily(*_pc(spark, root))


def comment_length_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per comment date: volume and length (code points) of comment text."""
    return engagement.comment_length_daily(read_table(spark, root, "comments"))


def answer_latency_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per category: answered share and mean first-comment delay."""
    return engagement.answer_latency_by_category(*_pc(spark, root))


def top_answerers_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per category, the 5 known authors with most comments on its posts."""
    return engagement.top_answerers_by_category(*_pc(spark, root))


def returning_commenters_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Per Monday-based week: known commenters, and those active the week before too."""
    return engagement.returning_commenters_weekly(read_table(spark, root, "comments"))


def author_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Of the authors who first appeared in a week, the share active in each later week."""
    return engagement.author_retention_cohorts(*_pc(spark, root))


def top_posts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC post date, the 10 most upvoted posts."""
    return engagement.top_posts_daily(read_table(spark, root, "posts"))


def trending_title_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC post date, the 10 title words used by most posts."""
    return engagement.trending_title_terms(read_table(spark, root, "posts"))


def topic_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily posts per category with a trailing seven-day total, zero-filled."""
    return engagement.topic_trend_daily(read_table(spark, root, "posts"))


def account_age_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Posts and mean upvotes by the asking account's age at posting time."""
    posts, authors = read_tables(spark, root, "posts", "authors")
    return engagement.account_age_buckets(posts, authors)


def warehouse_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each of seven cross-table rules of the warehouse."""
    return engagement.warehouse_integrity(*read_tables(spark, root, "posts", "comments", "authors"))


# Source exports: post snapshots, reply trees and the reply graph.

DEFAULT_COMMUNITY = "askplainly"


def _tree(spark: SparkSession, root: str):
    sc, sp = read_tables(spark, root, "source_comments", "source_posts")
    return comment_tree.resolved_comment_tree(sc, sp), sp


def latest_post_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The latest snapshot of every exported post id, with its snapshot count."""
    return source_posts.latest_post_snapshots(read_table(spark, root, "source_posts"))


def score_drift(spark: SparkSession, root: str) -> DataFrame:
    """Score and reported count at the first and last retrieval of re-fetched posts."""
    return source_posts.score_drift(read_table(spark, root, "source_posts"))


def newest_posts(spark: SparkSession, root: str) -> DataFrame:
    """The 50 newest posts of the main community, as a newest-first listing shows them."""
    return source_posts.newest_posts(read_table(spark, root, "source_posts"), DEFAULT_COMMUNITY)


def flatten_comment_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every exported comment resolved to its root post, parent comment and depth."""
    return comment_tree.flatten_comment_tree(_tree(spark, root)[0])


def source_comment_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Exported comments whose reply chain never reaches a known post, with the reason."""
    return comment_tree.source_comment_orphans(_tree(spark, root)[0])


def thread_depth_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per exported post: size, top-level count, depth, authors and last time of its reply tree."""
    return comment_tree.thread_depth_stats(*_tree(spark, root))


def best_answers(spark: SparkSession, root: str) -> DataFrame:
    """Each exported question with its highest-scored direct answer."""
    return comment_tree.best_answers(*read_tables(spark, root, "source_posts", "source_comments"))


def reply_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Who replies to whom: reply counts and last reply time per author pair."""
    return comment_tree.reply_pairs(*_tree(spark, root))


def community_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per community and UTC day: posts, mean score, comments and distinct commenters."""
    tree, sp = _tree(spark, root)
    return source_posts.community_daily_summary(sp, comment_tree.flat_comment_events(tree))


def reply_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Authors grouped into connected reply communities, with the community size."""
    return graph.connected_components(comment_tree.reply_pairs(*_tree(spark, root)))


def author_reply_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank influence of every author in the weighted reply graph."""
    return graph.pagerank(comment_tree.reply_pairs(*_tree(spark, root)))


# Staging, landing and normalising. Jobs that store tables write them under a fresh
# folder of the shared checkpoint folder and return what they read back.

def _staged(spark: SparkSession, root: str):
    return read_table(spark, root, "staged_posts")


def _wh(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(fresh_dir(spark, name))


def _post_dates(posts: DataFrame) -> tuple:
    """The first and last UTC date with an exported post."""
    day = date_of(epoch_to_ts("created_utc"))
    dates = posts.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    return dates["first"] or RANGE_START, dates["last"] or RANGE_START


def _staged_extract(spark: SparkSession, root: str, out: str, keep: bool = False) -> DataFrame:
    """Write every date's extract to ``<out>/days`` and the rejected posts to ``<out>/rejects``; the extract's rows.

    With ``keep`` the rows are stored, for a caller that uses them again.
    """
    tree, sp = _tree(spark, root)
    sc = read_table(spark, root, "source_comments")
    first, last = _post_dates(sp)
    rows, rejects = extract.extract_day(sp, sc, tree, first, DEFAULT_COMMUNITY, last_ds=last)
    rows = cut_lineage(rows) if keep else rows
    rejects.write.parquet(f"{out}/rejects")
    staged = rows.withColumn("comments", encode_comments("comments")).withColumn("ds", F.to_date("post_created_utc"))
    staging.write_days_csv(staged, f"{out}/days", first, last)
    return rows


def extract_day(spark: SparkSession, root: str) -> DataFrame:
    """Every date's extract in one pass (each post lies in exactly one date), staged as CSV with its rejects beside it."""
    return _staged_extract(spark, root, fresh_dir(spark, "stage"), keep=True)


def stage_day_csv(spark: SparkSession, root: str) -> DataFrame:
    """Stage every date's extract under its date folder, then read all day folders back."""
    stage = fresh_dir(spark, "stage")
    _staged_extract(spark, root, stage)
    return staging.read_days_csv(spark, f"{stage}/days")


def staged_days_report(spark: SparkSession, root: str) -> DataFrame:
    """For each date of the range: whether its staged day file exists, its rows and posts."""
    return staging.staged_days_report(_staged(spark, root), RANGE_START, RANGE_END)


def staged_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Post ids staged more than once: where, how often, and whether the copies differ."""
    return staging.staged_duplicates(_staged(spark, root))


def _landed_valid(spark: SparkSession, root: str) -> Warehouse:
    wh = _wh(spark, "land-valid")
    warehouse.land_valid_rows(_staged(spark, root), wh)
    return wh


def validate_staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table after landing every staged day file: rows that failed, with a reason."""
    return warehouse.read_quarantine(spark, _landed_valid(spark, root))


def land_valid_rows(spark: SparkSession, root: str) -> DataFrame:
    """The raw table after landing the staged rows that pass validation."""
    return warehouse.read_raw(spark, _landed_valid(spark, root)).select(*normalize.RAW_COLUMNS)


def land_staged_posts(spark: SparkSession, root: str) -> DataFrame:
    """The raw table after landing every staged day file, first row of each post winning."""
    wh = _wh(spark, "land")
    warehouse.land_staged(_staged(spark, root), wh)
    return warehouse.read_raw(spark, wh).select(*normalize.RAW_COLUMNS)


def decode_comment_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every landed comments cell, decoded, with its place in the cell."""
    return normalize.decode_comment_cells(normalize.land_rows(_staged(spark, root)))


def comment_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Comment records (and empty cells) that normalising cannot load, with one reason each."""
    return normalize.comment_rejects(normalize.land_rows(_staged(spark, root)))


def _built(spark: SparkSession, root: str) -> Warehouse:
    wh = _wh(spark, "warehouse")
    warehouse.land_staged(_staged(spark, root), wh)
    warehouse.normalize_raw(warehouse.read_raw(spark, wh), wh)
    return wh


def normalize_day(spark: SparkSession, root: str) -> DataFrame:
    """Normalise every landed post date into an empty warehouse; the comment rows written."""
    return warehouse.read_comments(spark, _built(spark, root))


def normalize_day_single(spark: SparkSession, root: str, ds: str = SINGLE_DAY) -> DataFrame:
    """Land every staged day file, normalise the posts of one date only; the comment rows written."""
    wh = _wh(spark, "warehouse")
    warehouse.land_staged(_staged(spark, root), wh)
    warehouse.normalize_day(spark, wh, ds)
    return warehouse.read_comments(spark, wh)


def build_warehouse_posts(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse posts table built from all landed rows."""
    return warehouse.read_posts(spark, _built(spark, root))


def build_warehouse_comments(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse comments table built from all landed comment cells."""
    return warehouse.read_comments(spark, _built(spark, root))


def build_warehouse_authors(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse authors table built from all landed posters and commenters."""
    return warehouse.read_authors(spark, _built(spark, root))


def write_kpis_day(spark: SparkSession, root: str) -> DataFrame:
    """Replace every date's stored KPI row, then replace them all again; read the table back.

    Each pass recomputes the rows of all its dates in one job and replaces each date's
    partition (dates without a row get an empty one), as the per-date job does for one.
    """
    posts, comments = _pc(spark, root)
    wh = _wh(spark, "kpis")
    days = posts.select(date_of("created_at").alias("d"))
    for _ in range(2):
        warehouse.replace_kpi_dates(posts, comments, wh.kpis, days)
    return warehouse.read_kpis(spark, wh)


def backfill_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The KPI table of the whole history, rebuilt from the staged day files; a missing category counts as 'NaN'."""
    wh = _built(spark, root)
    warehouse.backfill_kpis(spark, wh)
    return warehouse.read_kpis(spark, wh)


#: Day files that are added to the post history together when several are waiting.
HISTORY_FILES = 14


def build_post_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each staged post, added while the day files arrive; the last ones come twice."""
    staged = _staged(spark, root)
    path = fresh_dir(spark, "post-history")
    days = sorted(r.ds for r in staged.where("ds IS NOT NULL").select("ds").distinct().collect())
    groups = [days[i : i + HISTORY_FILES] for i in range(0, len(days), HISTORY_FILES)]
    for group in groups + groups[-1:]:
        post_history.add_day_files(staged.where(F.col("ds").between(group[0], group[-1])), path, group[0])
    return post_history.post_history(spark, path)


def load_audit_daily(spark: SparkSession, root: str) -> DataFrame:
    """What became of every staged row and comment record of each day file."""
    return normalize.load_audit(_staged(spark, root))


def run_day(spark: SparkSession, root: str) -> DataFrame:
    """Every date of the history run end to end from empty storage; the stored KPI table."""
    sp, sc = read_tables(spark, root, "source_posts", "source_comments")
    first, last = _post_dates(sp.where(F.col("community") == DEFAULT_COMMUNITY))
    return daily_run.run_days_batch(spark, sp, sc, _wh(spark, "run"), first, last, DEFAULT_COMMUNITY)


def run_day_single(spark: SparkSession, root: str, ds: str = SINGLE_DAY) -> DataFrame:
    """One date run end to end from empty storage; every row it stored, with its table's name and its key."""
    wh = _wh(spark, "run")
    daily_run.run_day(spark, *read_tables(spark, root, "source_posts", "source_comments"), wh, ds, DEFAULT_COMMUNITY)
    return warehouse.stored_rows(spark, wh)


#: Dates whose posts and comments are brought into the rollups together when several are waiting.
ROLLUP_DAYS = 7


def refresh_dashboard_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals per topic, kept while posts and comments arrive date by date; the last arrival comes twice."""
    posts, comments = _pc(spark, root)
    rollups = DashboardRollups(spark, fresh_dir(spark, "rollups"))
    ends = posts.select("created_at").union(comments.select("created_at")).agg(F.min(date_of("created_at")).alias("first"), F.max(date_of("created_at")).alias("last")).first()
    day = ends["first"]
    while day is not None and day <= ends["last"]:
        until = min(day + timedelta(days=ROLLUP_DAYS - 1), ends["last"])
        arrived = [df.where(ts_in_range("created_at", day, until)) for df in (posts, comments)]
        for _ in range(2 if until == ends["last"] else 1):
            rollups.refresh(*arrived, day)
        day = until + timedelta(days=1)
    return rollups.totals()


def export_tables_jdbc(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse posts copied into an embedded database over JDBC (insert-if-absent), read back."""
    url = jdbc.embedded_derby_url(fresh_dir(spark, "jdbc"))
    return jdbc.export_if_absent(read_table(spark, root, "posts"), url, "POSTS", "post_id")


def export_kpis_jdbc(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPI rows stored in an embedded database, stored again as a re-run does, and read back."""
    url = jdbc.embedded_derby_url(fresh_dir(spark, "jdbc"))
    rows = cut_lineage(kpi.kpi_daily(*_pc(spark, root)))
    jdbc.export_replacing(rows, url, "KPI_DAILY", "kpi_date")
    return jdbc.export_replacing(rows, url, "KPI_DAILY", "kpi_date")


# Streams over the tables as they arrive.

def stream_comment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running per-post comment counts from the comment stream, read back after the run."""
    work = fresh_dir(spark, "comment-counts")
    return incremental.stream_comment_counts(spark, table_path(root, "comments"), f"{work}/out", f"{work}/checkpoint")


def stream_hourly_comment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Comments per UTC hour from the comment stream, none dropped as late."""
    work = fresh_dir(spark, "hourly-counts")
    return incremental.stream_hourly_comment_counts(spark, table_path(root, "comments"), f"{work}/out", f"{work}/checkpoint")


def stream_dedup_source_comments(spark: SparkSession, root: str) -> DataFrame:
    """The exported comment stream with each comment id emitted once."""
    work = fresh_dir(spark, "dedup-comments")
    return incremental.stream_dedup_source_comments(
        spark, table_path(root, "source_comments"), f"{work}/out", f"{work}/checkpoint"
    )


def stream_kpi_refresh(spark: SparkSession, root: str) -> DataFrame:
    """KPI rows kept current while posts and comments stream in; the stored table after the run."""
    work = fresh_dir(spark, "kpi-refresh")
    return incremental.stream_kpi_refresh(
        spark, table_path(root, "posts"), table_path(root, "comments"), f"{work}/tables", f"{work}/checkpoint"
    )


def stream_reply_index(spark: SparkSession, root: str) -> DataFrame:
    """Every exported comment with its question and depth, attached while posts and comments stream in."""
    work = fresh_dir(spark, "reply-index")
    return incremental.stream_reply_index(
        spark, table_path(root, "source_posts"), table_path(root, "source_comments"), f"{work}/index", f"{work}/checkpoint"
    )


def stream_unanswered_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Questions that got no comment within 24 hours, watched while posts and comments stream in."""
    work = fresh_dir(spark, "unanswered-alerts")
    return incremental.stream_unanswered_alerts(
        spark, table_path(root, "posts"), table_path(root, "comments"), f"{work}/out", f"{work}/checkpoint"
    )


# Approximate aggregates, near-duplicate titles and category prediction.

def approx_distinct_commenters_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct known commenters per UTC date (HyperLogLog++)."""
    return approx.approx_distinct_commenters_daily(read_table(spark, root, "comments"))


def approx_first_comment_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile first-comment delay per post date."""
    return approx.approx_first_comment_delay_quantiles(*_pc(spark, root))


def approx_top_answerers(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter commenters (at least 1% of comments) with approximate counts."""
    return approx.approx_top_answerers(read_table(spark, root, "comments"))


def near_duplicate_questions(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose title repeats an earlier post's title (Jaccard at least 0.8)."""
    return similar.near_duplicate_questions(read_table(spark, root, "posts"))


def related_answered_questions(spark: SparkSession, root: str) -> DataFrame:
    """For every question without a comment, the three answered questions with the most similar titles."""
    return related.related_answered_questions(*_pc(spark, root))


def predict_missing_category(spark: SparkSession, root: str) -> DataFrame:
    """A predicted category for every post without one."""
    return classify.predict_missing_category(read_table(spark, root, "posts"))
