"""Warehouse queries against DuckDB SQL stating the same results."""

from __future__ import annotations

import pytest
from threadworks.plans import jobs

S, E = jobs.RANGE_START, jobs.RANGE_END


def test_dashboard_summary_equals_the_single_metrics(spark, sf001):
    s = jobs.dashboard_summary(spark, sf001).first()
    assert s.total_posts == jobs.total_posts(spark, sf001).first().posts > 0
    assert s.active_days == sum(r.posts > 0 for r in jobs.post_frequency(spark, sf001).collect())
    assert s.avg_upvotes == pytest.approx(jobs.upvotes_per_post(spark, sf001).first().avg_upvotes)
    assert s.top_topics == [r.category for r in sorted(jobs.most_common_topics(spark, sf001).collect(), key=lambda r: r["rank"])]
    assert s.comment_to_post_ratio == pytest.approx(jobs.comment_to_post_ratio(spark, sf001).first().reported_ratio)
    assert s.top_answerers == [r.author_id for r in sorted(jobs.top_answerers(spark, sf001).collect(), key=lambda r: r["rank"])]
    assert s.avg_time_to_first_comment_s == pytest.approx(jobs.time_to_first_comment(spark, sf001).first().avg_delay_s)


def test_empty_and_reversed_ranges(spark, sf001):
    from threadworks.operators import dashboard as d
    from threadworks.sources import staging

    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    comments = spark.read.parquet(f"{sf001}/comments.parquet")
    authors = spark.read.parquet(f"{sf001}/authors.parquet")
    for start, end in (("2025-02-10", "2025-02-01"), ("2030-01-01", "2030-01-03")):
        assert d.total_posts(posts, start, end).first().posts == 0
        up = d.upvotes_per_post(posts, start, end).first()
        assert up.posts == 0 and up.avg_upvotes is None
        ratio = d.comment_to_post_ratio(posts, comments, start, end).first()
        assert ratio.posts == 0 and ratio.reported_ratio is None and ratio.stored_ratio is None
        assert d.most_common_topics(posts, start, end).count() == 0
        assert d.top_answerers(comments, authors, start, end).count() == 0
        ttf = d.time_to_first_comment(posts, comments, start, end).first()
        assert ttf.answered_posts == 0 and ttf.avg_delay_s is None
        summary = d.dashboard_summary(posts, comments, authors, start, end).first()
        assert summary.total_posts == 0 and summary.active_days == 0
        assert summary.top_topics == [] and summary.top_answerers == []
        assert summary.avg_upvotes is None and summary.avg_time_to_first_comment_s is None
    assert d.post_frequency(posts, "2025-02-10", "2025-02-01").count() == 0
    days = d.post_frequency(posts, "2030-01-01", "2030-01-03").collect()
    assert [r.posts for r in days] == [0, 0, 0]
    staged = spark.read.parquet(f"{sf001}/staged_posts.parquet")
    assert staging.staged_days_report(staged, "2025-02-10", "2025-02-01").count() == 0


def test_queries_on_empty_tables(spark):
    from threadworks.operators import engagement as e
    from threadworks.operators import kpi as k
    from threadworks.schemas import AUTHORS, COMMENTS, POSTS

    posts = spark.createDataFrame([], POSTS)
    comments = spark.createDataFrame([], COMMENTS)
    authors = spark.createDataFrame([], AUTHORS)
    assert k.kpi_daily(posts, comments).count() == 0
    hours = e.hourly_activity(posts, comments).collect()
    assert len(hours) == 24 and all(r.posts == 0 and r.comments == 0 for r in hours)
    assert e.topic_trend_daily(posts).count() == 0
    rules = {r.rule: r.violations for r in e.warehouse_integrity(posts, comments, authors).collect()}
    assert rules == {name: 0 for name in e.INTEGRITY_RULES}
    assert e.author_activity(posts, comments, authors).count() == 0
    assert e.trending_title_terms(posts).count() == 0
