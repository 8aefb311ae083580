"""Stored daily totals against the formulas over base rows, also after late and repeated arrivals."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from threadworks.operators import dashboard
from threadworks.plans import jobs
from threadworks.plans.rollups import ROLLUPS_SQL, DashboardRollups, range_metrics, range_topics


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_totals_equal_sql_and_give_the_dashboard_metrics(spark, scale):
    root = data_dir(scale)
    totals = jobs.refresh_dashboard_rollups(spark, root)
    assert_same(totals, duck(root), ROLLUPS_SQL)
    posts, comments = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("posts", "comments"))
    for start, end in (("2025-01-01", "2025-03-08"), ("2025-01-10", "2025-01-12"), ("2026-01-01", "2026-01-02")):
        found = range_metrics(totals, start, end).first()
        want = {}
        for row in (
            dashboard.upvotes_per_post(posts, start, end), dashboard.comment_to_post_ratio(posts, comments, start, end),
            dashboard.time_to_first_comment(posts, comments, start, end),
        ):
            want |= row.first().asDict()
        for name, value in want.items():
            assert found[name] == value or math.isclose(found[name], value, rel_tol=1e-9), name
        topics = [(r.category, r.posts) for r in range_topics(totals, start, end).limit(5).collect()]
        assert topics == [(r.category, r.posts) for r in dashboard.most_common_topics(posts, start, end).orderBy("rank").collect()]


def test_late_early_and_repeated_arrivals(spark, tmp_path):
    """Made-up posts: one is commented on before it arrives, one late, one never."""
    at = lambda day, hour: dt.datetime(2025, 1, day, hour, tzinfo=dt.timezone.utc)
    posts = {
        1: [("a", at(1, 10), "x", 5, 2)], 2: [("b", at(2, 10), None, -1, 0), ("a", at(2, 11), "again", 9, 9)], 3: [("c", at(3, 1), "x", 0, 1)],
    }
    comments = {1: [("b", at(1, 9)), ("gone", at(1, 9))], 2: [("a", at(2, 10))], 3: [("a", at(1, 11)), ("a", at(3, 2))]}
    rollups = DashboardRollups(spark, str(tmp_path))
    for day in (1, 2, 2, 3, 3):
        rollups.refresh(
            spark.createDataFrame(posts[day], "post_id string, created_at timestamp, category string, upvotes long, num_comments long"),
            spark.createDataFrame(comments[day], "post_id string, created_at timestamp"), dt.date(2025, 1, day),
        )
    assert {tuple(r) for r in rollups.totals().collect()} == {
        (dt.date(2025, 1, 1), "x", 1, 5, 2, 3, 1, 3600.0), (dt.date(2025, 1, 2), None, 1, -1, 0, 1, 1, -90000.0), (dt.date(2025, 1, 3), "x", 1, 0, 1, 0, 0, 0.0),
    }
