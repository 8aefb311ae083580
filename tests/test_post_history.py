"""Post versions against SQL over all day files, and on made-up files that come one by one."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from threadworks.plans import jobs
from threadworks.plans.post_history import POST_HISTORY_SQL, add_day_files, post_history, posts_on


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_equals_sql(spark, scale):
    assert_same(jobs.build_post_history(spark, data_dir(scale)), duck(data_dir(scale)), POST_HISTORY_SQL)


def test_files_one_by_one_and_again(spark, tmp_path):
    day = lambda d: dt.date(2025, 1, d)
    schema = "ds date, row_num long, id string, title string, body string, category string, upvotes long, num_comments long"
    files = {
        1: [(1, "a", "T", None, None, 1, 0), (2, "a", "T", None, None, 2, 0), (1, "b", "B", "", "x", 0, 0)],
        2: [(1, "a", "T", None, None, 2, 0)], 4: [(1, "a", "t", None, None, 2, 0), (2, "b", "B", None, "x", 0, 0)], 5: [(1, "a", "T", None, None, 2, 0)],
    }
    path = str(tmp_path / "history")
    for d in (1, 2, 2, 4, 5, 5):
        add_day_files(spark.createDataFrame([(day(d), *r) for r in files[d]], schema), path, day(d))
    history = post_history(spark, path)
    assert {(r.id, r.version, r.valid_from, r.valid_to, r.title, r.body) for r in history.collect()} == {
        ("a", 1, day(1), day(4), "T", None), ("a", 2, day(4), day(5), "t", None), ("a", 3, day(5), None, "T", None),
        ("b", 1, day(1), day(4), "B", ""), ("b", 2, day(4), None, "B", None),
    }
    assert {(r.id, r.version) for r in posts_on(history, day(4)).collect()} == {("a", 2), ("b", 2)}
