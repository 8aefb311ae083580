"""Lines and posts that can't be extracted are reported with a reason. All rows here are made up."""

from __future__ import annotations

import json

from threadworks.operators.extract import extract_day
from threadworks.schemas import SOURCE_COMMENTS, SOURCE_POSTS
from threadworks.sources.exports import load_post_lines

POST = {
    "id": "a1", "community": "askplainly", "title": "Why?", "selftext": " two\nlines  ", "link_flair_text": None, "author": None,
    "created_utc": 1736553600.0, "score": 3, "num_comments": 0, "url": "u", "retrieved_utc": 1736600000.0,
}


def test_bad_lines_are_stored_with_a_reason(spark, tmp_path):
    good = [POST, POST, POST | {"title": ""}, POST | {"author": {"id": "x", "name": None, "created_utc": None}}, POST | {"extra": {"deep": [1]}}]
    lines = [json.dumps(p) for p in good]
    lines += [json.dumps(POST | {"id": None}), json.dumps(POST | {"created_utc": None}), json.dumps(POST | {"id": None, "created_utc": None}), "{}"]
    malformed = ['{"id": "cut', '{"id": ', "", "  ", "null", "7", '"text"', "[]", '[{"id": "a1"}]', "not json", '{"id": "a1" "title": 1}']
    (tmp_path / "export.jsonl").write_text("\n".join(lines + malformed) + "\n", encoding="utf-8")
    for _ in range(2):  # a second run replaces what the first one stored
        posts, rejects = load_post_lines(spark, str(tmp_path / "export.jsonl"), str(tmp_path / "out"))
    found = [r.asDict(recursive=True) for r in posts.collect()]
    want = [{k: v for k, v in p.items() if k != "extra"} for p in good]
    assert sorted(map(str, found)) == sorted(map(str, want))
    rejects = rejects.collect()
    assert sorted(r.raw_line for r in rejects if r.reason == "malformed") == sorted(malformed)
    assert sorted(r.reason for r in rejects if r.reason != "malformed") == ["missing_id"] * 3 + ["missing_time"]
    assert all(r.id is None and r.title is None for r in rejects if r.reason == "malformed")
    assert {r.title for r in rejects if r.reason == "missing_time"} == {"Why?"}


def test_posts_without_id_or_time_reach_the_rejects_of_a_day(spark):
    rows = [POST, POST | {"id": None}, POST | {"id": "b2", "created_utc": None}, POST | {"id": "c3", "created_utc": None, "community": "other"}]
    posts = spark.createDataFrame([tuple(r[f] for f in SOURCE_POSTS.fieldNames()) for r in rows], SOURCE_POSTS)
    tree = spark.createDataFrame([], "comment_id string, value string, reaches_post boolean")
    extract, rejects = extract_day(posts, spark.createDataFrame([], SOURCE_COMMENTS), tree, "2025-01-11")
    assert [r.id for r in extract.collect()] == ["a1"]
    assert sorted((str(r.id), r.reject_reason) for r in rejects.collect()) == [("None", "missing_id"), ("b2", "missing_time")]
