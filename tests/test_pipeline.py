"""End-to-end behaviour of the loading jobs: golden KPI rows, idempotent loads, round trips, restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from threadworks.functions.cells import decode_cells
from threadworks.operators import kpi, normalize
from threadworks.operators.comment_tree import resolved_comment_tree
from threadworks.operators.extract import extract_day
from threadworks.plans import daily_run, jobs, warehouse
from threadworks.plans.warehouse import Warehouse
from threadworks.schemas import COMMENTS, POSTS
from threadworks.sources import staging
from threadworks.streaming import incremental


def _ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def _work():
    return tempfile.mkdtemp(prefix="tw-test-")


def test_kpi_jobs_cover_every_date_with_posts(spark, sf0001):
    root, year = _work(), 365 * 86400
    for name in ("posts", "comments"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        rows.withColumn("created_at", F.col("created_at") + F.expr("INTERVAL 365 DAYS")).write.parquet(f"{root}/{name}.parquet")
    for name in ("source_posts", "source_comments"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        later = (F.col("created_utc") + year).cast(rows.schema["created_utc"].dataType)
        rows.withColumn("created_utc", later).write.parquet(f"{root}/{name}.parquet")
    want = {r.kpi_date for r in jobs.kpi_daily(spark, root).collect()}
    assert want and {r.kpi_date for r in jobs.write_kpis_day(spark, root).collect()} == want
    found = {r.kpi_date for r in jobs.run_day(spark, root).collect()}
    assert found and min(found) >= dt.date(2026, 1, 1)


def test_golden_kpi_row(spark):
    posts = [
        ("p0", "2025-03-09 22:00:00", "Physics", 4, 2), ("p1", "2025-03-10 00:00:00", "Biology", 10, 9),
        ("p2", "2025-03-10 10:00:00", "Physics", 20, 5), ("p3", "2025-03-10 12:00:00", "Biology", 3, 0),
        ("p4", "2025-03-10 14:00:00", "Economics", 5, 1), ("p5", "2025-03-10 16:00:00", None, 1, 1),
        ("p6", "2025-03-10 23:59:59", "Physics", 6, 1), ("p7", "2025-03-12 09:00:00", "Other", 2, 0),
    ]
    comments = [
        ("c01", "p0", "b", "2025-03-10 01:00:00"), ("c02", "p0", "b", "2025-03-10 02:00:00"),
        ("c03", "p1", "Unknown", "2025-03-10 00:05:00"), ("c04", "p1", "a", "2025-03-10 00:10:00"),
        ("c05", "p1", "a", "2025-03-10 00:20:00"), ("c06", "p1", "c", "2025-03-10 00:30:00"),
        ("c07", "p1", "d", "2025-03-10 00:40:00"), ("c08", "p1", "e", "2025-03-10 00:50:00"),
        ("c09", "p1", "f", "2025-03-10 00:55:00"), ("c10", "p2", "c", "2025-03-10 10:20:00"),
        ("c11", "p2", "d", "2025-03-10 10:30:00"), ("c12", "p2", "e", "2025-03-10 10:40:00"),
        ("c13", "p2", "f", "2025-03-10 10:50:00"), ("c14", "p4", "g", "2025-03-10 15:00:00"),
        ("c15", "p5", "a", "2025-03-10 16:01:00"), ("c16", "p6", "a", "2025-03-11 00:01:59"),
    ]
    p = spark.createDataFrame(
        [(i, "t", c, "b", _ts(t), "u", n, u, "x") for i, t, c, u, n in posts], POSTS
    )
    c = spark.createDataFrame([(i, pid, a, "b", _ts(t)) for i, pid, a, t in comments], COMMENTS)
    rows = kpi.kpi_daily(p, c).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.kpi_date == dt.date(2025, 3, 10)
    assert (r.total_posts, r.avg_upvotes_per_post, r.comment_to_post_ratio) == (6, 7.5, 2)
    assert r.most_common_topics == ["Biology", "Physics"]
    assert abs(r.avg_time_to_first_comment_s - 6720 / 11) < 1e-9
    assert dict(r.category_counts) == {"Biology": 2, "Physics": 2}
    assert dict(r.top_answerers) == {"a": 3, "c": 2, "d": 2, "e": 2, "f": 2}
    one = kpi.kpi_daily(p, c, "2025-03-10").collect()
    assert one == rows
    assert kpi.kpi_daily(p, c, "2025-03-12").count() == 0


# Made-up comment cells with hostile bodies, for the decoder.
HOSTILE_CELLS = [
    ("plain", "[{'comment_id': 'a', 'author': 'x', 'author_id': 'i', 'body': 'it\\'s \"q\" {x} \\n', 'created_utc': '2025-01-01 00:00:00', 'upvotes': 1}, "
              "{'comment_id': 'b', 'author_id': 'i', 'body': 'br}ace', 'created_utc': '2025-01-01 00:00:01', 'upvotes': -2}, "
              "{'comment_id': 'c', 'author': None, 'author_id': 'i', 'body': '', 'created_utc': 'Unknown', 'upvotes': 0}]"),
    ("escapes", "[{'comment_id': 'd', 'author_id': 'i', 'body': 'nbsp\\xa0zw\\u200btag\\U000e0067 c:\\\\x41', 'created_utc': '2025-01-01 00:00:00', 'upvotes': 1}]"),
    ("cut", "[{'comment_id': 'e', 'author_id': 'i', 'body': 'ok', 'created_utc': '2025-01-01 00:00:00', 'upvotes': 1}, "
            "{'comment_id': 'f' 'author_id': 'i'}, {'comment_id': 'g', 'body': 'see {x} and"),
    ("json", json.dumps([{"comment_id": "h", "author": "n", "author_id": "i", "body": "\U0001f600 \u00e9\\", "created_utc": "2025-01-01 00:00:00", "upvotes": None}])),
    ("none_body", "[{'comment_id': 'k', 'author_id': 'i', 'body': None, 'created_utc': '2025-01-01 00:00:00', 'upvotes': 1}]"),
    ("empty", "[]"),
]


def test_kpi_rows_join_posts_and_comments_twice_at_most(spark):
    """Once for topics and delays, once for the top authors; ranks and day totals read their tables besides."""
    posts, comments = spark.createDataFrame([], POSTS), spark.createDataFrame([], COMMENTS)
    assert kpi.kpi_daily(posts, comments)._jdf.queryExecution().analyzed().collectLeaves().size() == 2 * 3 + 2


def test_hostile_comment_cells(spark):
    df = spark.createDataFrame(HOSTILE_CELLS, "id string, comments string")
    got = {(r.id, r.pos): r for r in decode_cells(df).collect()}
    assert got[("plain", 0)].body == "it's \"q\" {x} \n"
    assert got[("plain", 1)].body == "br}ace" and got[("plain", 1)].upvotes == -2
    assert got[("plain", 2)].ok and got[("plain", 2)].author is None and got[("plain", 2)].body == ""
    assert got[("escapes", 0)].body == "nbsp\xa0zw\u200btag\U000e0067 c:\\x41"
    assert got[("cut", 0)].ok and not got[("cut", 1)].ok and not got[("cut", 2)].ok
    assert len([k for k in got if k[0] == "cut"]) == 3
    assert got[("json", 0)].body == "\U0001f600 \u00e9\\" and got[("json", 0)].upvotes is None
    assert got[("none_body", 0)].ok and got[("none_body", 0)].body is None
    assert not [k for k in got if k[0] == "empty"]
    rejects = {(r.post_id, r.pos, r.reason) for r in normalize.comment_rejects(df.withColumnRenamed("comments", "comments"), decode_cells(df).withColumnRenamed("id", "post_id")).collect()}
    assert ("plain", 2, "missing_field") in rejects
    assert ("cut", 1, "decode_error") in rejects and ("cut", 2, "decode_error") in rejects
    assert ("none_body", 0, "missing_field") in rejects
    assert ("empty", None, "no_records") in rejects


def _sources(spark, root):
    return spark.read.parquet(f"{root}/source_posts.parquet"), spark.read.parquet(f"{root}/source_comments.parquet")


def test_stage_round_trip_and_missing_day(spark, sf001):
    sp, sc = _sources(spark, sf001)
    tree = resolved_comment_tree(sc, sp)
    rows, _ = extract_day(sp, sc, tree, "2025-01-10")
    stage = _work()
    daily_run.stage_extract(rows, stage, "2025-01-10")
    daily_run.stage_extract(rows, stage, "2025-01-10")
    back = {r.id: r for r in staging.read_day_csv(spark, stage, "2025-01-10").collect()}
    orig = {r.id: r for r in rows.collect()}
    assert set(back) == set(orig) and orig
    for i, o in orig.items():
        b = back[i]
        for f in ("title", "body", "category", "author", "author_id", "author_createdAt", "post_created_utc", "url"):
            want = getattr(o, f)
            assert getattr(b, f) == (None if want == "" else want), (i, f)
        assert json.loads(b.comments) == [x.asDict() for x in o.comments]
    empty, _ = extract_day(sp, sc, tree, "2024-06-01")
    daily_run.stage_extract(empty, stage, "2024-06-01")
    assert staging.read_day_csv(spark, stage, "2024-06-01").count() == 0
    with pytest.raises(Exception):
        staging.read_day_csv(spark, stage, "2024-06-02").count()


def test_extract_listing_cap_and_author_rule(spark):
    base = 1741564800  # 2025-03-10 00:00:00 UTC
    rows = [(f"d{i:02d}", "c", "t", "", None, {"id": "u", "name": "n", "created_utc": 0.0}, float(base + 100 * i), 1, 0, "x", 1.0) for i in range(60)]
    rows += [(f"n{i}", "c", "t", "", None, {"id": "u", "name": "n", "created_utc": 0.0}, float(base + 86400 + i), 1, 0, "x", 1.0) for i in range(5)]
    rows += [("na", "c", "t", "", None, None, float(base + 5), 1, 0, "x", 1.0)]
    rows += [("edge0", "c", "t", "", None, None, float(base - 1), 1, 0, "x", 1.0), ("edge1", "c", "t", "", None, None, float(base + 86399), 1, 0, "x", 1.0)]
    from threadworks.schemas import SOURCE_COMMENTS, SOURCE_POSTS

    sp = spark.createDataFrame(rows, SOURCE_POSTS)
    sc = spark.createDataFrame([], SOURCE_COMMENTS)
    tree = resolved_comment_tree(sc, sp)
    full, _ = extract_day(sp, sc, tree, "2025-03-10", "c")
    ids = {r.id for r in full.collect()}
    assert len(ids) == 62 and "edge1" in ids and "edge0" not in ids
    na = [r for r in full.collect() if r.id == "na"][0]
    assert (na.author, na.author_id, na.author_createdAt) == ("Unknown", "Unknown", "Unknown")
    capped, _ = extract_day(sp, sc, tree, "2025-03-10", "c", limit=50)
    assert capped.count() == 45
    strict, rejects = extract_day(sp, sc, tree, "2025-03-10", "c", require_author=True)
    # "na" and "edge1" lie on the day and have no author; "edge0" is the day before.
    assert "na" not in {r.id for r in strict.collect()} and rejects.count() == 2


def test_daily_runs_equal_batch_and_rerun_is_idempotent(spark, sf001):
    sp, sc = _sources(spark, sf001)
    seq = Warehouse(_work())
    daily_run.run_days(spark, sp, sc, seq, "2025-01-01", "2025-01-04")
    batch = Warehouse(_work())
    daily_run.run_days_batch(spark, sp, sc, batch, "2025-01-01", "2025-01-04")

    def snapshot(wh):
        return (
            sorted(map(tuple, warehouse.read_kpis(spark, wh).select("kpi_date", "total_posts", "avg_time_to_first_comment_s", F.to_json("top_answerers")).collect())),
            sorted(map(tuple, warehouse.read_posts(spark, wh).collect())),
            sorted(map(tuple, warehouse.read_comments(spark, wh).collect())),
            sorted(map(tuple, warehouse.read_authors(spark, wh).collect()), key=str),
        )

    first = snapshot(seq)
    assert first == snapshot(batch)
    assert first[0]
    daily_run.run_day(spark, sp, sc, seq, "2025-01-02")
    assert snapshot(seq) == first


def test_land_twice_and_in_two_runs(spark, sf001):
    staged = spark.read.parquet(f"{sf001}/staged_posts.parquet")
    once = Warehouse(_work())
    warehouse.land_staged(staged, once)
    warehouse.land_staged(staged, once)
    split = Warehouse(_work())
    warehouse.land_staged(staged.where(F.col("ds") <= "2025-01-20"), split)
    warehouse.land_staged(staged.where(F.col("ds") > "2025-01-20"), split)
    a = sorted(map(tuple, warehouse.read_raw(spark, once).drop("row_num").collect()), key=str)
    b = sorted(map(tuple, warehouse.read_raw(spark, split).drop("row_num").collect()), key=str)
    assert a == b and len(a) == staged.select("id").distinct().count()


def _parts(spark, src, column, cut):
    folder = _work()
    df = spark.read.parquet(src)
    early = df.where(F.col(column) < F.lit(cut))
    late = df.where(F.col(column) >= F.lit(cut))
    return folder, early, late


def test_stream_restarts_count_nothing_twice(spark, sf001):
    folder, early, late = _parts(spark, f"{sf001}/comments.parquet", "created_at", "2025-02-01")
    work = _work()
    early.write.parquet(f"{folder}/part1")
    incremental.stream_comment_counts(spark, f"{folder}/*", f"{work}/out", f"{work}/ck")
    incremental.stream_hourly_comment_counts(spark, f"{folder}/*", f"{work}/hout", f"{work}/hck")
    late.write.parquet(f"{folder}/part2")
    got = incremental.stream_comment_counts(spark, f"{folder}/*", f"{work}/out", f"{work}/ck")
    again = incremental.stream_comment_counts(spark, f"{folder}/*", f"{work}/out", f"{work}/ck")
    hourly = incremental.stream_hourly_comment_counts(spark, f"{folder}/*", f"{work}/hout", f"{work}/hck")
    comments = spark.read.parquet(f"{sf001}/comments.parquet")
    exact = comments.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("comments"), F.max("created_at").alias("last_comment_at"),
        F.count_distinct(F.when(F.col("author_id") != "Unknown", F.col("author_id"))).alias("known_commenters"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exact.collect()))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, exact.collect()))
    exact_h = comments.groupBy(F.window("created_at", "1 hour").start.alias("w")).count()
    assert sorted(map(tuple, hourly.collect())) == sorted(map(tuple, exact_h.collect()))


def test_stream_dedup_and_kpi_refresh(spark, sf001):
    folder, early, late = _parts(spark, f"{sf001}/source_comments.parquet", "created_utc", 1738368000.0)
    work = _work()
    early.write.parquet(f"{folder}/a")
    incremental.stream_dedup_source_comments(spark, f"{folder}/*", f"{work}/out", f"{work}/ck")
    late.write.parquet(f"{folder}/b")
    early.write.parquet(f"{folder}/c")
    out = incremental.stream_dedup_source_comments(spark, f"{folder}/*", f"{work}/out", f"{work}/ck")
    ids = [r.id for r in out.select("id").collect()]
    assert len(ids) == len(set(ids)) == spark.read.parquet(f"{sf001}/source_comments.parquet").select("id").distinct().count()

    pfolder, pe, pl = _parts(spark, f"{sf001}/posts.parquet", "created_at", "2025-02-01")
    cfolder, ce, cl = _parts(spark, f"{sf001}/comments.parquet", "created_at", "2025-02-01")
    k = _work()
    pe.write.parquet(f"{pfolder}/a")
    ce.write.parquet(f"{cfolder}/a")
    incremental.stream_kpi_refresh(spark, f"{pfolder}/*", f"{cfolder}/*", f"{k}/t", f"{k}/ck")
    pl.write.parquet(f"{pfolder}/b")
    cl.write.parquet(f"{cfolder}/b")
    got = incremental.stream_kpi_refresh(spark, f"{pfolder}/*", f"{cfolder}/*", f"{k}/t", f"{k}/ck")
    want = kpi.kpi_daily(spark.read.parquet(f"{sf001}/posts.parquet"), spark.read.parquet(f"{sf001}/comments.parquet"))

    def norm(df):
        return sorted(map(tuple, df.select("kpi_date", "total_posts", "comment_to_post_ratio", F.round("avg_time_to_first_comment_s", 6), F.to_json("top_answerers"), F.to_json("category_counts")).collect()))

    assert norm(got) == norm(want)


def test_ingest_csv_day_files_resumes(spark, sf001):
    sp, sc = _sources(spark, sf001)
    tree = resolved_comment_tree(sc, sp)
    stage = _work()
    for d in ("2025-01-05", "2025-01-06"):
        rows, _ = extract_day(sp, sc, tree, d)
        daily_run.stage_extract(rows, stage, d)
    work = _work()
    wh = Warehouse(f"{work}/wh")
    incremental.ingest_new_days(spark, stage, wh, f"{work}/ck", max_files=1)
    rows, _ = extract_day(sp, sc, tree, "2025-01-07")
    daily_run.stage_extract(rows, stage, "2025-01-07")
    raw = incremental.ingest_new_days(spark, stage, wh, f"{work}/ck", max_files=1)
    again = incremental.ingest_new_days(spark, stage, wh, f"{work}/ck")
    ids = [r.id for r in raw.select("id").collect()]
    assert len(ids) == len(set(ids)) > 0
    assert again.count() == len(ids)
    assert {r.post_date for r in raw.select("post_date").distinct().collect()} == {
        dt.date(2025, 1, 5), dt.date(2025, 1, 6), dt.date(2025, 1, 7)
    }
    assert warehouse.read_kpis(spark, wh).count() > 0


def test_kpi_rows_exported_over_jdbc_equal_the_computed_ones(spark, sf0001):
    from threadworks.plans import jobs

    assert sorted(jobs.export_kpis_jdbc(spark, sf0001).collect(), key=str) == sorted(jobs.kpi_daily(spark, sf0001).collect(), key=str)


def test_export_readers_and_day_file_listing(spark, sf001):
    from threadworks.sources import exports

    folder = _work()
    src = spark.read.parquet(f"{sf001}/source_posts.parquet")
    src.write.json(f"{folder}/posts")
    back = exports.read_source_posts(spark, f"{folder}/posts", "askplainly")
    assert back.count() == src.where(F.col("community") == "askplainly").count()
    sc = spark.read.parquet(f"{sf001}/source_comments.parquet")
    sc.write.json(f"{folder}/comments")
    assert exports.read_source_comments(spark, f"{folder}/comments").count() == sc.count()

    stage = _work()
    tree = resolved_comment_tree(sc, src)
    rows, _ = extract_day(src, sc, tree, "2025-01-03")
    daily_run.stage_extract(rows, stage, "2025-01-03")
    listing = {r.ds: r for r in staging.staged_day_files(spark, stage, "2025-01-02", "2025-01-04").collect()}
    assert [listing[d].present for d in sorted(listing)] == [False, True, False]
    assert listing[dt.date(2025, 1, 3)].bytes > 0
    assert staging.staged_day_files(spark, os.path.join(stage, "nothing"), "2025-01-02", "2025-01-02").first().present is False


def test_csv_round_trip_hostile_text(spark):
    from threadworks.schemas import STAGED_CSV

    # Made-up cell values that break naive CSV handling.
    hostile = [
        "a,b", 'say "hi"', "it's", "line1\nline2", "cr\rlf\r\n", "\ttab\t", "  outer  ", "ends with \\",
        "zw​nbsp tag\U000e0067", "é combining", "NA", "None", "null", "", "\U0001f600 emoji", "}{][",
    ]
    rows = [
        (f"i{n:03d}", v, v, v, v, v, v, v, n, -n, v, v)
        for n, v in enumerate(hostile)
    ]
    df = spark.createDataFrame(rows, STAGED_CSV)
    stage = _work()
    staging.write_day_csv(df, stage, "2025-01-01")
    staging.write_day_csv(df, stage, "2025-01-01")
    back = {r.id: r for r in staging.read_day_csv(spark, stage, "2025-01-01").collect()}
    assert len(back) == len(hostile)
    for n, v in enumerate(hostile):
        r = back[f"i{n:03d}"]
        want = None if v == "" else v
        assert (r.title, r.body, r.category, r.comments, r.upvotes, r.num_comments) == (want, want, want, want, n, -n), repr(v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unanswered_alerts_equal_sql(spark, scale):
    root = data_dir(scale)
    assert_same(jobs.stream_unanswered_alerts(spark, root), duck(root), incremental.UNANSWERED_ALERTS_SQL)


def test_late_comment_withdraws_an_alert(spark, tmp_path):
    """Made-up questions and comments that arrive over three runs of the same stream."""
    def arrive(kind, schema, **row):
        row = {k: dt.datetime.fromisoformat(v) if k == "created_at" else v for k, v in row.items()}
        spark.createDataFrame([tuple(row.get(f) for f in schema.fieldNames())], schema).write.mode("append").parquet(f"{tmp_path}/{kind}")

    def flagged():
        rows = incremental.stream_unanswered_alerts(spark, f"{tmp_path}/posts", f"{tmp_path}/comments", f"{tmp_path}/out", f"{tmp_path}/progress")
        return [r.post_id for r in rows.collect()]

    arrive("posts", POSTS, post_id="a", title="why", created_at="2025-01-01T00:00:00")
    arrive("comments", COMMENTS, comment_id="x", post_id="gone", created_at="2025-01-01T23:59:59")
    assert flagged() == []
    arrive("comments", COMMENTS, comment_id="y", post_id="a", created_at="2025-01-02T00:00:01")
    assert flagged() == ["a"] and flagged() == ["a"]
    arrive("comments", COMMENTS, comment_id="z", post_id="a", created_at="2025-01-02T00:00:00")
    assert flagged() == []
