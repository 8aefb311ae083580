"""Landing, comment decoding and warehouse builds, checked against plain-Python versions."""

from __future__ import annotations

import glob
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.oracle import assert_same, duck
from threadworks.operators.loads import insert_if_absent
from threadworks.plans import jobs, warehouse
from threadworks.schemas import STAGED_POSTS
from threadworks.sources import staging
from threadworks.sources.staging import STAGED_DAYS_REPORT_SQL_TEMPLATE, STAGED_DUPLICATES_SQL
from threadworks.streaming import incremental


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    from tests.conftest import data_dir

    return data_dir(request.param)


def _expected_records(root):
    out = {}
    for pid, r in brute.landed(root).items():
        recs, cut = brute.split_cell(r["comments"])
        for pos, text in enumerate(recs):
            out[(pid, pos)] = brute.decode_record(text)
        if cut:
            out[(pid, len(recs))] = None
    return out


def test_decode_comment_cells(spark, root):
    expect = _expected_records(root)
    got = {(r.post_id, r.pos): r for r in jobs.decode_comment_cells(spark, root).collect()}
    assert set(got) == set(expect)
    for k, e in expect.items():
        g = got[k]
        if e is None:
            assert g.ok is False and g.comment_id is None, k
        else:
            assert g.ok is True, (k, e)
            assert {f: getattr(g, f) for f in e} == e, k


def test_comment_rejects(spark, root):
    expect = set()
    records = _expected_records(root)
    with_records = {pid for pid, _ in records}
    for (pid, pos), e in records.items():
        if e is None:
            expect.add((pid, pos, "decode_error"))
        elif any(e[f] is None for f in ("comment_id", "author_id", "body", "created_utc")) or brute.parse_time(e["created_utc"]) is None:
            expect.add((pid, pos, "missing_field"))
    for pid in brute.landed(root):
        if pid not in with_records:
            expect.add((pid, None, "no_records"))
    got = {(r.post_id, r.pos, r.reason) for r in jobs.comment_rejects(spark, root).collect()}
    assert got == expect


def test_land_staged_posts(spark, root):
    first = brute.landed(root)
    got = {r.id: r for r in jobs.land_staged_posts(spark, root).collect()}
    assert set(got) == set(first)
    for i, r in first.items():
        g = got[i]
        assert (g.ds, g.upvotes, g.comments, g.category, g.title) == (r["ds"], r["upvotes"], r["comments"], r["category"], r["title"])
        assert g.post_created_utc == brute.parse_time(r["post_created_utc"])


def _warehouse_comments(valid):
    """Comment rows that normalising the landed rows ``valid`` writes."""
    best = {}
    for pid, r in valid.items():
        recs, _ = brute.split_cell(r["comments"])
        pd_ = brute.parse_time(r["post_created_utc"]).date()
        for pos, text in enumerate(recs):
            e = brute.decode_record(text)
            if e is None or any(e[f] is None for f in ("comment_id", "author_id", "body", "created_utc")):
                continue
            t = brute.parse_time(e["created_utc"])
            if t is None:
                continue
            key = (pd_, r["ds"], r["row_num"], pos)
            if e["comment_id"] not in best or key < best[e["comment_id"]][0]:
                best[e["comment_id"]] = (key, (pid, e["author_id"], e["body"], t))
    return {k: v[1] for k, v in best.items()}


def _comment_rows(df):
    return {r.comment_id: (r.post_id, r.author_id, r.body, r.created_at) for r in df.collect()}


def test_build_warehouse_comments_and_posts(spark, root):
    valid = {i: r for i, r in brute.landed(root).items() if brute.parse_time(r["post_created_utc"]) is not None}
    assert _comment_rows(jobs.build_warehouse_comments(spark, root)) == _warehouse_comments(valid)
    posts = {r.post_id for r in jobs.build_warehouse_posts(spark, root).collect()}
    assert posts == set(valid)


def test_normalize_one_day(spark, root):
    day = {i: r for i, r in brute.landed(root).items() if str(brute.parse_time(r["post_created_utc"])).startswith(jobs.SINGLE_DAY)}
    assert _comment_rows(jobs.normalize_day_single(spark, root)) == _warehouse_comments(day)


def test_one_day_end_to_end(spark, sf001):
    rows = jobs.run_day_single(spark, sf001).collect()
    keys = {(r.table_name, r.row_key) for r in rows}
    assert len(keys) == len(rows)
    source = {
        p["id"] for p in brute.rows(sf001, "source_posts")
        if p["community"] == jobs.DEFAULT_COMMUNITY and 0 <= p["created_utc"] - 1736553600 < 86400
    }
    assert {k for t, k in keys if t == "posts"} == {k for t, k in keys if t == "raw_posts"} == source
    assert {r.post_id for r in rows if r.table_name == "comments"} <= source
    assert {r.author_id for r in rows if r.table_name in ("posts", "comments")} == {k for t, k in keys if t == "authors"}
    assert {k for t, k in keys if t == "kpi_aggregates"} <= {jobs.SINGLE_DAY}


def test_build_warehouse_authors(spark, root):
    """The first candidate by post date wins, posters before commenters, then by time and name."""
    best = {}

    def offer(author, post_date, priority, at, name, created):
        key = (post_date, priority, at is None, at or post_date, name is None, name or "")
        if author is not None and (author not in best or key < best[author][0]):
            best[author] = (key, (name, created))

    for r in brute.landed(root).values():
        posted = brute.parse_time(r["post_created_utc"])
        if posted is None:
            continue
        day = posted.date()
        offer(r["author_id"], day, 0, posted, r["author"], brute.parse_time(r["author_createdAt"]))
        for text in brute.split_cell(r["comments"])[0]:
            e = brute.decode_record(text)
            if e is None or any(e[f] is None for f in ("comment_id", "author_id", "body", "created_utc")):
                continue
            at = brute.parse_time(e["created_utc"])
            if at is not None:
                offer(e["author_id"], day, 1, at, e["author"], None)
    got = {r.author_id: (r.username, r.created_at) for r in jobs.build_warehouse_authors(spark, root).collect()}
    assert got == {a: v for a, (_, v) in best.items()}


def _fault(r):
    if not r["id"]:
        return "missing_id"
    if brute.parse_time(r["post_created_utc"]) is None:
        return "bad_post_time"
    if r["author_createdAt"] != "Unknown" and brute.parse_time(r["author_createdAt"]) is None:
        return "bad_author_time"
    if r["num_comments"] is not None and r["num_comments"] < 0:
        return "negative_count"
    cell = (r["comments"] or "").strip()
    return None if cell.startswith("[") and cell.endswith("]") else "bad_comments_cell"


def test_validate_staged_rows(spark, root):
    expect = {(r["ds"], r["row_num"], _fault(r)) for r in brute.rows(root, "staged_posts") if _fault(r)}
    got = {(r.ds, r.row_num, r.reason) for r in jobs.validate_staged_rows(spark, root).collect()}
    assert got == expect


def test_valid_rows_land_and_bad_first_copies_do_not_keep_out_good_ones(spark, tmp_path, root):
    from threadworks.plans import warehouse

    first = {}
    for r in brute.rows(root, "staged_posts"):
        place = (r["ds"], r["row_num"])
        if _fault(r) is None and (r["id"] not in first or place < first[r["id"]]):
            first[r["id"]] = place
    assert {r.id: r.ds for r in jobs.land_valid_rows(spark, root).collect()} == {i: ds for i, (ds, _) in first.items()}

    staged = spark.read.parquet(f"{root}/staged_posts.parquet")
    good = staged.where("id IS NOT NULL AND comments LIKE '[%]' AND num_comments >= 0 AND author_createdAt = 'Unknown'").limit(1)
    bad = good.selectExpr(*[f"'cut off' AS {c}" if c == "comments" else "CAST(0 AS BIGINT) AS row_num" if c == "row_num" else c for c in good.columns])
    wh = warehouse.Warehouse(str(tmp_path))
    for _ in range(2):
        warehouse.land_valid_rows(bad.unionByName(good), wh)
        assert [r.reason for r in warehouse.read_quarantine(spark, wh).collect()] == ["bad_comments_cell"]
        assert [r.comments for r in warehouse.read_raw(spark, wh).collect()] == [r.comments for r in good.collect()]


def test_staged_reports_sql(spark, root):
    con = duck(root)
    assert_same(jobs.staged_duplicates(spark, root), con, STAGED_DUPLICATES_SQL)
    sql = STAGED_DAYS_REPORT_SQL_TEMPLATE.format(start=jobs.RANGE_START, end=jobs.RANGE_END)
    assert_same(jobs.staged_days_report(spark, root), con, sql)


def test_days_staged_again_replace_emptied_dates(spark, tmp_path):
    """A date that has lost its posts reads as zero rows after it is staged again."""
    from threadworks.schemas import STAGED_CSV
    from threadworks.sources import staging

    names = [f.name for f in STAGED_CSV.fields]
    blank = spark.range(2).selectExpr(*[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in STAGED_CSV.fields if f.name != "id"], "CAST(id AS STRING) AS id")
    rows = blank.selectExpr(*names, "date_add(DATE '2025-01-01', CAST(id AS INT)) AS ds")
    root = str(tmp_path / "stage")
    staging.write_days_csv(rows, root, "2025-01-01", "2025-01-03")
    assert staging.read_days_csv(spark, root).count() == 2
    staging.write_days_csv(rows.where("id = '0'"), root, "2025-01-01", "2025-01-03")
    assert [r.id for r in staging.read_days_csv(spark, root).collect()] == ["0"]


def test_ingest_resumes_after_a_stop_between_steps(spark, tmp_path, sf0001, monkeypatch):
    """A run stopped after landing, or before the KPI step, ends with the same tables when restarted."""
    from threadworks.plans import warehouse
    from threadworks.streaming import incremental

    stage = f"{sf0001}/staged_posts.parquet"
    tables = ("raw", "posts", "comments", "kpis")

    def ingest(name):
        wh = warehouse.Warehouse(str(tmp_path / name / "warehouse"))
        incremental.ingest_new_days(spark, stage, wh, str(tmp_path / name / "checkpoint"), fmt="parquet")
        return [spark.read.parquet(getattr(wh, t)).count() for t in tables]

    whole = ingest("undisturbed")
    assert min(whole) > 0
    for step in ("normalize_raw", "write_kpis_dates"):
        with monkeypatch.context() as patch:
            def stop(*args):
                raise RuntimeError("stopped for the test")

            patch.setattr(warehouse, step, stop)
            with pytest.raises(Exception, match="stopped for the test"):
                ingest(step)
        assert ingest(step) == whole


def test_load_audit_counts_every_row_and_record(spark, root):
    staged = brute.rows(root, "staged_posts")
    count = {r["ds"]: [0] * 8 for r in staged}
    first = {}
    for r in staged:
        count[r["ds"]][0] += 1
        if _fault(r):
            count[r["ds"]][1] += 1
            continue
        if r["id"] not in first or (r["ds"], r["row_num"]) < (first[r["id"]]["ds"], first[r["id"]]["row_num"]):
            first[r["id"]] = r
    seen = set()
    for r in sorted(first.values(), key=lambda r: (brute.parse_time(r["post_created_utc"]).date(), r["ds"], r["row_num"])):
        c = count[r["ds"]]
        c[2] += 1
        recs, cut = brute.split_cell(r["comments"])
        for e in [*map(brute.decode_record, recs), *([None] if cut else [])]:
            c[4] += 1
            if e is None or any(e[f] is None for f in ("comment_id", "author_id", "body", "created_utc")) or brute.parse_time(e["created_utc"]) is None:
                c[5] += 1
            else:
                c[7 if e["comment_id"] in seen else 6] += 1
                seen.add(e["comment_id"])
    for c in count.values():
        c[3] = c[0] - c[1] - c[2]
    assert {r[0]: list(r[1:]) for r in jobs.load_audit_daily(spark, root).collect()} == count


def test_kpi_backfill_counts_missing_categories_and_drops_stale_dates(spark, tmp_path, root):
    from pyspark.sql import functions as F

    from threadworks.operators.kpi import KPI_DAILY_SQL
    from threadworks.plans import warehouse

    wh = jobs._built(spark, root)
    con = duck(root)
    for name, table in (("posts", warehouse.read_posts(spark, wh).fillna({"category": "NaN"})), ("comments", warehouse.read_comments(spark, wh))):
        table.write.parquet(f"{tmp_path}/{name}")
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}/*.parquet')")
    warehouse.backfill_kpis(spark, wh)
    stale = warehouse.read_kpis(spark, wh).limit(1).withColumn("kpi_date", F.lit("2031-01-01").cast("date"))
    stale.write.mode("append").partitionBy("kpi_date").parquet(wh.kpis)
    warehouse.backfill_kpis(spark, wh)
    assert_same(warehouse.read_kpis(spark, wh), con, KPI_DAILY_SQL)


def test_rows_are_numbered_by_file_name_whatever_the_files_sizes(spark, tmp_path):
    """Of a post in two part files the first file's copy lands, though the second file is larger and read first."""
    row = ("first", "t", "b", None, "ann", "u1", "Unknown", "2025-01-05 10:00:00", 1, 0, "u", "[]")
    small = spark.createDataFrame([("same", *row[1:]), row], staging.STAGED_CSV)
    large = spark.createDataFrame([("same", "other", "x" * 200_000, *row[3:]), ("last", *row[1:])], staging.STAGED_CSV)
    for name, rows in (("part-0", small), ("part-1", large)):
        rows.coalesce(1).write.options(**staging.CSV_WRITE).csv(f"{tmp_path}/{name}")
        (tmp_path / "days" / "ds=2025-01-05").mkdir(parents=True, exist_ok=True)
        written = next((tmp_path / name).glob("*.csv"))
        (tmp_path / "days" / "ds=2025-01-05" / f"{name} é.csv").write_bytes(written.read_bytes())
    for rows in (staging.read_day_csv(spark, f"{tmp_path}/days", "2025-01-05"), staging.read_days_csv(spark, f"{tmp_path}/days", with_position=True)):
        assert [(r.id, r.title) for r in rows.orderBy("row_num").collect()] == [("same", "t"), ("first", "t"), ("same", "other"), ("last", "t")]
    wh = warehouse.Warehouse(f"{tmp_path}/wh")
    incremental.ingest_new_days(spark, f"{tmp_path}/days", wh, f"{tmp_path}/checkpoint")
    assert {r.id: r.title for r in warehouse.read_raw(spark, wh).collect()} == {"same": "t", "first": "t", "last": "t"}


def test_one_date_reads_only_the_comments_on_its_posts(spark, tmp_path, sf0001):
    """The filter on the post's date reaches the scan, and each file holds that date's comments together."""
    wh = warehouse.Warehouse(f"{tmp_path}/wh")
    warehouse.land_staged(spark.read.parquet(f"{sf0001}/staged_posts.parquet"), wh)
    warehouse.normalize_raw(warehouse.read_raw(spark, wh), wh)
    comments = warehouse.read_dated_comments(spark, wh)
    plan = comments.where("post_date = DATE '2025-01-11'")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(post_date,2025-01-11)" in plan
    posts = warehouse.read_posts(spark, wh)
    wrong = comments.join(posts.withColumnRenamed("created_at", "posted"), "post_id").where("post_date != to_date(posted)")
    assert wrong.isEmpty()
    for file in Path(wh.comments).rglob("*.parquet"):
        dates = pq.read_table(file, columns=["post_date"], partitioning=None)["post_date"].to_pylist()
        assert dates == sorted(dates)


def test_many_days_are_staged_without_another_copy(spark, tmp_path):
    rows = spark.range(600).selectExpr(
        "CAST(id AS string) AS id", *[f"'x' AS {c}" for c in ("title", "body", "category", "author", "author_id", "author_createdAt", "post_created_utc")],
        "id AS upvotes", "id AS num_comments", "'u' AS url", "'[]' AS comments", "date_add(DATE'2025-01-01', CAST(id % 3 AS int)) AS ds",
    )
    kept = lambda: len(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/threadworks/state-*"))
    before = kept()
    staging.write_days_csv(rows, str(tmp_path), "2025-01-01", "2025-01-04")
    assert kept() == before
    assert staging.read_days_csv(spark, str(tmp_path)).count() == 600
    assert all(0 < len(glob.glob(f"{tmp_path}/ds=2025-01-0{d}/*.csv")) <= staging.DAY_PARTS for d in (1, 2, 3))


def test_rows_of_a_partitioned_append_are_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(key):
        computed.add(1)
        return f"k{key}"

    batch = spark.range(100).select(noted("id").alias("id"), F.expr("date_add(DATE'2025-01-01', CAST(id % 3 AS int))").alias("day"))
    insert_if_absent(batch, f"{tmp_path}/t", "id", ["day"])
    assert computed.value == 100
    assert spark.read.parquet(f"{tmp_path}/t").select("id").distinct().count() == 100


def test_rejects_bear_their_posts_date(spark, tmp_path):
    # Made-up day file: a post without comments, one with a broken record, and a row without an id.
    cells = {"quiet": "[]", "broken": "[{'comment_id': 'c'", None: "[]"}
    rows = [(None, i, key, "t", None, None, "a", "a1", "Unknown", f"2025-01-0{i} 10:00:00", 1, 0, "u", cell) for i, (key, cell) in enumerate(cells.items(), 1)]
    wh = warehouse.Warehouse(f"{tmp_path}/wh")
    warehouse.land_staged(spark.createDataFrame(rows, STAGED_POSTS), wh)
    for _ in range(2):
        warehouse.normalize_raw(warehouse.read_raw(spark, wh), wh)
    found = spark.read.schema(warehouse.REJECTS).parquet(wh.rejects).collect()
    assert sorted((r.post_id, r.pos, r.reason, str(r.post_date)) for r in found) == [
        ("broken", 0, "decode_error", "2025-01-02"), ("quiet", -1, "no_records", "2025-01-01")
    ]
