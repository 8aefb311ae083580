"""Property test: any records written as a Python literal or as JSON decode back to themselves."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from threadworks.functions import cells as cells_module
from threadworks.functions.cells import decode_cells

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
RECORD = st.fixed_dictionaries(
    {
        "comment_id": TEXT,
        "author": st.none() | TEXT,
        "author_id": TEXT,
        "body": st.none() | TEXT,
        "created_utc": TEXT,
        "upvotes": st.none() | st.integers(min_value=-(2**62), max_value=2**62),
    }
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(cells=st.lists(st.lists(RECORD, max_size=4), min_size=20, max_size=20))
def test_decoding_inverts_both_encodings(spark, cells):
    rows = []
    for i, records in enumerate(cells):
        rows.append((f"py{i}", "[" + ", ".join(repr(r) for r in records) + "]"))
        rows.append((f"js{i}", json.dumps(records, ensure_ascii=i % 2 == 0)))
    df = spark.createDataFrame(rows, "id string, comments string")
    got = {}
    for r in decode_cells(df).collect():
        got[(r.id, r.pos)] = r
    for i, records in enumerate(cells):
        for prefix in ("py", "js"):
            assert len([k for k in got if k[0] == f"{prefix}{i}"]) == len(records)
            for pos, rec in enumerate(records):
                g = got[(f"{prefix}{i}", pos)]
                assert g.ok, (prefix, rec)
                assert {f: getattr(g, f) for f in rec} == rec, (prefix, rec)


def test_odd_cells_keep_their_places(spark):
    # Made-up cells: none, no text, an empty list, no list at all, and a record cut off after a whole one.
    rows = [("null", None), ("empty", ""), ("list", "[]"), ("text", "no list"), ("cut", "[{'comment_id': 'a', 'body': None}, {'comment_id': 'b")]
    got = decode_cells(spark.createDataFrame(rows, "id string, comments string")).collect()
    assert sorted((r.id, r.pos, r.ok, r.comment_id) for r in got) == [("cut", 0, True, "a"), ("cut", 1, False, None), ("text", 0, False, None)]


def test_cells_are_cut_once_and_records_parsed_once(spark, monkeypatch):
    monkeypatch.setattr(cells_module, "cut_lineage", lambda df: df)
    rows = spark.range(3).selectExpr("CAST(id AS string) AS id", "concat('[', id) AS comments")
    plan = decode_cells(rows)._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() == 1
    text = plan.toString()
    assert text.count("from_json(") == 1
    assert text.count("size(") == 0
