"""Source-export queries checked against plain-Python restatements."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests import brute
from tests.oracle import assert_same, duck, spark_rows
from threadworks.operators.comment_tree import BEST_ANSWERS_SQL
from threadworks.operators.source_posts import SCORE_DRIFT_SQL
from threadworks.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    from tests.conftest import data_dir

    return data_dir(request.param)


def test_flatten_and_orphans(spark, root):
    expect = brute.resolve(root)
    flat = {r.comment_id: (r.root_post_id, r.depth, r.parent_comment_id) for r in jobs.flatten_comment_tree(spark, root).collect()}
    orphans = {r.comment_id: (r.reason, r.break_id) for r in jobs.source_comment_orphans(spark, root).collect()}
    comments = brute.distinct_comments(root)
    assert set(flat) | set(orphans) == set(expect)
    assert not set(flat) & set(orphans)
    for cid, (kind, value, depth) in expect.items():
        if kind == "post":
            pid = comments[cid]["parent_id"]
            assert flat[cid] == (value, depth, pid[2:] if pid.startswith("c_") else None)
        else:
            assert orphans[cid] == (kind, value if kind != "cycle" else None), cid


def test_thread_depth_stats(spark, root):
    expect = brute.resolve(root)
    comments = brute.distinct_comments(root)
    per = defaultdict(list)
    for cid, (kind, value, depth) in expect.items():
        if kind == "post":
            per[value].append((depth, comments[cid]))
    got = {r.post_id: r for r in jobs.thread_depth_stats(spark, root).collect()}
    assert set(got) == {r["id"] for r in brute.rows(root, "source_posts")}
    for pid, r in got.items():
        items = per.get(pid, [])
        assert r.comments == len(items)
        assert r.top_level == sum(1 for d, _ in items if d == 1)
        assert r.max_depth == max([d for d, _ in items], default=0)
        authors = {c["author"]["id"] for _, c in items if c["author"] and c["author"]["id"] is not None}
        assert r.distinct_authors == len(authors)


def test_reply_pairs_and_graph(spark, root):
    expect = brute.resolve(root)
    comments = brute.distinct_comments(root)
    latest = {}
    for r in brute.rows(root, "source_posts"):
        if r["id"] not in latest or r["retrieved_utc"] > latest[r["id"]]["retrieved_utc"]:
            latest[r["id"]] = r
    counts = Counter()
    for cid, (kind, value, depth) in expect.items():
        if kind != "post":
            continue
        c = comments[cid]
        src = c["author"]["id"] if c["author"] else None
        if depth == 1:
            a = latest[value]["author"]
        else:
            a = comments[c["parent_id"][2:]]["author"]
        dst = a["id"] if a else None
        if src is not None and dst is not None:
            counts[(src, dst)] += 1
    got = {(r.from_author_id, r.to_author_id): r.replies for r in jobs.reply_pairs(spark, root).collect()}
    assert got == dict(counts)

    # Components by union-find over the same pairs.
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in counts:
        find(a), find(b)
        if a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for v in parent:
        groups[find(v)].add(v)
    expect_comp = {v: (min(g), len(g)) for g in groups.values() for v in g}
    comp = {r.author_id: (r.component_id, r.component_size) for r in jobs.reply_graph_components(spark, root).collect()}
    assert comp == expect_comp


def test_pagerank_fixed_point(spark, sf001):
    pairs = {(r.from_author_id, r.to_author_id): r.replies for r in jobs.reply_pairs(spark, sf001).collect()}
    ranks = {r.author_id: r.rank for r in jobs.author_reply_rank(spark, sf001).collect()}
    nodes = {a for p in pairs for a in p}
    assert set(ranks) == nodes
    n = len(nodes)
    out = defaultdict(float)
    for (u, v), w in pairs.items():
        if u != v:
            out[u] += w
    r = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        nxt = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for (u, v), w in pairs.items():
            if u != v:
                nxt[v] += 0.85 * r[u] * w / out[u]
        r = nxt
    assert abs(sum(ranks.values()) - 1.0) < 1e-6
    for v in nodes:
        assert abs(ranks[v] - r[v]) <= 1e-4 * r[v]


def test_score_drift_sql(spark, root):
    assert_same(jobs.score_drift(spark, root), duck(root), SCORE_DRIFT_SQL)


def test_latest_snapshots_and_newest(spark, root):
    got = {r.id: r for r in jobs.latest_post_snapshots(spark, root).collect()}
    src = brute.rows(root, "source_posts")
    assert set(got) == {r["id"] for r in src}
    cnt = Counter(r["id"] for r in src)
    for i, r in got.items():
        assert r.snapshots == cnt[i]
        assert r.retrieved_utc == max(x["retrieved_utc"] for x in src if x["id"] == i)
    newest = spark_rows(jobs.newest_posts(spark, root).orderBy("rank"))
    cands = sorted(
        (r for r in got.values() if r.community == jobs.DEFAULT_COMMUNITY), key=lambda r: (-r.created_utc, r.id)
    )[:50]
    assert [x[1] for x in newest] == [r.id for r in cands]
    assert [x[0] for x in newest] == list(range(1, len(cands) + 1))


def test_chain_resolution_on_built_rows(spark):
    from threadworks.operators.comment_tree import resolve_chains

    # Made-up reply chains: a deep chain, a missing parent, a missing post id prefix, a loop.
    rows = [("a1", "p_P"), ("b1", "c_x9"), ("b2", "c_b1"), ("bad", "q_P"), ("l1", "c_l2"), ("l2", "c_l1"), ("l3", "c_l2")]
    rows += [(f"d{i}", "p_P" if i == 0 else f"c_d{i - 1}") for i in range(150)]
    nodes = spark.createDataFrame(rows, "id string, parent_id string")
    got = {r.comment_id: (r.kind, r.value, r.depth, r.parent_comment_id) for r in resolve_chains(nodes).collect()}
    assert got["a1"] == ("post", "P", 1, None)
    assert got["d149"] == ("post", "P", 150, "d148")
    assert got["b1"] == ("missing_parent", "c_x9", None, "x9")
    assert got["b2"] == ("missing_parent", "c_x9", None, "b1")
    assert got["bad"] == ("bad_parent", "q_P", None, None)
    assert got["l1"][0] == got["l2"][0] == got["l3"][0] == "cycle"
    assert got["l3"][1] is None


def test_best_answers(spark, root):
    assert_same(jobs.best_answers(spark, root), duck(root), BEST_ANSWERS_SQL)


def test_staged_days_hold_every_extracted_post(spark, sf0001):
    """Every post of the community is extracted with its own comments, staged and read back."""
    expect = {p["id"] for p in brute.rows(sf0001, "source_posts") if p["community"] == jobs.DEFAULT_COMMUNITY}
    rooted = defaultdict(set)
    for comment, (kind, post, _) in brute.resolve(sf0001).items():
        if kind == "post":
            rooted[post].add(comment)
    extracted = jobs.extract_day(spark, sf0001).collect()
    assert {r.id for r in extracted} == expect
    for r in extracted:
        assert sorted(c.comment_id for c in r.comments) == sorted(rooted[r.id])
        assert [c.created_utc for c in r.comments] == sorted(c.created_utc for c in r.comments)
    assert sorted(r.id for r in jobs.stage_day_csv(spark, sf0001).collect()) == sorted(expect)


def test_pagerank_needs_few_rounds(spark):
    """Authors who reply to many others at random, and some who never reply."""
    from threadworks.operators.graph import pagerank

    pairs = spark.range(3000).selectExpr(
        "concat('a', pmod(xxhash64(id), 200)) AS from_author_id", "concat('a', pmod(xxhash64(id, 1), 300)) AS to_author_id", "1L AS replies"
    )
    ranks = pagerank(pairs, max_rounds=60).collect()
    assert abs(sum(r["rank"] for r in ranks) - 1) < 1e-9


def test_resolved_comments_are_stored_once(spark, tmp_path, monkeypatch):
    from threadworks.operators import comment_tree

    monkeypatch.setattr(comment_tree, "fresh_dir", lambda spark, name: str(tmp_path))
    nodes = [(f"t{i}", "p_x") for i in range(500)] + [(f"c{i}", f"c_c{i - 1}" if i else "c_t0") for i in range(40)]
    resolved = comment_tree.resolve_chains(spark.createDataFrame(nodes, "id string, parent_id string"))
    assert {r.comment_id: r.depth for r in resolved.collect()} == {n: int(n[1:]) + 2 if n[0] == "c" else 1 for n, _ in nodes}
    assert spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path)).count() < 500 + 7 * 40


def test_followed_chains_lie_apart_from_open_ones(spark, tmp_path, monkeypatch):
    """A round can then read the open rows without all those that have ended."""
    from threadworks.operators import comment_tree

    monkeypatch.setattr(comment_tree, "fresh_dir", lambda spark, name: str(tmp_path))
    nodes = [(f"t{i}", "p_x") for i in range(50)] + [("r1", "c_t0"), ("r2", "c_r1"), (None, "p_x"), ("lost", None)]
    resolved = comment_tree.resolve_chains(spark.createDataFrame(nodes, "id string, parent_id string")).collect()
    assert {r.comment_id: r.depth for r in resolved if r.comment_id[0] != "t"} == {"r1": 2, "r2": 3, "lost": None}
    assert {r.id for r in spark.read.parquet(f"{tmp_path}/round=0/open=true").collect()} == {"r1", "r2"}


def test_extract_reads_reply_tree_and_comments_once(spark):
    from threadworks.operators.extract import extract_day
    from threadworks.schemas import SOURCE_COMMENTS, SOURCE_POSTS

    # Made-up export: a post, one comment fetched three times, a comment without an id, and a post without a time.
    day = 1735689600.0
    posts = [(i, "c", "t", None, None, None, at, 1, 1, "u", day) for i, at in (("p", day), ("undated", None))]
    comments = [("a", "p_p", None, body, day, score) for body, score in (("old", 1), ("new", 5), ("new", 5))] + [(None, "p_p", None, "x", day, 1)]
    posts, comments = spark.createDataFrame(posts, SOURCE_POSTS), spark.createDataFrame(comments, SOURCE_COMMENTS)
    tree = spark.createDataFrame([("a", "p", True), ("b", "p", False)], "comment_id string, value string, reaches_post boolean")
    rows, rejects = extract_day(posts, comments, tree, "2025-01-01", "c")
    (row,) = rows.collect()
    assert (row.id, [(c.comment_id, c.body, c.upvotes) for c in row.comments]) == ("p", [("a", "new", 5)])
    assert [(r.id, r.reject_reason) for r in rejects.collect()] == [("undated", "missing_time")]
    leaves = lambda df: df._jdf.queryExecution().analyzed().collectLeaves().size()
    assert leaves(rows) == 4  # the posts, their ids, the tree and the comments
    assert leaves(rejects) == 1
