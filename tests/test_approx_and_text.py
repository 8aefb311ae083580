"""Approximate aggregates, near-duplicate titles and category prediction against exact answers."""

from __future__ import annotations

import datetime
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute
from threadworks.operators import classify, similar
from threadworks.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    from tests.conftest import data_dir

    return data_dir(request.param)


def _utc_date(ts):
    return ts.astimezone(__import__("datetime").timezone.utc).date()


def _known(a):
    return a is not None and a != "Unknown"


def test_approx_distinct_commenters(spark, root):
    exact = defaultdict(set)
    for c in brute.rows(root, "comments"):
        if _known(c["author_id"]):
            exact[_utc_date(c["created_at"])].add(c["author_id"])
    got = {r.comment_date: r.approx_commenters for r in jobs.approx_distinct_commenters_daily(spark, root).collect()}
    assert set(got) == set(exact)
    for d, s in exact.items():
        assert abs(got[d] - len(s)) <= 0.02 * len(s)


def test_approx_quantiles(spark, root):
    posts = {p["post_id"]: p for p in brute.rows(root, "posts")}
    first = {}
    for c in brute.rows(root, "comments"):
        if c["post_id"] in posts:
            first[c["post_id"]] = min(first.get(c["post_id"], c["created_at"]), c["created_at"])
    per_day = defaultdict(list)
    for pid, f in first.items():
        p = posts[pid]
        per_day[_utc_date(p["created_at"])].append(int(f.timestamp()) - int(p["created_at"].timestamp()))
    got = {r.post_date: r for r in jobs.approx_first_comment_delay_quantiles(spark, root).collect()}
    assert set(got) == set(per_day)
    for d, delays in per_day.items():
        delays.sort()
        n = len(delays)
        r = got[d]
        assert r.answered_posts == n
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(delays) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_approx_top_answerers(spark, root):
    counts = Counter(c["author_id"] for c in brute.rows(root, "comments") if _known(c["author_id"]))
    m = sum(counts.values())
    got = {r.author_id: r.approx_comments for r in jobs.approx_top_answerers(spark, root).collect()}
    for a, n in counts.items():
        if n >= 0.01 * m:
            assert a in got
    for a, v in got.items():
        assert counts[a] >= 0.005 * m
        assert abs(v - counts[a]) <= 0.001 * m


def _words(title):
    return set(re.findall(r"[^\W_]+", title.lower()))


def test_near_duplicate_questions(spark, root):
    posts = [p for p in brute.rows(root, "posts") if p["title"] is not None]
    items = []
    for p in posts:
        w = _words(p["title"])
        if len(w) >= 3:
            items.append(((p["created_at"], p["post_id"]), p["post_id"], w))
    items.sort()
    order = {pid: i for i, (_, pid, _) in enumerate(items)}
    words = {pid: w for _, pid, w in items}
    expect = set()
    for i, (_, b, wb) in enumerate(items):
        for _, a, wa in items[:i]:
            if len(wa & wb) / len(wa | wb) >= 0.8:
                expect.add(b)
                break
    got = jobs.near_duplicate_questions(spark, root).collect()
    assert len({r.post_id for r in got}) == len(got)
    for r in got:
        j = len(words[r.post_id] & words[r.duplicate_of]) / len(words[r.post_id] | words[r.duplicate_of])
        assert order[r.duplicate_of] < order[r.post_id]
        assert j >= 0.8 and abs(j - r.jaccard) < 1e-9
    assert len({r.post_id for r in got} & expect) >= 0.95 * len(expect)


def test_predict_missing_category(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/posts.parquet").where(F.col("category").isNotNull())
    train, held = posts.randomSplit([0.8, 0.2], seed=7)
    model = classify.fit_category_model(train)
    scored = classify.apply_category_model(model, held).join(held.select("post_id", "category"), "post_id")
    acc = scored.where(F.col("predicted_category") == F.col("category")).count() / max(1, scored.count())
    top_share = held.groupBy("category").count().agg(F.max("count")).first()[0] / max(1, held.count())
    # Held-out accuracy never falls below always answering the most common category.
    assert acc >= top_share - 1e-9
    out = jobs.predict_missing_category(spark, sf001)
    nulls = spark.read.parquet(f"{sf001}/posts.parquet").where(F.col("category").isNull()).count()
    assert out.count() == nulls


def _recall_on(spark, titles, sample):
    """Share of the sampled titles with an earlier near-duplicate for which the operator finds one."""
    vocabulary = {w: i for i, w in enumerate(sorted({w for t in titles for w in t}))}
    has = np.zeros((len(titles), len(vocabulary)), dtype=np.float32)
    for i, t in enumerate(titles):
        has[i, [vocabulary[w] for w in t]] = 1
    sizes = has.sum(axis=1)
    expect = set()
    for i in sample:
        shared = has[:i] @ has[i]
        if i and (10 * shared >= 8 * (sizes[:i] + sizes[i] - shared)).any():
            expect.add(i)
    start = datetime.datetime(2025, 1, 1)
    rows = pd.DataFrame({
        "post_id": [f"{i:07d}" for i in range(len(titles))],
        "title": [" ".join(t) for t in titles],
        "created_at": [start + datetime.timedelta(seconds=i) for i in range(len(titles))],
    })
    got = {int(r.post_id): int(r.duplicate_of) for r in similar.near_duplicate_questions(spark.createDataFrame(rows)).collect()}
    for b, a in got.items():
        shared = has[a] @ has[b]
        assert a < b and 10 * shared >= 8 * (sizes[a] + sizes[b] - shared)
    assert expect
    return len(expect & set(got)) / len(expect)


def test_near_duplicates_among_many_alike_titles(spark):
    """Made-up titles from few templates, so that many share most of their words."""
    rng = random.Random(3)
    templates = [[f"t{k}w{j}" for j in range(rng.randint(4, 12))] for k in range(12)]
    titles = [rng.choice(templates) + [f"x{rng.randrange(150)}" for _ in range(rng.randint(1, 4))] for _ in range(60000)]
    titles = [sorted(set(t)) for t in titles]
    assert _recall_on(spark, titles, rng.sample(range(60000), 1500)) == 1.0


def test_near_duplicates_among_long_titles(spark):
    """Made-up titles of 15 to 40 words, on both sides of the change of method."""
    rng = random.Random(4)
    bases = [[f"w{rng.randrange(900)}" for _ in range(rng.randint(15, 40))] for _ in range(150)]
    titles = []
    for _ in range(1500):
        base = rng.choice(bases)
        titles.append(sorted({f"v{rng.randrange(900)}" if rng.random() < 0.08 else w for w in base}))
    assert _recall_on(spark, titles, range(1500)) >= 0.999


def test_exploded_title_keys_are_not_broadcast(spark):
    """The keys of all titles together are far larger than the titles, so no driver can hold them."""
    titles = [(f"p{i:04}", f"made up title {i} about thing{i % 40} number{i % 90}", None) for i in range(2000)]
    posts = spark.createDataFrame(titles, "post_id string, title string, created_at timestamp")
    groups = similar.cut_lineage(
        similar.title_word_sets(posts).groupBy("words").agg(F.min(F.struct("created_at", "post_id")).alias("first"))
    )
    for pairs in (similar._short_pairs(groups), similar.near_duplicate_questions(posts)):
        assert "BroadcastExchange" not in pairs._jdf.queryExecution().executedPlan().toString()
