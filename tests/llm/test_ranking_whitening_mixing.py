"""Ranked search, whitening and source mixing against plain-Python versions.

All texts, vectors and sources here are made up for the tests.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from threadworks.llm import ranked_search, singular_values, source_mixing, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " .,- ", "One one ONE", "é É naïve 日本 語", "a" * 5000, "common " * 20000, "x\x00y z_1"]


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda c: c[0].lower(), text)


def best_by_hand(docs, questions, k):
    counts = [(i, Counter(TERM.findall(lower(t or "")))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total, words = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in questions:
        terms, scores = set(TERM.findall(lower(text or ""))), []
        for i, c in counts:
            m = 100 - 90 + 90 * c.total() * total // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], start=1)}
    return out


@pytest.mark.parametrize(("cells", "turn"), [(1 << 22, 1_000_000), (300, 40)])
def test_ranked_documents_equal_scoring_every_pair(spark, monkeypatch, cells, turn):
    monkeypatch.setattr(ranked_search, "TABLE_CELLS", cells)
    monkeypatch.setattr(ranked_search, "QUESTION_TERMS", turn)
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)]
    chance = 1 / np.arange(1, 61)
    text = lambda n: " ".join(rng.choice(words, n, p=chance / chance.sum()))
    docs = [*enumerate(ODD), *((i, text(int(rng.integers(1, 40)))) for i in range(100, 300))]
    docs += [(i, docs[20][1]) for i in range(400, 480)]
    questions = [(i, text(6)) for i in range(12)] + [(20, docs[20][1]), (21, None), (22, "absent words"), (23, "É COMMON x"), (None, "w1 w5")]
    found = ranked_search.ranked_documents(
        spark.createDataFrame(docs, "id long, text string").repartition(3), spark.createDataFrame(questions, "item long, text string"), 10
    )
    assert {tuple(r) for r in found.collect()} == best_by_hand(docs, questions, 10)


def test_ranked_search_on_empty_tables(spark):
    docs, items = spark.createDataFrame([], "id long, text string"), spark.createDataFrame([], "item long, text string")
    one = spark.createDataFrame([(1, "word")], "item long, text string")
    assert ranked_search.ranked_documents(docs, items).isEmpty()
    assert ranked_search.ranked_documents(docs, one).isEmpty()
    assert ranked_search.ranked_documents(one.toDF("id", "text"), items).isEmpty()


@pytest.mark.parametrize("kind", ["even", "graded", "few", "constant", "equal", "diagonal"])
def test_singular_vectors(kind):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(200, 24))
    rows = {
        "even": rows, "graded": rows * np.logspace(0, -6, 24), "few": np.vstack([rows[:5], np.zeros((19, 24))]),
        "constant": rows * (np.arange(24) % 5 > 0), "equal": np.linalg.qr(rows)[0] * 3.0, "diagonal": np.diag(np.arange(24.0)),
    }[kind]
    squares, v = singular_values.leading(np.linalg.qr(rows, mode="r"), 24)
    want = np.linalg.svd(rows, compute_uv=False)[: len(squares)] ** 2
    assert len(squares) == np.linalg.matrix_rank(rows)
    assert np.allclose(squares, want, rtol=1e-10)
    assert np.abs(v.T @ v - np.eye(len(squares))).max() < 1e-12
    assert np.abs(rows.T @ (rows @ v) - v * squares).max() < 1e-12 * squares[0]


def test_whitening_equals_eigenvectors_of_the_covariance(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_CELLS", 100)
    monkeypatch.setattr(whitening, "MERGED", 2)
    rng = np.random.default_rng(6)
    rows = [(i, (rng.normal(size=6) * [5, 3, 2, 1, 0.5, 0.2]).tolist()) for i in range(200)]
    rows += [(i, rows[0][1]) for i in range(300, 500)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [math.nan] * 6), (903, [math.inf] * 6), (904, []), (905, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(7)
    found = defaultdict(dict)
    for r in whitening.whitened(whitening.scaled_vectors(table), 4).collect():
        found[r.id][r.component] = r
    x = {i: [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for i, v in rows}
    fit = np.array(sorted(set(map(tuple, x.values()))))
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov((n * fit - sums).T / n, bias=True))
    assert set(found) == set(x)
    for i, v in x.items():
        assert sorted(found[i]) == [1, 2, 3, 4]
        for c, r in found[i].items():
            e, u = values[-c], vectors[:, -c]
            off = n * np.array(v) - sums
            assert (r.n, r.deviation) == (n, sum(int(o) ** 2 for o in off))
            assert math.isclose(abs(r.whitened), abs(off / n @ u) / math.sqrt(e), rel_tol=1e-8, abs_tol=1e-8)
            assert math.isclose(r.explained, e / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], "id long, x array<long>")
    assert whitening.whitened(table).isEmpty()
    assert whitening.whitened(table.limit(0)).isEmpty()


def targets_by_hand(sizes, weights, most):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        level = left / sum(weight[s] for s in free)
        over = [s for s in free if weight[s] * level >= most * sizes[s]]
        if not over:
            return full | {s: weight[s] * level for s in free}
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def test_sources_are_mixed_to_their_targets(spark):
    rng = np.random.default_rng(8)
    rows = [(i, " ".join(["w"] * int(rng.integers(1, 60))), f"s{min(int(rng.integers(0, 14)), 9)}" if i % 9 else None) for i in range(3000)]
    rows += [(4000, None, "s1"), (4001, "", "empty"), (4002, "tiny\t one\n", "ä"), (4003, "a b", "z"), (4004, "q", "\U0001f600")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "7 AS size", "'x' AS copy").repartition(5)
    found = {r.doc_id: r for r in source_mixing.mixing_digest(docs).collect()}
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = targets_by_hand(sizes, source_mixing.WEIGHTS, 3)
    taken = Counter()
    for i, text, source in rows:
        r, size = found[i], len((text or "").split())
        assert (r.size, r.source_size) == (size, sizes[source]) and math.isclose(r.target, targets[source], rel_tol=1e-9)
        assert r.taken == r.copies * size <= 3 * size
        assert not size or 0 <= r.copies - math.floor(targets[source] / sizes[source]) <= 1
        taken[source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(60, 0.01 * target)
    assert {r.doc_id: r for r in source_mixing.mixing_digest(docs.repartition(2)).collect()} == found
    copies = Counter(r.doc_id for r in source_mixing.mixed_documents(docs).collect())
    assert copies == Counter({i: r.copies for i, r in found.items() if r.copies})


def test_mixing_an_empty_table_and_one_without_words(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert [(r.target, r.taken) for r in source_mixing.mixing_digest(docs).collect()] == [(0.0, 0), (0.0, 0)]
    assert source_mixing.mixing_digest(docs.limit(0)).isEmpty()
