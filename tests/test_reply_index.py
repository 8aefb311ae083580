"""The stored reply index against chains walked in plain Python, after every arrival."""

from __future__ import annotations

import random

import pytest

from tests.brute import rows as table_rows
from threadworks.plans import jobs
from threadworks.plans.reply_index import ReplyIndex
from threadworks.streaming.incremental import stream_reply_index


def walked(comments, posts):
    """(comment_id, parent_id, root post, depth) by walking up from every comment."""
    best = {}
    for i, parent, score in comments:
        best[i] = min(best.get(i, (-score, parent)), (-score, parent))
    out = set()
    for i, (_, parent) in best.items():
        at, depth, seen = parent, 1, {i}
        while at.startswith("c_") and at[2:] in best and at[2:] not in seen:
            seen.add(at[2:])
            at, depth = best[at[2:]][1], depth + 1
        found = at.startswith("p_") and at[2:] in posts
        out.add((i, parent, at[2:] if found else None, depth if found else None))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_index_equals_a_rebuild_after_every_batch(spark, tmp_path, seed):
    """Replies arrive before what they answer, change their parents, loop, or answer nothing known."""
    rng = random.Random(seed)
    posts = [f"q{i}" for i in range(6)]
    comments = []
    for i in range(70):
        kind = rng.random()
        parent = f"p_{rng.choice(posts)}" if kind < 0.2 else "odd parent" if kind < 0.23 else f"c_k{rng.randrange(max(1, i - 4), i + 3)}"
        comments.append((f"k{i}", parent, 1))
    comments += [(f"k{rng.randrange(70)}", f"c_k{rng.randrange(70)}" if rng.random() < 0.5 else f"p_{rng.choice(posts)}", rng.choice([0, 1, 2, 3])) for _ in range(12)]
    comments += comments[:5]
    rng.shuffle(comments)
    index, arrived, known = ReplyIndex(spark, str(tmp_path)), [], set()
    for batch in range(5):
        some, new = comments[batch::5], set(posts[batch::5])
        arrived, known = arrived + some, known | new
        frames = spark.createDataFrame(some, "id string, parent_id string, score long"), spark.createDataFrame([(p,) for p in new], "id string")
        for _ in range(1 + batch % 2):  # a batch can be replayed
            index.add(*frames, batch)
        assert {tuple(r) for r in index.rows().collect()} == walked(arrived, known)
    assert index.next_batch() == 5


def test_streamed_index_resumes_and_equals_the_walked_chains(spark, tmp_path, odd):
    for table, name in (("source_posts", "posts"), ("source_comments", "comments")):
        spark.read.parquet(f"{odd}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/all/{name}")
    paths = [f"{tmp_path}/all/{name}" for name in ("posts", "comments")]
    for _ in range(2):
        found = stream_reply_index(spark, *paths, f"{tmp_path}/index", f"{tmp_path}/checkpoint", max_files=2)
    comments = [(r["id"], r["parent_id"], r["score"]) for r in table_rows(odd, "source_comments")]
    want = walked(comments, {r["id"] for r in table_rows(odd, "source_posts")})
    assert {tuple(r) for r in found.collect()} == want
    assert {tuple(r) for r in jobs.stream_reply_index(spark, odd).collect()} == want
