"""Near-duplicate documents by one-permutation MinHash.

A text's set holds its distinct runs of five lower-cased words. One hash function deals the
set into bins; the smallest hash of each bin is the signature, and an empty bin borrows from
a bin that a fixed random order names (optimal densification). Bands of the signature are
bucket keys.

Inside a bucket, documents are linked only to the bucket's most central one, so a bucket of
n documents makes n - 1 candidate pairs. What that star leaves in another component is
compared directly, after a test that cannot lose a link: a parity sketch bounds the
number of shingles two sets don't share from below. Every link is confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from threadworks.llm.batches import Words, lists, mix, with_text_columns
from threadworks.session import AlternatingState, cut_lineage

SHINGLE_WORDS = 5
BINS = 256
#: At a similarity of 0.8, about 2 in 10,000 pairs share no band; at 0.85, 1 in a million.
BANDS, ROWS = 36, 7
SKETCH_WORDS = 16
#: Ids of up to so many documents (8 bytes each) are broadcast; more are joined by shuffle.
BROADCAST_IDS = 1_000_000

_random = np.random.default_rng(20240229)
_ORDER = np.argsort(_random.random((BINS, BINS)), axis=1)
_ROW_KEY = _random.integers(1, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)
_BAND_KEY = _random.integers(1, 1 << 63, BANDS, dtype=np.uint64)
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(56)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's shingles as sorted distinct 64-bit hashes."""
    words = Words(texts, lower=True)
    hashes, at = words.windows(SHINGLE_WORDS)
    first = np.searchsorted(at, words.first)
    out = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    for i in np.flatnonzero((words.count > 0) & (words.count < SHINGLE_WORDS)):
        key = np.full(1, words.count[i], np.uint64)
        for h in words.hash[words.first[i] : words.first[i + 1]]:
            key = mix(key + h)
        out[i] = key
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """The band keys of one non-empty set. Bins are the top eight bits, so a sorted set is in bin order."""
    at = np.searchsorted(shingles, _EDGES)
    full = np.diff(np.append(at, len(shingles))) > 0
    source = np.arange(BINS)
    for tried in (slice(0, 8), slice(None)):
        empty = np.flatnonzero(~full[source])
        if len(empty):
            order = _ORDER[empty, tried]
            source[empty] = order[np.arange(len(empty)), full[order].argmax(axis=1)]
    rows = shingles[at[source[: BANDS * ROWS]]].reshape(BANDS, ROWS)
    return mix((mix(rows) * _ROW_KEY).sum(axis=1, dtype=np.uint64) + _BAND_KEY)


def _fingerprint(texts: pa.Array) -> list[pa.Array]:
    sets = shingle_sets(texts)
    keys = np.zeros((len(sets), 2), np.uint64)
    bands = np.zeros((len(sets), BANDS), np.uint64)
    sketch = np.zeros((len(sets), SKETCH_WORDS * 64), np.uint8)
    for i, s in enumerate(sets):
        if len(s):
            keys[i] = s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)
            bands[i] = signature(s)
            sketch[i] = np.bincount(s & np.uint64(SKETCH_WORDS * 64 - 1), minlength=SKETCH_WORDS * 64) & 1
    return [
        pa.array(np.array([len(s) for s in sets], np.int64)),
        lists(keys.view(np.int64)), lists(bands.view(np.int64)), lists(np.packbits(sketch, axis=1).view(np.int64)),
    ]


def _sets(texts: pa.Array) -> list[pa.Array]:
    sets = shingle_sets(texts)
    at = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    return [pa.ListArray.from_arrays(pa.array(at), pa.array(flat.view(np.int64)))]


def _may_link(a: str, b: str, percent: int) -> Column:
    """False only if the two sets cannot be similar enough, by their sizes or parity sketches."""
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    unshared = sum(
        (F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(1, SKETCH_WORDS)),
        F.bit_count(F.col(f"{a}.sketch")[0].bitwiseXOR(F.col(f"{b}.sketch")[0])),
    )
    return (100 * F.least(na, nb) >= percent * F.greatest(na, nb)) & (
        (100 + percent) * unshared <= (100 - percent) * (na + nb)
    )


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets reach the similarity, stored."""
    pairs = cut_lineage(pairs)
    ids = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    needed = docs.join(ids, "id", "left_semi")
    field = StructField("set", ArrayType(LongType(), False), False)
    sets = cut_lineage(with_text_columns(needed, "text", [field], _sets, keep_text=False))
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    enough = 100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)
    return cut_lineage(both.where(enough).select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in links (a, b): the smallest id reachable.

    Each round links all larger neighbours of a node to its smallest one, then the same
    from the other side, so paths halve; it ends when every link is a star's.
    """
    state = AlternatingState(links.sparkSession, "near-duplicate-components")
    now = state.store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    last = None
    while (found := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != last and found[0]:
        last = found
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        tied = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = state.store(tied.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
    centres = now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(centres)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every document.

    Two documents are linked when their shingle sets' similarity is at least ``percent``
    hundredths. A component's id is its smallest document id, and that document is kept.
    A text with fewer than five words is one shingle. Null and empty texts are linked with
    nothing. Rows that repeat an id
    give one row, with the smallest component any of them reaches.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    longs = ArrayType(LongType(), False)
    fields = [StructField("n", LongType(), False), *(StructField(x, longs, False) for x in ("key", "bands", "sketch"))]
    prints = cut_lineage(with_text_columns(docs, "text", fields, _fingerprint, keep_text=False))
    texts = cut_lineage(prints.where("n > 0").groupBy("key", "n").agg(F.min("id").alias("rep")))
    sets = prints.where("n > 0").join(texts.select(F.col("rep").alias("id")).distinct(), "id", "left_semi")
    sketches = sets.select("id", "n", "sketch")

    buckets = sets.select("id", F.explode("bands").alias("bucket")).distinct()
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = cut_lineage(buckets.join(shared, "bucket"))
    centres = members.groupBy("id").agg(F.sum("size").alias("centre"))
    heads = members.join(centres, "id").groupBy("bucket").agg(F.max(F.struct("centre", F.negative("id"), "id")).alias("h"))
    stars = members.join(heads.select("bucket", F.col("h.id").alias("head")), "bucket").where("id != head")
    pairs = stars.select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("id").alias(side), F.struct("n", "sketch").alias(f"of_{side}")), side)
    links = _confirmed(pairs.where(_may_link("of_a", "of_b", percent)).select("a", "b"), docs, percent)
    groups = cut_lineage(components(links))

    placed = members.join(groups, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("k"))
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("k", "component")).alias("top"), F.count("*").alias("parts"))
    split = largest.where("parts > 1").select("bucket", F.col("top.component").alias("main"))
    mixed = cut_lineage(placed.join(split, "bucket").join(sketches, "id"))
    rest, other = mixed.where("component != main").alias("r"), mixed.alias("o")
    apart = F.expr("r.component != o.component AND (o.component = o.main OR r.id < o.id)")
    pairs = (
        rest.join(other, (F.col("r.bucket") == F.col("o.bucket")) & apart & _may_link("r", "o", percent))
        .select(F.least("r.id", "o.id").alias("a"), F.greatest("r.id", "o.id").alias("b")).distinct()
    )
    more = _confirmed(pairs, docs, percent)
    if not more.isEmpty():
        groups = components(groups.where("id != component").toDF("a", "b").unionByName(more))

    groups = texts.join(groups.withColumnRenamed("id", "rep"), "rep", "left")
    groups = groups.select("key", "n", F.coalesce("component", "rep").alias("component"))
    found = prints.select("id", "n", "key").join(groups, ["key", "n"], "left")
    found = found.groupBy("id").agg(F.max("n").alias("n_shingles"), F.coalesce(F.min("component"), "id").alias("component_id"))
    return found.select(F.col("id").alias(id_column), "n_shingles", "component_id", (F.col("component_id") == F.col("id")).alias("kept"))
