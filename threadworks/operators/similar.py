"""Near-duplicate questions: posts whose title repeats an earlier post's title.

A title's words are its lower-cased runs of letters and digits, as a set; two posts are
near-duplicates when the Jaccard similarity of their sets is at least 0.8. For each post
we report one earlier near-duplicate (earlier = smaller ``(created_at, post_id)``).

Nothing limits how many posts a post is compared with:

1. Posts with identical word sets form one group; its earliest post stands for it, and is
   the near-duplicate of all others.
2. Two sets that share ``s`` words and leave out ``a`` and ``b`` others are similar
   exactly when ``a + b <= s / 4``. So every set is keyed by each subset that leaves out up to a
   fifth of its words. Each key keeps the earliest post for every number of words left
   out, which is a partial ``min``. Whether a key holds a similar earlier post then follows from these
   few values, however many posts share the key.
3. Subsets multiply with length, so sets of 20 or more words use MinHash bands instead.
   A pair at 0.8 shares one of 80 bands of 8 rows with a probability above 0.999999. A
   set is compared with the earliest set of each of its bands first, and with the other earlier ones
   only if that finds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadworks.operators.engagement import WORD_PATTERN
from threadworks.session import cut_lineage

THRESHOLD = 0.8
#: Sets with at least this many words are compared through MinHash bands.
LONG_TITLE = 20
#: Most words that a shorter set can leave out.
MAX_LEFT_OUT = (LONG_TITLE - 1) // 5


def title_word_sets(posts: DataFrame, min_words: int = 3) -> DataFrame:
    """``(post_id, created_at, words)`` with ``words`` the sorted distinct title words, for titles with enough words."""
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(WORD_PATTERN), 0)))
    return (
        posts.where(F.col("title").isNotNull())
        .select("post_id", "created_at", words.alias("words"))
        .where(F.size("words") >= min_words)
    )


def _jaccard(a, b) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """Join many rows with the one row of their key, given as a stored table.

    Both sides are sorted. Spark expects far fewer rows from an exploded list than there are and
    would broadcast them, which passes them all through the driver. As both sides are shuffled for
    this join alone, Spark can split the rows of a very frequent key over several tasks.
    """
    return rows.join(per_key.hint("merge"), key)


def _subset_keys(groups: DataFrame) -> DataFrame:
    """``(first, key, shared, left_out)``: a row for each subset that leaves out up to a fifth of a set's words.

    A key is the XOR of the hashes of the words kept, so leaving one out takes one step.
    """
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    whole = F.aggregate("hashes", F.lit(0).cast("long"), lambda x, h: x.bitwiseXOR(h))
    level = groups.select("first", F.size("words").alias("n"), hashes.alias("hashes")).select(
        "*", F.lit(0).alias("left_out"), F.lit(0).alias("next"), whole.alias("key")
    )
    levels = [level]
    for left_out in range(1, MAX_LEFT_OUT + 1):
        rest = F.expr("slice(hashes, next + 1, n)")
        level = (
            level.where(F.col("n") >= 5 * left_out)
            .select("first", "n", "hashes", "key", "next", F.posexplode(rest).alias("step", "hash"))
            .select(
                "first", "n", "hashes", F.lit(left_out).alias("left_out"),
                (F.col("next") + F.col("step") + 1).alias("next"), F.col("key").bitwiseXOR(F.col("hash")).alias("key"),
            )
        )
        levels.append(level)
    return reduce(DataFrame.unionByName, levels).select(
        "first", "key", (F.col("n") - F.col("left_out")).alias("shared"), "left_out"
    )


def _short_pairs(groups: DataFrame) -> DataFrame:
    """``(first, other)``: an earlier similar set for each set below ``LONG_TITLE`` words that has one."""
    keys = _subset_keys(groups.where(F.size("words") < LONG_TITLE))
    counts = range(MAX_LEFT_OUT + 1)
    # Most keys are shared only by sets that leave out too many words to be similar.
    has_similar = [
        F.col(f"e{a}").isNotNull() & F.col(f"e{b}").isNotNull() & (F.lit(4 * (a + b)) <= F.col("most"))
        for a in counts for b in counts if a < b or a == b > 0
    ]
    earliest = cut_lineage(
        keys.groupBy("key")
        .agg(
            F.count("*").alias("n"), F.max("shared").alias("most"),
            *[F.min(F.when(F.col("left_out") == a, F.col("first"))).alias(f"e{a}") for a in counts],
        )
        .where((F.col("n") > 1) & reduce(Column.__or__, has_similar))
        .drop("n", "most")
    )
    similar = [F.when(4 * (F.col("left_out") + a) <= F.col("shared"), F.col(f"e{a}")) for a in counts]
    return (
        join_per_key(keys, earliest, "key")
        .select("first", F.least(*similar).alias("other"))
        .where("other < first")
        .groupBy("first")
        .agg(F.min("other").alias("other"))
    )


def _long_pairs(groups: DataFrame, bands: int = 80, rows: int = 8) -> DataFrame:
    """``(first, other)``: as ``_short_pairs``, for pairs with a set of ``LONG_TITLE`` words or more."""
    signature = F.transform(
        F.sequence(F.lit(1), F.lit(bands * rows)), lambda i: F.array_min(F.transform("words", lambda w: F.xxhash64(i, w)))
    )
    band_keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(b, F.slice(F.col("signature"), b * rows + 1, rows))
    )
    buckets = cut_lineage(
        # A partner of a long set has at least four fifths of its words.
        groups.where(F.size("words") >= LONG_TITLE * THRESHOLD)
        .select("first", "words", signature.alias("signature"))
        .select("first", "words", F.explode(band_keys).alias("bucket"))
    )
    similar = (
        (F.col("other") < F.col("first"))
        & (F.greatest(F.size("words"), F.size("other_words")) >= LONG_TITLE)
        & (_jaccard(F.col("words"), F.col("other_words")) >= THRESHOLD)
    )
    earliest = buckets.groupBy("bucket").agg(F.min(F.struct("first", "words")).alias("e"), F.count("*").alias("n")).where("n > 1")
    earliest = cut_lineage(earliest.select("bucket", F.col("e.first").alias("other"), F.col("e.words").alias("other_words")))
    found = cut_lineage(
        join_per_key(buckets, earliest, "bucket").where(similar).groupBy("first").agg(F.min("other").alias("other"))
    )
    others = buckets.select("bucket", F.col("first").alias("other"), F.col("words").alias("other_words"))
    rest = (
        buckets.join(found.hint("merge"), "first", "left_anti").join(others.hint("merge"), "bucket").where(similar)
        .groupBy("first").agg(F.min("other").alias("other"))
    )
    return found.unionByName(rest)


def near_duplicate_questions(posts: DataFrame) -> DataFrame:
    """One row per post with an earlier near-duplicate: ``post_id``, ``duplicate_of``, ``jaccard``."""
    sets = title_word_sets(posts)
    groups = cut_lineage(
        sets.groupBy("words").agg(F.min(F.struct("created_at", "post_id")).alias("first"), F.count("*").alias("copies"))
    )
    copies = (
        join_per_key(sets, groups.where("copies > 1"), "words")
        .where(F.col("post_id") != F.col("first.post_id"))
        .select("post_id", F.col("first.post_id").alias("duplicate_of"), F.lit(1.0).alias("jaccard"))
    )
    pairs = _short_pairs(groups).unionByName(_long_pairs(groups)).groupBy("first").agg(F.min("other").alias("other"))
    words = groups.select("first", "words")
    similar = (
        join_per_key(pairs, words, "first")
        .join(words.select(F.col("first").alias("other"), F.col("words").alias("other_words")).hint("merge"), "other")
        .select(
            F.col("first.post_id").alias("post_id"), F.col("other.post_id").alias("duplicate_of"),
            _jaccard(F.col("words"), F.col("other_words")).alias("jaccard"),
        )
        .where(F.col("jaccard") >= THRESHOLD)
    )
    return copies.unionByName(similar)
