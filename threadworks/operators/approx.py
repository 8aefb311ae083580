"""Approximate aggregates with stated error bounds.

* Distinct commenters per day: HyperLogLog++ (``approx_count_distinct``) with a 0.5%
  relative standard deviation; its per-group register array (about 48 KB) is merged
  map-side, so no author list ever travels.
* First-comment delay quantiles: Greenwald-Khanna summaries (``percentile_approx``)
  with accuracy 10,000, i.e. rank error at most n / 10,000; each estimate is a real
  delay of that date.
* Heavy-hitter commenters: mergeable Misra-Gries summaries. Every task counts its rows
  one Arrow batch at a time (vectorised ``value_counts``) into at most ``k`` counters;
  task summaries are merged in a tree of bounded fan-in, so no task ever holds more
  than ``fan_in * k`` counters, however many authors or tasks there are. With
  ``k = 1000`` every estimate undercounts by at most ``M / 1001`` (below 0.1% of M).
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadworks.functions.dates import date_of, known_author
from threadworks.operators.daily import first_comment_per_post
from threadworks.session import AlternatingState

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct_commenters_daily(comments: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct known commenters per UTC comment date."""
    return (
        comments.where(known_author("author_id"))
        .groupBy(date_of("created_at").alias("comment_date"))
        .agg(F.approx_count_distinct("author_id", rsd).cast("double").alias("approx_commenters"))
    )


def approx_first_comment_delay_quantiles(posts: DataFrame, comments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per post date: answered posts and estimated 50th, 90th and 99th percentile first-comment delays."""
    q = F.percentile_approx(F.col("delay_s").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        first_comment_per_post(posts, comments)
        .groupBy("post_date")
        .agg(F.count(F.lit(1)).alias("answered_posts"), q.alias("q"))
        .select(
            "post_date", "answered_posts",
            F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"), F.col("q")[2].alias("p99_s"),
        )
    )


def _shrink(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: keep at most ``k`` counters by subtracting the (k+1)-th largest."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


SUMMARY_SCHEMA = "grp long, author_id string, cnt long, n long"


def _partition_summaries(k: int):
    def run(batches):
        counts = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            n += len(pdf)
            if len(pdf):
                counts = _shrink(counts.add(pdf["author_id"].value_counts(), fill_value=0).astype("int64"), k)
        yield pd.DataFrame({
            "grp": pd.Series([0] * (len(counts) + 1), dtype="int64"),
            "author_id": list(counts.index) + [None],
            "cnt": list(counts.astype("int64").values) + [0],
            "n": [0] * len(counts) + [n],
        })

    return run


def _merge_group(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        n = int(pdf["n"].sum())
        named = pdf[pdf["author_id"].notna()]
        counts = _shrink(named.groupby("author_id")["cnt"].sum(), k)
        return pd.DataFrame({
            "grp": pd.Series([int(pdf["grp"].iloc[0])] * (len(counts) + 1), dtype="int64"),
            "author_id": list(counts.index) + [None],
            "cnt": list(counts.astype("int64").values) + [0],
            "n": [0] * len(counts) + [n],
        })

    return run


def misra_gries(ids: DataFrame, k: int = 1000, fan_in: int = 32) -> DataFrame:
    """Merged Misra-Gries summary of column ``author_id``: ``(author_id, cnt)`` plus one row with the total ``n``."""
    summaries = ids.select("author_id").mapInPandas(_partition_summaries(k), SUMMARY_SCHEMA)
    levels = AlternatingState(ids.sparkSession, "summaries")
    summaries = levels.store(summaries.withColumn("grp", F.spark_partition_id().cast("long")))
    groups = summaries.select("grp").distinct().count()
    while True:
        groups = max(1, -(-groups // fan_in))
        summaries = summaries.withColumn("grp", F.floor(F.col("grp") / fan_in).cast("long"))
        summaries = levels.store(summaries.groupBy("grp").applyInPandas(_merge_group(k), SUMMARY_SCHEMA))
        if groups == 1:
            return summaries


def approx_top_answerers(comments: DataFrame, share: float = 0.01, k: int = 1000) -> DataFrame:
    """Known authors with at least ``share`` of all known comments, with approximate counts.

    An author is reported when the summary's estimate reaches ``share * M - M / (k + 1)``,
    so every author at or above the share is reported and none below ``share - 1/(k+1)``.
    """
    summary = misra_gries(comments.where(known_author("author_id")).select("author_id"), k)
    # The merged summary is one group of at most k + 1 rows; the total rides along in it.
    total = F.sum("n").over(Window.partitionBy("grp"))
    return (
        summary.withColumn("m", total)
        .where(F.col("author_id").isNotNull() & (F.col("cnt") >= F.col("m") * share - F.col("m") / (k + 1)))
        .select("author_id", F.col("cnt").cast("double").alias("approx_comments"))
    )
