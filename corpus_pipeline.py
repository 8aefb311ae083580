"""A training corpus from raw documents: quality rules, near duplicates, personal data, packing.

Each stage takes (spark, docs, root) and returns what the next one reads. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadworks.llm import packing
from threadworks.llm.batches import bound_batches, free_name
from threadworks.llm.near_duplicates import BROADCAST_IDS, near_duplicates
from threadworks.llm.personal_data import redacted
from threadworks.llm.quality_rules import passes, quality_ledger
from threadworks.llm.queries import tokenizer_file
from threadworks.session import cut_lineage
from threadworks.sources.tables import read_table


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` as (row, text): all other columns in one, so an operator's own columns can't replace them."""
    return docs.select(F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("row"), "text")


def _together(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns that ``_apart`` took apart, some with new values."""
    return rows.select(*[changed.get(c, F.col("text") if c == "text" else F.col("row")[c]).alias(c) for c in columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return _together(quality_ledger(_apart(docs)).where(passes("v1")), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id, and all others.

    Ids may repeat or be null, so each row gets a key of its own.
    """
    key = free_name(docs, "row_key")
    rows = cut_lineage(docs.withColumn(key, F.monotonically_increasing_id()))
    groups = cut_lineage(near_duplicates(rows, key).select(key, "component_id"))
    in_order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(key).alias("key"))
    first = groups.join(rows.select(key, "doc_id"), key).groupBy("component_id").agg(F.min(in_order).alias("first"))
    dropped = cut_lineage(groups.join(first.select(F.col("first.key").alias(key)), key, "left_anti").select(key))
    few = dropped.count() <= BROADCAST_IDS
    return rows.join(F.broadcast(dropped) if few else dropped, key, "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    return _together(redacted(_apart(docs)), docs.columns, n_chars=F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents with their ids and their places in sequences of 1024 tokens."""
    bound_batches(spark)
    return packing.packed_pieces(docs, tokenizer_file("byte_bpe_50k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
