"""Mixing documents of several sources to target weights.

Each source asks for its weight's share of all words. A source can be repeated only so often;
what it cannot fill goes to the others by weight. The target over the source's own size is its repetition
rate: each document is taken floor(rate) times, and once more if a coin seeded by its
hash falls below the fraction. Several seeds are tried in the same pass, and each source
keeps the one whose total comes nearest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from threadworks.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, starting anew after the last.
WEIGHTS = (5, 2, 1)
#: How often a document can be taken at most.
MOST_COPIES = 3
#: Seeds tried for the coins; the error of a source's total falls with their number.
SEEDS = 64


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from one row per source with its ``source_size``.

    A target is the source's weight times one common level, or ``most`` times its size if
    that is less. Sources are sorted by the level at which they fill up: one is full
    if all targets at that level still fit into the total.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    cap = F.col("source_size") * float(most)
    rows = sizes.withColumn("weight", weight).withColumn("cap", cap).withColumn("total", F.sum("source_size").over(everything).cast("double"))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, 0)
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(filled)
    full = F.sum("cap").over(filled) + F.col("cap") / F.col("weight") * open_weight <= F.col("total")
    rows = rows.withColumn("full", full)
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    level = left / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return rows.select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * level).alias("target"))


def _coin(key: Column, seed: Column) -> Column:
    """A number from 0 up to 1 that depends on the key and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(key, seed), 11) * F.lit(2.0**-53)


def repetitions(
    docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES, id_column: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """(id, size, source, source_size, target, copies) for every document.

    ``size`` counts words; a null or empty text has none. A null source is a source of its own.
    ``copies`` is how often the mix takes the document. Equal ids share one coin. A source
    without words has target 0 and is not taken.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    rows = cut_lineage(docs.select(F.col(id_column).alias("id"), size.alias("size"), F.col(source).cast("string").alias("source")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = cut_lineage(source_targets(sizes, weights, most))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.select(F.col("source").alias("of"), "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part"))
    known = rows.join(targets, F.col("source").eqNullSafe(F.col("of")))

    seeds = range(SEEDS)
    extra = [F.sum(F.when(_coin(F.col("id"), F.lit(s)) < F.col("part"), F.col("size")).otherwise(0)).alias(f"extra {s}") for s in seeds]
    tried = known.groupBy("of", "source_size", "target", "whole", "part").agg(*extra)
    missed = [F.struct(F.abs(F.col("whole") * F.col("source_size") + F.col(f"extra {s}") - F.col("target")), F.lit(s).alias("seed")) for s in seeds]
    chosen = cut_lineage(tried.select("of", "source_size", "target", "whole", "part", F.least(*missed)["seed"].alias("seed")))

    copies = F.col("whole") + (_coin(F.col("id"), F.col("seed")) < F.col("part")).cast("long")
    mixed = rows.join(chosen, F.col("source").eqNullSafe(F.col("of")))
    return mixed.select(F.col("id").alias(id_column), "size", "source", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, numbered by ``copy`` from 1.

    An input column named ``copy`` is replaced. Rows that repeat an id are taken equally often.
    """
    taken = repetitions(docs, weights, most, id_column).where("copies > 0").groupBy(F.col(id_column).alias("taken id")).agg(F.max("copies").alias("copies taken"))
    rows = docs.join(taken, docs[id_column].eqNullSafe(taken["taken id"]))
    kept = [docs[f"`{c}`"] for c in docs.columns if c.lower() != "copy"]
    return rows.select(*kept, F.explode(F.sequence(F.lit(1).cast("long"), "copies taken")).alias("copy"))


def mixing_digest(docs: DataFrame) -> DataFrame:
    """Per document: its words, its source's words and target, and how many words the mix takes of it."""
    rows = repetitions(docs.select("doc_id", "text", "source"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
