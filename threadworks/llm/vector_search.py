"""Exact search for the highest inner products, with a table of distances to pivots.

The distances of a query and a vector to the same pivot differ by at most their own
distance. The largest such difference over all pivots therefore bounds the distance from
below, and with both norms it bounds the inner product from above. A query looks at the vectors
in the order of that bound and stops when its k-th best score exceeds every bound left.
Blocks of queries meet blocks of vectors, so no task holds more than one block of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType
from pyspark.sql.window import Window

from threadworks.session import cut_lineage

PIVOTS = 32
BLOCK_ROWS = 8192
CHUNK = 256
NOTHING = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)


def _matrix(values: pd.Series, kind: type) -> np.ndarray:
    return np.array(values.tolist(), kind)


def best_of_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k best rows of one block by score, then id; a row with the query's own id is left out."""
    q, x = _matrix(queries["v"], np.int64), _matrix(rows["v"], np.int64)
    q_far, x_far = _matrix(queries["far"], float), _matrix(rows["far"], float)
    q_norm, x_norm = (q.astype(float) ** 2).sum(1), (x.astype(float) ** 2).sum(1)
    ids, out = rows["id"].to_numpy(), []
    for i, query in enumerate(queries["id"].to_numpy()):
        gap = np.abs(x_far - q_far[i]).max(1)
        total = q_norm[i] + x_norm
        most = (total - gap**2) / 2 + 1e-9 * total + 1
        most[ids == query] = -np.inf
        order = np.argsort(-most)
        order = order[: np.count_nonzero(most > -np.inf)]
        best_score, best_id = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at in range(0, len(order), CHUNK):
            if len(best_id) == k and most[order[at]] < best_score[-1]:
                break
            some = order[at : at + CHUNK]
            best_score = np.concatenate([best_score, x[some] @ q[i]])
            best_id = np.concatenate([best_id, ids[some]])
            top = np.lexsort((best_id, -best_score))[:k]
            best_score, best_id = best_score[top], best_id[top]
        out.append(pd.DataFrame({"query_id": query, "vec_id": best_id, "score": best_score}))
    return pd.concat(out)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest inner product with each query.

    Both inputs have ``id`` and ``v``, an array of integers. Ties go to the smaller id. A
    query meets vectors of its own dimension and another id only. Of rows that repeat an id,
    the one with the smallest array counts.
    """
    one = lambda df: df.where("v IS NOT NULL AND NOT exists(v, x -> x IS NULL)").groupBy("id").agg(F.min("v").alias("v"))
    vectors = cut_lineage(one(vectors))
    total = vectors.count()
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots: dict[int, list] = {}
    for r in chosen:
        pivots.setdefault(len(r.v), []).append(r.v)

    def measure(batches):
        for batch in batches:
            for size, part in batch.groupby(batch["v"].map(len)):
                x = _matrix(part["v"], float).reshape(len(part), size)
                far = np.stack([np.sqrt(((x - np.array(p, float)) ** 2).sum(1)) for p in pivots.get(size, [np.zeros(size)])], 1)
                yield part.assign(far=list(far))

    def with_distances(df: DataFrame) -> DataFrame:
        schema = StructType([*df.schema.fields, StructField("far", ArrayType(DoubleType()))])
        return df.mapInPandas(measure, schema).withColumn("size", F.size("v"))

    blocks = 1 + total // BLOCK_ROWS
    queries = cut_lineage(one(queries))
    query_blocks = 1 + queries.count() // BLOCK_ROWS
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = with_distances(queries).select("*", own(query_blocks).alias("qb"), every(blocks).alias("b"))
    right = with_distances(vectors).select("*", own(blocks).alias("b"), every(query_blocks).alias("qb"))
    found = left.groupBy("size", "qb", "b").cogroup(right.groupBy("size", "qb", "b")).applyInPandas(
        lambda a, b: best_of_block(a, b, k) if len(a) and len(b) else NOTHING,
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled_vectors(table: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Vectors of floor(256 * x); those that are null or hold null, infinite or undefined numbers are left out."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return table.where(fine).select(F.col(id_column).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * 256)).alias("v"))
