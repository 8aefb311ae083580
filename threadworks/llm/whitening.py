"""Whitening of embeddings: uncorrelated components of variance one, the most variable first.

Every task reduces its centred rows to a triangular factor, block by block (QR); factors are
merged in groups until one is left. It has the singular values and right vectors of the
whole centred matrix, so the covariance matrix, whose small eigenvalues would drown in
rounding errors, is never formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadworks.llm.singular_values import leading
from threadworks.session import cut_lineage

COMPONENTS = 16
#: Numbers of the rows that are handled at once.
BLOCK_CELLS = 1 << 20
#: Triangular factors merged by one task.
MERGED = 16
RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def scaled_vectors(table: DataFrame, id_column: str = "vec_id", vector: str = "embedding", scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """(id, x) with x = floor(scale * c) + shift; vectors that are null or hold null, infinite or undefined numbers are left out."""
    fine = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return table.where(fine).select(F.col(id_column).alias("id"), F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + shift).alias("x"))


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of rows with their vectors as a matrix; the vectors are the last column."""
    rows = max(1, BLOCK_CELLS // size)
    for batch in batches:
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            yield part, part.column(part.num_columns - 1).flatten().to_numpy(zero_copy_only=False).reshape(len(part), size)


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The square triangular factor of a matrix, with rows of zeros if it has few rows."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def column_sums(vectors: DataFrame, size: int) -> np.ndarray:
    """The exact sum of every dimension."""
    def run(batches):
        total = np.zeros(size, np.int64)
        for _, x in _blocks(batches, size):
            total += x.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["at", "total"])

    sums = vectors.select("x").mapInArrow(run, "at long, total long").groupBy("at").agg(F.sum("total").alias("total"))
    return np.array([r.total for r in sums.orderBy("at").collect()], np.int64)  # one row for each dimension


def triangular_factor(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all vectors less their mean."""
    size = len(sums)

    def reduce(batches):
        r = np.zeros((size, size))
        for _, x in _blocks(batches, size):
            r = _triangle(np.vstack([r, (n * x - sums) / n]))
        yield pa.RecordBatch.from_arrays([pa.array([r.ravel()])], ["r"])

    def merge(batches):
        r = np.zeros((size, size))
        for batch in batches:
            for row in batch.column(0):
                r = _triangle(np.vstack([r, np.array(row.as_py()).reshape(size, size)]))
        yield pa.RecordBatch.from_arrays([pa.array([r.ravel()])], ["r"])

    factors = cut_lineage(vectors.select("x").mapInArrow(reduce, "r array<double>"))
    while (left := factors.count()) > 1:
        factors = cut_lineage(factors.repartition(-(-left // MERGED)).mapInArrow(merge, "r array<double>"))
    return np.array(factors.first().r).reshape(size, size)


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's place on the most variable directions, scaled to variance one.

    ``vectors`` has ``id`` and ``x``, an array of integers. Mean and covariance are those of
    the distinct vectors, so copies have no weight. One row per vector and component, with ``n``
    distinct vectors, ``deviation`` (the sum over dimensions of (n * x - sum)^2), ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the covariance of the
    result is from the identity, at most in any entry). Directions without variance give no
    component, so a table of equal vectors has no rows. If lengths differ, the most
    frequent one counts and the other vectors take no part.
    """
    vectors = cut_lineage(vectors.select("id", "x").where("size(x) > 0"))
    distinct = cut_lineage(vectors.select("x").distinct())
    frequent = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = f"id {vectors.schema['id'].dataType.simpleString()}, {RESULT}"
    if frequent is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n = frequent["size"], frequent["count"]
    vectors, distinct = (df.where(F.size("x") == size) for df in (vectors, distinct))
    sums = column_sums(distinct, size)
    r = triangular_factor(distinct, n, sums)
    squares, directions = leading(r, components)
    count = len(squares)
    explained = squares / (r**2).sum() if count else squares
    project = directions / np.sqrt(squares / n)

    def products(batches):
        total = np.zeros((count + 1, count + 1))
        for _, x in _blocks(batches, size):
            z = np.column_stack([(n * x - sums) / n @ project, np.ones(len(x))])
            total += z.T @ z
        a, b = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(c.ravel()) for c in (a, b, total)], ["a", "b", "total"])

    moments = np.zeros((count + 1, count + 1))
    for row in distinct.mapInArrow(products, "a long, b long, total double").groupBy("a", "b").agg(F.sum("total").alias("total")).collect():
        moments[row.a, row.b] = row.total / n
    covariance = moments[:count, :count] - np.outer(moments[:count, count], moments[:count, count])
    error = float(np.abs(covariance - np.eye(count)).max(initial=0.0))

    def place(batches):
        for part, x in _blocks(batches, size):
            off, rows = n * x - sums, len(x)
            at = pa.array(np.repeat(np.arange(rows), count))
            columns = [
                np.tile(np.arange(1, count + 1, dtype=np.int32), rows), np.full(rows * count, n), np.repeat((off**2).sum(1), count),
                (off / n @ project).ravel(), np.tile(explained, rows), np.full(rows * count, error),
            ]
            names = ["id", *(c.split()[0] for c in RESULT.split(", "))]
            yield pa.RecordBatch.from_arrays([part.column(0).take(at), *map(pa.array, columns)], names)

    return vectors.mapInArrow(place, schema)
