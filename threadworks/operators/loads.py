"""First-write-wins loading: pick each key's first row, then insert only keys not yet stored.

``first_row_per_key`` is a ``min`` over a struct that leads with the ordering columns,
an ordinary partial aggregate: a key repeated a million times is reduced map-side and
never forms one large group. ``insert_if_absent`` is an anti-join on the key against
the whole stored table (only its key column is read) followed by an append. Re-running
a batch appends nothing; it assumes one writer per table at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


def first_row_per_key(df: DataFrame, key: list[str] | str, order: list) -> DataFrame:
    """Per key, the row that is smallest by ``order`` (columns or expressions; nulls first)."""
    keys = [key] if isinstance(key, str) else list(key)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rest = [c for c in df.columns if c not in keys]
    ordered = df.select(*keys, F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], *[F.col(c) for c in rest]).alias("_r"))
    return ordered.groupBy(*keys).agg(F.min("_r").alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*df.columns)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def insert_if_absent(
    batch: DataFrame, path: str, key: list[str] | str, partition_by: list[str] | None = None, cluster_by: list[str] | None = None
) -> DataFrame:
    """Append the rows of ``batch`` whose key is not stored at ``path`` yet; return those rows.

    ``batch`` must already hold at most one row per key (see ``first_row_per_key``).
    The result is not stored apart: each use computes it anew from ``batch`` and the keys stored
    before this call. ``cluster_by`` sorts the rows of each partition, so that a filter on those
    columns reads only the row groups it needs.
    """
    spark = batch.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    stored = read_stored(spark, path, batch.schema)
    if stored is None:
        new_rows = batch
    else:
        # Stored keys are first semi-joined to the batch's keys: a daily batch is small,
        # so Spark can broadcast it (by its measured size) and the stored key column is
        # only scanned and probed, not shuffled; the anti-join then meets the few matches.
        present = stored.select(*keys).join(batch.select(*keys), keys, "left_semi")
        new_rows = batch.join(present, keys, "left_anti")
    if partition_by:
        # Rebalanced on the partition column before a partitioned append: a task then writes few
        # files, and Spark splits a date holding a large share of the rows by its size. Ranges
        # would do so too, but to find their bounds Spark runs the whole query once more.
        rows = new_rows.hint("rebalance", *partition_by)
        if cluster_by:
            rows = rows.sortWithinPartitions(*partition_by, *cluster_by, *keys)
        writer = rows.write.mode("append").partitionBy(*partition_by)
    else:
        writer = new_rows.write.mode("append")
    writer.parquet(path)
    return new_rows


def overwrite_partition(df: DataFrame, table_path: str, column: str, value, drop_column: bool = True) -> None:
    """Replace one partition folder of a date-partitioned table, even with zero rows.

    Dynamic partition overwrite leaves a partition untouched when the new result has no
    rows for it, so the folder ``column=value`` is overwritten directly instead.
    """
    target = f"{table_path.rstrip('/')}/{column}={value}"
    out = df.drop(column) if drop_column and column in df.columns else df
    out.write.mode("overwrite").parquet(target)
