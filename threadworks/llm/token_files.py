"""Token files: a corpus as compressed blocks of token ids, in the order of its document ids.

The files are Parquet, so Spark commits them whole or not at all and reads them from any
store. A row is one block of ``token_coder`` with the ids and lengths of its documents; it can
be decoded on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType
from pyspark.sql.window import Window

from threadworks.llm.batches import text_slices
from threadworks.llm.token_coder import decode_block, encode_block
from threadworks.llm.token_ids import encode_texts, store_for

#: Text that is tokenized at once.
SLICE_BYTES = 2 << 20
#: A block is closed when it holds so many ids; a document is never split.
BLOCK_IDS = 1 << 22

_LONG = LongType()
_BLOCK = StructType([
    StructField("task", _LONG), StructField("before", _LONG), StructField("n_tokens", _LONG),
    StructField("doc_ids", ArrayType(_LONG)), StructField("lengths", ArrayType(_LONG)), StructField("block", BinaryType()),
])


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, lower: bool = False, id_column: str = "doc_id", text: str = "text"
) -> None:
    """Write every document's ids, each followed by ``end_id``, to a new folder of token files.

    ``lower`` states that the tokenizer lower-cases. A null or empty text has the end id
    alone. Rows that repeat an id are written each, next to each other.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, task = store_for(tokenizer, lower), TaskContext.get().partitionId()
        before, ids, names, lengths = 0, [], [], []

        def block() -> pa.RecordBatch:
            nonlocal before
            made = np.concatenate(ids)
            row = {"task": task, "before": before, "n_tokens": len(made), "doc_ids": np.concatenate(names), "lengths": np.concatenate(lengths), "block": encode_block(made)}
            before += len(made)
            for held in (ids, names, lengths):
                held.clear()
            return pa.RecordBatch.from_arrays([pa.array([row[f]]) for f in _BLOCK.fieldNames()], _BLOCK.fieldNames())

        for part in (p for batch in batches for p in text_slices(batch, 1, SLICE_BYTES)):
            found, at = encode_texts(store, part.column(1), lower=lower)
            ids.append(np.insert(found, at[1:], end_id))
            names.append(part.column(0).to_numpy(zero_copy_only=False))
            lengths.append(np.diff(at) + 1)
            if sum(map(len, ids)) >= BLOCK_IDS:
                yield block()
        if ids:
            yield block()

    rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(encode, _BLOCK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document: ``start`` counts the ids before it in all files.

    ``ids`` are little-endian unsigned 32-bit numbers. A damaged block fails the job.
    """
    blocks = spark.read.schema(_BLOCK).parquet(path)
    # One row for each task that wrote; the tasks are in the order of the document ids.
    tasks = blocks.groupBy("task").agg(F.sum("n_tokens").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = tasks.select("task", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    schema = StructType([StructField("task", _LONG), StructField("doc_id", _LONG), StructField("start", _LONG), StructField("n_tokens", _LONG), StructField("ids", BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                task, before, _, names, lengths, block = (c.slice(i, 1) for c in batch.columns)
                ids = decode_block(block[0].as_py())
                at = np.concatenate([[0], np.cumsum(lengths.flatten().to_numpy())])
                packed = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at * 4), pa.py_buffer(ids)])
                made = [np.full(len(at) - 1, task[0].as_py()), names.flatten(), at[:-1] + before[0].as_py(), np.diff(at)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, made[:1]), made[1], *map(pa.array, made[2:]), packed.cast(pa.binary())], schema.fieldNames())

    docs = blocks.mapInArrow(decode, schema)
    return docs.join(F.broadcast(tasks), "task").select("doc_id", (F.col("start") + F.col("earlier")).alias("start"), "n_tokens", "ids")
