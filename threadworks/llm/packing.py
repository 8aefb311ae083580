"""Packing tokenized documents into sequences of one length by minimum bin slack.

A document longer than a sequence is cut into pieces. For a bin that starts with the
longest piece left, a subset-sum table held as bitsets finds the fullest combination of the
lengths still available; the combination is removed as often as the lengths allow. All this
needs only how many pieces each length has, at most one count per token of the sequence
length, whatever the size of the corpus. Spark then numbers the pieces of each length and
gives every one its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from threadworks.llm.batches import text_slices
from threadworks.llm.token_ids import encode_texts, store_for
from threadworks.session import cut_lineage

#: Text that is tokenized at once.
SLICE_BYTES = 1 << 20
#: Distinct text pieces whose ids a worker remembers.
KNOWN_PIECES = 200_000
#: Numbers of pieces by length and task (16 bytes each) are broadcast up to so many; more are joined by shuffle.
BROADCAST_COUNTS = 1_000_000


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int, id_column: str, text: str) -> DataFrame:
    """One row per piece: its document, number, start, length, ids and where its task numbered it.

    ``ids`` holds little-endian unsigned 32-bit ids. Only documents over ``size`` ids have
    several pieces; all but the first are full. ``task`` and ``nth`` number the pieces of
    each length, so the rows must be stored before they are used.
    """
    docs = docs.select(docs[id_column].alias("id"), docs[text].alias("text"))
    longs = [StructField(x, LongType(), False) for x in ("start", "length", "task", "nth")]
    schema = StructType([docs.schema["id"], StructField("piece", IntegerType(), False), *longs, StructField("ids", BinaryType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, task = store_for(tokenizer, most=KNOWN_PIECES), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for part in (p for batch in batches for p in text_slices(batch, 1, SLICE_BYTES)):
            ids, at = encode_texts(store, part.column(1))
            ids = np.insert(ids, at[1:], end_id).astype("<u4")
            at = at + np.arange(len(at))
            total = np.diff(at)
            pieces = -(-total // size)
            doc = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = (total - (pieces - 1) * size)[doc]
            start = np.where(piece == 0, 0, first + (piece - 1) * size)
            length = np.where(piece == 0, first, size)
            order = np.argsort(length, kind="stable")
            count = np.bincount(length, minlength=size + 1)
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.repeat(np.cumsum(count) - count, count)
            nth += seen[length]
            seen += count
            bytes_at = np.append(at[doc] + start, len(ids)) * 4
            packed = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(bytes_at), pa.py_buffer(ids)])
            made = [piece.astype(np.int32), start, length, np.full(len(doc), task), nth]
            columns = [part.column(0).take(pa.array(doc)), *map(pa.array, made), packed.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    return docs.mapInArrow(run, schema)


def fullest(counts: np.ndarray, room: int) -> list[tuple[int, int]]:
    """(length, how many) of the available pieces whose sum is the largest that ``room`` holds."""
    reach, steps, full = 1, [], (1 << (room + 1)) - 1
    for length in range(min(room, len(counts) - 1), 0, -1):
        left, batch = min(int(counts[length]), room // length), 1
        while left and not reach >> room & 1:
            batch = min(batch, left)
            steps.append((reach, length, batch))
            reach |= reach << (length * batch) & full
            left, batch = left - batch, batch * 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, {}
    for before, length, batch in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + batch
            total -= length * batch
    return list(used.items())


def plan_bins(counts: np.ndarray, size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first, last, bin, per_bin, offset).

    The pieces numbered from ``first`` up to ``last`` go ``per_bin`` at a time into the bins
    from ``bin`` on, starting at ``offset`` in each.
    """
    left, given, bins, out = counts.copy(), np.zeros_like(counts), 0, []
    for longest in range(size, 0, -1):
        while left[longest]:
            left[longest] -= 1
            chosen = dict(fullest(left, size - longest))
            left[longest] += 1
            chosen[longest] = chosen.get(longest, 0) + 1
            times = min(int(left[length]) // k for length, k in chosen.items())
            offset = 0
            for length, k in sorted(chosen.items(), reverse=True):
                out.append((length, int(given[length]), int(given[length]) + times * k, bins, k, offset))
                given[length] += times * k
                left[length] -= times * k
                offset += length * k
            bins += times
    return out


def place_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Stored pieces with ``sequence_id`` and ``offset``; no sequence holds over ``size`` ids."""
    tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    tasks = cut_lineage(tasks)
    if tasks.count() <= BROADCAST_COUNTS:
        tasks = F.broadcast(tasks)
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``size`` rows
        counts[length] = n
    plan = pieces.sparkSession.createDataFrame(
        plan_bins(counts, size), "length long, first long, last long, bin long, per_bin long, at long"
    )
    number = F.col("earlier") + F.col("nth")
    placed = pieces.join(tasks, ["length", "task"]).withColumn("number", number)
    inside = (placed["length"] == plan["length"]) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last"))
    turn = F.col("number") - F.col("first")
    return placed.join(F.broadcast(plan), inside).select(  # its rows depend on ``size`` alone
        *[placed[c] for c in pieces.columns if c not in ("task", "nth")],
        (F.col("bin") + F.floor(turn / F.col("per_bin"))).alias("sequence_id"),
        (F.col("at") + turn % F.col("per_bin") * placed["length"]).alias("offset"),
    )


def packed_pieces(
    docs: DataFrame, tokenizer: str, end_id: int = 2, size: int = 1024, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's pieces (id, piece, start, length, ids) with their place in the packed sequences.

    A null or empty text is a document of the end id alone. Repeated rows are packed each.
    """
    return place_pieces(cut_lineage(document_pieces(docs, tokenizer, end_id, size, id_column, text)), size)


def packed_digest(docs: DataFrame, tokenizer: str, end_id: int = 2, size: int = 1024) -> DataFrame:
    """The packing of ``documents`` with a checksum of each piece in place of its ids."""
    pieces = document_pieces(docs, tokenizer, end_id, size, "doc_id", "text")
    pieces = cut_lineage(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return place_pieces(pieces, size).withColumnRenamed("id", "doc_id")
