"""Columns computed from whole texts, one Arrow batch at a time, and numpy word hashes.

``with_text_columns`` runs a function over slices of a few megabytes of text, so the
memory of a task does not grow with its partition; a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 512 << 10
BATCH_BYTES = 4 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MASK = (1 << 64) - 1


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each starts (one more for the end). Null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def text_slices(batch: pa.RecordBatch, text: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows holding at most ``size`` bytes of text, or one row."""
    _, at = text_buffers(batch.column(text))
    first = 0
    while first < len(batch):
        last = int(np.searchsorted(at, at[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(batch))
        yield batch.slice(first, last - first)
        first = last


def bound_batches(spark: SparkSession) -> None:
    """From now on the session sends rows to Python in batches of about BATCH_BYTES, unless it is set to less.

    By default a batch is bounded by its number of rows first, which long texts make large.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    now = spark.conf.get(key).removesuffix("b")
    if not now.isdigit() or int(now) > BATCH_BYTES:
        spark.conf.set(key, str(BATCH_BYTES))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_columns(
    df: DataFrame, text: str, fields: list[StructField], compute: Callable[[pa.Array], list[pa.Array]], keep_text: bool = True
) -> DataFrame:
    """``df`` with the columns ``compute`` makes of the text column; they replace columns of the same names."""
    bound_batches(df.sparkSession)
    gone = {f.name.lower() for f in fields} | (set() if keep_text else {text.lower()})
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    schema = StructType([*kept, *fields])
    names = schema.fieldNames()
    at = next((i for i, f in enumerate(kept) if f.name == text), len(kept))
    source = df.select(*[df[f"`{f.name}`"] for f in kept], *([df[f"`{text}`"].alias("text to read")] if at == len(kept) else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, at):
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *compute(part.column(at))], names)

    return source.mapInArrow(run, schema)


def lists(rows: np.ndarray) -> pa.Array:
    """A matrix as an Arrow array with one list for each row."""
    at = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(at), pa.array(rows.reshape(-1)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of a hash (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_LOWER = _BYTE[_LOWER]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers: dict[str, np.ndarray] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd base modulo 2**64, and their inverses."""
    if len(_powers.get("up", ())) < n:
        base = 0xD6E8FEB86659FD93
        for name, x in (("up", base), ("down", pow(base, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES + 1), x, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


class Words:
    """The words of a slice of texts, separated by white space or the bytes marked in ``between``.

    ``doc``, ``start`` and ``end`` give each word's text and bytes; ``hash`` is 64 bits
    of its characters, with A-Z as a-z when ``lower`` is set.
    """

    def __init__(self, texts: pa.Array, lower: bool, between: np.ndarray = _SPACE):
        self.data, self.at = text_buffers(texts)
        n = len(self.data)
        first = np.zeros(n + 1, bool)
        first[self.at] = True
        self.space = between[self.data]
        inside = ~self.space
        before, after = np.ones(n, bool), np.ones(n, bool)
        before[1:], after[:-1] = self.space[:-1], self.space[1:]
        self.start = np.flatnonzero(inside & (before | first[:-1]))
        self.end = np.flatnonzero(inside & (after | first[1:])) + 1
        self.doc = np.searchsorted(self.at, self.start, "right") - 1
        self.count = np.bincount(self.doc, minlength=len(texts))
        self.first = np.concatenate([[0], np.cumsum(self.count)])
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_BYTE_LOWER if lower else _BYTE)[self.data] * _power(n)[0], out=self._sums[1:])
        self.hash = self.span_hash(self.start, self.end)

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes from start to end, wherever they stand."""
        return mix((self._sums[end] - self._sums[start]) * _power(len(self.data) + 1)[1][start])

    def per_text(self, marked: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        sums = np.concatenate([[0], np.cumsum(marked)])
        return sums[self.at[1:]] - sums[self.at[:-1]]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and the index of each run's first word."""
        n = max(0, len(self.hash) - size + 1)
        out = np.zeros(n, np.uint64)
        for j in range(size):
            out = (out + self.hash[j : j + n]) * _ODD
        at = np.flatnonzero(self.doc[:n] == self.doc[size - 1 : size - 1 + n])
        return mix(out[at]), at
