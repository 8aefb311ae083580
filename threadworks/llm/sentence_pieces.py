"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it covers.

The model's compiled character map is a double-array trie of source strings followed by their
replacements. The longest matching prefix is replaced, step by step, and every normalised
byte remembers where its source ends. The pieces tile the normalised text, so their lengths
give the end of each piece there and, by that record, in the original.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from threadworks.llm.batches import with_text_columns

MARK = "▁".encode()


class Normalizer:
    """A model's normalisation, with the source position of every normalised byte."""

    def __init__(self, spec):
        self.spec = spec
        blob = spec.precompiled_charsmap
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self.texts = blob[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest source string of the map that stands at ``at``, and its replacement."""
        units, best = self.units, None
        node = (units[0] >> 10) << ((units[0] & 512) >> 6)
        for i in range(at, len(data)):
            node ^= data[i]
            unit = units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit >> 8 & 1:
                start = units[node] & 0x7FFFFFFF
                best = i + 1 - at, self.texts[start : self.texts.index(b"\0", start)]
        return best

    def steps(self, data: bytes) -> Iterator[tuple[bytes, int]]:
        """Replacements in order, each with the position where its source ends."""
        at = 0
        while at < len(data):
            found = self.longest(data, at) if self.units else None
            width = found[0] if found else (1 if data[at] < 0xC0 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4)
            at += width
            yield (found[1] if found else data[at - width : at]), at

    def align(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text with marks for spaces, and where the source of each of its bytes ends."""
        spec = self.spec
        if not data:
            return b"", np.zeros(0, np.int64)
        if not self.units and not spec.remove_extra_whitespaces:
            raw = np.frombuffer(data, np.uint8)
            ends = np.repeat(np.arange(1, len(raw) + 1), np.where(raw == 32, len(MARK), 1))
            out = data.replace(b" ", MARK)
        else:
            parts, until = [], []
            for new, end in self.steps(data):
                for c in (new[i : i + 1] for i in range(len(new))):
                    if c == b" " and spec.remove_extra_whitespaces and (not parts or parts[-1] == MARK):
                        continue
                    parts.append(MARK if c == b" " else c)
                    until.append(end)
            while spec.remove_extra_whitespaces and parts and parts[-1] == MARK:
                parts.pop(), until.pop()
            out = b"".join(parts)
            ends = np.repeat(np.array(until, np.int64), [len(p) for p in parts])
        if spec.add_dummy_prefix and out:
            out, ends = MARK + out, np.concatenate([np.zeros(len(MARK), np.int64), ends])
        return out, ends


_models: dict[str, tuple] = {}


def _model(path: str):
    """The processor, its normalizer and the bytes each id covers in a normalised text; one per worker."""
    if path not in _models:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        processor = SentencePieceProcessor(model_file=path)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(processor.serialized_model_proto())
        width = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])
        _models[path] = processor, Normalizer(proto.normalizer_spec), width, processor.unk_id()
    return _models[path]


def piece_ends(path: str, text: str, ids: np.ndarray) -> np.ndarray:
    """Where each piece of a text ends, in bytes of the original."""
    processor, normalizer, width, unknown = _model(path)
    out, ends = normalizer.align(text.encode())
    if not len(ids):
        return np.zeros(0, np.int32)
    if unknown in ids:  # such a piece covers what the text has there
        at = np.cumsum([len(p.encode()) for p in processor.encode(text, out_type=str)])
    else:
        at = np.cumsum(width[ids])
    return ends[at - 1].astype(np.int32)


def encode_pieces(docs: DataFrame, model: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``ids`` and ``ends``: every piece's id, and the byte of the text where it ends.

    Piece i covers the bytes from the end of piece i - 1. Null and empty texts have no
    pieces. Input columns named ``ids`` or ``ends`` are replaced.
    """
    numbers = ArrayType(IntegerType(), False)

    def encode(texts: pa.Array) -> list[pa.Array]:
        texts = texts.fill_null("").to_pylist()
        rows = [np.array(r, np.int32) for r in _model(model)[0].encode(texts, num_threads=1)]
        ends = [piece_ends(model, t, r) for t, r in zip(texts, rows, strict=True)]
        at = pa.array(np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32))
        return [pa.ListArray.from_arrays(at, pa.array(np.concatenate(x).astype(np.int32))) for x in (rows, ends)]

    return with_text_columns(docs, text, [StructField("ids", numbers, False), StructField("ends", numbers, False)], encode, keep_text)


def decode_pieces(encoded: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text that the model makes of its ids; null ids give an empty text."""
    @F.pandas_udf(StringType())
    def decode(rows: pd.Series) -> pd.Series:
        processor = _model(model)[0]
        return rows.map(lambda r: processor.decode(r.tolist()) if r is not None and len(r) else "")

    return encoded.withColumn("decoded", decode(ids))
