"""Ids of whole texts from a tokenizer file, encoding each distinct word once.

The texts of a batch are cut where the tokenizer always cuts: before a single space or
around a single line break between two words, and before punctuation after a letter or
digit. The distinct pieces are encoded by the tokenizers library and kept for later
batches of the same worker; the ids of a text are those of its pieces in order.
"""

from __future__ import annotations

import os
import re
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

from threadworks.llm.batches import text_buffers

#: Distinct pieces a worker keeps, at about 300 bytes each; beyond it those used only once are forgotten, which costs time only.
KNOWN_PIECES = 1_000_000

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 28, 29, 30, 31, 32])
#: Other white space starts with these bytes; what stands there is never cut.
_WIDE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
#: Not the apostrophe, which may belong to the letters after it, nor the bar, which special tokens have after letters.
_STOP = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~"))
_ALNUM = np.array([chr(i).isalnum() and i < 128 for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ONE_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Whether neighbouring tokens always part before a byte."""
    space = _SPACE[data]
    wide = _WIDE[data]
    space |= wide
    space[1:] |= wide[:-1]
    space[2:] |= wide[:-2]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    lone = ~before & ~after
    line = lone & (data == 10)
    cut = line | (lone & (data == 32))
    cut[1:] |= line[:-1]
    word = _ALNUM[data]
    letter = np.zeros(len(data), bool)
    letter[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cut[1:] |= _STOP[data[1:]] & (word | letter)[:-1]
    return cut


class PieceStore:
    """Remembers what ``encode`` made of each piece, and puts texts together from it."""

    def __init__(self, encode, most: int = KNOWN_PIECES):
        self.encode, self.most = encode, most
        self.known: dict[bytes, int] = {}
        self.at = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)
        self.again = np.zeros(0, bool)

    def forget(self) -> None:
        """Keep the pieces that several slices had, or none if these are too many as well."""
        kept = np.flatnonzero(self.again)
        kept = kept if len(kept) <= self.most // 2 else kept[:0]
        pieces = list(self.known)
        self.known = {pieces[row]: i for i, row in enumerate(kept.tolist())}
        count = self.at[kept + 1] - self.at[kept]
        at = np.concatenate([[0], np.cumsum(count)])
        self.ids = self.ids[np.repeat(self.at[kept] - at[:-1], count) + np.arange(at[-1])]
        self.at, self.again = at, np.zeros(len(kept), bool)

    def rows(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in order, and how many each piece has."""
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.most:
            self.forget()
        row = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        at = np.flatnonzero(row < 0)
        self.again[row[row >= 0]] = True
        if len(at):
            new = [distinct[i] for i in at]
            made = self.encode(new)
            row[at] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip(new, row[at].tolist(), strict=True))
            self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(np.fromiter(map(len, made), np.int64, len(made)))])
            self.again = np.append(self.again, np.zeros(len(new), bool))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(made), np.int32)])
        row = row[coded.indices.to_numpy()]
        count = self.at[row + 1] - self.at[row]
        shift = self.at[row] - np.cumsum(count) + count
        return self.ids[np.repeat(shift, count) + np.arange(count.sum())], count


def encode_texts(store: PieceStore, texts: pa.Array, cuts=safe_cuts, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in order, and where each text's ids start (one more for the end)."""
    data, at = text_buffers(texts)
    if lower and b"<|" not in data.tobytes():
        data = _LOWER[data]
    cut = np.append(cuts(data), True)
    cut[at] = True
    ends = np.flatnonzero(cut)
    data = np.ascontiguousarray(data)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
    ids, count = store.rows(pieces)
    return ids, np.concatenate([[0], np.cumsum(count)])[np.searchsorted(ends, at)]


_stores: dict[str, PieceStore] = {}


def store_for(path: str, lower: bool = False, most: int = KNOWN_PIECES) -> PieceStore:
    """The worker's store for a tokenizer file of byte-level BPE. ``lower``: the tokenizer lower-cases; ``most``: pieces kept."""
    if path not in _stores:
        # Spark runs a task on each core; threads of the library's own would only compete with them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        tokenizer = Tokenizer.from_file(path)
        table = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(i) for i in range(32, 256) if i < 127 or i > 160]
        shown = str.maketrans({c: table.pre_tokenize_str(c)[0][0] for c in letters})
        model = tokenizer.model

        def encode(pieces: list[bytes]) -> list[list[int]]:
            texts = [p.decode() for p in pieces]
            out: list = [None] * len(texts)
            rest = []
            for i, t in enumerate(texts):
                if _ONE_WORD.fullmatch(t, t[:1] == " "):
                    t = t.strip(" ").lower() if lower else t
                    out[i] = [x.id for x in model.tokenize(t if lower and t.isascii() else t.translate(shown))]
                else:
                    rest.append(i)
            for i, e in zip(rest, tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False), strict=True):
                out[i] = e.ids
            return out

        _stores[path] = PieceStore(encode, most)
    return _stores[path]
