"""Compressed token files: an adaptive range coder that mixes predictions of three orders.

A block is coded on its own. It is split into lanes that advance together, one id each per
step, so that numpy codes thousands of ids at once; all lanes share the block's model and
adapt it after each step. The last two ids predict the next, and so does the last one. How
often either was right lately, for their present confidence, gives their share of the
coder's range; the rest goes to all ids by their frequency so far.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"MIX1"
STEPS = 512
CONTEXTS = 1 << 18
#: Parts of the range for the predictions, gain of an id's frequency when seen, and the largest sum of
#: frequencies; SHARE * MOST stays below a word, so that a lane is refilled once for each id.
SHARE = 1 << 10
GAIN = 8
MOST = 1 << 20
#: Confidence in a prediction (0 to 3), after it was wrong or right.
_SURER = np.array([0, 1, 0, 2, 1, 3, 2, 3])
_WORD, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)


class Model:
    """What encoder and decoder both know before each step."""

    def __init__(self, lanes: int, vocabulary: int):
        self.vocabulary = vocabulary
        self.last = np.zeros(lanes, np.int64)
        self.pair = np.zeros(lanes, np.int64)
        # For the last id and for the last two: the id expected next, times 4, plus the confidence in it.
        self.next_one, self.next_two = np.zeros(vocabulary, np.int64), np.zeros(CONTEXTS, np.int64)
        self.right = np.tile(np.array([2.0, 1.0, 4.0]), (16, 1))
        self.counts = np.ones(vocabulary, np.int64)
        self.seen: list[np.ndarray] = []
        self.outcomes: list[np.ndarray] = []
        self.step = 0

    def predict(self) -> None:
        if self.step < 16 or self.step % 8 == 0:
            if self.seen:
                self.counts += np.bincount(np.concatenate(self.seen), minlength=self.vocabulary) * GAIN
                self.right += np.bincount(np.concatenate(self.outcomes), minlength=64).reshape(16, 4)[:, :3]
                self.seen.clear(), self.outcomes.clear()
            while self.counts.sum() > MOST and self.counts.max() > 1:
                self.counts = (self.counts + 1) >> 1
            self.sums = np.concatenate([[0], np.cumsum(self.counts)]).astype(np.uint64)
            self.total = int(self.sums[-1])
            share = np.maximum(1, self.right / self.right.sum(1, keepdims=True) * (SHARE - 3)).astype(np.int64)
            share[:, 2] = SHARE - share[:, 0] - share[:, 1]
            self.edges = np.concatenate([np.zeros((16, 1), np.int64), np.cumsum(share, 1)], 1).astype(np.uint64).reshape(-1)
            self.sizes, self.shares = self.counts.astype(np.uint64), np.diff(self.edges, append=self.edges[-1:])
            self.fresh = True
        one, two = self.next_one.take(self.last), self.next_two.take(self.pair)
        self.one, self.two = one >> 2, two >> 2
        self.sure_one, self.sure_two = one & 3, two & 3
        self.context = (self.sure_two * 4 + self.sure_one) * 4

    def place(self, ids: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each id in the table of frequencies; all of it for an id already predicted."""
        other = kind == 2
        return self.sums.take(ids) * other, np.where(other, self.sizes.take(ids), np.uint64(self.total))

    def find(self, values: np.ndarray) -> np.ndarray:
        """The ids whose parts of the table of frequencies hold the values."""
        if self.fresh:
            self.holder, self.fresh = np.repeat(np.arange(self.vocabulary, dtype=np.int32), self.counts), False
        return self.holder.take(values.astype(np.int64))

    def learn(self, ids: np.ndarray, kind: np.ndarray) -> None:
        self.seen.append(ids)
        self.outcomes.append(self.context + kind)
        for table, at, guess, sure in ((self.next_one, self.last, self.one, self.sure_one), (self.next_two, self.pair, self.two, self.sure_two)):
            table[at] = np.where(sure > 0, guess, ids) * 4 + _SURER.take(sure * 2 + (guess == ids))
        self.pair = (self.last * 0x9E3779B1 + ids * 0x85EBCA77 >> 7) & (CONTEXTS - 1)
        self.last = ids
        self.step += 1


def _narrow(low, span, start, size, total):
    """The part of each lane's range that belongs to a symbol."""
    unit = span // np.uint64(total)
    return low + unit * start, unit * size


def _full(low, span):
    """Lanes whose range is used up, and all ranges, cut where they cross a word's border."""
    full = np.flatnonzero(span <= _LOW)
    a, s = low[full], span[full]
    span[full] = np.where((a ^ (a + s)) >> _WORD != 0, (~a + np.uint64(1)) & _LOW, s)
    return full


def encode_block(ids: np.ndarray) -> bytes:
    """One self-contained block: its ids' count and checksum, the words of each lane, and their checksum."""
    ids = np.ascontiguousarray(ids, "<u4")
    lanes = max(1, -(-len(ids) // STEPS))
    steps = -(-len(ids) // lanes)
    grid = np.zeros(lanes * steps, np.int64)
    grid[: len(ids)] = ids
    grid = grid.reshape(lanes, steps).T.copy()
    vocabulary = int(ids.max(initial=0)) + 1
    if vocabulary > MOST:
        raise ValueError(f"ids must be below {MOST}")
    model = Model(lanes, vocabulary)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    owners, words = [], []

    for row in grid:
        model.predict()
        kind = np.where(row == model.two, 0, 2 - (row == model.one))
        chosen = model.context + kind
        low, span = _narrow(low, span, model.edges.take(chosen), model.shares.take(chosen), SHARE)
        low, span = _narrow(low, span, *model.place(row, kind), model.total)
        full = _full(low, span)
        owners.append(full)
        words.append((low[full] >> _WORD).astype("<u4"))
        low[full] <<= _WORD
        span[full] <<= _WORD
        model.learn(row, kind)
    for part in (low >> _WORD, low & _LOW):
        owners.append(np.arange(lanes))
        words.append(part.astype("<u4"))
    owner = np.concatenate(owners)
    body = np.bincount(owner, minlength=lanes).astype("<u4").tobytes() + np.concatenate(words)[np.argsort(owner, kind="stable")].tobytes()
    head = struct.pack("<IIIII", len(ids), vocabulary, lanes, zlib.crc32(ids.tobytes()), zlib.crc32(body))
    return MAGIC + head + body


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; a damaged block raises ValueError."""
    if block[:4] != MAGIC or len(block) < 24:
        raise ValueError("not a token block")
    n, vocabulary, lanes, ids_sum, body_sum = struct.unpack("<IIIII", block[4:24])
    if zlib.crc32(block[24:]) != body_sum:
        raise ValueError("damaged token block")
    sizes = np.frombuffer(block, "<u4", lanes, 24).astype(np.int64)
    words = np.append(np.frombuffer(block, "<u4", offset=24 + 4 * lanes), 0).astype(np.uint64)
    at = np.cumsum(sizes) - sizes
    code = words[at] << _WORD | words[at + 1]
    at += 2
    steps = -(-n // lanes)
    out = np.zeros((steps, lanes), np.int64)
    model = Model(lanes, vocabulary)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))

    for step in range(steps):
        model.predict()
        value = (code - low) // (span // np.uint64(SHARE))
        kind = (value >= model.edges.take(model.context + 1)).astype(np.int64) + (value >= model.edges.take(model.context + 2))
        chosen = model.context + kind
        low, span = _narrow(low, span, model.edges.take(chosen), model.shares.take(chosen), SHARE)
        row = np.where(kind == 0, model.two, model.one)
        rest = np.flatnonzero(kind == 2)
        value = (code[rest] - low[rest]) // (span[rest] // np.uint64(model.total))
        row[rest] = model.find(np.minimum(value, np.uint64(model.total - 1)))
        low, span = _narrow(low, span, *model.place(row, kind), model.total)
        full = _full(low, span)
        code[full] = code[full] << _WORD | words[np.minimum(at[full], len(words) - 1)]
        at[full] += 1
        low[full] <<= _WORD
        span[full] <<= _WORD
        model.learn(row, kind)
        out[step] = row
    ids = out.T.reshape(-1)[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != ids_sum:
        raise ValueError("damaged token block")
    return ids
