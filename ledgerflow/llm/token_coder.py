"""Adaptive context-mixing range coder for token ids, many blocks at a time.

Each id is coded in one step, by a distribution that mixes three predictions: how
often ids occur in all blocks (order 0), the id last seen after the previous id
(order 1), and the id last seen after the previous two (order 2). The last two are
learnt from the ids before it in the block, and so is how far to trust them: by how
often such predictions came true after as many successes in a row.

The frequencies are stored once, ahead of the blocks. With them each block is read
on its own, and all blocks of a segment move in step as rows of numpy arrays.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

BLOCK = 2048  # ids in a block
_SLOTS = 512  # contexts a block remembers, for each order
_RUNS = 8  # successes in a row that are told apart
_WEIGHT = 8  # bits of a prediction's weight in the mix
_FIRST_TRUST = np.array([[0, 3, 20, 40, 50, 56, 60, 62], [0, 8, 32, 48, 56, 60, 62, 63]], np.int32) << 10  # by order and successes, of 2**16
_LOW = np.uint64(0xFFFFFFFF)
_UNIT = np.uint64(32)


def _shares(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Whole shares of a power of two in proportion to ``counts``, each at least 1, and that power."""
    bits = max(20, len(counts).bit_length() + 1)
    if bits + _WEIGHT > 30:
        raise ValueError(f"{len(counts)} different ids are too many for a segment")
    shares = 1 + counts * ((1 << bits) - len(counts)) // counts.sum()
    shares[shares.argmax()] += (1 << bits) - shares.sum()
    return shares, bits


class _Model:
    """What ``lanes`` blocks have learnt, each from its own ids. Ids are numbered by place in ``shares``.

    Arrays of two rows hold orders 1 and 2.
    """

    def __init__(self, lanes: int, shares: np.ndarray, bits: int):
        self.bits, self.shares, self.upto = bits, shares.astype(np.int32), (np.cumsum(shares) - shares).astype(np.int32)
        places = np.arange(2 * lanes).reshape(2, lanes)
        self.slots, self.runs = places * _SLOTS, places * _RUNS
        self.after = np.zeros(2 * lanes * _SLOTS, np.int32)  # what followed each context, times 8, plus successes in a row
        self.trust = np.repeat(_FIRST_TRUST, lanes, axis=0).ravel()
        self.context = np.zeros((2, lanes), np.int32)

    def predict(self) -> None:
        """Sets both guesses and their weights on the line of all ids; ids by frequency share the rest."""
        self.slot = self.slots + (self.context & _SLOTS - 1)
        seen = self.after.take(self.slot)
        self.run, self.guess = seen & _RUNS - 1, seen >> 3
        self.level = self.runs + self.run
        self.trusted = self.trust.take(self.level)
        second = self.trusted[1] >> 16 - _WEIGHT
        first = self.trusted[0] * ((1 << _WEIGHT) - 1 - second) >> 16
        self.rest = (1 << _WEIGHT) - first - second
        self.weight = np.stack([first, second]) << self.bits

    def interval(self, now: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the ids' intervals on the line."""
        self.hit = (self.guess == now).astype(np.int32)
        before, own = self.weight * (self.guess < now), self.weight * self.hit
        start, size = self.rest * self.upto.take(now) + before[0] + before[1], self.rest * self.shares.take(now) + own[0] + own[1]
        return start.astype(np.uint64), size.astype(np.uint64)

    def find(self, place: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold ``place``; ``owner`` has the id of each share."""
        one, two = self.rest * self.upto.take(self.guess)
        # Takes out the second guess's weight, then the first's. Places inside go to where the guess's own shares start.
        two += self.weight[0] * (self.guess[0] < self.guess[1])
        place = place - np.minimum(np.maximum(place - two, 0), self.weight[1])
        place -= np.minimum(np.maximum(place - one, 0), self.weight[0])
        return owner.take((place / self.rest).astype(np.int64))

    def learn(self, now: np.ndarray) -> None:
        self.trust[self.level] = self.trusted + (self.hit * 65535 - self.trusted >> 4)
        self.after[self.slot] = (now << 3) + 1 + self.hit * np.minimum(self.run, _RUNS - 2)
        self.context[1] = self.context[0] * 40503 + now * 30011 >> 7
        self.context[0] = now


def encode(ids: np.ndarray, digits: int) -> list[bytes]:
    """The ids' frequencies, then one byte string per row of ``ids``; no id has more hexadecimal digits than ``digits``."""
    lanes, size = ids.shape
    numbered = pa.array(ids.T.ravel()).dictionary_encode()
    known, columns = numbered.dictionary.to_numpy().astype("<u4"), numbered.indices.to_numpy().reshape(size, lanes)
    shares, bits = _shares(np.bincount(columns.ravel()))
    table = known.view(np.uint8).reshape(-1, 4)[:, : -(-digits // 2)]
    header = zlib.compress(table.T.tobytes() + shares.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())
    model, low, span = _Model(lanes, shares, bits), np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    out, at = np.zeros((lanes, size * (bits + _WEIGHT) // 32 + 3), np.uint64), np.zeros(lanes, np.int64)
    total = np.uint64(bits + _WEIGHT)

    def add(more: np.ndarray) -> None:
        nonlocal low
        low = low + more
        over = np.flatnonzero(low < more)
        out[over, at[over] - 1] += np.uint64(1)  # may exceed 32 bits until the end

    for now in columns:
        model.predict()
        start, own = model.interval(now)
        step = span >> total
        add(step * start)
        span = step * own
        ready = np.flatnonzero(span <= _LOW)
        out[ready, at[ready]] = low[ready] >> _UNIT
        at[ready] += 1
        low[ready] <<= _UNIT
        span[ready] <<= _UNIT
        model.learn(now)
    add(np.full(lanes, _LOW))  # the highest 32 bits alone then lie in the interval
    out[np.arange(lanes), at] = low >> _UNIT
    out = out[:, : at.max() + 1]
    while (over := out >> _UNIT).any():
        out &= _LOW
        out[:, :-1] += over[:, 1:]
    return [header, *(row[: n + 1].tobytes() for row, n in zip(out.astype("<u4"), at, strict=True))]


def decode(blocks: list[bytes], size: int, digits: int) -> np.ndarray:
    """The ids behind :func:`encode`'s byte strings."""
    header, *blocks = blocks
    width, lanes = -(-digits // 2), len(blocks)
    table = np.frombuffer(zlib.decompress(header), np.uint8).reshape(width + 4, -1).T
    known = sum(table[:, k].astype(np.uint32) << 8 * k for k in range(width))
    shares = np.ascontiguousarray(table[:, width:]).view("<u4").ravel().astype(np.int64)
    bits = int(shares.sum()).bit_length() - 1
    owner = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
    units = np.zeros((lanes, max(map(len, blocks)) // 4 + 2), np.uint64)
    for row, block in zip(units, blocks, strict=True):
        row[: len(block) // 4] = np.frombuffer(block, "<u4")
    model, span, total = _Model(lanes, shares, bits), np.full(lanes, 2**64 - 1, np.uint64), np.uint64(bits + _WEIGHT)
    code = units[:, 0] << _UNIT | units[:, 1]  # as a distance from the interval's start
    at, out = np.full(lanes, 2), np.empty((size, lanes), np.int32)
    for k in range(size):
        model.predict()
        step = span >> total
        place = np.minimum(code // step, np.uint64((1 << bits + _WEIGHT) - 1)).astype(np.int32)
        out[k] = now = model.find(place, owner)
        start, own = model.interval(now)
        code = code - step * start
        span = step * own
        ready = np.flatnonzero(span <= _LOW)
        code[ready] = code[ready] << _UNIT | units[ready, np.minimum(at[ready], units.shape[1] - 1)]
        at[ready] += 1
        span[ready] <<= _UNIT
        model.learn(now)
    return np.ascontiguousarray(known.take(out).T)
