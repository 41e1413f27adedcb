"""Words and word shingles of a whole Arrow text column at once, as numpy arrays.

A word is a longest run of characters outside space, tab, line feed, vertical
tab, form feed and carriage return. Words are identified by 64-bit hashes, so
equal words are equal numbers; no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
SHINGLE = 5
SLICE_BYTES = 1 << 20  # text handled at once; one longer text is its own slice
_BASE = 0x9E3779B97F4A7C15 | 1  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled one to one, so that every bit depends on all."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in a row and each text's bounds in them (null: empty)."""
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    _, bounds, data = filled.buffers()
    if not len(filled):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(bounds, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``size`` bytes of text each, in order."""
    _, at = utf8(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, last
        first = last
    pa.default_memory_pool().release_unused()  # workers live on and share the executor's memory


def small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for work that makes Python objects of them."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)
        pa.default_memory_pool().release_unused()


def sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each bound in ``at`` and the next."""
    if len(at) == 2:  # one text, maybe a very long one
        return np.array([values[at[0] : at[1]].sum(dtype=np.int64)])
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[at[1:]] - total[at[:-1]]


@dataclass
class Words:
    """Words of several texts in a row: text ``i`` owns ``at[i]`` to ``at[i + 1]``."""

    hashes: np.ndarray
    at: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.at)


def _table(lower: bool) -> np.ndarray:
    table = np.arange(1, 257, dtype=np.uint64)
    if lower:
        table[65:91] = table[97:123]
    table[list(SEPARATORS)] = 0
    return table


_TABLES = {lower: _table(lower) for lower in (False, True)}
_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> np.ndarray:
    """Powers 0 to ``n`` of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] <= n:
        steps = np.empty((2, max(n + 1, SLICE_BYTES + 1)), np.uint64)
        steps[0], steps[1], steps[:, 0] = _BASE, _INVERSE, 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def words(data: np.ndarray, at: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts in ``data`` with bounds ``at``; ``lower`` folds A-Z.

    A long text is split in pieces that end between words, since the steps below take
    many times the memory of the text they are given.
    """
    if len(at) > 2 or len(data) <= 2 * SLICE_BYTES:
        return _split(data, at, lower)
    found, first = [], 0
    while first < len(data):
        last = min(first + SLICE_BYTES, len(data))
        while last < len(data):
            gaps = np.flatnonzero(_TABLES[lower][data[last : last + SLICE_BYTES]] == 0)
            last = last + int(gaps[0]) if len(gaps) else min(last + SLICE_BYTES, len(data))
            if len(gaps):
                break
        found.append(_split(data[first:last], np.array([0, last - first]), lower).hashes)
        first = last
    hashes = np.concatenate(found)
    return Words(hashes, np.array([0, len(hashes)]))


def _split(data: np.ndarray, at: np.ndarray, lower: bool) -> Words:
    values = _TABLES[lower][data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edge = at[:-1][at[:-1] < len(data)]
    begins[edge] = inside[edge]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(at), np.int64))
    up, down = powers(len(data))
    values *= up[: len(data)]
    return Words(mixed(np.add.reduceat(values, starts) * down[starts]), np.searchsorted(starts, at))


def windows(w: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they lie in one text."""
    n = len(w.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out += w.hashes[k : k + n] * _STEPS[k]
    whole = np.ones(n, bool)
    for k in range(1, size):  # a window that crosses into the next text
        cut = w.at[1:-1] - k
        whole[cut[(cut >= 0) & (cut < n)]] = False
    return mixed(out), whole


def shingle_sets(w: Words) -> list[np.ndarray]:
    """Distinct 5-word shingles of each text, sorted; a shorter text is one shingle."""
    grams, _ = windows(w)
    sets = []
    for a, b in zip(w.at[:-1].tolist(), w.at[1:].tolist(), strict=True):
        if b - a >= SHINGLE:
            own = np.sort(grams[a : b - SHINGLE + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            short = (w.hashes[a:b] * _STEPS[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mixed(np.array([short], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
