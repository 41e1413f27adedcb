"""Quality rules: word and line counts, and how far a text compresses.

Repetitive text compresses far better than prose of its length, and random text
(encoded data, noise) hardly at all. Zstandard ratios are taken over the whole
document and over fixed chunks, and compared with limits for that length. Long
clean texts, manuals and licences above all, repeat many phrases, so the lower
limits are about half of what ordinary prose reaches: there most of a text is said
more than once. Symbols are counted, but tables and code have many, so they don't decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ledgerflow.llm.words import SEPARATORS, SHINGLE, mixed, slices, sums, utf8, windows, words

# (bytes from, least ratio, greatest ratio) of compressed to plain size, for one byte a character.
BANDS = (
    (0, 0.0, 9.0), (128, 0.36, 1.1), (256, 0.32, 0.95), (512, 0.29, 0.85), (1024, 0.26, 0.75), (2048, 0.235, 0.70), (4096, 0.21, 0.70),
    (8192, 0.195, 0.70), (16384, 0.18, 0.70), (32768, 0.17, 0.70), (65536, 0.15, 0.70), (262144, 0.12, 0.70), (1048576, 0.10, 0.70),
)
CHUNK = 1024
CHUNKS_OUT = 0.25  # greatest share of chunks outside their limits
STRETCH = 16384  # bytes of such chunks in a row that no text may have
MIN_WORDS = 10
MAX_REPEATED = 20  # greatest percentage of words in repeated 5-word windows
SYMBOLS = b"#*$%&|<>"
_SPACE = bytes(SEPARATORS)

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, chunks_out double"
)


def _marked(values: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_IS_SPACE, _IS_SYMBOL = _marked(_SPACE), _marked(SYMBOLS)
_STARTS_CHAR = np.array([b & 0xC0 != 0x80 for b in range(256)])


def _repeated_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words per text, and how many of them lie in a 5-word window found twice."""
    w = words(data, at)
    grams, whole = windows(w)
    text = np.repeat(np.arange(len(at) - 1, dtype=np.uint64), w.counts())[: len(grams)]
    own = np.flatnonzero(whole)
    keys = grams[own] ^ mixed(text[own] + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(w.hashes) + 1, np.int64)
    np.add.at(edges, own[again], 1)
    np.add.at(edges, own[again] + SHINGLE, -1)
    return w.counts(), sums(np.cumsum(edges)[:-1] > 0, w.at)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    return len(lines) - len(set(lines))


def _ratio(text: bytes, packer: zstandard.ZstdCompressor) -> tuple[float, bool]:
    """Compressed to plain size, and whether it is within the limits for that length.

    Scripts of several bytes a character repeat their leading bytes, which lowers
    the ratio, while scripts of many characters raise it.
    """
    ratio = len(packer.compress(text)) / len(text)
    wide = 1.0 if text.isascii() else len(text) / max(1, len(text.decode(errors="ignore")))
    _, low, high = next(band for band in reversed(BANDS) if len(text) >= band[0])
    return ratio, low / wide**0.5 <= ratio <= high + 0.1 * (wide - 1)


def _compression(text: bytes, packer: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Whole ratio, share of chunks out of limits, and whether the text passes."""
    if not text:
        return 0.0, 0.0, True
    ratio, passes = _ratio(text, packer)
    out, row, longest = 0, 0, 0
    if len(text) <= CHUNK:
        return ratio, 0.0, passes
    starts = [*range(0, len(text) - CHUNK, CHUNK), len(text) - CHUNK]  # the last one ends with the text
    for s in starts:
        row = 0 if _ratio(text[s : s + CHUNK], packer)[1] else row + 1
        out, longest = out + (row > 0), max(longest, row)
    share = out / len(starts)
    return ratio, share, passes and share <= CHUNKS_OUT and longest * CHUNK < STRETCH


def measures(texts: pa.Array) -> pa.RecordBatch:
    """:data:`MEASURES` of every text (null counts as empty)."""
    packer, parts = zstandard.ZstdCompressor(level=3), []
    for a, b in slices(texts):
        data, at = utf8(texts.slice(a, b - a))
        n_words, repeated = _repeated_words(data, at)
        raw = data.tobytes()
        own = [raw[s:e] for s, e in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
        squeezed = [_compression(text, packer) for text in own]
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED * n_words)
        word_chars, n_symbols = sums(_STARTS_CHAR[data] & ~_IS_SPACE[data], at), sums(_IS_SYMBOL[data], at)
        clean = np.array([s[2] for s in squeezed], bool)
        columns = [
            n_words, word_chars, n_symbols,
            np.array([_repeated_lines(text) for text in own], np.int64), repeated,
            failed, ~failed & clean,
            np.array([s[0] for s in squeezed], float), np.array([s[1] for s in squeezed], float),
        ]
        parts.append(pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [m.split()[0] for m in MEASURES.split(", ")]))
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0] if parts else None


def quality_measures(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document: ``doc_id`` and :data:`MEASURES`.

    Words are runs of characters outside ASCII white space. ``base_failed`` marks
    fewer than ten words, or more than a fifth of them in repeated 5-word
    windows; ``kept`` also asks for compression ratios within limits. A null or empty
    text has no words and fails. Every row gets a row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = measures(batch.column("text"))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found.columns], ["doc_id", *found.schema.names])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {MEASURES}")


def quality_filter(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all columns unchanged."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.filter(measures(batch.column(at)).column("kept"))

    return docs.mapInArrow(run, docs.schema)
