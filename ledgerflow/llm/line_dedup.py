"""Repeated runs of lines, found by a suffix array over line numbers.

Lines become numbers, and each document a sequence of them. Intervals of the suffix
array (see :mod:`ledgerflow.llm.suffix_runs`) hold the copies of each passage, a
run of lines of at least :data:`MIN_WORDS` words. The first copy stays (by
``doc_id``, then position); the lines of later copies are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.suffix_runs import INTERVAL, passages
from ledgerflow.llm.words import small
from ledgerflow.session import checkpointed

MIN_WORDS = 50


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line that has a word: its place among them, its hash and its words."""
    for batch in small(batches):
        out: tuple[list, ...] = ([], [], [], [], [])
        for doc_id, version, text in zip(batch.column("doc_id").to_pylist(), batch.column("version").to_pylist(), batch.column("text"), strict=True):
            place = 0
            for line in (text.as_py() or "").encode().split(b"\n"):
                if words := len(line.split()):
                    for column, value in zip(out, (doc_id, version, place, xxhash.xxh3_64_intdigest(line.strip()) >> 1, words), strict=True):
                        column.append(value)
                    place += 1
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], ["doc_id", "version", "place", "line", "words"])


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, version, gone)``: places of the lines to delete, among lines with a word.

    ``version`` is a hash of the text. Only documents with such lines are listed.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    lines = checkpointed(texts.mapInArrow(_lines, "doc_id long, version long, place long, line long, words long").distinct())
    runs = passages(lines, min_words)
    first = runs.groupBy(*INTERVAL).agg(F.min(F.struct("doc_id", "version", "place")).alias("first"), F.count(F.lit(1)).alias("times"))
    first = checkpointed(first.filter("times > 1").drop("times"))
    # A copy that overlaps the first one is part of it.
    later = F.expr("struct(doc_id, version) <> struct(first.doc_id, first.version) OR place >= first.place + size")
    gone = runs.join(first, INTERVAL).filter(later).select("doc_id", "version", F.explode(F.sequence("place", F.expr("place + size - 1"))).alias("place"))
    return gone.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("place")).alias("gone"))


def _without(columns: list[str]):
    """Texts without their deleted lines, whose places ``gone`` lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            docs = batch.column("_doc").flatten()
            texts, counts = docs[columns.index("text")].to_pylist(), np.zeros(len(batch), np.int64)
            for i, gone in enumerate(batch.column("gone").to_pylist()):
                if gone:
                    drop = set(gone)
                    kept, place, left = [], 0, False
                    for line in texts[i].split("\n"):
                        has_word = bool(line.encode().split())
                        if not (has_word and place in drop):
                            kept.append(line)
                            left |= has_word
                        place += has_word
                    texts[i], counts[i] = "\n".join(kept) if left else "", len(drop)
            arrays = [pa.array(texts, pa.string()) if c == "text" else own for c, own in zip(columns, docs, strict=True)]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(counts)], [*columns, "deleted_lines"])

    return run


def delete_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of passages, and ``deleted_lines`` per row.

    A passage is a run of lines of at least ``min_words`` words. Lines are
    compared without outer white space; blank lines are passed over and stay,
    unless nothing else is left, when the text is empty. Rows equal in ``doc_id``
    and text are one document and get the same text; a null ``doc_id`` is one like
    any other, before all others. Null and empty texts stay
    as they are. All columns are kept; one named ``deleted_lines`` is replaced.
    """
    columns = [c for c in docs.columns if c != "deleted_lines"]
    found = checkpointed(repeated_lines(docs, min_words).withColumnsRenamed({"doc_id": "_found_id", "version": "_found_version"}))
    rows = docs.select(F.struct(*columns).alias("_doc"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_version"))
    schema = docs.select(*columns, F.lit(0).cast("long").alias("deleted_lines")).schema
    same = F.col("_id").eqNullSafe(F.col("_found_id")) & (F.col("_version") == F.col("_found_version"))
    wide = rows.join(found, same, "left").select("_doc", "gone")
    return wide.mapInArrow(_without(columns), schema)
