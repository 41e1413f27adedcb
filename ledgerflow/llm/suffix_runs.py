"""Suffix array over sequences of lines, built by distributed prefix doubling.

Every position is ranked by the 1, 2, 4, ... lines that follow it. A rank is the
place of that prefix in sorted order, so positions of equal rank form an interval
of the suffix array whose common prefix is at least that long. An interval for any
other length is the pair of ranks of its first and last power of two lines.

A run of lines counts as a passage from a given number of words on. The intervals
of all shortest passages together cover every longer repeated run, so doubling
stops once prefixes are that long.

Only lines found more than once take part. Ranks are given by a distributed sort
of distinct prefixes and joined back, so a line found in a third of all documents
is one row of the sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.words import small
from ledgerflow.session import checkpointed

INTERVAL = ["size", "head", "tail"]


def _ranked(prefixes: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the rank of their prefix ``(head, tail)`` in sorted order."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = prefixes.repartitionByRange(tasks, "head", "tail").sortWithinPartitions("head", "tail")
    ranks = checkpointed(order.withColumn(name, F.monotonically_increasing_id()))
    return rows.join(ranks, ["head", "tail"], "left").drop("head", "tail")


def _passages(min_words: int):
    """Shortest passages from each line on, and up to each line, as suffix-array intervals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            out = []
            for doc_id, version, lines in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "version", "lines")), strict=True):
                place = np.array([line["place"] for line in lines])
                total = np.concatenate([[0], np.cumsum([line["words"] for line in lines])])
                stretch = np.cumsum(np.diff(place, prepend=place[0]) != 1)  # lines without a gap
                n = np.arange(len(lines))
                ends = np.searchsorted(total, total[:-1] + min_words)
                starts = np.searchsorted(total, total[1:] - min_words, "right") - 1
                for a, b in {*zip(n.tolist(), ends.tolist(), strict=True), *zip(starts.tolist(), (n + 1).tolist(), strict=True)}:
                    if a >= 0 and b <= len(lines) and stretch[a] == stretch[b - 1]:
                        level = (b - a).bit_length() - 1
                        head, tail = lines[a]["ranks"][level], lines[b - (1 << level)]["ranks"][level]
                        if head is not None and tail is not None:
                            out.append((doc_id, version, int(place[a]), b - a, head, tail))
            columns = zip(*out, strict=True) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "version", "place", "size", "head", "tail"])

    return run


def passages(lines: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, version, place, size, head, tail)``: the shortest passages, each in
    the interval :data:`INTERVAL` that holds its copies.

    ``lines`` has ``doc_id``, ``version`` (several texts may share an id), ``place``
    in the text, ``line`` (a hash) and ``words``, one row per place.
    """
    often = checkpointed(lines.groupBy("line").agg(F.count(F.lit(1)).alias("times")).filter("times > 1").select("line"))
    rows = lines.join(often, "line").selectExpr("doc_id", "version", "place", "words", "line AS head", "0L AS tail")
    rows = checkpointed(_ranked(often.selectExpr("line AS head", "0L AS tail"), rows, "rank0"))
    following = Window.partitionBy("doc_id", "version").orderBy("place")
    level = 0
    while 2 << level <= min_words:  # a passage has at most one line per word
        step = 1 << level
        ahead = F.struct(F.lead("place", step).over(following).alias("place"), F.lead(f"rank{level}", step).over(following).alias("rank"))
        rows = rows.withColumn("ahead", ahead)
        # A gap in between means that the lines are not one run.
        rows = checkpointed(
            rows.withColumns({"head": F.when(F.col("ahead.place") == F.col("place") + step, F.col(f"rank{level}")), "tail": F.col("ahead.rank")}).drop("ahead")
        )
        level += 1
        rows = checkpointed(_ranked(rows.filter("head IS NOT NULL AND tail IS NOT NULL").select("head", "tail").distinct(), rows, f"rank{level}"))
    line = F.struct("place", "words", F.array(*[f"rank{k}" for k in range(level + 1)]).alias("ranks"))
    sequences = rows.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(line)).alias("lines"))
    return checkpointed(sequences.mapInArrow(_passages(min_words), "doc_id long, version long, place long, size long, head long, tail long"))
