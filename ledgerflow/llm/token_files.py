"""Token files: ids of documents in ascending id order, compressed and checksummed.

A file holds rows of segments. A segment is a run of whole documents of about
:data:`SEGMENT` tokens: a header, the documents' ids and lengths, and blocks of
2048 token ids. Each block is coded on its own, given how often ids occur in the
segment (see :mod:`ledgerflow.llm.token_coder`), and carries the CRC-32 of its ids,
so damage is noticed and stays within the block. Segments are read independently.

Layout, little-endian: magic, digits per id, documents, tokens (``<4sIQQ``);
document ids, then their token counts (64-bit each); for the ids' frequencies and
then for each block, its bytes and a CRC-32, of the frequencies as stored or of the
block's ids (``<II``); then the frequencies and the blocks. The last block is filled
with zeros. Without tokens nothing follows the counts.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.token_coder import BLOCK, decode, encode
from ledgerflow.llm.tokens import encoder
from ledgerflow.llm.words import small

SEGMENT = 1 << 23
_HEAD = struct.Struct("<4sIQQ")
_MAGIC = b"TOK2"


class DamagedBlock(ValueError):
    """A block whose ids, or a segment whose frequencies, don't match their checksum."""


def pack_segment(doc_ids: list[int], texts: list[bytes]) -> bytes:
    """A segment of documents given as little-endian unsigned 32-bit ids."""
    ids = np.frombuffer(b"".join(texts), "<u4")
    digits = max(4, -(-int(ids.max(initial=0)).bit_length() // 4))
    blocks = np.zeros((-(-len(ids) // BLOCK), BLOCK), "<u4")
    blocks.ravel()[: len(ids)] = ids
    coded = encode(blocks, digits) if len(blocks) else []
    checked = [*coded[:1], *blocks]
    table = np.array([(len(c), zlib.crc32(b)) for c, b in zip(coded, checked, strict=True)], "<u4")
    lengths = np.array([len(t) // 4 for t in texts], "<i8")
    return b"".join([_HEAD.pack(_MAGIC, digits, len(doc_ids), len(ids)), np.array(doc_ids, "<i8").tobytes(), lengths.tobytes(), table.tobytes(), *coded])


def read_segment(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """``(doc_id, start in the segment, ids)`` of each document."""
    magic, digits, docs, tokens = _HEAD.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a token segment")
    doc_ids, lengths = np.frombuffer(data, "<i8", 2 * docs, _HEAD.size).reshape(2, docs)
    at, blocks = _HEAD.size + 16 * docs, -(-tokens // BLOCK)
    ids = np.zeros((0, BLOCK), "<u4")
    if blocks:
        table = np.frombuffer(data, "<u4", 2 * blocks + 2, at).reshape(blocks + 1, 2)
        ends = at + 8 * len(table) + np.cumsum(table[:, 0], dtype=np.int64)
        coded = [data[e - n : e] for e, n in zip(ends.tolist(), table[:, 0].tolist(), strict=True)]
        if zlib.crc32(coded[0]) != table[0, 1]:
            raise DamagedBlock(f"frequencies of {blocks} blocks")
        ids = decode(coded, BLOCK, digits)
    for k, block in enumerate(ids):
        if zlib.crc32(block) != table[k + 1, 1]:
            raise DamagedBlock(f"block {k} of {blocks}")
    flat, start = ids.ravel(), 0
    for doc_id, length in zip(doc_ids.tolist(), lengths.tolist(), strict=True):
        yield doc_id, start, flat[start : start + length].tobytes()
        start += length


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Writes every document (``doc_id``, ``text``) to a new folder ``path``.

    ``end_id`` closes each document; a null text is empty. Rows with a repeated
    ``doc_id`` are all written. A null ``doc_id`` can't be ordered and is an error.
    Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, end = encoder(tokenizer).packed_all, np.array([end_id], "<u4").tobytes()
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def segment() -> pa.RecordBatch:
            columns = [pa.array([part], pa.int64()), pa.array([number], pa.int64()), pa.array([size // 4], pa.int64()), pa.array([pack_segment(doc_ids, texts)])]
            return pa.RecordBatch.from_arrays(columns, ["part", "number", "tokens", "segment"])

        for batch in small(batches, 1000):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode_all(batch.column("text").to_pylist()), strict=True):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(texts[-1])
                if size >= 4 * SEGMENT:
                    yield segment()
                    doc_ids, texts, size, number = [], [], 0, number + 1
        if doc_ids:
            yield segment()

    ordered = docs.select(F.expr("coalesce(doc_id, raise_error('doc_id is null'))").cast("long").alias("doc_id"), "text")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(run, "part long, number long, tokens long, segment binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, 1):
            before = batch.column("before")[0].as_py()
            rows = [(doc_id, before + start, ids) for doc_id, start, ids in read_segment(batch.column("segment")[0].as_py())]
            for k in range(0, len(rows), 1000):
                doc_ids, starts, ids = zip(*rows[k : k + 1000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    files = spark.read.parquet(path)
    # Two levels of running totals: over the parts (one row each), and within a part.
    parts = files.groupBy("part").agg(F.sum("tokens").alias("own"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("parts_before"))
    inside = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    places = files.select("part", "number", F.coalesce(F.sum("tokens").over(inside), F.lit(0)).alias("own_before"))
    places = places.join(parts, "part").select("part", "number", (F.col("own_before") + F.col("parts_before")).alias("before"))
    return files.select("part", "number", "segment").join(places, ["part", "number"]).select("before", "segment").mapInArrow(run, "doc_id long, start long, ids binary")
