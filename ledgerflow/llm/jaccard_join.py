"""Exact similarity join on 5-word shingles, as a blocked sparse matrix product.

Documents and shingles form a sparse 0/1 matrix; two documents' overlap is the
product of their rows. Documents link when their overlap is at least 80% of
their union. The product is taken only where a link is possible:

1. Documents with the same shingle set are one *class* (one matrix row).
2. A class may miss at most a fifth of its own shingles in a partner. Shingles
   that occur in one class only are counted over a fixed part of the hash space;
   classes with more of them than a fifth of their size are out. Most are.
3. Among the rest, each class looks at its ``n / 5 + 1`` rarest shingles. Two
   linked classes share at least one of those, so classes sharing one form
   groups outside which no link exists.
4. Each group is multiplied in blocks of :data:`BLOCK` rows, and pairs below the
   size-derived bound are discarded. A block returns one row per class (links
   counted, and one neighbour to be connected with), never its pairs.

Step 2 packs shingles into one row per slice of documents and hash block, with
repeats inside a slice combined, so a shingle found in a third of all documents
adds one entry per slice. The number of blocks grows with the number of shingles. Large copy groups shrink to one class before anything
is compared.

Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import mixed, shingle_sets, slices, utf8, words
from ledgerflow.operators.graph import component_labels
from ledgerflow.session import checkpointed

PERCENT = 80  # least share of the union that linked documents have in common
SPARE = 100 // (100 - PERCENT)  # a class may miss one in so many of its shingles
COUNTED = np.uint64(int(0.4 * 2**64))  # shingles below are counted in step 2
COUNT_ROWS = 4_000_000  # shingles counted together, in one hash block
BITS = 23  # size of the filter of classes still in play: 2**23 bits, 1 MB
BLOCK = 512  # rows of a matrix block
COLUMNS = 4096  # shingles multiplied at once


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[np.ndarray]]]:
    """Slices of a batch with each text's class key and shingle set."""
    for batch in batches:
        for a, b in slices(batch.column("text")):
            part = batch.slice(a, b - a)
            sets = shingle_sets(words(*utf8(part.column("text")), lower=True))
            keys = np.array([mixed(s).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64)
            yield part, mixed(keys), sets


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, keys, sets in _sets(batches):
        sizes = np.array([len(s) for s in sets], np.int64)
        counted = np.array([np.searchsorted(s, COUNTED) for s in sets], np.int64)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("text_hash"), pa.array(sizes), pa.array(keys.view(np.int64)), pa.array(counted)],
            ["doc_id", "text_hash", "n_shingles", "class", "counted"],
        )


def _incidence(blocks: int):
    """Counted shingles of each slice, packed by hash block.

    A shingle of several classes in the slice is sent once, under class 0, and
    its classes get it as ``known``.
    """
    width = np.uint64(int(COUNTED) // blocks + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, sets in _sets(batches):
            first = np.unique(keys, return_index=True)[1]
            own = [sets[i][: np.searchsorted(sets[i], COUNTED)] for i in first]
            grams = np.concatenate([*own, np.zeros(0, np.uint64)])
            owner = np.repeat(keys[first], [len(s) for s in own])
            order = np.argsort(grams, kind="stable")
            grams, owner = grams[order], owner[order]
            fresh = np.concatenate([[True], grams[1:] != grams[:-1]])[: len(grams)]
            shared = ~fresh
            shared[:-1] |= ~fresh[1:]
            known, times = np.unique(owner[shared], return_counts=True)
            sent, by = grams[fresh], np.where(shared, np.uint64(0), owner)[fresh]
            cuts = np.searchsorted(sent // width, np.arange(blocks + 1, dtype=np.uint64))
            home = known % np.uint64(blocks)
            rows = [
                (k, sent[a:b].tobytes(), by[a:b].tobytes(), known[home == k].tobytes(), times[home == k].astype(np.int64).tobytes())
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
                if b > a or (home == k).any()
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["block", "grams", "owners", "known", "times"])

    return run


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _shared_counts(homes: int):
    """Per class, how many of a block's shingles other classes have too, packed by home."""

    def run(block: pa.Table) -> pa.Table:
        keys, total = _count_shared(block)
        home = keys % np.uint64(homes)
        order = np.argsort(home, kind="stable")
        cuts = np.searchsorted(home[order], np.arange(homes + 1, dtype=np.uint64))
        keys, total = keys[order], total[order]
        parts = [(k, keys[a:b].tobytes(), total[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        kinds = (pa.int64(), pa.binary(), pa.binary())
        columns = zip(*parts, strict=True) if parts else ((), (), ())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["home", "classes", "counts"])

    return run


def _summed(home: pa.Table) -> pa.Table:
    """Total of each class over all blocks."""
    keys, at = np.unique(_joined(home["classes"], np.int64), return_inverse=True)
    total = np.bincount(at, _joined(home["counts"], np.int64), len(keys))
    return pa.table({"class": keys, "shared": total.astype(np.int64)})


def _count_shared(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    grams, owner = _joined(block["grams"], np.uint64), _joined(block["owners"], np.uint64)
    order = np.lexsort((owner, grams))
    grams, owner = grams[order], owner[order]
    if len(grams):
        starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        ends = np.append(starts[1:], len(grams))
        several = np.repeat(owner[starts] != owner[ends - 1], ends - starts) | (np.repeat(owner[starts], ends - starts) == 0)
        repeated = np.concatenate([[False], (grams[1:] == grams[:-1]) & (owner[1:] == owner[:-1])])
        owner = owner[several & ~repeated & (owner != 0)]
    known, times = _joined(block["known"], np.uint64), _joined(block["times"], np.int64)
    keys, at = np.unique(np.concatenate([owner, known]), return_inverse=True)
    total = np.bincount(at, np.concatenate([np.ones(len(owner)), times]), len(keys)).astype(np.int64)
    return keys, total


def _matrix_rows(wanted: bytes):
    """Shingle sets of the classes whose bit is set in ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(wanted, np.uint8)
        for _, keys, sets in _sets(batches):
            first = np.sort(np.unique(keys, return_index=True)[1])
            at = keys[first] & np.uint64((1 << BITS) - 1)
            keep = first[(bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            grams = pa.array([sets[i].view(np.int64) for i in keep], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(keys[keep].view(np.int64)), grams], ["class", "grams"])

    return run


def _filter_bits(classes: DataFrame) -> bytes:
    """A bitmap of :data:`BITS` bits marking the classes; its size is fixed."""
    bit = F.col("class").bitwiseAND((1 << BITS) - 1)
    parts = classes.select((bit / 32768).cast("int").alias("part"), (bit % 32768).alias("bit")).groupBy("part").agg(F.expr("bitmap_construct_agg(bit)"))
    bits = bytearray(1 << (BITS - 3))
    for part, own in parts.collect():
        bits[part * 4096 : (part + 1) * 4096] = own
    return bytes(bits)


def _links(members: pa.Table) -> pa.Table:
    """Exact links between the rows of one block, or between two blocks."""
    side = np.asarray(members["side"])
    keys, copies = np.asarray(members["class"]), np.asarray(members["copies"])
    lists = members["grams"].combine_chunks()
    sizes = np.diff(np.asarray(lists.offsets))
    _, columns, found = np.unique(np.asarray(lists.flatten()), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(keys)), sizes)
    both = found[columns] > 1
    rank = np.cumsum(found > 1) - 1
    rows, columns = rows[both], rank[columns[both]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    overlap = np.zeros((len(keys), len(keys)), np.float32)
    width = int(columns[-1]) + 1 if len(columns) else 0
    for start in range(0, width, COLUMNS):
        a, b = np.searchsorted(columns, [start, start + COLUMNS])
        part = np.zeros((len(keys), min(COLUMNS, width - start)), np.float32)
        part[rows[a:b], columns[a:b] - start] = 1
        overlap += part @ part.T
    union = sizes[:, None] + sizes[None, :] - overlap
    linked = 100 * overlap.astype(np.float64) >= PERCENT * union
    np.fill_diagonal(linked, False)
    if side.min() != side.max():  # each block has its own links from its own task
        linked &= side[:, None] != side[None, :]
    near = np.arange(len(keys))
    while True:  # smallest row that each row reaches
        least = np.minimum(near, np.where(linked, near[None, :], len(keys)).min(axis=1))
        least = np.minimum(least, least[least])
        if (least == near).all():
            break
        near = least
    return pa.table({"class": keys, "near": keys[near], "links": (linked @ copies.astype(np.float64)).astype(np.int64)})


def _groups(rows: DataFrame) -> DataFrame:
    """``(class, group)`` for classes that share one of their rarest shingles."""
    entries = rows.select("class", "n", F.explode("grams").alias("gram"))
    often = checkpointed(entries.groupBy("gram").agg(F.count(F.lit(1)).alias("times")).filter("times > 1"))
    ranked = entries.join(often, "gram").groupBy("class", "n").agg(F.sort_array(F.collect_list(F.struct("times", "gram"))).alias("often"))
    # Shingles of one class only are the rarest; they take their places first.
    places = F.expr(f"n div {SPARE} + 1 - (n - size(often))").cast("int")
    rare = checkpointed(ranked.filter(places > 0).select("class", F.explode(F.slice("often", F.lit(1), places)).alias("at")).select("class", "at.gram"))
    heads = checkpointed(rare.groupBy("gram").agg(F.min("class").alias("head"), F.count(F.lit(1)).alias("times")).filter("times > 1"))
    return component_labels(rare.join(heads, "gram").select("class", "head").distinct(), "class", "head").withColumnsRenamed({"node": "class", "component": "group"})


def jaccard_join(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups of ``docs`` (``doc_id``, ``text``).

    Returns per row ``doc_id``, ``n_shingles`` (size of its shingle set),
    ``component_id`` (smallest ``doc_id`` reachable by links, itself included),
    ``n_links`` (other rows linked directly, copies included) and ``text_hash``.

    Only A-Z is lower-cased. A text of fewer than five words is one shingle; a
    null text or one without words has none and links with nothing. Rows with a
    repeated ``doc_id`` are compared like any others. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    profile = checkpointed(hashed.mapInArrow(_profile, "doc_id long, text_hash long, n_shingles long, class long, counted long"))
    classes = checkpointed(
        profile.filter("n_shingles > 0")
        .groupBy("class")
        .agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("n"), F.first("counted").alias("counted"))
    )
    entries = profile.agg(F.sum("counted")).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(entries / COUNT_ROWS))
    packed = texts.select("text").mapInArrow(_incidence(blocks), "block long, grams binary, owners binary, known binary, times binary")
    counted = packed.groupBy("block").applyInArrow(_shared_counts(max(1, blocks // 8)), "home long, classes binary, counts binary")
    shared = counted.groupBy("home").applyInArrow(_summed, "class long, shared long")
    # A shingle known in one slice may be reported again from another: more stay in play, none is lost.
    in_play = checkpointed(
        classes.join(shared, "class", "left").filter(f"coalesce(shared, 0) >= counted - n div {SPARE}").select("class", "n", "copies")
    )
    found = texts.select("text").mapInArrow(_matrix_rows(_filter_bits(in_play)), "class long, grams array<long>")
    rows = checkpointed(found.groupBy("class").agg(F.first("grams").alias("grams")).join(in_play, "class"))

    grouped = rows.join(_groups(rows), "class")
    totals = checkpointed(grouped.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts")))
    placed = grouped.join(totals, "group").withColumn("side", F.pmod(F.xxhash64("class"), "parts").cast("int"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "group", F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b"), "side", "class", "copies", "grams"
    )
    links = checkpointed(pairs.groupBy("group", "a", "b").applyInArrow(_links, "class long, near long, links long"))
    labels = component_labels(links, "class", "near").withColumnRenamed("node", "class")
    linked = links.groupBy("class").agg(F.sum("links").alias("links"))
    known = classes.join(labels, "class", "left").join(linked, "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    result = checkpointed(known.join(least, "component").selectExpr("class", "component_id", "coalesce(links, 0) + copies - 1 AS n_links"))
    return profile.join(result, "class", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id", "coalesce(n_links, 0) AS n_links", "text_hash"
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns unchanged.

    The one with the smallest ``doc_id`` stays. Of rows equal in ``doc_id`` and
    text one stays; rows without words are in no group.
    """
    copies = jaccard_join(docs).filter("doc_id <> component_id").select(F.struct("doc_id", "text_hash").alias("_row")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("_doc"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("_row"))
    return rows.join(checkpointed(copies), "_row", "left_anti").dropDuplicates(["_row"]).select("_doc.*")
