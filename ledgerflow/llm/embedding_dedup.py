"""Near-duplicate embeddings: Euclidean p-stable hashing, then exact cosines.

Vectors are scaled to length 1. A table hashes each vector by several random
projections, each cut into intervals; vectors close to each other fall into the
same bucket of some table. Only pairs that share a bucket are compared, exactly
and in double precision.

The number of tables, their projections and the interval follow from the number
of distinct vectors and from how close :data:`SAMPLE` of them lie to each other
(:func:`hash_plan`). More vectors get more projections, so that buckets stay
small, and as many more tables as it takes for a pair at cosine 0.9 to meet in
one of them with probability :data:`RECALL`; closer pairs meet more surely.

Equal vectors are compared once. Vectors travel once per table in which they
share a bucket, as they are stored (four bytes a part for floats). A bucket of
more than :data:`BLOCK` vectors is compared in blocks, and no task returns
pairs: only link counts and one neighbour to be connected with.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erfc, log, log1p, pi
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from ledgerflow.operators.graph import component_labels
from ledgerflow.session import checkpointed

COSINE = 0.9
RECALL = 0.99  # least share of the pairs at exactly that cosine that meet in a bucket
SAMPLE = 2000  # vectors whose distances decide how finely all are hashed
SENDING = 200  # sending a vector takes as long as comparing it with so many
BLOCK = 2048
TASK_ROWS = 100_000
SEED = 11


class HashPlan(NamedTuple):
    """How vectors are hashed: tables, projections in each, width of an interval."""

    tables: int
    projections: int
    interval: float


def _meeting(distance: np.ndarray, interval: float) -> np.ndarray:
    """Probability that two vectors at a distance fall into one interval of a random projection."""
    wide = interval / np.maximum(distance, 1e-9)
    tails = np.array([erfc(w / 2**0.5) for w in wide.tolist()])
    return 1 - tails - 2 / ((2 * pi) ** 0.5 * wide) * (1 - np.exp(-(wide**2) / 2))


def hash_plan(sample: list[list[float]], vectors: int) -> HashPlan:
    """The cheapest plan for so many vectors that reaches :data:`RECALL`.

    Its cost counts the vectors sent to buckets, and the comparisons with vectors
    that are no links, as the distances within ``sample`` foretell them.
    """
    cosines = [np.zeros(0)]
    for size in {len(v) for v in sample}:
        x = _unit(np.array([v for v in sample if len(v) == size], np.float64))
        cosines.append((x @ x.T)[np.triu_indices(len(x), 1)])
    counts, edges = np.histogram(np.concatenate(cosines), 200, (-1, 1))
    middle = (edges[1:] + edges[:-1]) / 2
    share = np.where(middle < COSINE, counts, 0) / max(1, counts.sum())
    best = (float("inf"), HashPlan(1, 1, 1.0))
    for interval in (1.0, 1.25, 1.5, 1.75, 2.0):
        near = float(_meeting(np.array([(2 - 2 * COSINE) ** 0.5]), interval)[0])
        apart = _meeting(np.sqrt(2 - 2 * middle), interval)
        for projections in range(2, 41):
            tables = ceil(log(1 - RECALL) / log1p(-(near**projections)))
            cost = tables * (SENDING + vectors * float(share @ apart**projections))
            best = min(best, (cost, HashPlan(tables, projections, interval)))
    return best[1]


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps the squares in range
    return x / np.sqrt((x**2).sum(axis=1, keepdims=True))


def buckets(x: np.ndarray, plan: HashPlan) -> np.ndarray:
    """The bucket of each row of ``x`` in every table."""
    rng = np.random.default_rng([SEED, x.shape[1]])
    width = plan.tables * plan.projections
    lines, shift = rng.normal(size=(x.shape[1], width)), rng.uniform(0, plan.interval, width)
    mix = rng.integers(1, 2**62, plan.projections) | 1
    cut = np.floor((_unit(x) @ lines + shift) / plan.interval).astype(np.int64)
    return ((cut.reshape(-1, plan.tables, plan.projections) * mix).sum(axis=2) >> 32).astype(np.int32)


def _hashed(plan: HashPlan, kind: str):
    """Each distinct vector as bytes, with its bucket in every table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, 4_000_000 // (plan.tables * plan.projections))
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                lists = part.column("embedding")
                lengths = np.asarray(lists.value_lengths())
                for size in np.unique(lengths).tolist():
                    at = pa.array(np.flatnonzero(lengths == size))
                    x = np.asarray(lists.take(at).flatten()).astype(kind).reshape(-1, size)
                    keys = pa.array([*buckets(x.astype(np.float64), plan)], pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("class").take(at), part.column("copies").take(at), pa.array([v.tobytes() for v in x], pa.binary()), keys],
                        ["class", "copies", "vector", "keys"],
                    )

    return run


def _compared(kind: str):
    """Links inside the buckets (or pairs of bucket parts) of one task."""

    def run(rows: pa.Table) -> pa.Table:
        tables, cells = np.asarray(rows["table"]), np.asarray(rows["bucket"])
        a, b, side = (np.asarray(rows[c]) for c in ("a", "b", "side"))
        order = np.lexsort((b, a, cells, tables))
        places = np.stack([tables, cells, a, b])[:, order]
        starts = np.flatnonzero(np.concatenate([[True], (places[:, 1:] != places[:, :-1]).any(axis=0)]))
        keys, copies = np.asarray(rows["class"]), np.asarray(rows["copies"])
        earlier = rows["earlier"].combine_chunks()
        before, offsets = np.asarray(earlier.flatten()), np.concatenate([[0], np.cumsum(np.asarray(earlier.value_lengths()))])
        vectors = rows["vector"].combine_chunks()
        out = []
        for i, j in zip(starts, np.append(starts[1:], len(order)), strict=True):
            at = order[i:j]
            stored = [np.frombuffer(vectors[k].as_py(), kind) for k in at.tolist()]
            # Vectors of different lengths share a bucket by chance only.
            for size in {len(v) for v in stored}:
                own = np.array([k for k, v in enumerate(stored) if len(v) == size])
                if len(own) < 2:
                    continue
                x = _unit(np.stack([stored[k] for k in own]).astype(np.float64))
                p, q = np.nonzero(np.triu(x @ x.T >= COSINE, 1))
                p, q = at[own[p]], at[own[q]]
                if a[at[0]] != b[at[0]]:  # two parts: each has its own pairs from its own task
                    apart = side[p] != side[q]
                    p, q = p[apart], q[apart]
                for table in range(tables[at[0]]):  # a pair counts in the first table where it meets
                    fresh = before[offsets[p] + table] != before[offsets[q] + table]
                    p, q = p[fresh], q[fresh]
                if len(p):
                    out.append(_reduced(p, q, keys, copies))
        columns = [np.concatenate([o[k] for o in out]) if out else np.zeros(0, np.int64) for k in range(3)]
        return pa.table(dict(zip(("class", "near", "links"), columns, strict=True)))

    return run


def _reduced(p: np.ndarray, q: np.ndarray, keys: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row of the links ``(p, q)``: its class, one class that it reaches, and its links."""
    own, back = np.unique(np.concatenate([p, q]), return_inverse=True)
    n = len(p)
    links = np.bincount(back, np.concatenate([copies[q], copies[p]]))
    near = np.arange(len(own))
    while True:  # smallest row reached by these links
        least = near.copy()
        np.minimum.at(least, back[:n], near[back[n:]])
        np.minimum.at(least, back[n:], near[back[:n]])
        if (least == near).all():
            return keys[own], keys[own[near]], links.astype(np.int64)
        near = least


def embedding_duplicates(vectors: DataFrame) -> DataFrame:
    """Groups of near-equal vectors (``vec_id``, ``embedding`` of any float type).

    Returns per row ``vec_id``, ``n_links`` (other rows found at cosine 0.9 or
    more), ``component_id`` (smallest ``vec_id`` reachable by links, itself
    included) and ``kept`` (it is that smallest one).

    Vectors that are null, empty, zero, or hold null or non-finite parts link
    with nothing. Vectors of different lengths are never compared. Other columns
    are ignored.
    """
    kind = "<f4" if isinstance(vectors.schema["embedding"].dataType.elementType, FloatType) else "<f8"
    usable = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(usable & F.exists("embedding", lambda v: v != 0), F.lit(False))
    members = vectors.filter(usable).select("vec_id", "embedding", F.xxhash64("embedding").alias("class"))
    classes = checkpointed(
        members.groupBy("class").agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
    )
    sample = [r.embedding for r in classes.orderBy("class").limit(SAMPLE).select("embedding").collect()]
    plan = hash_plan(sample, classes.count())
    hashed = classes.select("class", "copies", "embedding").mapInArrow(_hashed(plan, kind), "class long, copies long, vector binary, keys array<int>")
    hashed = checkpointed(hashed)

    met = hashed.select("class", F.posexplode("keys").alias("table", "bucket"))
    sizes = met.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    parts = checkpointed(sizes.select("table", "bucket", "n", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")))
    tasks = ceil((parts.agg(F.sum(F.col("n") * F.col("parts"))).first()[0] or 1) / TASK_ROWS)
    # Vectors join the list of their buckets, so that only ids are shuffled to find it.
    shared = met.join(parts, ["table", "bucket"]).groupBy("class").agg(F.collect_list(F.struct("table", "bucket", "parts")).alias("shared"))
    placed = (
        hashed.join(shared, "class")
        .select("class", "copies", "vector", "keys", F.inline("shared"))
        .withColumns({"side": F.pmod(F.xxhash64("class"), "parts").cast("int"), "earlier": F.slice("keys", F.lit(1), F.col("table"))})
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"a": F.least("side", "other"), "b": F.greatest("side", "other")})
        .withColumn("task", F.pmod(F.xxhash64("table", "bucket", "a", "b"), F.lit(tasks)))
        .drop("keys", "parts", "other")
    )
    links = checkpointed(placed.groupBy("task").applyInArrow(_compared(kind), "class long, near long, links long"))
    labels = component_labels(links, "class", "near").withColumnRenamed("node", "class")
    known = (
        classes.select("class", "least", "copies")
        .join(labels, "class", "left")
        .join(links.groupBy("class").agg(F.sum("links").alias("links")), "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
    )
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    found = checkpointed(known.join(least, "component").selectExpr("class", "component_id", "coalesce(links, 0) + copies - 1 AS n_links"))
    linked = members.select("vec_id", "class").join(found, "class").select("vec_id", "n_links", "component_id")
    alone = vectors.filter(~usable).selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id")
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
