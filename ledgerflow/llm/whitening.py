"""Whitening of embeddings: uncorrelated components of unit variance.

The spectrum of the scatter matrix is kept up to date while vectors come in. A
vector changes the matrix by a rank-one term, so the new eigenvalues are the roots
of a secular equation between the old ones; directions that the vector does not
touch, and all but one direction of a repeated eigenvalue, stay as they are
(deflation). Many vectors are first folded into as many rows as there are
dimensions, which have the same scatter, so a task makes few updates however many
vectors it reads. Two spectra are combined by adding one's directions to the other
one by one, in a tree over the tasks.

Rounding in these updates is removed at the end: the covariance is measured within
the directions found (Rayleigh-Ritz), over all vectors, and diagonalised there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 4096  # vectors handled at once
HALVINGS = 48  # steps to each eigenvalue; the last step of the fit removes what error is left
FAN_IN = 16  # partial results combined in one task
COMPONENTS = 8
_TINY = 8 * np.finfo(float).eps


def _touching(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, tolerance: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Turns the directions of each repeated eigenvalue so that ``z`` lies in only one of them."""
    edges = np.flatnonzero(np.diff(values) > tolerance) + 1
    for group in np.split(np.arange(len(values)), edges) if len(edges) < len(values) - 1 else []:
        size = np.linalg.norm(z[group]) if len(group) > 1 else 0
        if size > 0:
            mirror = z[group].copy()
            mirror[-1] += math.copysign(size, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            vectors[:, group] -= 2 * np.outer(vectors[:, group] @ mirror, mirror)
            z[group] -= 2 * mirror * (mirror @ z[group])
            z[group[:-1]] = 0
    return values, vectors, z


def _roots(d: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Differences ``d[j] - root[i]`` (row i) for the eigenvalues of ``diag(d) + z z'``, with ``d`` rising.

    Each root lies between a value and the next. It is measured from the nearer of
    the two, so that the differences keep their digits.
    """
    squares = z * z
    gaps = np.append(np.diff(d), squares.sum())
    middle = 1 + (squares / (d - (d + gaps / 2)[:, None])).sum(1)
    right = (middle < 0) & (np.arange(len(d)) < len(d) - 1)
    origin = np.arange(len(d)) + right
    apart = d - d[origin][:, None]
    low, high = np.where(right, -gaps / 2, 0), np.where(right, 0, np.where(middle < 0, gaps, gaps / 2))
    low = np.where(~right & (middle < 0), gaps / 2, low)
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(HALVINGS):
            at = (low + high) / 2
            below = (squares / (apart - at[:, None])).sum(1) < -1
            low, high = np.where(below, at, low), np.where(below, high, at)
    return apart - ((low + high) / 2)[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after adding ``x x'`` to the matrix."""
    z = vectors.T @ x
    scale = max(float(values[-1]), float(z @ z))
    if scale == 0:
        return values, vectors
    values, vectors, z = _touching(values, vectors.copy(), z, _TINY * scale)
    active = np.abs(z) > _TINY * math.sqrt(scale)
    if not active.any():
        return values, vectors
    d, old = values[active], vectors[:, active]
    differences = _roots(d, z[active])
    tiniest = np.finfo(float).tiny
    # The update that has exactly these roots, which keeps the new directions orthogonal.
    others = np.abs(d[:, None] - d) + np.eye(len(d))
    sizes = np.exp((np.log(np.maximum(np.abs(differences), tiniest)).sum(0) - np.log(np.maximum(others, tiniest)).sum(0)) / 2)
    turned = np.copysign(sizes, z[active]) / np.where(differences == 0, tiniest, differences)
    turned /= np.linalg.norm(turned, axis=1)[:, None]
    values, vectors = values.copy(), vectors.copy()
    values[active], vectors[:, active] = d - np.diag(differences), old @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and exact sums of whole-number vectors, and the spectrum of their scatter around their mean."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def _grown(self, count: int, sums: np.ndarray, directions: np.ndarray) -> Spectrum:
        """With vectors of these sums added, whose own scatter is that of the rows of ``directions``."""
        values, vectors = self.values, self.vectors
        if self.count and count:
            between = math.sqrt(self.count * (count / (self.count + count)))
            directions = np.vstack([directions, between * (sums / count - self.sums / self.count)])
        for x in directions:
            values, vectors = rank_one_update(values, vectors, x)
        return Spectrum(self.count + count, self.sums + sums, values, vectors)

    def add(self, block: np.ndarray) -> Spectrum:
        """With the rows of ``block`` added."""
        sums = block.sum(0)
        return self._grown(len(block), sums, np.linalg.qr(block - sums / len(block), mode="r"))

    def combine(self, other: Spectrum) -> Spectrum:
        known = other.values > 0
        return self._grown(other.count, other.sums, (other.vectors[:, known] * np.sqrt(other.values[known])).T)

    def pack(self) -> bytes:
        return b"".join([np.int64(self.count).tobytes(), self.sums.tobytes(), self.values.tobytes(), self.vectors.tobytes()])

    @classmethod
    def unpack(cls, data: bytes, size: int) -> Spectrum:
        whole, real = np.frombuffer(data, np.int64, 1 + size), np.frombuffer(data, np.float64, size + size * size, 8 * (1 + size))
        return cls(int(whole[0]), whole[1:].copy(), real[:size].copy(), real[size:].reshape(size, size).copy())


def whole_numbers(embeddings: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the vector in steps of 1/1024 from -100000 / 1024.

    Left out are vectors that are null, empty or hold a null, a non-finite entry or
    one too large for a whole number, and those of another length than most (of two
    equally common lengths, the greater one counts).
    """
    sound = F.col("x").isNotNull() & (F.size("x") > 0) & ~F.exists("x", lambda e: e.isNull() | F.isnan(e) | (F.abs(e) >= 2.0**42))
    vectors = embeddings.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("x")).filter(F.coalesce(sound, F.lit(False)))
    lengths = vectors.groupBy(F.size("x").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.agg(F.max(F.struct("n", "length"))["length"]).first()[0]
    whole = F.transform("x", lambda e: F.floor(e * 1024).cast("long") + 100_000)
    return vectors.filter(F.size("x") == F.lit(usual)).select("vec_id", whole.alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows."""
    column = batch.column("x")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _combined(vectors: DataFrame, start: Callable[[Iterator[np.ndarray]], bytes | None], combine: Callable[[list[bytes]], bytes]) -> bytes | None:
    """One result over all vectors: one per task from ``start``, combined in a tree. Null without vectors."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = start(_matrix(batch) for batch in batches if len(batch))
        if data is not None:
            yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["data"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"task": [rows["task"].iloc[0] // FAN_IN], "data": [combine([bytes(d) for d in rows["data"]])]})

    tasks = max(1, vectors.rdd.getNumPartitions())
    level = vectors.select("x").mapInArrow(partial, "data binary").select((F.spark_partition_id() / FAN_IN).cast("long").alias("task"), "data")
    while True:
        level = level.groupBy("task").applyInPandas(merge, "task long, data binary")
        tasks = math.ceil(tasks / FAN_IN)
        if tasks == 1:
            break
    found = level.first()
    return bytes(found["data"]) if found else None


def _added(parts: list[bytes]) -> bytes:
    return np.sum([np.frombuffer(p) for p in parts], axis=0).tobytes()


def spectrum(vectors: DataFrame, size: int) -> Spectrum | None:
    """The spectrum of the scatter of all vectors, by rank-one updates."""
    def start(blocks: Iterator[np.ndarray]) -> bytes | None:
        found = Spectrum.empty(size)
        for block in blocks:
            for first in range(0, len(block), BLOCK):
                found = found.add(block[first : first + BLOCK])
        return found.pack() if found.count else None

    def combine(parts: list[bytes]) -> bytes:
        found = Spectrum.unpack(parts[0], size)
        for part in parts[1:]:
            found = found.combine(Spectrum.unpack(part, size))
        return found.pack()

    data = _combined(vectors, start, combine)
    return None if data is None else Spectrum.unpack(data, size)


def covariance(vectors: DataFrame, count: int, mean: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors along the columns of ``directions``, measured over all vectors."""
    def start(blocks: Iterator[np.ndarray]) -> bytes | None:
        total = None
        for block in blocks:
            along = (block - mean) @ directions
            total = along.T @ along if total is None else total + along.T @ along
        return None if total is None else total.tobytes()

    return np.frombuffer(_combined(vectors, start, _added)).reshape(directions.shape[1], -1) / count


@dataclass
class Whitening:
    """Fitted transform: ``(x - sums / count) @ scaled`` has uncorrelated columns of unit variance.

    Columns of ``scaled`` are null for components without variance.
    """

    count: int
    sums: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fits on all rows of :func:`whole_numbers`; null for an empty table."""
    first = vectors.select(F.size("x")).first()
    if first is None:
        return None
    rough = spectrum(vectors, first[0])
    mean = rough.sums / rough.count
    within = covariance(vectors, rough.count, mean, rough.vectors)
    values, turned = np.linalg.eigh((within + within.T) / 2)
    values, directions = values[::-1], np.linalg.qr(rough.vectors)[0] @ turned[:, ::-1]
    trace = np.trace(within)
    kept, directions = values[:components], directions[:, :components]
    varied = kept > len(values) * _TINY * max(trace, 0)
    scaled = np.where(varied, directions / np.sqrt(np.where(varied, kept, 1)), np.nan)
    error = float("nan")
    if varied.any():
        error = float(np.abs(covariance(vectors, rough.count, mean, scaled[:, varied]) - np.eye(varied.sum())).max())
    return Whitening(rough.count, rough.sums, scaled, kept / trace if trace > 0 else np.full(len(kept), np.nan), error)


OUTPUT = "vec_id {id}, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(embeddings: DataFrame, components: int = COMPONENTS, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per sound vector (see :func:`whole_numbers`) and component.

    ``whitened`` is the vector's place along the component, ``explained`` the
    component's share of all variance, and ``identity_error`` how far the covariance
    of the result is from the identity. ``deviation`` is the exact squared distance
    from the mean times the squared number of vectors, null beyond a long. Where a
    component has no variance (too few different vectors), ``whitened`` is null.
    """
    vectors = whole_numbers(embeddings, vec_id, vector)
    schema = OUTPUT.format(id=vectors.schema["vec_id"].dataType.simpleString())
    model = fit(vectors, components)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    count, sums, scaled, explained, error = model.count, model.sums, model.scaled, model.explained, model.identity_error
    k = scaled.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                part = batch.slice(first, BLOCK)
                x = _matrix(part)
                apart = count * x - sums
                fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
                deviation = pa.array((apart * apart).sum(1), mask=~fits)
                each = pa.array(np.repeat(np.arange(len(part)), k))
                yield pa.RecordBatch.from_arrays([
                    part.column("vec_id").take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(part))),
                    pa.array(np.full(len(each), count)), deviation.take(each),
                    pa.array(((x - sums / count) @ scaled).ravel(), from_pandas=True),
                    pa.array(np.tile(explained, len(part)), from_pandas=True), pa.array(np.full(len(each), error), from_pandas=True),
                ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(place, schema)
