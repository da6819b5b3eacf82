"""Whiten vectors: project them on the principal components and scale each to unit variance.

The components come from an eigendecomposition that is kept up to date while rows are read. A centred row
adds a matrix of rank one to the scatter, and the new eigenvalues are the roots of a secular equation between
the old ones; directions that a row does not touch, or that share an eigenvalue, are deflated first. A block
of rows enters through the few rows of its triangular factor, which have the same scatter. Every task thus
reduces its rows to one spectrum. Spectra are combined a few at a time, again by rank-one updates: one per
direction of the smaller part and one for the distance of the means.

Rounding adds up over many updates, so a last pass over the data measures the covariance along the directions
found and solves that small, nearly diagonal problem once more (Rayleigh-Ritz).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from panelkit.llm.columns import with_column
from panelkit.storage import materialize

# Rows of a block, and partial results that one task or the driver combines.
BLOCK_ROWS = 8192
COMBINED = 16
_EPS = np.finfo(float).eps


@dataclass
class Spectrum:
    """Count and sums of some rows, and the eigenvalues (ascending) and eigenvectors of their scatter."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of_block(cls, rows: np.ndarray) -> Spectrum:
        width = rows.shape[1]
        spectrum = cls(len(rows), rows.sum(axis=0), np.zeros(width), np.eye(width))
        for row in np.linalg.qr(rows - spectrum.sums / len(rows), mode="r"):
            spectrum.add(row)
        return spectrum

    def merge(self, other: Spectrum) -> Spectrum:
        if self.count < other.count:
            return other.merge(self)
        apart = self.sums / self.count - other.sums / other.count
        self.add(apart * np.sqrt(self.count * other.count / (self.count + other.count)))
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.add(np.sqrt(value) * vector)
        self.count += other.count
        self.sums = self.sums + other.sums
        return self

    def add(self, row: np.ndarray) -> None:
        """Add the outer product of ``row`` with itself to the scatter."""
        along = self.vectors.T @ row
        length = np.linalg.norm(along)
        if length == 0:
            return
        least = 8 * _EPS * max(self.values[-1], length * length)
        # Directions that share an eigenvalue are turned so that only the first one is touched.
        edges = np.flatnonzero(np.diff(self.values) > least) + 1
        for a, b in zip(np.append(0, edges), np.append(edges, len(along))):
            if b - a > 1 and (size := np.linalg.norm(along[a:b])) > 0:
                mirror = along[a:b].copy()
                mirror[0] += np.copysign(size, mirror[0])
                mirror /= np.linalg.norm(mirror)
                self.vectors[:, a:b] -= 2 * np.outer(self.vectors[:, a:b] @ mirror, mirror)
                along[a], along[a + 1 : b] = -np.copysign(size, along[a]), 0
        touched = np.flatnonzero(np.abs(along) * length > least)
        if len(touched):
            self.values[touched], turn = secular_update(self.values[touched], along[touched])
            self.vectors[:, touched] = self.vectors[:, touched] @ turn
            order = np.argsort(self.values, kind="stable")
            self.values, self.vectors = self.values[order], self.vectors[:, order]


def secular_update(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(poles) + z z'``, for ascending, distinct poles and z without zeros.

    Each eigenvalue lies between two poles. It is kept as its distance from the nearer one and found by
    halving the range of floating-point numbers, so that its last bit is right even next to a pole.
    """
    n = len(poles)
    gaps = np.append(np.diff(poles), z @ z)
    weights = (z * z)[:, None]
    with np.errstate(divide="ignore"):
        middle = 1 + (weights / (poles[:, None] - (poles + gaps / 2))).sum(axis=0)
    right = (middle < 0) & (np.arange(n) < n - 1)
    away = poles[:, None] - poles[np.arange(n) + right]
    sign = np.where(right, -1.0, 1.0)
    low, high = np.zeros(n, np.int64), np.where(np.arange(n) < n - 1, gaps / 2, gaps * (1 + 4 * _EPS)).view(np.int64)
    while (high - low > 1).any():
        half = low + (high - low) // 2
        with np.errstate(divide="ignore", over="ignore"):
            value = 1 + (weights / (away - sign * half.view(float))).sum(axis=0)
        further = value * sign < 0
        low, high = np.where(further, half, low), np.where(further, high, half)
    distance = sign * high.view(float)
    below = away - distance  # pole minus eigenvalue
    # The vector for which these are the exact eigenvalues gives orthogonal eigenvectors.
    ratio = below / np.where(np.eye(n, dtype=bool), -1, poles[:, None] - poles)
    exact = np.copysign(np.sqrt(np.abs(np.prod(ratio, axis=1))), z)
    vectors = exact[:, None] / below
    return poles[np.arange(n) + right] + distance, vectors / np.linalg.norm(vectors, axis=0)


@dataclass
class Whitening:
    """A fitted transform: ``directions`` has one column per component, in the order of falling variance."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` minus the mean. Its whole part goes first, which is exact for whole numbers."""
        whole = np.rint(self.sums / self.count)
        return rows - whole - (self.sums - self.count * whole) / self.count

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.directions / np.sqrt(self.variances)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    held, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            held.append(_matrix(batch.column(0).slice(start, BLOCK_ROWS)))
            size += len(held[-1])
            if size >= BLOCK_ROWS:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def _reduced(vectors: DataFrame, of_block: Callable, merge: Callable):
    """``of_block`` of all rows, merged within tasks and then a few results at a time. None without rows."""

    def merged(parts: Iterator) -> bytes:
        total = None
        for part in parts:
            total = part if total is None else merge(total, part)
        return pickle.dumps(total)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is not None:
            total = merged(map(of_block, _blocks(chain([first], batches))))
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int64()), "total": [total]})

    def combine(table: pa.Table) -> pa.Table:
        total = merged(map(pickle.loads, table.column("total").to_pylist()))
        return pa.table({"part": table.column("part").slice(0, 1), "total": [total]})

    parts = materialize(vectors.mapInArrow(partial, "part long, total binary"))
    while (count := parts.count()) > COMBINED:
        grouped = parts.withColumn("part", F.col("part") % -(-count // COMBINED)).groupBy("part")
        parts = materialize(grouped.applyInArrow(combine, parts.schema))
    return pickle.loads(merged(pickle.loads(row.total) for row in parts.orderBy("part").collect()))


def usable_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector holds finite numbers alone and has the length that most such vectors have."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    vectors = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    lengths = vectors.groupBy(F.size(vector).alias("length")).agg(F.count("*").alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    return vectors.where(F.size(vector) == (usual.length if usual else 0))


def fit_whitening(vectors: DataFrame, vector: str, components: int) -> Whitening | None:
    """Learn up to ``components`` components from all rows; None without rows.

    Vectors must be of one length and without nulls (``usable_vectors``). Directions without variance are no
    components. ``identity_error`` is measured on the data: how far the covariance of the whitened vectors is
    from the identity matrix.
    """
    column = vectors.select(F.col(vector).cast("array<double>"))
    spectrum = _reduced(column, Spectrum.of_block, Spectrum.merge)
    if spectrum is None:
        return None
    basis = np.linalg.qr(spectrum.vectors)[0]
    every = np.ones(len(basis))
    found = Whitening(spectrum.count, spectrum.sums, basis, every, every)

    def covariance() -> np.ndarray:
        def scatter(rows: np.ndarray) -> np.ndarray:
            along = found.apply(rows)
            return along.T @ along

        return _reduced(column, scatter, np.add) / found.count

    variances, turn = np.linalg.eigh(covariance())
    kept = [i for i in reversed(range(len(basis))) if variances[i] > len(basis) * _EPS * variances[-1]][:components]
    found = Whitening(found.count, found.sums, basis @ turn[:, kept], variances[kept], variances[kept] / variances.sum())
    if kept:
        found.identity_error = float(np.abs(covariance() - np.eye(len(kept))).max())
    return found


def whiten(vectors: DataFrame, fitted: Whitening, vector: str, out: str = "whitened") -> DataFrame:
    """``vectors`` with the column ``out``: each row's value for every component."""

    def transform(column: pa.Array) -> pa.Array:
        values = fitted.apply(_matrix(column.cast(pa.list_(pa.float64())))) if len(column) else np.empty((0, 0))
        offsets = np.arange(len(column) + 1, dtype=np.int32) * len(fitted.variances)
        return pa.ListArray.from_arrays(offsets, values.ravel())

    return with_column(vectors, vector, out, ArrayType(DoubleType()), transform)
