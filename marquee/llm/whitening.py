"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Spark adds up the means and the covariance of all vectors, two tables whose size
depends on the number of dimensions only.  The components are then found by
spectral divide and conquer.  The orthogonal polar factor of the covariance less
a shift has the sign of every shifted eigenvalue, which makes it a projector on
the eigenvectors above the shift.  An orthonormal basis of that space and one of
the rest turn the covariance into two smaller, independent blocks, which are
split in turn until each holds one eigenvalue.  The polar factors come from the
QR-based dynamically weighted Halley iteration (QDWH).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPS = np.finfo(np.float64).eps
# Shifts are tried around the mean eigenvalue, in standard deviations of the eigenvalues.
_SHIFTS = (0.0, 0.2, -0.2, 0.05, -0.05, 0.4, -0.4)


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector; empty if there was nothing to learn from.

    ``totals`` are the sums per dimension over ``n`` vectors, exact for whole
    numbers.  ``components`` has a unit eigenvector per column and ``variances``
    its eigenvalue; ``total_variance`` includes the components left out.
    """

    n: int
    totals: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.n for total in self.totals.tolist()])

    @property
    def varying(self) -> np.ndarray:
        """Which components have a variance beyond rounding."""
        return self.variances > _EPS * len(self.totals) * self.total_variance


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix that isn't singular."""
    n = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    # ``low`` bounds the singular values of x from below; the weights drive it to 1 within a few steps.
    low = _EPS
    for _ in range(12):
        squared = low * low
        root = np.cbrt(4 * (1 - squared) / squared**2)
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - squared) / (squared * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        moved = b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        moved = (moved + moved.T) / 2
        change = np.linalg.norm(moved - x)
        x, low = moved, min(low * (a + b * squared) / (1 + c * squared), 1.0)
        if 1 - low < 4 * _EPS and change < np.cbrt(_EPS):
            break
    return x


def _split(block: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the eigenvectors above and below a shift; None if all eigenvalues are equal."""
    n = len(block)
    mean = np.trace(block) / n
    spread = np.linalg.norm(block - mean * np.eye(n)) / np.sqrt(n)
    if spread <= _EPS * scale:
        return None
    directions = np.random.default_rng(n).standard_normal((n, n))
    best = None
    for shift in _SHIFTS:
        upper = (polar_factor(block - (mean + shift * spread) * np.eye(n)) + np.eye(n)) / 2
        rank = round(float(np.trace(upper)))
        if not 0 < rank < n:
            continue
        basis, _ = np.linalg.qr(upper @ directions[:, :rank], mode="complete")
        basis, _ = np.linalg.qr(upper @ basis[:, :rank], mode="complete")
        # What is left between the two spaces shows whether the shift met an eigenvalue.
        left = np.linalg.norm(basis[:, :rank].T @ block @ basis[:, rank:])
        if best is None or left < best[0]:
            best = left, basis[:, :rank], basis[:, rank:]
        if left <= 4 * n * _EPS * scale:
            break
    return best and best[1:]


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Equal eigenvalues have any orthonormal basis of their common space.
    """
    count, scale = min(count, len(covariance)), float(np.linalg.norm(covariance))
    found: list[np.ndarray] = []
    # The space with the largest eigenvalues is always on top; the others are split only when they are reached.
    spaces = [np.eye(len(covariance))]
    while spaces and len(found) < count:
        space = spaces.pop()
        block = space.T @ covariance @ space
        parts = _split((block + block.T) / 2, scale) if space.shape[1] > 1 else None
        if parts is None:
            found.extend(space.T)
        else:
            spaces.extend([space @ parts[1], space @ parts[0]])
    vectors = np.array(found[:count]).reshape(count, len(covariance)).T
    values = np.einsum("ij,ik,kj->j", vectors, covariance, vectors)
    order = np.argsort(-values, kind="stable")
    return np.maximum(values[order], 0.0), vectors[:, order]


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    broken = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~broken, F.lit(False))


def _matrices(column: pa.Array) -> Iterator[np.ndarray]:
    """The vectors of each length as a matrix, one vector per row."""
    lengths = pc.list_value_length(column)
    for length in pc.unique(lengths).to_pylist():
        values = column.filter(pc.equal(lengths, length)).flatten()
        yield values.to_numpy(zero_copy_only=False).reshape(-1, length)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors of the commonest length (the longest of equally common ones), and their sums."""
    whole = vectors.schema[0].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    kind = "long" if whole else "double"

    def add(batches):
        held: dict[int, list] = {}
        for batch in batches:
            for matrix in _matrices(batch.column(0)):
                total = held.setdefault(matrix.shape[1], [0, 0])
                total[0] += len(matrix)
                total[1] = total[1] + matrix.sum(axis=0, dtype=np.int64 if whole else np.float64)
        for length, (n, total) in held.items():
            columns = [np.full(length, length), np.arange(length), np.full(length, n), total]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["length", "place", "n", "total"])

    rows = vectors.mapInArrow(add, f"length long, place long, n long, total {kind}")
    rows = rows.groupBy("length", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas()
    if rows.empty:
        return 0, np.zeros(0)
    length = rows.sort_values(["n", "length"])["length"].iloc[-1]
    rows = rows[rows["length"] == length].sort_values("place")
    return int(rows["n"].iloc[0]), rows["total"].to_numpy()


def covariance(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """The covariance of the ``n`` vectors of the mean's length, the only column of ``vectors``; the divisor is ``n``."""
    size = len(mean)
    upper = np.triu_indices(size)

    def add(batches):
        total = np.zeros((size, size))
        for batch in batches:
            for matrix in _matrices(batch.column(0)):
                if matrix.shape[1] == size:
                    centred = matrix - mean
                    total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "total"])

    cells = vectors.mapInArrow(add, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    found = np.zeros((size, size))
    cell = cells["cell"].to_numpy()
    found[upper[0][cell], upper[1][cell]] = found[upper[1][cell], upper[0][cell]] = cells["total"].to_numpy() / n
    return found


def fit(vectors: DataFrame, *, column: str = "embedding", components: int = 8) -> Whitening:
    """Learn the strongest components from all vectors of a table.

    Vectors that are null or hold null or non-finite entries are left out, and
    so are vectors of another length than the commonest.  Repeated rows count
    each time.  An empty table gives an empty model.
    """
    vectors = vectors.where(usable(F.col(column))).select(column)
    n, totals = _sums(vectors)
    if not n:
        return Whitening(0, totals, np.zeros((0, 0)), np.zeros(0), 0.0)
    found = covariance(vectors, Whitening(n, totals, totals, totals, 0.0).mean, n)
    variances, directions = leading_components(found, components)
    return Whitening(n, totals, directions, variances, float(np.trace(found)))


def whitened(vector: Column, model: Whitening) -> Column:
    """The components of a vector, as an array of doubles, each with variance 1 over the vectors of ``fit``.

    Null for a vector that ``fit`` leaves out; a component without variance has null entries.
    """
    mean, varying = (model.mean, model.varying) if model.n else (np.zeros(0), np.zeros(0, bool))
    weights = model.components / np.sqrt(np.where(varying, model.variances, 1.0))
    absent = np.flatnonzero(~varying)

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        fits = pc.fill_null(pc.equal(pc.list_value_length(column), len(mean)), False)
        rows = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
        if not len(rows) or not len(mean):
            return pa.nulls(len(column), pa.list_(pa.float64()))
        values = (column.filter(fits).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(mean)) - mean) @ weights
        missing = np.zeros(values.shape, bool)
        missing[:, absent] = True
        places = np.zeros(len(column) + 1, np.int32)
        places[rows + 1] = values.shape[1]
        entries = pa.array(values.reshape(-1), pa.float64(), mask=missing.reshape(-1))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(places, dtype=np.int32)), entries)
        return pc.if_else(fits, lists, pa.scalar(None, lists.type))

    return F.when(usable(vector), project(vector))


def identity_error(vectors: DataFrame, model: Whitening, *, column: str = "embedding") -> float | None:
    """How far the covariance of the whitened vectors is from the identity: the largest difference of an entry.

    Measured on all vectors; components without variance don't count.  None if no component is left.
    """
    kept = np.flatnonzero(model.varying) if model.n else []
    if not len(kept):
        return None
    values = vectors.select(whitened(F.col(column), model).alias("values")).where("values is not null")
    # Components without variance stand last.
    values = values.select(F.slice("values", 1, len(kept)))
    return float(np.abs(covariance(values, np.zeros(len(kept)), model.n) - np.eye(len(kept))).max())
