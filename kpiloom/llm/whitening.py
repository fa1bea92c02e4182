"""Embedding whitening: project vectors on their leading principal components, each with variance one.

Vectors are put on a grid of 1/1024, where sums and products are whole numbers.  Spark adds them exactly, so
the covariance and all that follows from it are the same however the table is split.  What the driver holds
depends on the width of a vector alone.

The eigenproblem is solved by contour integration (FEAST).  Inertia counts, the number of eigenvalues above a
shift, first cut the wanted part of the spectrum into intervals.  For each interval, solves with the covariance
shifted by complex points on a circle around it project a random block onto the interval's eigenvectors, and a
Rayleigh-Ritz step extracts them.  An interval is done when it has as many converged eigenvalues as its inertia
count says.

Left out are null vectors, those with a null or non-finite entry, and those whose width is not the table's usual
one (the most frequent; of equally frequent ones the largest).  Entries beyond 2^20 in size count as 2^20.
Directions without variance give no component, so a table of equal vectors gives no rows.  Repeated rows and
rows without an id count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID = 1024
LARGEST = 2.0**20
NODES = 8  # quadrature points on the upper half circle
SLICE = 16  # eigenvalues sought in one interval
MAX_STEPS = 60
EXACT = 2.0**53  # whole numbers up to this size are exact as doubles


# -- The eigenproblem of a symmetric matrix


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size > 0:
            mirror /= size
            a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1) ** 2


def count_above(form: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """Inertia: how many eigenvalues of a tridiagonal form lie above ``shift``, by the signs of its pivots."""
    above, pivot = 0, 1.0
    tiny = np.finfo(float).tiny ** 0.5
    for entry, beside in zip(form[0], np.append(0.0, form[1])):
        pivot = entry - shift - beside / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def border(form: tuple[np.ndarray, np.ndarray], wanted: int, low: float, high: float) -> tuple[float, int]:
    """A shift with ``wanted`` eigenvalues above it, or more where the next ones are equal to the last of them."""
    width = (high - low) * 1e-12
    while high - low > width:
        middle = (low + high) / 2
        count = count_above(form, middle)
        if count == wanted:
            return middle, count
        low, high = (middle, high) if count > wanted else (low, middle)
    return low, count_above(form, low)


def intervals(form: tuple[np.ndarray, np.ndarray], wanted: int, top: float) -> list[tuple[float, float, int]]:
    """Cut the ``wanted`` largest eigenvalues into intervals (low, high, count)."""
    cuts, high, found = [], top, 0
    while found < wanted:
        low, count = border(form, min(found + SLICE, wanted), 0.0, high)
        cuts.append((low, high, count - found))
        high, found = low, count
    return cuts


def contour_projection(matrix: np.ndarray, block: np.ndarray, low: float, high: float) -> np.ndarray:
    """Damp all directions of ``block`` whose eigenvalues lie outside the interval, by quadrature on its circle."""
    centre, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    kept = np.zeros_like(block)
    for point, weight in zip(points, weights):
        turn = np.exp(0.5j * np.pi * (1 + point))
        solved = np.linalg.solve((centre + radius * turn) * np.eye(len(matrix)) - matrix, block.astype(complex))
        kept += weight / 2 * (radius * turn * solved).real
    return kept


def rayleigh_ritz(matrix: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best eigenvalues and eigenvectors within the span of a block, largest first."""
    basis = np.linalg.qr(block)[0]
    values, turns = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1], basis @ turns[:, ::-1]


def eigenvectors_within(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """All ``count`` eigenvectors whose eigenvalues lie in an interval."""
    size = len(matrix)
    block = np.random.default_rng(size).standard_normal((size, min(size, 2 * count + 8)))
    slack = 1e-13 * np.abs(matrix).sum(1).max()
    for _ in range(MAX_STEPS):
        values, block = rayleigh_ritz(matrix, contour_projection(matrix, block, low, high))
        inside = (values > low - slack) & (values <= high + slack)
        errors = np.linalg.norm(matrix @ block - block * values, axis=0)
        if (inside & (errors <= 100 * slack)).sum() == inside.sum() == count:
            return block[:, inside]
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but not all were found")


def principal_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; none for directions without variance."""
    top = np.abs(covariance).sum(1).max(initial=0.0) * 1.01  # no eigenvalue is larger than a row's sum
    if top == 0:
        return np.zeros(0), np.zeros((len(covariance), 0))
    scaled = covariance / top
    form = tridiagonal(scaled)
    wanted = min(wanted, count_above(form, len(scaled) * 1e-14))
    parts = [eigenvectors_within(scaled, *cut) for cut in intervals(form, wanted, 1.0)]
    values, vectors = rayleigh_ritz(scaled, np.hstack(parts))
    return values[:wanted] * top, vectors[:, :wanted]


# -- Sums over the table


@dataclass(frozen=True)
class Whitening:
    """Components of a table of vectors: rows, sums by dimension (both on the grid), eigenvalues and eigenvectors."""

    rows: int
    sums: tuple[int, ...]
    trace: float = 0.0
    values: np.ndarray | None = None
    vectors: np.ndarray | None = None

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Differences from the mean: exact ones from the nearest whole numbers, then the rest of the mean."""
        whole = self.middle()
        rest = np.array([(s - self.rows * w) / self.rows for s, w in zip(self.sums, whole.tolist())])
        return (points - whole) - rest

    def middle(self) -> np.ndarray:
        return np.array([(2 * s + self.rows) // (2 * self.rows) for s in self.sums], np.int64)

    def whitened(self, points: np.ndarray) -> np.ndarray:
        return self.centred(points) @ self.vectors / np.sqrt(self.values)

    def deviations(self, points: np.ndarray) -> list[int | None]:
        """Squared distance of each row's multiple from the sums; null where a long cannot hold it."""
        largest = float(np.abs(points).max(initial=0)) * self.rows + max(map(abs, self.sums), default=0)
        if largest**2 * len(self.sums) < 2.0**62:
            return ((points * self.rows - np.array(self.sums, np.int64)) ** 2).sum(1).tolist()
        away = points.astype(object) * self.rows - np.array(self.sums, object)
        return [total if total < 2**63 else None for total in (away**2).sum(1)]


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Vectors whose entries are all finite numbers and whose width is the usual one."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col(column).isNotNull() & finite)
    width = F.size(column)
    usual = whole.groupBy(width.alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return whole.where(width == (usual.width if usual else 0))


def points(column: pa.Array) -> np.ndarray:
    """Vectors as rows of whole numbers on the grid."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(GRID * np.clip(entries, -LARGEST, LARGEST)).astype(np.int64).reshape(len(column), -1)


def summed(vectors: DataFrame, column: str, of: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Add what ``of`` gives for each batch of vectors, entry by entry."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                entries = of(points(batch[0])).ravel().tolist()
                yield pa.record_batch({"place": range(len(entries)), "entry": pa.array(entries, sent)})

    sent = pa.decimal128(38, 0) if kind == "decimal(38,0)" else pa.float64()
    entries = vectors.select(column).mapInArrow(parts, f"place long, entry {kind}")
    totals = entries.groupBy("place").agg(F.sum("entry").alias("total")).orderBy("place").collect()
    return [row.total for row in totals]


def products(away: np.ndarray) -> np.ndarray:
    """Sums of the products of all pairs of dimensions, exact."""
    if float(np.abs(away).max(initial=0)) ** 2 * len(away) < EXACT:
        return (away.T.astype(float) @ away).astype(np.int64)
    return away.T.astype(object) @ away.astype(object)


def fit(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening:
    """The leading components of ``usable`` vectors."""
    totals = summed(vectors, column, lambda x: np.append(len(x), x.sum(0)), "decimal(38,0)")
    if not totals:
        return Whitening(0, ())
    model = Whitening(int(totals[0]), tuple(int(x) for x in totals[1:]))
    middle, width = model.middle(), len(model.sums)
    moments = summed(vectors, column, lambda x: products(x - middle), "decimal(38,0)")
    rest = [s - model.rows * m for s, m in zip(model.sums, middle.tolist())]
    exact = [int(moments[i * width + j]) * model.rows - rest[i] * rest[j] for i in range(width) for j in range(width)]
    covariance = np.array([x / model.rows**2 for x in exact], float).reshape(width, width)
    values, directions = principal_components(covariance, components)
    return replace(model, trace=float(np.trace(covariance)), values=values, vectors=directions)


def identity_error(vectors: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """The largest difference between the covariance of the whitened vectors and the identity, measured on all rows."""

    def moments(x: np.ndarray) -> np.ndarray:
        whitened = model.whitened(x)
        return np.vstack([whitened.sum(0), whitened.T @ whitened])

    totals = np.array(summed(vectors, column, moments, "double")) / model.rows
    mean, *square = totals.reshape(-1, len(model.values))
    return float(np.abs(np.array(square) - np.outer(mean, mean) - np.eye(len(mean))).max())


def whiten(table: DataFrame, column: str = "embedding", key: str = "vec_id", components: int = 8) -> DataFrame:
    """Each usable vector on each component, one row for both.

    The key; component from 1 by falling variance; n, the vectors fitted on; deviation, the squared distance of n
    times the vector from the sum of all, on the grid (null beyond a long); whitened, the vector's coordinate;
    explained, the component's share of the variance; identity_error of the whole result.
    """
    vectors = usable(table.select(key, column), column)
    model = fit(vectors, column, components)
    found = 0 if model.values is None else len(model.values)
    error = identity_error(vectors, model, column) if found else None
    shares = (model.values / model.trace).tolist() if found else []

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found and len(batch):
                rows = points(batch[1])
                whitened = pa.array(model.whitened(rows).tolist(), pa.list_(pa.float64()))
                yield pa.record_batch([batch[0], pa.array(model.deviations(rows), pa.int64()), whitened], names)

    names = [key, "deviation", "coordinates"]
    kind = table.select(key).schema[0].dataType.simpleString()
    rows = vectors.mapInArrow(placed, f"`{key}` {kind}, deviation long, coordinates array<double>")
    return rows.select(key, "deviation", F.posexplode("coordinates").alias("place", "whitened")).select(
        key,
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(shares).cast("array<double>"), F.col("place") + 1).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
