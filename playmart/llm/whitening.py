"""Whiten embeddings: uncorrelated components of unit variance, the strongest first.

Vectors are first put on a grid (``steps`` to the unit), so that equal vectors compare equal and
all sums are exact. Each distinct grid vector counts once, however many rows repeat it. Tasks add
up the scatter of their own vectors around the mean; only these sums, of the size of one
dimension squared, are brought together.

The scatter matrix is factored by a Cholesky decomposition with pivoting. Rotating the columns of
the triangular factor until they stand at right angles (one-sided Jacobi) then gives the
components without ever squaring the factor again, so that weak components keep their precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import stage_table

#: Grid places lie within plus and minus this value; entries beyond take the outermost place.
LARGEST = 2**31
#: Tasks that add up partial sums before the last one does.
ADDERS = 32
#: Vectors handled at once within a task.
ROWS = 4096
#: Pivots below this share of the largest one count as zero.
SMALLEST_PIVOT = 1e-13


@dataclass
class Whitening:
    """What ``fit_whitening`` learned from ``n`` distinct grid vectors.

    ``sums`` holds the exact sum of each dimension, ``variances`` those of the components,
    ``components`` one unit vector per column, and ``total`` the variance of all dimensions together.
    """

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total: float
    steps: int

    @property
    def dimension(self) -> int:
        return len(self.sums)

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """Grid vectors less their mean. The mean's whole part goes first, which loses nothing."""
        whole = self.sums // max(self.n, 1)
        return (grid - whole) - (self.sums - whole * self.n) / max(self.n, 1)

    def whitened(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ self.components / np.sqrt(self.variances)

    def deviations(self, grid: np.ndarray) -> pa.Array:
        """n squared times each vector's squared distance from the mean: a whole number, null beyond 64 bits."""
        near = self.centred(grid) * float(self.n)
        fits = (near**2).sum(1) < 2.0**62
        exact = np.where(fits[:, None], self.n * (grid - self.sums // max(self.n, 1)) - self.sums % max(self.n, 1), 0)
        return pa.array((exact**2).sum(1), pa.int64(), mask=~fits)


def _grid(column, dimension: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vector has ``dimension`` finite entries, and these vectors on the grid."""
    sizes = np.nan_to_num(pc.list_value_length(column).to_numpy(zero_copy_only=False), nan=-1)
    rows = np.flatnonzero(sizes == dimension)
    entries = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    vectors = entries.reshape(len(rows), dimension)
    whole = np.isfinite(vectors).all(1)  # a null entry arrives as NaN
    places = np.clip(np.floor(vectors[whole] * steps), -LARGEST, LARGEST)
    return rows[whole], places.astype(np.int64)


def _summed(df: DataFrame, part, dtype) -> np.ndarray:
    """The sum of the arrays that ``part`` makes of ``df``'s batches, added up within tasks and then in two steps."""
    def first(batches):
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                value = part(batch.slice(at, ROWS)).astype(dtype)
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    def add(batches):
        total = None
        for batch in batches:
            for value in batch.column("part"):
                value = np.frombuffer(value.as_py(), dtype)
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    parts = df.mapInArrow(first, "part binary").repartition(ADDERS).mapInArrow(add, "part binary")
    last = parts.repartition(1).mapInArrow(add, "part binary").first()
    return np.frombuffer(last["part"], dtype) if last else np.zeros(0, dtype)


def _vectors(batch, dimension: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("grid").to_pylist()), np.int64).reshape(-1, dimension)


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L, lower triangular once its rows are put in pivot order, with L times its transpose equal to ``scatter``.

    Takes the largest remaining variance first and stops when none is left, so L has as many columns as the rank.
    """
    left = scatter.astype(np.float64).copy()
    factor = []
    largest = left.diagonal().max(initial=0.0)
    for _ in range(len(left)):
        at = int(left.diagonal().argmax())
        pivot = left[at, at]
        if pivot <= largest * SMALLEST_PIVOT:
            break
        column = left[:, at] / np.sqrt(pivot)
        left -= np.outer(column, column)
        left[at, :] = left[:, at] = 0.0
        factor.append(column)
    return np.array(factor).T.reshape(len(scatter), len(factor))


def rotate_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Turn pairs of columns until all stand at right angles (one-sided Jacobi).

    Each step turns half as many pairs as there are columns at once; a sweep meets every pair.
    """
    turned = factor.copy()
    n = turned.shape[1]
    if n < 2:
        return turned
    seats = np.arange(n + n % 2)  # an odd column sits out one step of each sweep
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(seats) - 1):
            half = len(seats) // 2
            a, b = seats[:half], seats[half:][::-1]
            both = (a < n) & (b < n)
            a, b = a[both], b[both]
            x, y = turned[:, a], turned[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            size = np.sqrt(xx * yy)
            off = np.divide(np.abs(xy), size, out=np.zeros_like(xy), where=size > 0)
            worst = max(worst, off.max(initial=0.0))
            turn = off > 1e-16
            zeta = np.divide(yy - xx, 2 * xy, out=np.zeros_like(xy), where=turn)
            tangent = np.where(zeta >= 0, 1.0, -1.0) / (np.abs(zeta) + np.hypot(1.0, zeta))
            tangent = np.where(turn, tangent, 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            turned[:, a], turned[:, b] = cosine * (x - tangent * y), cosine * (y + tangent * x)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst < 1e-15:
            break
    return turned


def _components(scatter: np.ndarray, n: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances, falling, and unit vectors of the strongest components."""
    turned = rotate_columns(pivoted_cholesky(scatter))
    norms = np.sqrt((turned**2).sum(0))
    order = np.argsort(-norms, kind="stable")[:most]
    return norms[order]**2 / n, turned[:, order] / norms[order]


def fit_whitening(vectors: DataFrame, most: int = 16, steps: int = 64,
                  vector: str = "embedding") -> tuple[Whitening, DataFrame]:
    """Learn up to ``most`` components from column ``vector``; also returns the distinct grid vectors.

    Rows without a vector, or with a null, infinite or NaN entry, are left out. So are vectors whose
    length is not the most frequent one (of equally frequent lengths, the largest counts). Directions
    without variance give no component; fewer than two distinct vectors give none at all.
    """
    given = vectors.select(F.col(vector).alias("vector")).where("vector is not null")
    length = (given.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
              .agg(F.max(F.struct("n", "size"))).first()[0])
    dimension = length["size"] if length else 0

    def place(batches):
        for batch in batches:
            _, grid = _grid(batch.column("vector"), dimension, steps)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in grid], pa.binary())], ["grid"])

    distinct = stage_table(given.mapInArrow(place, "grid binary").distinct(), "distinct_vectors")
    count = lambda batch: np.append(_vectors(batch, dimension).sum(0), batch.num_rows)
    sums = _summed(distinct, count, np.int64) if dimension else np.zeros(0, np.int64)
    n, sums = (int(sums[-1]), sums[:-1]) if len(sums) else (0, np.zeros(dimension, np.int64))
    model = Whitening(n, sums, np.zeros(0), np.zeros((dimension, 0)), 0.0, steps)
    if n:
        def scatter(batch):
            apart = model.centred(_vectors(batch, dimension))
            return (apart.T @ apart).ravel()
        spread = _summed(distinct, scatter, np.float64).reshape(dimension, dimension)
        model.total = float(spread.trace()) / n
        model.variances, model.components = _components(spread, n, most)
    return model, distinct


def identity_error(model: Whitening, distinct: DataFrame) -> float:
    """The largest entry by which the covariance of the whitened distinct vectors differs from the identity."""
    size = len(model.variances)
    if not size:
        return 0.0

    def products(batch):
        white = model.whitened(_vectors(batch, model.dimension))
        return np.append(white.T @ white, white.sum(0))

    found = _summed(distinct, products, np.float64) / model.n
    mean = found[size * size:]
    return float(np.abs(found[:size * size].reshape(size, size) - np.outer(mean, mean) - np.eye(size)).max())


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The whitened entries of every usable row: ``key``, ``deviation`` and ``whitened`` (an array, strongest first).

    ``deviation`` is n squared times the squared distance of the row's grid vector from the mean, null if
    that does not fit in 64 bits. Repeated rows and null keys stay; other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                rows, grid = _grid(part.column("vector"), model.dimension, model.steps)
                white = model.whitened(grid)
                ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1])
                yield pa.RecordBatch.from_arrays([
                    part.column("key").take(pa.array(rows)), model.deviations(grid),
                    pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], [key, "deviation", "whitened"])

    given = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    kind = given.schema["key"].dataType.simpleString()
    return given.mapInArrow(run, f"`{key}` {kind}, deviation long, whitened array<double>")
