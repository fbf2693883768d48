"""Whitening of embeddings.

Whitened vectors have components without correlation and of variance one, so
that distances between them weigh all directions alike.  The covariance is summed
over the cluster from centred vectors.  Its leading eigenvectors come from a
tridiagonal form, on the driver, in time that depends on the dimensions only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

LEAST_SHARE = 1e-11  # of the largest variance; components below it are rounding errors


@dataclass(frozen=True)
class Whitening:
    """``n`` different vectors were fitted, with ``sums`` for each dimension (exact
    for integers).  ``variances`` fall; ``directions`` has one unit column for each.
    ``explained`` are the variances' shares of the total."""

    n: int
    sums: tuple[int, ...] | tuple[float, ...]
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ (self.directions / np.sqrt(self.variances))


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a tridiagonal matrix similar to the symmetric
    ``a``, and the unit vectors of the Householder reflections that lead there."""
    a, mirrors = a.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        mirrors.append(v)
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def leading_values(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, falling.  Signs in a
    Sturm sequence count the eigenvalues below a number; bisection narrows each."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    tiny = np.finfo(float).tiny ** 0.5
    below = len(diagonal) - np.arange(k)  # at a number above the i-th largest, so many are below
    for _ in range(200):
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        q, count = np.ones(k), np.zeros(k, dtype=np.int64)
        for d, e in zip(diagonal, np.append(0, beside)):
            q = d - middle - e * e / q
            q = np.where(np.abs(q) < tiny, -tiny, q)
            count += q < 0
        high, low = np.where(count >= below, middle, high), np.where(count >= below, low, middle)
    return low + (high - low) / 2


def _solve(diagonal: np.ndarray, beside: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solve a tridiagonal system with entries up to about one, by elimination with
    row exchanges.  Pivots are kept from zero, which is what inverse iteration wants."""
    n, tiny = len(diagonal), float(np.finfo(float).eps)
    rows, b = [], b.tolist()
    d, e = diagonal.tolist(), [*beside.tolist(), 0.0]
    here = (d[0], e[0], 0.0)
    for i in range(n - 1):
        below = (e[i], d[i + 1], e[i + 1])
        if abs(below[0]) > abs(here[0]):
            here, below = below, here
            b[i], b[i + 1] = b[i + 1], b[i]
        pivot = here[0] if abs(here[0]) > tiny else tiny
        factor = below[0] / pivot
        rows.append((pivot, here[1], here[2]))
        b[i + 1] -= factor * b[i]
        here = (below[1] - factor * here[1], below[2] - factor * here[2], 0.0)
    rows.append((here[0] if abs(here[0]) > tiny else tiny, 0.0, 0.0))
    x = [0.0] * (n + 2)
    for i in reversed(range(n)):
        pivot, one, two = rows[i]
        x[i] = (b[i] - one * x[i + 1] - two * x[i + 2]) / pivot
    return np.array(x[:n])


def leading_eigenpairs(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and unit
    eigenvectors as columns.  Vectors of close eigenvalues are kept orthogonal
    while inverse iteration finds them."""
    size = np.abs(a).max()
    if not size:
        return np.zeros(k), np.eye(len(a))[:, :k]
    diagonal, beside, mirrors = tridiagonal(a / size)
    values = leading_values(diagonal, beside, k)
    draw = np.random.default_rng(0)
    found: list[np.ndarray] = []
    first = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * max(abs(values[0]), abs(values[-1])):
            first = i
        x = draw.standard_normal(len(a))
        for _ in range(5):
            x = _solve(diagonal - value, beside, x / np.linalg.norm(x))
            for _ in range(2):
                x /= np.linalg.norm(x)
                for other in found[first:]:
                    x -= (other @ x) * other
        found.append(x / np.linalg.norm(x))
    vectors = np.array(found).T
    for at, v in reversed(list(enumerate(mirrors, 1))):
        vectors[at:] -= 2 * np.outer(v, v @ vectors[at:])
    return values * size, vectors


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _sums(points: DataFrame, dimensions: int) -> tuple[int, tuple]:
    """Number of ``points`` and their sum in each dimension."""
    kind = "long" if "bigint" in points.dtypes[0][1] else "double"

    def add(batches):
        n, total = 0, np.zeros(dimensions, dtype=np.int64 if kind == "long" else np.float64)
        for batch in batches:
            x = _matrix(batch.column(0), dimensions)
            n, total = n + len(x), total + x.sum(0)
        yield pa.record_batch({"at": np.arange(dimensions), "n": np.full(dimensions, n), "total": total})

    found = points.mapInArrow(add, f"at long, n long, total {kind}").groupBy("at").agg(F.sum("n"), F.sum("total"))
    rows = sorted(found.collect())  # one row for each dimension
    return rows[0][1], tuple(r[2] for r in rows)


def _covariance(points: DataFrame, n: int, dimensions: int, centred) -> np.ndarray:
    """Covariance, with divisor ``n``, of what ``centred`` makes of the vectors: rows
    of about zero mean, which is corrected for what is left of it."""

    def multiply(batches):
        total = 0
        for batch in batches:
            x = centred(_matrix(batch.column(0), dimensions))
            x = np.hstack([x, np.ones((len(x), 1))])  # the last row and column sum the vectors
            total = total + x.T @ x
        if np.ndim(total):
            part = TaskContext.get().partitionId()
            yield pa.record_batch({"line": np.arange(len(total)), "part": np.full(len(total), part),
                                   "products": pa.array([r.tobytes() for r in total], pa.binary())})

    def add(batches):
        line, total = None, 0
        for batch in batches:
            for at, products in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if at != line and line is not None:
                    yield pa.record_batch({"line": [line], "products": pa.array([total.tobytes()], pa.binary())})
                    total = 0
                line, total = at, total + np.frombuffer(products)
        if line is not None:
            yield pa.record_batch({"line": [line], "products": pa.array([total.tobytes()], pa.binary())})

    # Sums of each line of the matrix meet in one task, in a fixed order.
    lines = (points.mapInArrow(multiply, "line long, part long, products binary")
             .repartition("line").sortWithinPartitions("line", "part").mapInArrow(add, "line long, products binary"))
    products = np.array([np.frombuffer(r["products"]) for r in sorted(lines.collect())])
    left = products[-1, :-1] / n
    return products[:-1, :-1] / n - np.outer(left, left)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows that can be whitened: those with the number
    of entries that most vectors have (the smaller of two such numbers), all of them
    finite.  Null and empty vectors and those with null entries are left out."""
    odd = lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) == float("inf"))
    whole = vectors.select("vec_id", "embedding").where((F.size("embedding") > 0) & ~F.exists("embedding", odd))
    size = whole.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return whole.where(F.size("embedding") == (size["size"] if size else -1))


def fit_whitening(vectors: DataFrame, components: int = 16) -> tuple[Whitening, float] | None:
    """Fit on each different vector of ``vectors`` (as :func:`usable_vectors` gives
    them) once, so that copies do not weigh more; None without vectors.

    The second value audits the fit: the largest difference between the covariance of
    the whitened vectors and the identity.  There are fewer than ``components`` where
    the vectors have fewer dimensions or vary in fewer directions.
    """
    points = stored(vectors.select("embedding").distinct())
    some = points.first()
    if some is None:
        return None
    dimensions = len(some["embedding"])
    n, sums = _sums(points, dimensions)
    mean = np.array([s / n for s in sums])
    covariance = _covariance(points, n, dimensions, lambda x: x - mean)
    values, directions = leading_eigenpairs(covariance, min(components, dimensions))
    real = values > LEAST_SHARE * values[0]
    model = Whitening(n, sums, values[real], directions[:, real], values[real] / max(np.trace(covariance), 1e-300))
    if not real.any():
        return model, 0.0
    return model, float(np.abs(_covariance(points, n, dimensions, model.apply) - np.eye(real.sum())).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` (``vec_id, embedding``, as :func:`usable_vectors` gives them) with
    the array ``whitened``.  Repeated rows are whitened one by one."""

    def project(batches):
        for batch in batches:
            x = model.apply(_matrix(batch.column(1), len(model.sums)))
            offsets = np.arange(0, x.size + 1, max(1, x.shape[1]), dtype=np.int32)[: len(x) + 1]
            if not x.size:
                offsets = np.zeros(len(x) + 1, dtype=np.int32)
            yield batch.append_column("whitened", pa.ListArray.from_arrays(offsets, x.ravel()))

    kinds = dict(vectors.dtypes)
    return vectors.select("vec_id", "embedding").mapInArrow(
        project, f"vec_id {kinds['vec_id']}, embedding {kinds['embedding']}, whitened array<double>")
