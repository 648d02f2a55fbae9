"""Whitening of embeddings through the singular values of their centred matrix.

Each task reduces its centred rows to a triangular factor by QR, and factors are
merged the same way until one is left. Householder reflections turn that one
into a bidiagonal matrix, the differential qd algorithm with shifts finds its
singular values to high relative accuracy, and twisted factorisations give the
directions. No covariance matrix is formed, which would square the rounding errors.

Only triangular factors and sums, bounded by the number of dimensions, reach the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm.common import map_batches
from propensity.session import job_dir

EPS = float(np.finfo(float).eps)
#: Triangular factors are merged in this many tasks before the driver merges the rest.
MERGE_TASKS = 64
#: Directions whose deviation is below this share of the largest carry rounding errors only.
LEAST_DEVIATION = 1e-11
#: Eigenvalues closer than this share of their size need directions made orthogonal by hand.
CLOSE = 1e-6


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector v for which x - 2 v (v.x) has only its first entry left."""
    v = x.copy()
    v[0] += math.copysign(float(np.linalg.norm(x)), x[0])
    length = np.linalg.norm(v)
    return v / length if length else v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor V of U B V' = matrix, by Householder reflections."""
    a, size = matrix.copy(), len(matrix)
    right = np.eye(size)
    for k in range(size):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < size - 2:
            v = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy(), right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential qd transform; None if the shift exceeds the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    for after, between in zip(q[1:], e):
        if d < 0:
            return None
        new_q.append(d + between)
        if between:
            ratio = after / new_q[-1]
            new_e.append(between * ratio)
            d = d * ratio - shift
        else:
            new_e.append(0.0)
            d = after - shift
    return (new_q + [d], new_e) if d >= 0 else None


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first (dqds)."""
    q, e = (diagonal ** 2).tolist(), (above ** 2).tolist()
    found, shifted = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= (10 * EPS) ** 2 * (shifted + q[-1]):
            found.append(shifted + q.pop())
            e = e[:len(q) - 1] if q else []
            if q and q[0] < q[-1]:
                # values leave at the small end soonest when the matrix is graded towards it
                q.reverse()
                e.reverse()
            continue
        # The smaller value of the last 2 x 2 block is an upper bound of the smallest one.
        trace, product = q[-2] + e[-1] + q[-1], q[-2] * q[-1]
        shift = 2 * product / (trace + math.sqrt(max(trace ** 2 - 4 * product, 0.0))) if trace else 0.0
        step = None
        for share in (1 - 1e-12, 0.9, 0.5, 0.1, 0.0):
            step = _qd_step(q, e, share * shift)
            if step:
                shifted += share * shift
                break
        q, e = step
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """Unit eigenvector of B'B for an eigenvalue, from the twisted factorisation with the smallest pivot."""
    size = len(diagonal)
    q, e, off = diagonal ** 2, above ** 2, diagonal[:-1] * above
    tiny = EPS * value
    down, up = np.full(size, -value), q - value
    lower, upper = np.zeros(size), np.zeros(size)
    for i in range(size - 1):
        pivot = q[i] + down[i] or tiny
        lower[i] = off[i] / pivot
        down[i + 1] += e[i] * down[i] / pivot
    for i in range(size - 2, -1, -1):
        pivot = e[i] + up[i + 1] or tiny
        upper[i] = off[i] / pivot
        up[i] = q[i] * up[i + 1] / pivot - value
    twist = int(np.abs(down + up + value).argmin())
    z = np.zeros(size)
    z[twist] = 1
    for i in range(twist - 1, -1, -1):
        z[i] = -lower[i] * z[i + 1]
    for i in range(twist, size - 1):
        z[i + 1] = -upper[i] * z[i]
    return z / np.linalg.norm(z)


def _separate(gram: np.ndarray, value: float, z: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inverse iteration for a vector orthogonal to the ``others`` of nearly the same eigenvalue."""
    rng = np.random.default_rng(len(others))
    shifted = gram - value * (1 + 8 * EPS) * np.eye(len(gram))
    for _ in range(4):
        z = z - others.T @ (others @ z)
        if np.linalg.norm(z) < 1e-3:
            z = rng.standard_normal(len(gram))
            z -= others.T @ (others @ z)
        try:
            z = np.linalg.solve(shifted, z)
        except np.linalg.LinAlgError:
            pass
        z /= np.linalg.norm(z)
    z -= others.T @ (others @ z)
    return z / np.linalg.norm(z)


def leading_directions(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``most`` largest squared singular values of a square matrix, their right vectors (columns), and the
    sum of all. Directions without deviation are left out."""
    diagonal, above, right = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, above)
    total = float(values.sum())
    values = values[:most][values[:most] > LEAST_DEVIATION ** 2 * values[0]]
    b = np.diag(diagonal) + np.diag(above, 1)
    vectors = np.zeros((len(values), len(matrix)))
    for i, value in enumerate(values):
        vectors[i] = twisted_vector(diagonal, above, value)
        close = vectors[:i][values[:i] - value <= CLOSE * value]
        if len(close):
            vectors[i] = _separate(b.T @ b, value, vectors[i], close)
    return values, right @ vectors.T, total


@dataclass
class Whitening:
    """What whitening a row needs: counts and sums of the fitted rows, directions and their variances."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows minus the mean, times the number of fitted rows: an exact integer."""
        return self.rows * x - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) / self.rows @ (self.directions / np.sqrt(self.variances))


def integer_rows(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and floor(scale * component) of each vector, packed as 64-bit integers.

    Null vectors and those with null or non-finite components are left out;
    shorter vectors are filled with zeros.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where("embedding is not null").where(whole).select("vec_id", "embedding")
    width = kept.agg(F.max(F.size("embedding"))).first()[0] or 0

    def rows(batch: pa.RecordBatch) -> list:
        lists = batch["embedding"]
        x = np.zeros((batch.num_rows, width), dtype=np.int64)
        sizes = np.diff(lists.offsets.to_numpy())
        x[np.arange(width) < sizes[:, None]] = np.floor(lists.flatten().to_numpy().astype(np.float64) * scale)
        return [batch["vec_id"].cast(pa.int64()), pa.array([row.tobytes() for row in x], pa.binary())]

    return map_batches(kept, rows, "vec_id long, vector binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), -1)


def _sum_over_tasks(fit: DataFrame, values: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``values(rows)``, an array of fixed length, over all batches of rows."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = values(_matrix(batch["vector"]))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    sums = fit.mapInArrow(partial, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(sums.collect(), key=lambda r: r["at"])])


def _triangle(fit: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """Triangular factor of all centred rows: of each task's blocks, then of the tasks' factors."""
    def factor(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = None
        for block in blocks:
            r = np.linalg.qr(block if r is None else np.vstack([r, block]), mode="r")
        if r is not None:
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], names=["factor"])

    def parts(column: pa.Array) -> Iterator[np.ndarray]:
        return (np.frombuffer(part).reshape(-1, len(sums)) for part in column.to_pylist())

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return factor((count * _matrix(b["vector"]) - sums) / count for b in batches if b.num_rows)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return factor(part for b in batches for part in parts(b["factor"]))

    factors = fit.mapInArrow(reduce_rows, "factor binary").repartition(MERGE_TASKS).mapInArrow(merge, "factor binary")
    stacked = np.vstack([*parts(factors.toArrow()["factor"]), np.zeros((len(sums), len(sums)))])
    return np.linalg.qr(stacked, mode="r")


def fit_whitening(fit: DataFrame, components: int = 16) -> Whitening | None:
    """Directions of the largest variance of the rows; None if all rows are alike."""
    totals = _sum_over_tasks(fit, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if len(totals) < 2 or totals[-1] < 2:
        return None
    count, sums = int(totals[-1]), totals[:-1]
    values, directions, total = leading_directions(_triangle(fit, count, sums), components)
    return Whitening(count, sums, directions, values / count, values / total) if total > 0 else None


def identity_error(fit: DataFrame, whitening: Whitening) -> float:
    """Largest deviation of the whitened rows' covariance from the identity."""
    def products(x: np.ndarray) -> np.ndarray:
        y = whitening.apply(x)
        return np.append(y.T @ y, y.sum(axis=0))

    size = len(whitening.variances)
    sums = _sum_over_tasks(fit, products, "double") / whitening.rows
    second, mean = sums[:size * size].reshape(size, size), sums[size * size:]
    return float(np.abs(second - np.outer(mean, mean) - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitened coordinates of every usable vector, one row per component.

    Components are fractions of 1/64, rounded down. The fit counts equal vectors
    once. ``deviation`` is the squared distance from the mean, times the
    squared number of fitted vectors; it is null where 64 bits don't hold it.
    Directions without variance are left out, so a table of equal vectors, or an
    empty one, gives no rows. Repeated rows give repeated results.
    """
    spark = vectors.sparkSession
    folder = job_dir(spark, "whitening", fresh=True)
    rows = integer_rows(vectors)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    # Written once, as three passes over the distinct vectors follow.
    rows.select("vector").distinct().write.parquet(folder)
    fit = spark.read.parquet(folder)
    whitening = fit_whitening(fit, components)
    if whitening is None:
        return spark.createDataFrame([], schema)
    error = identity_error(fit, whitening)
    size = len(whitening.variances)

    def place(batch: pa.RecordBatch) -> list:
        x = _matrix(batch["vector"])
        centred = whitening.centred(x)
        fits = (centred.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
        deviation = pa.array((centred ** 2).sum(axis=1), mask=~fits)
        each = np.repeat(np.arange(len(x)), size)
        return [batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                np.full(len(each), whitening.rows), deviation.take(pa.array(each)), whitening.apply(x).ravel(),
                np.tile(whitening.explained, len(x)), np.full(len(each), error)]

    return map_batches(rows, place, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen leading whitened coordinates of every embedding, for comparing them at equal scale."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
