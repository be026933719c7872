"""Whitening of embeddings: uncorrelated leading components, each of variance 1.

1. Vectors are read on a grid of whole numbers, so that sums are exact and the
   same in any order. Each distinct vector counts once.
2. The tasks sum the products of centred vectors; only one small sum per cell
   of the covariance reaches the driver, however many vectors there are.
3. There the covariance is made tridiagonal by Householder reflections, its
   leading eigenvalues are found by bisection on Sturm counts, and the
   eigenvectors by inverse iteration; those of close eigenvalues are made
   orthogonal to each other in every step.
4. Every vector is projected on the components, which are as small as the
   covariance.

Results for odd input: vectors that are NULL or have a missing or infinite
entry or none at all are left out; so are those of another length than most
distinct vectors have. Entries beyond BOUND steps of the grid count as BOUND.
Repeated rows are kept. Directions without variance give no component, so
equal vectors alone have an empty result; an empty table gives an empty table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arealens.llm.common import read, ship_package, staged

#: Steps of the grid per unit, the whole number that stands for zero, and the greatest one in size.
STEPS, ZERO, BOUND = 64, 1_000_000, 1 << 40
COMPONENTS = 16


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and unit reflection vectors of a symmetric matrix."""
    a, reflections = matrix.astype(float), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        v /= np.linalg.norm(v) or 1.0
        inner = a[k + 1 :, k + 1 :]
        p = inner @ v
        w = 2 * (p - (v @ p) * v)
        inner -= np.outer(v, w) + np.outer(w, v)
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The greatest eigenvalues of a tridiagonal matrix, greatest first.

    The signs of the pivots of T - x tell how many eigenvalues lie below x;
    all wanted ones are bisected side by side until no double lies between.
    """
    around = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = np.full(count, (diagonal - around).min()), np.full(count, (diagonal + around).max())
    rank = len(diagonal) - np.arange(count)
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    while ((low < (middle := (low + high) / 2)) & (middle < high)).any():
        pivot, below = np.ones(count), np.zeros(count, int)
        for d, b in zip(diagonal, np.append(0, beside)):
            pivot = d - middle - b * b / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        low, high = np.where(below < rank, middle, low), np.where(below < rank, high, middle)
    return high


def _solved(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The solutions of (T - shift) x = right, a column for each shift, by elimination with row exchanges."""
    size, tiny = len(diagonal), np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0) or 1.0)
    rows, right = [], right.copy()
    here = [diagonal[0] - shifts, np.full(len(shifts), beside[0] if size > 1 else 0.0), np.zeros(len(shifts))]
    for i in range(size - 1):
        below = [np.full(len(shifts), beside[i]), diagonal[i + 1] - shifts, np.full(len(shifts), beside[i + 1] if i + 2 < size else 0.0)]
        swap = np.abs(below[0]) > np.abs(here[0])
        here, below = ([np.where(swap, b, a) for a, b in zip(here, below)], [np.where(swap, a, b) for a, b in zip(here, below)])
        right[i], right[i + 1] = np.where(swap, right[i + 1], right[i]), np.where(swap, right[i], right[i + 1])
        here[0] = np.where(here[0] == 0, tiny, here[0])
        factor = below[0] / here[0]
        rows.append(here)
        right[i + 1] -= factor * right[i]
        here = [below[1] - factor * here[1], below[2] - factor * here[2], np.zeros(len(shifts))]
    rows.append([np.where(np.abs(here[0]) < tiny, tiny, here[0]), here[1], here[2]])
    found = np.zeros((size + 2, len(shifts)))
    for i in reversed(range(size)):
        found[i] = (right[i] - rows[i][1] * found[i + 1] - rows[i][2] * found[i + 2]) / rows[i][0]
    return found[:size]


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray, steps: int = 5) -> np.ndarray:
    """A unit eigenvector, as a column, for each eigenvalue (greatest first) of a tridiagonal matrix."""
    near = 1e-3 * (np.abs(diagonal).max() + np.abs(beside).max(initial=0))
    first = np.zeros(len(values), int)  # of the run of close eigenvalues that each belongs to
    for j in range(1, len(values)):
        first[j] = first[j - 1] if values[j - 1] - values[j] <= near else j
    vectors = np.random.default_rng(0).standard_normal((len(diagonal), len(values)))
    for _ in range(steps):
        vectors = _solved(diagonal, beside, values, vectors / np.linalg.norm(vectors, axis=0))
        vectors /= np.abs(vectors).max(0)
        for j, start in enumerate(first.tolist()):
            for _ in range(2):
                close = vectors[:, start:j]
                vectors[:, j] -= close @ (close.T @ vectors[:, j])
                vectors[:, j] /= np.linalg.norm(vectors[:, j])
    return vectors


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading eigenvalues of a covariance and their unit eigenvectors as columns, without those of no variance."""
    diagonal, beside, reflections = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, beside, min(count, len(covariance)))
    values = values[values > len(covariance) * np.finfo(float).eps * np.trace(covariance)]
    vectors = eigenvectors(diagonal, beside, values)
    for k in reversed(range(len(reflections))):
        v = reflections[k][:, None]
        vectors[k + 1 :] -= 2 * v @ (v.T @ vectors[k + 1 :])
    return values, vectors


@dataclass(frozen=True)
class Whitening:
    """What is known of the distinct vectors: their number, sums, and components."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Whole vectors less their mean; only the part of the mean below 1 is ever rounded."""
        whole = self.sums // self.count
        return (x - whole) - (self.sums - whole * self.count) / self.count

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The exact sum of (count * entry - sum)**2 per vector; NULL where it is too large for 64 bits."""
        size = ((self.centred(x) * self.count) ** 2).sum(1)
        exact = ((x * self.count - self.sums) ** 2).sum(1)
        return pa.array(exact, pa.int64(), mask=size > 9.2e18)


def _whole_vectors(column: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The rows with a usable vector, by length: row numbers and grid vectors of each length."""
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    bad = np.append(0, np.cumsum(~np.isfinite(entries)))
    good = bad[starts + sizes] == bad[starts]
    found = []
    for size in np.unique(sizes[good & (sizes > 0)]).tolist():
        rows = np.flatnonzero(good & (sizes == size))
        grid = np.clip(np.floor(entries[starts[rows, None] + np.arange(size)] * STEPS), -BOUND, BOUND)
        found.append((rows, grid.astype(np.int64) + ZERO))
    return found


def distinct_vectors(df: DataFrame, column: str) -> DataFrame:
    """Each distinct usable vector once, as the bytes of its whole numbers."""
    def run(batches):
        for batch in batches:
            for _, grid in _whole_vectors(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(list(map(bytes, grid)), pa.binary())], ["vector"])

    return df.select(F.col(column).alias("vector")).mapInArrow(run, "vector binary").distinct()


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of ``size`` entries among a column of bytes."""
    wanted = column.filter(pc.equal(pc.binary_length(column), 8 * size))
    return np.frombuffer(b"".join(wanted.to_pylist()), np.int64).reshape(-1, size)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors of the commonest length, and their sums."""
    def run(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size in (pc.unique(pc.binary_length(batch.column(0))).to_numpy() // 8).tolist():
                x = _matrix(batch.column(0), size)
                totals[size] = totals.get(size, 0) + np.append(len(x), x.sum(0))
        for size, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size + 1, size)), pa.array(np.arange(size + 1)), pa.array(total)], ["size", "cell", "total"])

    cells = vectors.mapInArrow(run, "size long, cell long, total long").groupBy("size", "cell").agg(F.sum("total").alias("total"))
    found = cells.orderBy("size", "cell").toPandas()
    if found.empty:
        return 0, np.zeros(0, np.int64)
    counts = found[found["cell"] == 0]
    best = counts.loc[counts["total"].idxmax(), "size"]
    total = found.loc[found["size"] == best, "total"].to_numpy(np.int64)
    return int(total[0]), total[1:]


def _covariance(vectors: DataFrame, count: int, size: int, centred) -> np.ndarray:
    """The covariance of what ``centred`` makes of the vectors of ``size`` entries."""
    def run(batches):
        total = 0.0
        for batch in batches:
            y = centred(_matrix(batch.column(0), size))
            total = total + y.T @ y
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    cells = vectors.mapInArrow(run, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    width = int(len(cells) ** 0.5)
    return cells.sort_values("cell")["total"].to_numpy().reshape(width, width) / count


def fitted(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening that the rows of ``distinct_vectors`` ask for; None if there are none."""
    ship_package(vectors.sparkSession)
    count, sums = _sums(vectors)
    if not count:
        return None
    plain = Whitening(count, sums, np.zeros(0), np.zeros((len(sums), 0)), 0.0)
    covariance = _covariance(vectors, count, len(sums), plain.centred)
    values, directions = principal_components(covariance, components)
    return Whitening(count, sums, values, directions, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, measured over all of them."""
    if not len(model.values):
        return 0.0
    found = _covariance(vectors, model.count, len(model.sums), model.project)
    return float(np.abs(found - np.eye(len(found))).max())


def whitened(df: DataFrame, column: str, model: Whitening) -> DataFrame:
    """The rows with a usable vector, with ``whitened`` coordinates and squared ``deviation`` in its place."""
    kept = [c for c in df.columns if c not in (column, "whitened", "deviation")]
    schema = T.StructType([*[df.schema[c] for c in kept], T.StructField("deviation", T.LongType()),
                           T.StructField("whitened", T.ArrayType(T.DoubleType(), False))])

    def run(batches):
        for batch in batches:
            for rows, x in _whole_vectors(batch.column(0)):
                if x.shape[1] == len(model.sums):
                    y = model.project(x)
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1) * y.shape[1], pa.int32()), pa.array(y.ravel()))
                    yield pa.RecordBatch.from_arrays([*[c.take(pa.array(rows)) for c in batch.columns[1:]], model.deviations(x), lists], schema.names)

    ship_package(df.sparkSession)
    return df.select(column, *kept).mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's leading components, with the share of variance and the measured error of the whitening."""
    ship_package(spark)
    rows = read(spark, root, "embeddings").select("vec_id", "embedding")
    vectors = staged(distinct_vectors(rows, "embedding"), "distinct-vectors")
    model = fitted(vectors)
    if model is None:
        nothing = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], nothing)
    error = identity_error(vectors, model)
    shares = F.array(*[F.lit(float(v) / model.total_variance) for v in model.values]).cast("array<double>")
    found = whitened(rows, "embedding", model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return found.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
                        "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
