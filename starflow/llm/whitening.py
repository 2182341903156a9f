"""Embeddings projected on their leading principal components and scaled to unit variance.

Spark sums the vectors and then the products of their distances from the mean. The covariance
matrix has a fixed size, so its eigenvectors are computed in one place: reflections make it
tridiagonal, counting sign changes encloses each leading eigenvalue, and inverse iteration
gives the components, which are made orthogonal again where eigenvalues lie close together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm.common import materialized

COMPONENTS = 16
# The grid the embeddings are rounded to, so that equal vectors compare equal and sums are exact.
STEPS_PER_UNIT, ORIGIN = 64, 1_000_000
# Entries beyond this can't be placed on the grid.
LARGEST = 2.0**40
# Directions with less than this share of the largest variance are rounding errors.
NO_VARIANCE = 1e-12
# Eigenvalues closer than this share of the largest belong to one cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The diagonal and off-diagonal of a symmetric matrix after Householder reflections, and those."""
    a, mirrors = matrix.astype(float).copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are less than each of ``x`` (a Sturm sequence)."""
    tiny = np.finfo(float).tiny
    q = diagonal[0] - x
    below = (q < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        q = d - x - e * e / np.where(np.abs(q) < tiny, tiny, q)
        below += q < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, each halved down to rounding."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    smaller = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, off, middle) <= smaller
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - shift) z = right for a tridiagonal T, exchanging rows so that pivots stay large."""
    n = len(diagonal)
    # Each row is kept as its pivot, the two entries after it, and the right side.
    rows = np.zeros((n, 4))
    current = [diagonal[0] - shift, off[0] if n > 1 else 0.0, 0.0, right[0]]
    for i in range(1, n):
        after = [off[i - 1], diagonal[i] - shift, off[i] if i < n - 1 else 0.0, right[i]]
        if abs(after[0]) > abs(current[0]):
            current, after = after, current
        current[0] = current[0] or least
        rows[i - 1] = current
        f = after[0] / current[0]
        current = [after[1] - f * current[1], after[2] - f * current[2], 0.0, after[3] - f * current[3]]
    current[0] = current[0] if abs(current[0]) > least else least
    rows[n - 1] = current
    z = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        z[i] = (rows[i, 3] - rows[i, 1] * z[i + 1] - rows[i, 2] * z[i + 2]) / rows[i, 0]
    return z[:n] / np.linalg.norm(z[:n])


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Directions without variance are left out, so fewer than ``count`` may come back.
    """
    if not len(matrix) or not np.trace(matrix) > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, off, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, min(count, len(matrix)))
    values = values[values > NO_VARIANCE * values[0]]
    least = np.finfo(float).eps * values[0]
    vectors, start = np.zeros((len(matrix), len(values))), np.random.default_rng(0)
    for i, value in enumerate(values):
        cluster = vectors[:, :i][:, values[:i] - value < CLUSTER * values[0]]
        z = start.normal(size=len(matrix))
        for _ in range(4):
            z -= cluster @ (cluster.T @ z)
            z = solve_shifted(diagonal, off, value, z / np.linalg.norm(z), least)
        for _ in range(2):
            z -= cluster @ (cluster.T @ z)
        vectors[:, i] = z / np.linalg.norm(z)
    for k in range(len(mirrors) - 1, -1, -1):
        vectors[k + 1 :] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1 :])
    return values, vectors


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def sums_of_products(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows of ``vectors`` of c c', where c is the ``centred`` row of ``size`` entries.

    Each task adds up its own rows, and Spark adds the entries of the tasks' matrices.
    """
    row, column = np.triu_indices(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            c = centred(_matrix(batch.column(0)))
            total += c.T @ c
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total[row, column])], ["i", "j", "v"])

    entries = vectors.mapInArrow(add, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    out = np.zeros((size, size))
    out[entries["i"], entries["j"]] = out[entries["j"], entries["i"]] = entries["v"]
    return out


@dataclass
class Whitening:
    """What a fit list of ``count`` vectors with the given ``sums`` per dimension has taught."""

    count: int
    sums: list[int]
    total_variance: float
    variances: np.ndarray
    components: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        """Rows of ``x`` less the mean, on each component, over its standard deviation."""
        return self.centred(x) @ (self.components / np.sqrt(self.variances))

    def centred(self, x: np.ndarray) -> np.ndarray:
        # Whole parts of the mean are taken off first, so that large coordinates lose no digits.
        whole = np.array([s // self.count for s in self.sums])
        part = np.array([s % self.count / self.count for s in self.sums])
        return (x - whole) - part

    def transform(self, vector: Column) -> Column:
        """The whitened coordinates of an array column without NULLs."""

        @F.pandas_udf("array<double>")
        def whiten(rows: pd.Series) -> pd.Series:
            return pd.Series(list(self.project(np.stack(rows.to_list())))) if len(rows) else pd.Series([], dtype=object)

        return whiten(vector)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn from ``vectors``, one array<bigint> column whose rows all have the same length.

    Every row counts. Vectors that all agree, or none at all, have no components.
    """
    name = vectors.columns[0]
    places = vectors.select(F.posexplode(name).alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s"), F.count("*").alias("n"))
    found = places.orderBy("i").toPandas()
    if found.empty:
        return Whitening(0, [], 0.0, np.zeros(0), np.zeros((0, 0)))
    model = Whitening(int(found["n"][0]), [int(s) for s in found["s"]], 0.0, np.zeros(0), np.zeros((0, 0)))
    covariance = sums_of_products(vectors, model.centred, len(found)) / model.count
    model.total_variance = float(np.trace(covariance))
    model.variances, model.components = leading_components(covariance, components)
    return model


def identity_error(model: Whitening, vectors: DataFrame) -> float:
    """How far the covariance of the whitened fit list is from the identity, at the worst entry."""
    size = len(model.variances)
    if not size:
        return 0.0
    return float(np.abs(sums_of_products(vectors, model.project, size) / model.count - np.eye(size)).max())


def on_grid(vector: Column) -> Column:
    """A vector of numbers rounded down to the grid; NULL if it has a missing, non-finite or huge entry."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    grid = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT) + ORIGIN)
    return F.when(usable & (F.size(vector) > 0), grid)


def deviation(vector: Column, model: Whitening) -> Column:
    """The sum of (count * x - sum)^2 over the dimensions, exactly; NULL beyond the range of a long."""
    squares = F.zip_with(
        vector, F.lit(model.sums), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.count).cast("long")), s.cast("long"))
    )
    return F.aggregate(squares, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``rows`` (vec_id, embedding) as one row per vector and leading component.

    The fit list holds each distinct grid vector once, so copies don't weigh more. Rows whose vector is
    NULL, empty, or has a missing or non-finite entry (or one beyond 2^40) are dropped, as are those whose
    length is not the most frequent one of the fit list (the longest of equally frequent ones). Repeated
    rows are all returned. Without any variance there are no components and no rows.
    """
    placed = rows.select("vec_id", on_grid(F.col("embedding")).alias("x")).where("x is not null")
    fit = materialized(placed.select("x").distinct())
    sizes = fit.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    size = sizes["d"] if sizes else 0
    same = fit.where(F.size("x") == size)
    model = fit_whitening(same, components)
    error = identity_error(model, same)
    whitened = placed.where(F.size("x") == size).withColumn("w", model.transform(F.col("x")))
    share = F.lit([float(v / model.total_variance) for v in model.variances] or [0.0])
    return whitened.select("vec_id", deviation(F.col("x"), model).alias("deviation"), F.posexplode("w").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whitened coordinates of every usable row of the embeddings table."""
    return whiten(spark.read.parquet(f"{source_dir.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding"))
