"""PCA and SVD of a tall matrix held as rows of ``array<double>``.

Exact path: each partition reduces its centred rows to the R factor of a QR
decomposition, factors are merged in rounds, and the last one (at most d x d)
reaches the driver.  Its singular value decomposition gives the principal
components (right singular vectors) and the singular values; U = A V / s is a
distributed projection.

Approximate path: block subspace iteration with Rayleigh-Ritz.  Each
iteration is one pass computing A^T (A Q) for a d x l block Q; the d x d matrix
is never formed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import ship_package

#: Partitions whose factors one task merges.
MERGED = 8
RANK_TOLERANCE = 1e-9
#: Rows that a task turns into a matrix at a time.
HELD_ROWS = 500


def mean_vector(df: DataFrame, features: str = "features") -> tuple[int, np.ndarray]:
    """Row count and column means, aggregated in the JVM."""
    row = df.select(Summarizer.metrics("mean", "count").summary(array_to_vector(features)).alias("s")).collect()[0]["s"]
    if row is None or row["count"] == 0:
        return 0, np.zeros(0)
    return int(row["count"]), row["mean"].toArray()


def _some_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most HELD_ROWS, as work on a batch takes several times its room."""
    for b in batches:
        for low in range(0, b.num_rows, HELD_ROWS):
            yield b.slice(low, HELD_ROWS)


def _matrix(batch: pa.RecordBatch, col: str, width: int) -> np.ndarray:
    arr = batch.column(col)
    return arr.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, width)


def _summed_rows(df: DataFrame, partial, width_out: int) -> np.ndarray:
    """Run ``partial`` per partition (emitting (i, row) pairs) and sum rows by i."""
    ship_package(df.sparkSession)
    parts = df.mapInArrow(partial, "i int, v array<double>")
    summed = parts.groupBy("i").agg(Summarizer.sum(array_to_vector("v")).alias("v")).collect()
    out = {}
    for r in summed:
        out[r["i"]] = r["v"].toArray()
    if not out:
        return np.zeros((0, width_out))
    n = max(out) + 1
    m = np.zeros((n, width_out))
    for i, v in out.items():
        m[i] = v
    return m


def _emit_rows(mat: np.ndarray) -> pa.RecordBatch:
    rows, cols = mat.shape
    offsets = pa.array(np.arange(rows + 1, dtype=np.int32) * cols)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(rows, dtype=np.int32)), pa.ListArray.from_arrays(offsets, pa.array(mat.ravel(), type=pa.float64()))],
        names=["i", "v"],
    )


def _factor(features: str, mean: np.ndarray):
    """Map function: the R factor of a partition's rows minus ``mean``, as rows."""
    d = len(mean)

    def run(batches):
        held, rows = np.empty((2 * d + HELD_ROWS, d)), 0
        for b in _some_rows(batches):
            held[rows : rows + b.num_rows] = _matrix(b, features, d)
            held[rows : rows + b.num_rows] -= mean
            rows += b.num_rows
            if rows > 2 * d:
                reduced = np.linalg.qr(held[:rows], mode="r")
                rows = len(reduced)
                held[:rows] = reduced
        if rows:
            yield _emit_rows(np.linalg.qr(held[:rows], mode="r"))

    return run


def triangular_factor(df: DataFrame, mean: np.ndarray, features: str = "features") -> np.ndarray:
    """R of a QR decomposition of the centred rows, merged ``MERGED`` partitions at a time.

    R has the singular values and right vectors of the whole matrix, and at most
    as many rows as columns.  Unlike a Gram matrix it does not square the condition
    number, so small singular values keep their precision.
    """
    ship_package(df.sparkSession)
    parts = df.select(features).rdd.getNumPartitions()
    out = df.select(features).mapInArrow(_factor(features, mean), "i int, v array<double>")
    while parts > 1:
        parts = -(-parts // MERGED)
        out = out.repartition(parts).select("v").mapInArrow(_factor("v", np.zeros(len(mean))), "i int, v array<double>")
    rows = out.select("v").collect()
    return np.array([r["v"] for r in rows]).reshape(len(rows), len(mean))


def _orient(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so its largest-magnitude entry (first on ties) is positive."""
    v = vectors.copy()
    for j in range(v.shape[1]):
        i = int(np.argmax(np.abs(v[:, j])))
        if v[i, j] < 0:
            v[:, j] = -v[:, j]
    return v


@dataclass
class Decomposition:
    """Centred-matrix decomposition: n rows, width d, singular values, right vectors."""

    n: int
    mean: np.ndarray
    singular_values: np.ndarray
    components: np.ndarray

    @property
    def k(self) -> int:
        return self.components.shape[1]


def exact_decomposition(df: DataFrame, k: int = 10, features: str = "features") -> Decomposition:
    """Top-k principal components and all singular values of the centred rows.

    k is capped at the numerical rank r: eigenvalues above 1e-9 times the
    largest.  Components are signed so their largest-magnitude entry is positive.
    """
    n, mean = mean_vector(df, features)
    if n == 0:
        return Decomposition(0, mean, np.zeros(0), np.zeros((0, 0)))
    _, found, vt = np.linalg.svd(triangular_factor(df, mean, features), full_matrices=False)
    values = np.zeros(min(n, len(mean)))
    values[: len(found)] = found[: len(values)]
    rank = int(np.sum(values**2 > RANK_TOLERANCE * values[0] ** 2))
    return Decomposition(n, mean, values, _orient(vt[: min(k, rank)].T))


def covariance_components(df: DataFrame, k: int = 10, features: str = "features") -> np.ndarray:
    """Top-k principal components as eigenvectors of the summed covariance matrix.

    A second way to what ``exact_decomposition`` finds by QR factors, for checks of one against the other.
    """
    n, mean = mean_vector(df, features)
    d = len(mean)
    if n == 0:
        return np.zeros((0, 0))

    def partial(batches):
        total = np.zeros((d, d))
        for b in _some_rows(batches):
            x = _matrix(b, features, d) - mean
            total += x.T @ x
        yield _emit_rows(total)

    values, vectors = np.linalg.eigh(_summed_rows(df.select(features), partial, d) / n)
    rank = int(np.sum(values > RANK_TOLERANCE * values[-1]))
    return _orient(vectors[:, ::-1][:, : min(k, rank)])


def randomized_decomposition(
    df: DataFrame,
    k: int = 10,
    features: str = "features",
    oversample: int = 10,
    max_iterations: int = 30,
    tol: float = 1e-10,
    seed: int = 7,
) -> Decomposition:
    """Top-k singular values and right vectors by block subspace iteration.

    Each pass computes Z = A^T (A Q) with A centred on the fly; the Ritz values
    of Q^T Z converge to the squared singular values.  Iteration stops when
    the top-k Ritz values change by less than ``tol`` (relative).
    """
    n, mean = mean_vector(df, features)
    d = len(mean)
    if n == 0:
        return Decomposition(0, mean, np.zeros(0), np.zeros((0, 0)))
    width = min(d, n, k + oversample)
    rng = np.random.default_rng(seed)
    q, _ = np.linalg.qr(rng.standard_normal((d, width)))
    mu = mean.copy()
    data = df.select(features).persist()
    prev = None
    try:
        for _ in range(max_iterations):
            qq = q.copy()

            def partial(batches, qq=qq):
                z = np.zeros((d, qq.shape[1]))
                seen = False
                for b in batches:
                    if b.num_rows == 0:
                        continue
                    x = _matrix(b, features, d) - mu
                    z += x.T @ (x @ qq)
                    seen = True
                if seen:
                    yield _emit_rows(z)

            z = _summed_rows(data, partial, qq.shape[1])
            if z.shape[0] != d:
                z = np.vstack([z, np.zeros((d - z.shape[0], qq.shape[1]))])
            t = qq.T @ z
            vals, w = np.linalg.eigh((t + t.T) / 2.0)
            order = np.argsort(vals)[::-1]
            vals, w = np.clip(vals[order], 0.0, None), w[:, order]
            ritz_vectors = qq @ w
            top = vals[:k]
            if prev is not None and np.all(np.abs(top - prev) <= tol * max(top[0], 1e-300)):
                break
            prev = top
            q, _ = np.linalg.qr(z)
    finally:
        data.unpersist()
    largest = vals[0] if len(vals) else 0.0
    r = int(np.sum(vals > RANK_TOLERANCE * largest)) if largest > 0 else 0
    kk = min(k, r)
    return Decomposition(n, mean, np.sqrt(vals[:kk]), _orient(ritz_vectors[:, :kk]))


def project(df: DataFrame, mean: np.ndarray, components: np.ndarray, scale: np.ndarray | None = None, id_col: str = "id", features: str = "features") -> DataFrame:
    """(id, component, value): (x - mean) . component_j, divided by scale_j if given."""
    ship_package(df.sparkSession)
    d, k = components.shape
    mu, v = mean.copy(), components.copy()
    s = None if scale is None else np.asarray(scale, dtype=float).copy()

    def run(batches):
        for b in _some_rows(batches):
            x = _matrix(b, features, d) - mu
            p = x @ v
            if s is not None:
                p = p / s
            ids = b.column(id_col).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, k)), pa.array(np.tile(np.arange(k, dtype=np.int32), b.num_rows)), pa.array(p.ravel())],
                names=[id_col, "component", "value"],
            )

    return df.select(id_col, features).mapInArrow(run, f"{id_col} long, component int, value double")


def rebuilding_error(df: DataFrame, mean: np.ndarray, components: np.ndarray, features: str = "features") -> DataFrame:
    """``df`` with ``error`` in place of its vectors: the root mean square of what the components leave of x - mean."""
    ship_package(df.sparkSession)
    kept = [f for f in df.schema.fields if f.name != features]

    def run(batches):
        for b in _some_rows(batches):
            x = _matrix(b, features, len(mean)) - mean
            left = x - (x @ components) @ components.T if components.size else x
            error = np.sqrt((left**2).sum(axis=1) / max(1, len(mean)))
            yield pa.RecordBatch.from_arrays([*(b.column(f.name) for f in kept), pa.array(error)], [*(f.name for f in kept), "error"])

    return df.mapInArrow(run, T.StructType([*kept, T.StructField("error", T.DoubleType())]))
