"""Whitening of embeddings: rotate and scale them so that their covariance is the identity.

Vectors are put on an integer grid, so that counts, sums and distances from the
mean are exact, and each distinct vector counts once.  Tasks sum the centred scatter
matrix of their rows.  Its Cholesky factor, with the largest remaining diagonal entry
as the next pivot, is rotated by one-sided Jacobi steps until its columns are
orthogonal: their squared norms are then the eigenvalues, and the columns themselves,
normalised, the components.  The scatter matrix is never multiplied again,
so small eigenvalues keep their precision.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize, ship_package, table_path

COMPONENTS = 16
#: Steps of the grid in one unit, and what is added to its numbers.
STEPS = 64
OFFSET = 1_000_000
#: Entries of this size or more have no place on the grid.
LARGEST = float(1 << 40)


@dataclass
class Whitening:
    """What was learned from ``n`` distinct vectors; ``components`` holds one unit vector a column."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float = 0.0


def on_grid(vector: Column) -> Column:
    """Integer vector for an array of numbers; null if it is null or has a null, non-finite or far too large entry."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("bigint") + OFFSET))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _centred(grid: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """Distance from the mean; the integer part is subtracted exactly."""
    whole, rest = np.divmod(sums, n)
    return (grid - whole) - rest / n


def _sums(vectors: DataFrame, width: int) -> np.ndarray:
    """Exact sums of each entry."""

    def partial(batches):
        total = np.zeros(width, dtype=np.int64)
        for batch in batches:
            total += _matrix(batch.column(0), width).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), pa.array(total)], ["i", "total"])

    rows = vectors.mapInArrow(partial, "i int, total long").groupBy("i").agg(F.sum("total").alias("total")).collect()
    return np.array([r["total"] for r in sorted(rows)], dtype=np.int64)


def _scatter(vectors: DataFrame, width: int, prepare: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of the outer products of the prepared vectors with themselves, ``size`` x ``size``."""

    def partial(batches):
        total = np.zeros((size, size))
        for batch in batches:
            rows = prepare(_matrix(batch.column(0), width))
            total += rows.T @ rows
        ends = pa.array(np.arange(size + 1, dtype=np.int32) * size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.ListArray.from_arrays(ends, pa.array(total.ravel()))], ["i", "row"])

    rows = vectors.mapInArrow(partial, "i int, row array<double>").groupBy("i").agg(Summarizer.sum(array_to_vector("row")).alias("row")).collect()
    return np.array([r["row"].toArray() for r in sorted(rows, key=lambda r: r["i"])])


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Factor ``f`` with ``f @ f.T`` equal to a positive semidefinite matrix, and as many columns as its rank."""
    left, factor = matrix.diagonal().copy(), np.zeros_like(matrix)
    smallest = len(matrix) * np.finfo(float).eps * left.max(initial=0.0)
    for i in range(len(matrix)):
        pivot = int(left.argmax())
        if left[pivot] <= smallest:
            return factor[:, :i]
        factor[:, i] = (matrix[:, pivot] - factor[:, :i] @ factor[pivot, :i]) / np.sqrt(left[pivot])
        left -= factor[:, i] ** 2
        left[pivot] = 0.0
    return factor


def orthogonal_columns(matrix: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal, and sort them by falling norm.

    Each sweep meets every pair once, in rounds of disjoint pairs that are rotated together.
    """
    height, width = matrix.shape
    half = (width + 1) // 2
    out = np.zeros((height, 2 * half))
    out[:, :width] = matrix
    tolerance = np.sqrt(max(height, 1)) * np.finfo(float).eps
    order = np.arange(2 * half)
    for _ in range(sweeps):
        turned = False
        for _ in range(2 * half - 1):
            p, q = order[:half], order[half:][::-1]
            a, b = out[:, p], out[:, q]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            turn = np.abs(ab) > tolerance * np.sqrt(aa * bb)
            if turn.any():
                turned = True
                p, q, a, b = p[turn], q[turn], a[:, turn], b[:, turn]
                ratio = (bb - aa)[turn] / (2 * ab[turn])
                tangent = np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio))
                cosine = 1 / np.hypot(1.0, tangent)
                sine = cosine * tangent
                out[:, p], out[:, q] = cosine * a - sine * b, sine * a + cosine * b
            order = np.concatenate((order[:1], order[-1:], order[1:-1]))
        if not turned:
            break
    return out[:, np.argsort(-(out * out).sum(axis=0), kind="stable")][:, :width]


def fit_whitening(vectors: DataFrame, *, vec_col: str, components: int = COMPONENTS) -> Whitening | None:
    """Learn from a column of integer vectors (see ``on_grid``), each distinct one once.

    Vectors are as wide as most of them are (the wider ones in a tie); null ones and those of another width don't
    count.  Fewer components come out if the vectors span fewer dimensions.  Without a vector there is no result.
    """
    ship_package(vectors.sparkSession)
    grid = vectors.select(F.col(vec_col).alias("x")).filter("size(x) > 0")
    widths = grid.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return None
    width = widths["width"]
    grid = materialize(grid.filter(F.size("x") == width).distinct())
    n, sums = grid.count(), _sums(grid, width)
    scatter = _scatter(grid, width, lambda x: _centred(x, sums, n), width)
    rotated = orthogonal_columns(pivoted_cholesky(scatter))[:, :components]
    norms = np.sqrt((rotated * rotated).sum(axis=0))
    model = Whitening(n, sums, rotated / norms, norms**2 / n, float(scatter.trace()) / n)
    if len(norms):
        covariance = _scatter(grid, width, lambda x: _whitened(x, model), len(norms)) / n
        model.identity_error = float(np.abs(covariance - np.eye(len(norms))).max())
    return model


def _whitened(grid: np.ndarray, model: Whitening) -> np.ndarray:
    return _centred(grid, model.sums, model.n) @ (model.components / np.sqrt(model.eigenvalues))


def with_whitened(df: DataFrame, model: Whitening, *, vec_col: str, out_col: str) -> DataFrame:
    """``df`` with a struct column: ``values`` (one for each component) and ``deviation``.

    The deviation is the exact squared distance of ``n`` times the vector from the sums of all vectors, null
    where a 64-bit integer can't hold it.  A vector that is null or of another width than the model gives null.
    """
    ship_package(df.sparkSession)
    width, sums, n = len(model.sums), model.sums, model.n

    def convert(column: pa.Array) -> pa.Array:
        usable = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == width
        grid = _matrix(column.filter(pa.array(usable)), width)
        whole, rest = np.divmod(sums, n)
        from_mean = (grid - whole) * n - rest
        fits = (from_mean.astype(float) ** 2).sum(axis=1) < 2.0**62
        deviation = np.where(fits, (np.where(fits[:, None], from_mean, 0) ** 2).sum(axis=1), 0)
        values = _whitened(grid, model)
        ends = pa.array(np.arange(len(grid) + 1, dtype=np.int32) * values.shape[1])
        found = pa.StructArray.from_arrays([pa.array(deviation, pa.int64(), mask=~fits), pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], ["deviation", "values"])
        return found.take(pa.array(np.cumsum(usable) - 1, mask=~usable))

    return df.withColumn(out_col, F.arrow_udf(convert, "struct<deviation: bigint, values: array<double>>")(F.col(vec_col)))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along the first components, with the share of the variance that each explains."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", on_grid(F.col("embedding")).alias("x")).filter("x is not null")
    model = fit_whitening(vectors, vec_col="x")
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*(F.lit(float(e / model.trace)) for e in model.eigenvalues)).cast("array<double>")
    each = with_whitened(vectors, model, vec_col="x", out_col="w").filter("size(x) = " + str(len(model.sums)))
    each = each.select("vec_id", "w.deviation", F.posexplode("w.values").alias("i", "whitened"))
    return each.select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("i")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
