"""Vectors in the shared folder, which tasks read by themselves.

Joining vectors to other rows shuffles a copy for each of those rows.  Here the table of vectors is written once, and only
ids travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import job_dir

BATCH_ROWS = 1024


def write_vectors(df: DataFrame, id_col: str = "id", vec_col: str = "features") -> str:
    """Write ids and vectors to a new folder, and return its path.  Rows without an id or a vector are left out."""
    path = job_dir(df.sparkSession, "vectors")
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<double>").alias("features"))
    rows.filter("id is not null and features is not null").write.parquet(path)
    return path


def matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of equal size as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


def read_vectors(path: str, rows: int = BATCH_ROWS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, vectors) of a written table, some rows at a time."""
    store, folder = FileSystem.from_uri(path)
    for file in sorted(f.path for f in store.get_file_info(FileSelector(folder)) if f.path.endswith(".parquet")):
        with store.open_input_file(file) as source:
            for b in ParquetFile(source, buffer_size=1 << 20).iter_batches(batch_size=rows, columns=["id", "features"], use_threads=False):
                if b.num_rows:
                    yield b.column("id").to_numpy(), matrix(b.column("features"))


def matches(ids: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``keys`` and in the sorted ``ids`` of all equal pairs, as an inner join gives them."""
    low, high = (np.searchsorted(ids, keys, side=side) for side in ("left", "right"))
    n = high - low
    rows = np.repeat(np.arange(len(keys)), n)
    return rows, np.arange(len(rows)) + np.repeat(low - np.cumsum(n) + n, n)


def all_vectors(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ids and their vectors, for tables of the size of a model.  Numbers take 4 bytes where that changes none of them."""
    ids, parts = [np.zeros(0, np.int64)], []
    for some, x in read_vectors(path, 10_000):
        short = x.astype(np.float32)
        ids.append(some)
        parts.append(short if np.array_equal(short, x, equal_nan=True) else x)
    found = np.concatenate(ids)
    order = np.argsort(found, kind="stable")
    return found[order], np.concatenate(parts)[order] if parts else np.zeros((0, 0))
