"""Approximate nearest neighbours by cosine, without comparing all pairs.

About 4 sqrt(n) centres are fitted to the n vectors.  Each vector belongs to the
cell of its nearest centre; a cell of more than sqrt(n) vectors, such as a large group of equal
ones, is dealt into several.  A probe visits the cells nearest to it, its own first,
until they hold 10 sqrt(n) vectors, and is compared with those.  A pair that only
one side asked for serves both, so on average a vector meets at most 20 sqrt(n) others.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.similarity import select_top_k
from tessera.session import materialize, ship_package

#: Each times the square root of the number of vectors: centres, vectors in a cell, vectors that a probe visits.
CENTRES, CELL, VISITED = 4, 1, 10
ROUNDS = 4
#: Probes that one task compares with a cell.
PROBES = 4096
_NOBODY = np.iinfo(np.int64).max


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("unit").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _fit_centres(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """Unit centres by a few rounds of spherical k-means.

    They start near ``count`` vectors chosen by hash, not on them, so that no two vectors are compared here.
    """
    chosen = points.orderBy(F.xxhash64(F.lit(seed), "id"), "id").select("unit").limit(count).collect()
    centres = np.array([r["unit"] for r in chosen])
    centres += np.random.default_rng(seed).standard_normal(centres.shape) * 0.1 / math.sqrt(centres.shape[1])

    def sums(batches, centres):
        total = np.zeros_like(centres)
        for batch in batches:
            x = _rows(batch)
            np.add.at(total, (x @ centres.T).argmax(axis=1), x)
        ends = pa.array(np.arange(len(total) + 1, dtype=np.int32) * total.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.ListArray.from_arrays(ends, pa.array(total.ravel()))], ["cell", "total"])

    for _ in range(ROUNDS):
        parts = points.select("unit").mapInArrow(lambda batches, c=centres.copy(): sums(batches, c), "cell long, total array<double>")
        for row in parts.groupBy("cell").agg(Summarizer.sum(array_to_vector("total")).alias("total")).collect():
            total = row["total"].toArray()
            if (length := np.linalg.norm(total)) > 0:
                centres[row["cell"]] = total / length
    return centres


def _nearest_cell(centres: np.ndarray):
    def run(batches):
        for batch in batches:
            cell = (_rows(batch) @ centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], ["id", "unit", "cell"])

    return run


def _visits(centres: np.ndarray, cells: dict[tuple[int, int], int], sizes: np.ndarray, most: int):
    """Map function adding to each vector its own cell and the cells that it visits."""
    centre = np.array([c for c, _ in cells])

    def run(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                own = np.array([cells[key] for key in zip(part.column("cell").to_pylist(), part.column("part").to_pylist(), strict=True)], dtype=np.int64)
                near = (_rows(part) @ centres.T)[:, centre]
                near[np.arange(len(own)), own] = np.inf
                order = np.argsort(-near, axis=1, kind="stable")
                taken = np.cumsum(sizes[order], axis=1) <= most
                taken[:, 0] = True
                visits = [o[t].tolist() for o, t in zip(order, taken, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("unit"), pa.array(own), pa.array(visits, pa.list_(pa.int64()))], ["id", "unit", "own", "visits"])

    return run


def _compare(k: int):
    """Group function: one cell and some of its visitors to the best candidates of both, and the number of pairs that each took part in."""

    def best(keys: np.ndarray, ids: np.ndarray, others: np.ndarray, compared: np.ndarray) -> pd.DataFrame:
        candidates = np.where(np.isinf(keys), _NOBODY, np.broadcast_to(others, keys.shape))
        top, found = select_top_k(keys, candidates, k)
        width = found.shape[1]
        count = np.zeros(found.shape, dtype=np.int64)
        count[:, :1] = compared[:, None]
        out = pd.DataFrame({"probe_id": np.repeat(ids, width), "cand_id": found.ravel(), "score": -top.ravel(), "compared": count.ravel()})
        return out[out["cand_id"] != _NOBODY]

    def run(group: pd.DataFrame) -> pd.DataFrame:
        probes, members = group[group["visits"].isna()], group[group["visits"].notna()]
        p, m = (np.stack(side["unit"].to_numpy()) if len(side) else np.zeros((0, 1)) for side in (probes, members))
        if not len(p) or not len(m):
            return pd.DataFrame({"probe_id": [], "cand_id": [], "score": [], "compared": []}).astype({"probe_id": "int64", "cand_id": "int64", "score": "float64", "compared": "int64"})
        pid, mid, own = probes["id"].to_numpy(), members["id"].to_numpy(), probes["own"].to_numpy()
        same = pid[:, None] == mid
        keys = np.where(same, np.inf, -np.clip(p @ m.T, -1, 1))
        # A member that visits the cell of a probe counts the pair there.
        both = np.stack([np.isin(own, visits) for visits in members["visits"]], axis=1)
        return pd.concat([best(keys, pid, mid, (~same).sum(axis=1)), best(keys.T, mid, pid, (~same & ~both).sum(axis=0))])

    return run


def approximate_neighbours(points: DataFrame, k: int = 10, *, id_col: str = "id", vec_col: str = "features", seed: int = 3) -> DataFrame:
    """(probe_id, rank, cand_id, score, compared): about ``k`` most similar other vectors of each one.

    ``score`` is the exact cosine, and ``compared`` the number of vectors that the probe was compared with.
    Ids are unique.  Null and zero vectors are left out.
    """
    ship_package(points.sparkSession)
    vector = F.col(vec_col).cast("array<double>")
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
    units = points.select(F.col(id_col).cast("long").alias("id"), vector.alias("v"), length.alias("length")).filter("length > 0")
    units = materialize(units.select("id", F.transform("v", lambda x: x / F.col("length")).alias("unit")))
    root = math.sqrt(max(1, units.count()))
    result = "probe_id long, cand_id long, score double, compared long"
    centres = _fit_centres(units, math.ceil(CENTRES * root), seed) if not units.isEmpty() else np.zeros((0, 0))
    placed = materialize(units.mapInArrow(_nearest_cell(centres), "id long, unit array<double>, cell long"))
    # Tables of cells have a few rows for each centre, like the centres themselves.
    parts = {r["cell"]: math.ceil(r["count"] / (CELL * root)) for r in placed.groupBy("cell").count().collect()}
    dealt = F.get(F.lit([parts.get(i, 1) for i in range(len(centres))] or [1]), F.col("cell").cast("int"))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id"), dealt))
    counts = {(r["cell"], r["part"]): r["count"] for r in placed.groupBy("cell", "part").count().collect()}
    cells, sizes = {key: i for i, key in enumerate(sorted(counts))}, np.array([counts[key] for key in sorted(counts)])
    visits = materialize(placed.mapInArrow(_visits(centres, cells, sizes, int(VISITED * root)), "id long, unit array<double>, own long, visits array<long>"))
    visiting = visits.select("id", "unit", "own", F.explode("visits").alias("cell"))
    slices = {r["cell"]: math.ceil(r["count"] / PROBES) for r in visiting.groupBy("cell").count().collect()}
    sliced = F.lit([slices.get(i, 1) for i in range(len(cells))] or [1])
    probes = visiting.select("cell", F.pmod(F.xxhash64("id"), F.get(sliced, F.col("cell").cast("int"))).cast("int").alias("slice"), "id", "unit", "own", F.lit(None).cast("array<long>").alias("visits"))
    members = visits.select(F.col("own").alias("cell"), F.explode(F.sequence(F.lit(0), F.get(sliced, F.col("own").cast("int")) - 1)).alias("slice"), "id", "unit", "own", "visits")
    found = materialize(probes.unionByName(members).groupBy("cell", "slice").applyInPandas(_compare(k), result))
    compared = found.groupBy("probe_id").agg(F.sum("compared").alias("compared"))
    best = Window.partitionBy("probe_id").orderBy(F.desc("score"), F.asc("cand_id"))
    pairs = found.groupBy("probe_id", "cand_id").agg(F.max("score").alias("score"))
    top = pairs.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return top.join(compared, "probe_id").select("probe_id", "rank", "cand_id", "score", "compared")
