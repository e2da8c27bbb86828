"""Explicit-feedback matrix factorization by alternating least squares.

Regularization is scaled by each key's rating count (ALS-WR).  Factor tables are (side, id, features array<double>); predictions
are dot products of those tables.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import alternating
from tessera.operators.vector_files import all_vectors, matches, matrix, write_vectors
from tessera.session import ship_package

RANK = 50


def deal_ratings(ratings: DataFrame, user: str = "user_id", item: str = "item_id", rating: str = "rating") -> alternating.Dealt:
    """Ratings grouped and written once, for one or more calls of ``fit_factor_table``."""
    return alternating.deal(ratings.select(F.col(user).cast("long").alias("user"), F.col(item).cast("long").alias("item"), F.col(rating).cast("float").alias("rating")))


def fit_factor_table(
    ratings: DataFrame | alternating.Dealt,
    rank: int = RANK,
    iterations: int = 10,
    reg: float = 0.01,
    seed: int = 42,
    user: str = "user_id",
    item: str = "item_id",
    rating: str = "rating",
) -> DataFrame:
    """Fit ALS and return the (side, id, features) factor table.

    Film vectors are written; users' vectors follow from them and are worked out whenever that side is read.
    """
    dealt = deal_ratings(ratings, user, item, rating) if isinstance(ratings, DataFrame) else ratings
    return alternating.fit(dealt, rank, iterations, reg, seed)


def side(factors: DataFrame, name: str, id_name: str = "id") -> DataFrame:
    """The factor rows of one side, as (id_name, features)."""
    return factors.filter(F.col("side") == name).select(F.col("id").alias(id_name), "features")


def _predict(path: str, width: int):
    """Arrow function from users' vectors and pairs to the places and predictions of pairs with a known item."""

    def run(batches):
        ids = None
        for b in batches:
            if not b.num_rows:
                continue
            if ids is None:
                ids, vectors = all_vectors(path)
            users, sizes = matrix(b.column("_u")), b.column("_items").value_lengths().to_numpy(zero_copy_only=False)
            rows, places = matches(ids, b.column("_items").flatten().to_numpy())
            owner = np.repeat(np.arange(b.num_rows), sizes)[rows]
            scores = np.zeros(len(rows))
            for low in range(0, len(rows), 50_000):
                some = slice(low, low + 50_000)
                scores[some] = np.einsum("ij,ij->i", users[owner[some], :width], vectors[places[some], :width])
            offsets = pa.array(np.append(0, np.cumsum(np.bincount(owner, minlength=b.num_rows))), pa.int32())
            place = (rows - (np.cumsum(sizes) - sizes)[owner]).astype(np.int32)
            found = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (place, scores)]
            yield pa.RecordBatch.from_arrays([b.column("user_id"), b.column("_pairs"), *found], names=["user_id", "_pairs", "_places", "_scores"])

    return run


def predict_pairs(factors: DataFrame, pairs: DataFrame, width: int = RANK, out: str = "predicted") -> DataFrame:
    """Adds the dot product of the pair's user and item factors; pairs lacking either drop out.

    A user's pairs meet the user's vector once, and item vectors are read from the shared folder.
    """
    ship_package(pairs.sparkSession)
    others = [c for c in pairs.columns if c != "user_id"]
    by_user = pairs.filter("item_id is not null").groupBy("user_id").agg(F.collect_list(F.struct(*others)).alias("_pairs"))
    users = side(factors, "user", "user_id").withColumnRenamed("features", "_u")
    joined = by_user.join(users, "user_id").select("user_id", "_pairs", "_u", F.transform("_pairs", lambda p: p["item_id"].cast("long")).alias("_items"))
    schema = joined.select("user_id", "_pairs").schema.add("_places", T.ArrayType(T.IntegerType())).add("_scores", T.ArrayType(T.DoubleType()))
    scored = joined.mapInArrow(_predict(write_vectors(side(factors, "item")), width), schema)
    named = lambda place, score: F.struct(*[F.get("_pairs", place)[c].alias(c) for c in others], score.alias(out))
    rows = scored.select("user_id", F.explode(F.zip_with("_places", "_scores", named)).alias("_row"))
    return rows.select("_row.item_id", "user_id", *[F.col("_row")[c].alias(c) for c in [*others, out] if c != "item_id"])


def _solve_users(path: str, reg: float):
    """Least-squares vectors of users whose rows follow each other, one set of equations held at a time.

    Item vectors are those in ``path``; ratings of other items don't count.
    """

    def solved(user: int, gram: np.ndarray, target: np.ndarray, n: int) -> tuple[int, np.ndarray]:
        return user, np.linalg.solve(gram + reg * n * np.eye(len(gram)), target)

    def run(batches):
        last, ids = None, None
        for b in batches:
            if not b.num_rows:
                continue
            if ids is None:
                ids, vectors = all_vectors(path)
            rows, places = matches(ids, b.column(2).to_numpy())
            if not len(rows):
                continue
            users, ratings = (b.column(i).to_numpy(zero_copy_only=False)[rows] for i in (0, 1))
            x = vectors[places].astype(float)
            starts = np.flatnonzero(np.append(True, users[1:] != users[:-1]))
            done = []
            for lo, hi in zip(starts, [*starts[1:], len(rows)]):
                v = x[lo:hi]
                own = [users[lo], v.T @ v, v.T @ ratings[lo:hi], hi - lo]
                if last and last[0] == own[0]:
                    own[1:] = [a + c for a, c in zip(last[1:], own[1:])]
                elif last:
                    done.append(solved(*last))
                last = own
            yield _user_rows(done)
        if last:
            yield _user_rows([solved(*last)])

    return run


def _user_rows(done: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([u for u, _ in done], pa.int64()), pa.array([v.tolist() for _, v in done], pa.list_(pa.float64()))], ["user_id", "features"])


def fold_in_users(ratings: DataFrame, items: DataFrame, reg: float = 0.01) -> DataFrame:
    """user_id and features of every user with a rating of a known film, for fixed film factors.

    A user's vector minimizes the squared error over the user's m ratings plus ``reg`` m |u|^2.
    Rows are sorted by user and read as they come, so a user may have any number of them.  Item vectors are read from
    the shared folder.
    """
    ship_package(ratings.sparkSession)
    rated = ratings.filter("item_id is not null").select("user_id", F.col("rating").cast("double"), F.col("item_id").cast("long"))
    ordered = rated.repartition("user_id").sortWithinPartitions("user_id")
    return ordered.mapInArrow(_solve_users(write_vectors(items, "item_id"), reg), "user_id long, features array<double>")
