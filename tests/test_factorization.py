"""Matrix factorization and the jobs built on learned factors."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tessera.operators import factorization as fz
from tessera.plans import recommend


def _ridge(x, y, reg):
    return np.linalg.solve(x.T @ x + reg * len(y) * np.eye(x.shape[1]), x.T @ y)


def test_als_is_the_plain_method_on_any_partitioning(spark):
    rng = np.random.default_rng(8)
    full = np.where(rng.random((90, 200)) < np.linspace(0.9, 0.05, 200), rng.integers(1, 6, (90, 200)), 0)
    rows = [(u, i, float(full[u, i])) for u, i in zip(*(x.tolist() for x in full.nonzero()))]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    order = sorted(np.flatnonzero(full.any(axis=0)), key=lambda i: (-np.count_nonzero(full[:, i]), i))
    items = np.random.default_rng(3).normal(size=(len(order), 4))
    items, seen = items / np.linalg.norm(items, axis=1, keepdims=True), full[:, order]
    for _ in range(3):
        users = np.array([_ridge(items[r > 0], r[r > 0], 0.1) for r in seen])
        items = np.array([_ridge(users[r > 0], r[r > 0], 0.1) for r in seen.T])
    default = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("2", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found = {r["id"]: r["features"] for r in fz.fit_factor_table(df, rank=4, iterations=3, reg=0.1, seed=3).filter("side = 'item'").collect()}
            assert np.allclose([found[i] for i in order], items, atol=1e-3)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", default)


def test_recommendations_are_dot_products_in_order(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    recs = recommend.recommend_all_users(spark, data_dir).collect()
    f = recommend.factors(spark, data_dir)
    users = {r["id"]: np.array(r["features"]) for r in f.filter(F.col("side") == "user").collect()}
    items = {r["id"]: np.array(r["features"]) for r in f.filter(F.col("side") == "item").collect()}
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    assert set(by_user) == set(users)
    some = sorted(users)[:20]
    for uid in some:
        scores = sorted(((-(users[uid] @ items[i]), i) for i in items))[:10]
        got = sorted(by_user[uid], key=lambda r: r["rank"])
        assert [r["item_id"] for r in got] == [i for _, i in scores]
        assert all(r["score"] == pytest.approx(-s) for r, (s, _) in zip(got, scores))


def test_similar_items_report_starts_with_probe(spark, data_root):
    out = recommend.similar_items_report(spark, os.path.join(data_root, "sf0.001")).orderBy("rank").collect()
    assert out[0]["item_id"] == 50 and out[0]["similarity"] == pytest.approx(1.0, abs=1e-6)
    sims = [r["similarity"] for r in out]
    assert sims == sorted(sims, reverse=True) and len(out) == 10


def test_kfold_rmse_laws(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = recommend.als_kfold_rmse(spark, data_dir).collect()
    n = recommend.current_ratings(spark, data_dir).count()
    assert len(rows) == 5
    for r in rows:
        assert r["train_rows"] + r["test_rows"] == n and r["scored_rows"] <= r["test_rows"]
