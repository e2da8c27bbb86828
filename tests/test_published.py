"""Jobs on published factors, bike demand and face identification against plain numpy."""

import os

import numpy as np
import pytest
from tessera.operators.factorization import fold_in_users
from tessera.plans import bikes, faces
from tessera.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_users_are_folded_in_across_batches(spark):
    items = spark.createDataFrame([(i, [float(i % 3), float(i % 5)]) for i in range(40)], "item_id long, features array<double>")
    rated = spark.createDataFrame([(u, i, float(1 + (u + i) % 5)) for u in range(3) for i in range(40)], "user_id long, item_id long, rating double")
    whole = {r["user_id"]: r["features"] for r in fold_in_users(rated, items).collect()}
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        cut = {r["user_id"]: r["features"] for r in fold_in_users(rated, items).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert whole.keys() == cut.keys() == {0, 1, 2}
    assert all(cut[u] == pytest.approx(whole[u]) for u in whole)


def test_face_identification(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    subject = {r["photo_id"]: r["subject"] for r in faces.face_images_load(spark, data_dir).collect()}
    ids = sorted(subject)
    cells = faces.face_projection(spark, data_dir).toPandas().pivot(index="photo_id", columns="component", values="value").loc[ids].to_numpy()
    known = sum(list(subject.values()).count(s) > 1 for s in subject.values())
    got = {r["components"]: r for r in faces.face_identification(spark, data_dir).collect()}
    assert sorted(got) == list(range(1, cells.shape[1] + 1))
    for c, r in got.items():
        d = ((cells[:, None, :c] - cells[None, :, :c]) ** 2).sum(axis=2)
        np.fill_diagonal(d, np.inf)
        right = sum(subject[i] == subject[ids[j]] for i, j in zip(ids, d.argmin(axis=1)))
        assert (r["photos"], r["identifiable"], r["identified"]) == (len(ids), known, right)
        assert r["accuracy"] == (pytest.approx(right / known) if known else None)
