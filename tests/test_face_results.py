"""Decompositions of face photos against numpy's."""

import os

import numpy as np
import pytest

from tessera.plans import faces


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def photos(spark, data_dir):
    return sorted(faces.face_pixel_vectors(spark, data_dir).collect())


@pytest.fixture(scope="module")
def svd(photos):
    x = np.array([r["features"] for r in photos])
    return np.linalg.svd(x - x.mean(axis=0), full_matrices=False)


def grid(rows, row):
    """Matrix of cells (row, component, value)."""
    out = np.full((1 + max(r[row] for r in rows), 1 + max(r["component"] for r in rows)), np.nan)
    for r in rows:
        out[r[row], r["component"]] = r["value"]
    return out


def test_components_and_factors(spark, data_dir, photos, svd):
    u, s, vt = svd
    v = grid(faces.principal_components(spark, data_dir).collect(), "pixel")
    assert v.shape == (2500, 10) and np.allclose(np.abs(v), np.abs(vt[:10].T), atol=1e-8)
    rows = faces.svd_factors(spark, data_dir).collect()
    ids = [r["photo_id"] for r in photos]
    left = np.zeros((len(ids), 10))
    for r in rows:
        if r["part"] == "u":
            left[ids.index(r["row"]), r["component"]] = r["value"]
    assert np.allclose(np.abs(left), np.abs(u[:, :10]), atol=1e-8)
    assert [r["value"] for r in sorted(r for r in rows if r["part"] == "s")] == pytest.approx(s[:10])
    right = grid([r for r in rows if r["part"] == "v"], "row")
    x = np.array([r["features"] for r in photos])
    assert np.allclose(x @ right - x.mean(axis=0) @ right, left * s[:10], atol=1e-6)


def test_mean_spectrum_and_gallery(spark, data_dir, photos, svd):
    x = np.array([r["features"] for r in photos])
    assert [r["mean"] for r in sorted(faces.mean_face(spark, data_dir).collect())] == pytest.approx(x.mean(axis=0))
    s = svd[1] * (svd[1] > 1e-9 * svd[1][0])
    rows = sorted(faces.spectrum_cumulative(spark, data_dir).collect())
    assert np.allclose([list(r)[1:] for r in rows], np.column_stack([s, s.cumsum(), s.cumsum() / s.sum()]), atol=1e-6)
    near = sorted(faces.approx_singular_values(spark, data_dir).collect())
    assert [r["value"] for r in near] == pytest.approx(s[:10], rel=1e-6)
    assert np.allclose(np.abs([r["vector"] for r in near]), np.abs(svd[2][:10]), atol=1e-4)
    for r in faces.eigenface_gallery(spark, data_dir).collect():
        assert abs(r["value"]) == pytest.approx(abs(svd[2][r["component"], 50 * r["y"] + r["x"]]), abs=1e-8)


def test_agreement_check_sees_a_difference(spark, data_dir, monkeypatch):
    assert faces.components_vs_v_check(spark, data_dir).first()["equal"]
    components = faces.principal_components(spark, data_dir)
    changed = components.selectExpr("pixel", "component", "if(pixel = 7 and component = 2, value + 0.001, value) as value")
    monkeypatch.setattr(faces, "principal_components", lambda *_: changed)
    row = faces.components_vs_v_check(spark, data_dir).first()
    assert not row["equal"] and row["max_diff"] == pytest.approx(0.001, rel=1e-3)


def test_files_and_shapes(spark, data_dir, photos, scratch):
    rows = faces.matrix_csv_round_trip(spark, data_dir, f"{scratch}/csv").collect()
    components = {(r["pixel"], r["component"]): r["value"] for r in faces.principal_components(spark, data_dir).collect()}
    assert {(r["row"], r["col"]): r["value"] for r in rows if r["matrix"] == "pc"} == components
    values = [r["value"] for r in sorted(faces.singular_values(spark, data_dir).collect())]
    assert [r["value"] for r in sorted(r for r in rows if r["matrix"] == "s")] == values
    shapes = {r["result"]: (r["rows"], r["cols"]) for r in faces.eigenface_decomposition(spark, data_dir, f"{scratch}/all").collect()}
    n = len(photos)
    assert shapes == {"pixels": (n, 2500), "components": (2500, 10), "projection": (n, 10), "u": (n, 10), "s": (1, 10), "v": (2500, 10), "s300": (1, n)}


def test_similar_faces(spark, data_dir, photos):
    x = np.array([r["features"] for r in photos])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    ids, who = np.array([r["photo_id"] for r in photos]), {r["photo_id"]: r["subject"] for r in photos}
    got = {(r["photo_id"], r["rank"]): r for r in faces.similar_faces(spark, data_dir).collect()}
    assert len(got) == 5 * len(ids)
    for i, own in enumerate(ids):
        cosine = np.where(ids == own, -2, unit @ unit[i])
        for rank, j in enumerate(np.argsort(-cosine)[:5], 1):
            row = got[own, rank]
            assert row["similarity"] == pytest.approx(cosine[j]) and row["same_subject"] == (who[own] == who[row["other_id"]])
