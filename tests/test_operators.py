"""Small hand-checked cases and brute-force comparisons for the operators."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tessera.operators import bayes, decompose, features, linear
from tessera.plans.faces import compare_up_to_sign
from tessera.sources import faces, pages, ratings
from tessera.sources.tables import LABELED_PAGES, PAGE_FEATURES

CURVE_ROWS = [(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.3, 1.0), (0.1, 0.0)]


def test_standardize_small_case(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    stats = features.column_stats(df, 2)
    out = sorted(r["features"] for r in features.standardize(df, stats).collect())
    assert out == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def test_category_index_and_one_hot(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",)], "c string")
    idx = {r["value"]: r["idx"] for r in features.category_index(df, "c").collect()}
    assert idx == {"a": 0, "b": 1}
    enc = features.one_hot(df.join(features.category_index(df, "c", "c", "i"), "c"), "i", 2)
    assert sorted(tuple(r["one_hot"]) for r in enc.collect()) == [(0.0, 1.0), (0.0, 1.0), (1.0, 0.0)]


def test_gray_values_of_pure_colours():
    # One 1 x 4 made-up image: red, green, blue, white pixels stored as B, G, R.
    bgr = bytes([0, 0, 255, 0, 255, 0, 255, 0, 0, 255, 255, 255])
    px = faces.gray_resized(bgr, 1, 4, 3, side=4)
    assert list(px[:4]) == [77.0, 149.0, 29.0, 255.0]


def test_compare_up_to_sign(spark):
    a = spark.createDataFrame([(i, 0, float(v)) for i, v in enumerate([1, 2, 3])], "pixel int, component int, value double")
    b = spark.createDataFrame([(i, 0, float(v)) for i, v in enumerate([3, 2, 1])], "pixel int, component int, value double")
    neg = spark.createDataFrame([(i, 0, -float(v)) for i, v in enumerate([1, 2, 3])], "pixel int, component int, value double")
    assert compare_up_to_sign(a, a, ["pixel", "component"]).collect()[0]["equal"] is True
    assert compare_up_to_sign(a, neg, ["pixel", "component"]).collect()[0]["equal"] is True
    assert compare_up_to_sign(a, b, ["pixel", "component"]).collect()[0]["equal"] is False
    assert compare_up_to_sign(a, a.limit(2), ["pixel", "component"]).collect()[0]["equal"] is False


def _numpy_gd(x, y, loss, iterations, step, reg, l2, tol=0.001):
    w = np.zeros(x.shape[1])
    t = 0
    for t in range(1, iterations + 1):
        m = x @ w
        if loss == "logistic":
            g = ((1 / (1 + np.exp(-m)) - y)[:, None] * x).mean(axis=0)
        else:
            s = 2 * y - 1
            g = (np.where(s * m < 1, -s, 0.0)[:, None] * x).mean(axis=0)
        eta = step / math.sqrt(t)
        new = w * (1 - eta * reg if l2 else 1.0) - eta * g
        done = t >= 2 and np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1.0)
        w = new
        if done:
            break
    return w, t


def test_gradient_descent_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 3))
    y = (x @ np.array([1.0, -2.0, 0.5]) + rng.normal(scale=0.5, size=300) > 0).astype(float)
    df = spark.createDataFrame([([float(v) for v in xi], float(yi)) for xi, yi in zip(x, y)], "features array<double>, label double")
    settings = [
        linear.GDSetting("logistic", 10, 1.0, 0.0),
        linear.GDSetting("hinge", 10, 1.0, 0.01, "l2"),
        linear.GDSetting("logistic", 10, 0.001, 0.0),
        linear.GDSetting("logistic", 50, 1.0, 1.0, "l2"),
    ]
    linear.fit_gd(df.repartition(4), settings, 3)
    for s in settings:
        w, t = _numpy_gd(x, y, s.loss, s.iterations, s.step, s.reg, s.penalty == "l2")
        assert s.iterations_run == t
        assert np.allclose(s.weights, w, atol=1e-10)


def test_naive_bayes_matches_formula(spark):
    rows = [([1.0, 0.0, 2.0], 1.0), ([0.0, 3.0, 1.0], 0.0), ([2.0, 1.0, 0.0], 1.0), ([0.0, 0.0, 4.0], 0.0)]
    df = spark.createDataFrame(rows, "features array<double>, label double")
    m = bayes.fit_naive_bayes(df, 3)
    assert m.labels == [0.0, 1.0]
    assert m.log_prior[1] == pytest.approx(math.log(3 / 6))
    assert m.log_likelihood[0][1] == pytest.approx(math.log((3 + 1) / (8 + 3)))
    pred = df.select(bayes.predict_naive_bayes(m).alias("p"), "features").collect()
    for r in pred:
        x = np.array(r["features"])
        scores = [p + x @ np.array(ll) for p, ll in zip(m.log_prior, m.log_likelihood)]
        assert r["p"] == m.labels[int(np.argmax(scores))]


def test_naive_bayes_rejects_negative_features(spark):
    df = spark.createDataFrame([([-1.0], 1.0)], "features array<double>, label double")
    with pytest.raises(ValueError):
        bayes.fit_naive_bayes(df, 1)


def _planted_matrix(n=120, d=30, seed=2):
    rng = np.random.default_rng(seed)
    u, _ = np.linalg.qr(rng.normal(size=(n, 6)))
    v, _ = np.linalg.qr(rng.normal(size=(d, 6)))
    s = np.array([50.0, 30.0, 20.0, 10.0, 5.0, 2.0])
    return (u * s) @ v.T + 7.0


def test_exact_decomposition_matches_numpy(spark):
    a = _planted_matrix()
    df = spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(a)], "id long, features array<double>").repartition(3)
    dec = decompose.exact_decomposition(df, 4)
    c = a - a.mean(axis=0)
    _, s, vt = np.linalg.svd(c, full_matrices=False)
    assert np.allclose(dec.singular_values[:6], s[:6], rtol=1e-8)
    for j in range(4):
        assert abs(abs(dec.components[:, j] @ vt[j]) - 1.0) < 1e-8
        assert dec.components[np.argmax(np.abs(dec.components[:, j])), j] > 0
    approx = decompose.randomized_decomposition(df, 4)
    assert np.allclose(approx.singular_values, s[:4], rtol=1e-6)
    assert np.allclose(np.abs(approx.components.T @ dec.components), np.eye(4), atol=1e-6)


def test_decomposition_caps_k_at_rank(spark):
    a = np.array([[1.0, 2.0, 3.0], [2.0, 4.0, 6.0], [3.0, 6.0, 9.0]])
    df = spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(a)], "id long, features array<double>")
    assert decompose.exact_decomposition(df, 10).k == 1


def test_latest_rating_does_not_depend_on_batches(spark):
    cols = "user_id long, item_id long, rating double, rated_ts long, received_at timestamp"
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1)
    events = [
        (1, 10, 3.0, 100, t0),
        (1, 10, 4.0, 200, t0 + dt.timedelta(days=1)),
        (1, 10, 2.0, 200, t0 + dt.timedelta(days=2)),
        (2, 10, 5.0, 50, t0),
        (2, 10, 1.0, 50, t0),
    ]
    all_at_once = ratings.latest_by_pair(spark.createDataFrame(events, cols))
    first, second = spark.createDataFrame(events[3:], cols), spark.createDataFrame(events[:3], cols)
    staged = ratings.upsert_latest(ratings.upsert_latest(ratings.latest_by_pair(first), second), second)
    key = lambda r: (r["user_id"], r["item_id"])
    a = sorted(all_at_once.collect(), key=key)
    assert a == sorted(staged.collect(), key=key)
    assert [(r["rating"], r["rated_ts"]) for r in a] == [(2.0, 200), (5.0, 50)]


def test_page_parse_quarantines_bad_records(spark):
    # Made-up page records: one good row, then junk in a number, a bad label and an exponent.
    good = ['"http://a"', '"1"', '"{}"', '"news"'] + ['"?"'] + ['"-1.0"'] * 13 + ['"1"']
    bad_number = list(good)
    bad_number[1], bad_number[6] = '"2"', '"1,5"'
    bad_label = list(good)
    bad_label[1], bad_label[-1] = '"3"', '"yes"'
    exponent = list(good)
    exponent[1], exponent[5] = '"4"', '"2.5e-3"'
    df = spark.createDataFrame([tuple(good), tuple(bad_number), tuple(bad_label), tuple(exponent)], LABELED_PAGES)
    parsed, quarantined = pages.parse_pages(df)
    out = {r["id"]: r for r in parsed.collect()}
    assert sorted(out) == [1, 4]
    assert out[1]["features"][0] == 0.0 and out[1]["features"][1] == -1.0 and out[1]["label"] == 1.0
    assert out[4]["features"][1] == pytest.approx(0.0025)
    reasons = sorted(r["reason"] for r in quarantined.collect())
    assert reasons[0] == "bad_label" and reasons[1].startswith("bad_number:") and PAGE_FEATURES[2] in reasons[1]


def test_pixel_vectors_are_made_some_rows_at_a_time():
    image = {"data": bytes([7]), "height": 1, "width": 1, "nChannels": 1}
    batch = pa.RecordBatch.from_pylist([{"photo_id": i, "image": image} for i in range(1200)])
    made = list(faces._to_pixels(2)([batch]))
    assert [b.num_rows for b in made] == [500, 500, 200]
    assert [i for b in made for i in b.column("photo_id").to_pylist()] == list(range(1200))
    assert made[2].column("features").to_pylist()[-1] == [7.0] * 4


def test_triangular_factor_of_more_rows_than_are_held():
    x = np.random.default_rng(0).normal(size=(1300, 3))
    batch = pa.RecordBatch.from_arrays([pa.array(x.tolist())], ["features"])
    (made,) = decompose._factor("features", x.mean(axis=0))([batch])
    r = np.array(made.column("v").to_pylist())
    centred = x - x.mean(axis=0)
    assert r.shape == (3, 3) and np.allclose(r.T @ r, centred.T @ centred)
