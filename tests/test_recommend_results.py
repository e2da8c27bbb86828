"""What recommendation and clustering jobs make of fitted factors, against plain numpy."""

import os
from collections import Counter

import numpy as np
import pytest
from tessera.operators.coarse_index import approximate_neighbours
from tessera.plans import ratings, recommend
from tessera.sources.tables import read_table


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def vectors(table, side):
    rows = sorted(table.filter(f"side = '{side}'").select("id", "features").collect())
    return np.array([r["id"] for r in rows]), np.array([r["features"] for r in rows])


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    table = recommend.factors(spark, data_dir)
    return {side: dict(zip(*vectors(table, side), strict=True)) for side in ("user", "item")}


@pytest.fixture(scope="module")
def current(spark, data_dir):
    return ratings.current_ratings(spark, data_dir).select("user_id", "item_id", "rating").collect()


def test_factor_tables(spark, data_dir, current, scratch):
    table = recommend.als_factor_tables(spark, data_dir, scratch)
    user, item = (dict(zip(*vectors(table, side), strict=True)) for side in ("user", "item"))
    assert table.count() == len(user) + len(item) and user.keys() == {r["user_id"] for r in current} and item.keys() == {r["item_id"] for r in current}
    stars = np.array([r["rating"] for r in current])
    errors = stars - [user[r["user_id"]] @ item[r["item_id"]] for r in current]
    assert np.sqrt((errors**2).mean()) < stars.std()
    assert spark.read.parquet(f"{scratch}/item_factors").count() == len(item)


def test_report(spark, data_dir, fitted, current):
    user = Counter(r["user_id"] for r in current).most_common(1)[0][0]
    rows = recommend.user_recommendation_report(spark, data_dir, user=user, item=50).collect()
    part = lambda name: [(r["item_id"], r["rating"]) for r in sorted((r for r in rows if r["section"] == name), key=lambda r: r["rank"])]
    own = sorted(((r["item_id"], r["rating"]) for r in current if r["user_id"] == user), key=lambda r: (-r[1], r[0]))
    assert part("top_rated") == own[:10]
    scores = sorted(((i, fitted["user"][user] @ v) for i, v in fitted["item"].items()), key=lambda r: (-r[1], r[0]))
    assert np.allclose(part("recommended"), scores[:10]) and np.allclose(part("predicted"), [(50, dict(scores)[50])])
    titles = {r["item_id"]: r["title"] for r in ratings.title_dictionary(spark, data_dir).collect()}
    assert all(r["title"] == titles.get(r["item_id"]) for r in rows)


def test_missing_ratings_and_neighbours(spark, data_dir, fitted):
    missing = {(r["user_id"], r["item_id"]) for r in read_table(spark, data_dir, "film_ratings").filter("rating is null").collect()}
    got = {(r["user_id"], r["item_id"]): r["predicted"] for r in recommend.predict_missing_ratings(spark, data_dir).collect()}
    want = {(u, i): fitted["user"][u] @ fitted["item"][i] for u, i in missing if u in fitted["user"] and i in fitted["item"]}
    assert want and got == pytest.approx(want)
    ids = np.array(sorted(i for i, v in fitted["item"].items() if v.any()))
    unit = np.array([fitted["item"][i] / np.linalg.norm(fitted["item"][i]) for i in ids])
    rows = recommend.approx_similar_items_all(spark, data_dir).collect()
    place = {i: n for n, i in enumerate(ids)}
    best = np.sort(np.where(np.eye(len(ids), dtype=bool), -2, unit @ unit.T), axis=1)[:, ::-1]
    assert len(rows) == 10 * len(ids)
    assert all(r["item_id"] != r["neighbor_id"] and r["similarity"] == pytest.approx(best[place[r["item_id"]], r["rank"] - 1]) for r in rows)


def test_regularization_sweeps(spark, data_dir, current):
    rows = recommend.als_regularization_sweep(spark, data_dir).collect()
    for row in rows:
        table = recommend.factors(spark, data_dir, row["reg"])
        user, item = (dict(zip(*vectors(table, side), strict=True)) for side in ("user", "item"))
        mse = np.mean([(r["rating"] - user[r["user_id"]] @ item[r["item_id"]]) ** 2 for r in current])
        assert (row["n"], row["mse"], row["rmse"]) == pytest.approx((len(current), mse, mse**0.5))
    assert [r["best"] for r in rows] == [r["mse"] == min(x["mse"] for x in rows) for r in rows]
    sets = recommend.user_holdout(spark, data_dir).filter("holdout = 'a'").collect()
    users, items = ({r[c] for r in sets if r["split"] == "base"} for c in ("user_id", "item_id"))
    known = sum(r["split"] == "test" and r["user_id"] in users and r["item_id"] in items for r in sets)
    held_out = recommend.als_user_holdout_rmse(spark, data_dir).collect()
    assert {r["scored_rows"] for r in held_out} == {known} and all(0.5 < r["rmse_test"] < 3 for r in held_out)
    assert [r["best"] for r in held_out] == [r["rmse_test"] == min(x["rmse_test"] for x in held_out) for r in held_out]


def test_coarse_index(spark):
    """Made-up vectors: one large group, a third of them equal, and many small groups."""
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((40, 16))
    x = np.concatenate([np.tile(centres[0], (500, 1)), centres[rng.choice(40, 1000, p=[0.4, *[0.6 / 39] * 39])] + 0.3 * rng.standard_normal((1000, 16)), np.zeros((3, 16))])
    n, unit = 1500, x[:1500] / np.linalg.norm(x[:1500], axis=1)[:, None]
    cosine = np.where(np.eye(n, dtype=bool), -2, unit @ unit.T)
    rows = approximate_neighbours(spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "id long, features array<double>")).collect()
    hits, compared = 0, {}
    for r in rows:
        assert r["score"] == pytest.approx(cosine[r["probe_id"], r["cand_id"]])
        hits += (cosine[r["probe_id"]] > r["score"] + 1e-9).sum() <= 9
        compared[r["probe_id"]] = r["compared"]
    assert len({(r["probe_id"], r["cand_id"]) for r in rows}) == len(rows) and hits >= 0.9 * 10 * n
    assert sum(compared.values()) <= 20 * n**1.5 and max(compared.values()) < n
    assert {r["probe_id"] for r in rows} == set(range(n))


def test_fold_errors(spark, data_dir):
    rows = recommend.als_kfold_rmse(spark, data_dir).collect()
    assert [r["fold"] for r in rows] == [1, 2, 3, 4, 5] and all(r["rmse_train"] < r["rmse_test"] for r in rows)
    assert len({r["train_rows"] + r["test_rows"] for r in rows}) == 1 and all(r["scored_rows"] <= r["test_rows"] for r in rows)
