"""Vectors that tasks read from the shared folder in place of a join."""

import numpy as np
import pytest

from tessera.operators import factorization as fz


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[-1]


def test_predictions_join_user_vectors_alone(spark, capsys):
    factors = spark.createDataFrame([("user", 1, [1.0, 2.0]), ("user", 2, [0.5, -1.0]), ("item", 7, [3.0, 1.0]), ("item", 9, [2.0, 2.0])], "side string, id long, features array<double>")
    rows = [(1, 7, 4.0), (1, 7, 4.0), (1, 8, 1.0), (2, 9, None), (2, None, 2.0), (None, 9, 2.0), (3, 9, 5.0)]
    pairs = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    scored = fz.predict_pairs(factors, pairs, width=2)
    assert scored.columns == ["item_id", "user_id", "rating", "predicted"]
    assert sorted(map(tuple, scored.collect()), key=str) == [(7, 1, 4.0, 5.0), (7, 1, 4.0, 5.0), (9, 2, None, -1.0)]
    assert _plan(scored, capsys).count("Join") == 1


def test_users_are_folded_in_without_a_join(spark, capsys):
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 2.0])], "item_id long, features array<double>")
    rated = spark.createDataFrame([(5, 1, 4.0), (5, 2, 3.0), (5, 3, 1.0), (6, 3, 2.0), (5, None, 2.0)], "user_id long, item_id long, rating double")
    found = fz.fold_in_users(rated, items, 0.1)
    x = np.array([[1.0, 0.0], [1.0, 2.0]])
    (row,) = found.collect()
    assert row["user_id"] == 5 and row["features"] == pytest.approx(np.linalg.solve(x.T @ x + 0.2 * np.eye(2), x.T @ [4.0, 3.0]))
    assert "Join" not in _plan(found, capsys)
