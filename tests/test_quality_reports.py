"""Event days, text classification and ranking quality against plain Python."""

import math
import os
import unicodedata
from collections import Counter

import numpy as np
import pytest
from tessera.plans import bikes
from tessera.sources.pages import parse_pages
from tessera.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_event_days(spark, data_dir, scratch):
    bikes.bike_demand_regression(spark, data_dir, out_dir=scratch)
    weights = {r["feature"]: r["weight"] for r in spark.read.parquet(f"{scratch}/weights").collect()}
    days = {}
    for r in bikes.bike_hours_load(spark, data_dir).collect():
        expected = weights["intercept"] + sum(weights[c] * (r[c] or 0.0) for c in bikes.WEATHER)
        expected += sum(weights.get(f"{c}={r[c]}", 0.0) for c in bikes.bikes.CATEGORICAL)
        day = days.setdefault(r["dteday"], [0, 0, 0.0])
        day[0], day[1], day[2] = day[0] + 1, day[1] + r["cnt"], day[2] + expected
    spread = np.std([d[1] - d[2] for d in days.values()], ddof=1) if len(days) > 1 else 0
    got = {r["dteday"]: r for r in bikes.bike_event_days(spark, data_dir).collect()}
    assert got.keys() == days.keys()
    for day, (hours, rentals, expected) in days.items():
        r = got[day]
        assert (r["hours"], r["rentals"]) == (hours, rentals) and r["expected"] == pytest.approx(expected, rel=1e-6)
        if spread:
            z = (rentals - expected) / spread
            assert r["z"] == pytest.approx(z, abs=1e-6) and r["is_event"] == (abs(z) > 3)
        else:
            assert r["z"] is None and not r["is_event"]


def _words(text):
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text or "")
    return Counter(w.lower() for w in kept.split(" ") if w)


def _areas(scored):
    """ROC and PR area of (score, label) pairs, point by point."""
    p, n = sum(y for _, y in scored), sum(1 - y for _, y in scored)
    if not p or not n:
        return None, None
    roc = pr = tp = fp = 0.0
    last = None
    for s in sorted({s for s, _ in scored}, reverse=True):
        up, down = sum(y for t, y in scored if t == s), sum(1 - y for t, y in scored if t == s)
        precision = (tp + up) / (tp + up + fp + down)
        roc += down / n * (2 * tp + up) / p / 2
        pr += up / p * (precision + (precision if last is None else last)) / 2
        tp, fp, last = tp + up, fp + down, precision
    return roc, pr
