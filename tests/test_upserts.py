"""Upserts keep what earlier batches brought, in any order of the batches."""

import datetime as dt

import pytest

from tessera.plans.ratings import catalog_latest_listing, ratings_latest_upsert
from tessera.sources.tables import FILM_CATALOG, FILM_RATINGS

T0 = dt.datetime(2024, 1, 1)


@pytest.fixture()
def batches(spark, scratch):
    """Two made-up folders with ratings and listings."""
    ratings = [[(1, 10, 3, 100, T0), (2, 10, 5, 50, T0)], [(1, 10, 4, 200, T0), (3, 11, 1, 70, T0), (3, 12, 9, 70, T0)]]
    listings = [[(10, "old", None, None, None, ["1"], T0)], [(10, "new", None, None, None, ["0"], T0 + dt.timedelta(1)), (11, None, None, None, None, [], T0)]]
    for i in range(2):
        spark.createDataFrame(ratings[i], FILM_RATINGS).write.parquet(f"{scratch}/{i}/film_ratings.parquet")
        spark.createDataFrame(listings[i], FILM_CATALOG).write.parquet(f"{scratch}/{i}/film_catalog.parquet")
    return scratch


@pytest.mark.parametrize("order", [(0, 1), (1, 0), (0, 1, 0, 1)])
def test_batches_merge_into_the_existing_tables(spark, batches, order):
    for i in order:
        ratings = ratings_latest_upsert(spark, f"{batches}/{i}", f"{batches}/ratings")
        listings = catalog_latest_listing(spark, f"{batches}/{i}", f"{batches}/catalog")
    assert {tuple(r) for r in ratings.collect()} == {(1, 10, 4.0, 200), (2, 10, 5.0, 50), (3, 11, 1.0, 70)}
    assert sorted((r["item_id"], r["title"]) for r in listings.collect()) == [(10, "new"), (11, None)]
