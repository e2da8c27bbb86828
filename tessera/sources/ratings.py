"""Rating events: validation, quarantine and exact-repeat removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = ["user_id", "item_id", "rating", "rated_ts", "received_at"]


def rating_problem(rating="rating"):
    """Reason a rating is invalid, or null when it is a star value 1 to 5."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.when(r.isNull(), F.lit("null_rating")).when((r < 1) | (r > 5), F.lit("out_of_range"))


def quarantined_ratings(raw: DataFrame) -> DataFrame:
    """Invalid raw rows, unchanged, with a ``reason`` column."""
    return raw.withColumn("reason", rating_problem()).filter(F.col("reason").isNotNull())


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Valid raw rows with the rating as a double."""
    return raw.filter(F.col("rating").between(1, 5)).withColumn("rating", F.col("rating").cast("double"))


def clean_events(raw: DataFrame) -> DataFrame:
    """One row per distinct valid event (exact repeat deliveries count once).

    Resent events and re-ratings differ in some column and are all kept.
    The distinct is a hash aggregate with map-side partial aggregation, so
    repeats collapse before the shuffle.
    """
    return valid_ratings(raw).select(*EVENT_COLUMNS).dropDuplicates(EVENT_COLUMNS)


def latest_by_pair(events: DataFrame) -> DataFrame:
    """Reduce events to the current rating of each (user_id, item_id).

    The winner has the greatest rated_ts, then the greatest received_at, then
    the greater rating; comparing one struct orders by exactly those fields.
    The reduction is associative, commutative and idempotent, so it can be
    applied to batches in any order, or to the same batch twice.
    """
    best = F.max(F.struct("rated_ts", "received_at", "rating")).alias("best")
    return events.groupBy("user_id", "item_id").agg(best).select(
        "user_id",
        "item_id",
        F.col("best.rating").alias("rating"),
        F.col("best.rated_ts").alias("rated_ts"),
        F.col("best.received_at").alias("received_at"),
    )


def upsert_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of clean events into a current-ratings table."""
    cols = ["user_id", "item_id", "rating", "rated_ts", "received_at"]
    return latest_by_pair(current.select(*cols).unionByName(batch.select(*cols)))
