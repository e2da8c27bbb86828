"""Hourly bike-rental records: consistency rules for the load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]


def _outside(c: str, lo: int, hi: int) -> Column:
    return F.col(c).isNull() | (F.col(c) < lo) | (F.col(c) > hi)


def inconsistency(df: DataFrame) -> Column:
    """Reason a record is inconsistent, or null when it passes every rule."""
    w = F.col("weathersit")
    return (
        F.when(F.col("cnt").isNull() | (F.col("cnt") != F.col("casual") + F.col("registered")), F.lit("cnt_mismatch"))
        .when(_outside("season", 1, 4), F.lit("bad_season"))
        .when(_outside("mnth", 1, 12), F.lit("bad_month"))
        .when(_outside("hr", 0, 23), F.lit("bad_hour"))
        .when(_outside("weekday", 0, 6), F.lit("bad_weekday"))
        .when(w.isNotNull() & ((w < 1) | (w > 4)), F.lit("bad_weather"))
    )


def load_bike_hours(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): repeats collapse, inconsistent records are set aside."""
    distinct = raw.dropDuplicates()
    tagged = distinct.withColumn("reason", inconsistency(distinct))
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    return clean, tagged.filter(F.col("reason").isNotNull())
