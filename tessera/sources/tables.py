"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (instead of inferring one) keeps column types
stable across files and lets Parquet push filters and prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.session import table_path

FILM_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_ts", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FILM_CATALOG = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("video_release_date", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("genre_flags", T.ArrayType(T.StringType())),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

GENRE_NAMES = T.StructType([T.StructField("name", T.StringType()), T.StructField("idx", T.IntegerType())])

FILM_VIEWERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("zip", T.StringType()),
    ]
)

# The fourteen numeric page fields, in file order.
PAGE_FEATURES = [
    "category_score",
    "avg_link_size",
    "common_link_ratio",
    "compression_ratio",
    "embed_ratio",
    "frame_tag_ratio",
    "html_ratio",
    "image_ratio",
    "is_news",
    "link_word_score",
    "markup_free_chars",
    "link_count",
    "url_word_count",
    "spelling_error_ratio",
]

LABELED_PAGES = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["url", "urlid", "boilerplate", "category", *PAGE_FEATURES, "label"]]
)

BIKE_HOURS = T.StructType(
    [
        T.StructField("instant", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("dteday", T.DateType()),
        *[T.StructField(c, T.IntegerType()) for c in ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]],
        *[T.StructField(c, T.DoubleType()) for c in ["temp", "atemp", "hum", "windspeed"]],
        *[T.StructField(c, T.IntegerType()) for c in ["casual", "registered", "cnt"]],
    ]
)

IMAGE = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("nChannels", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)

FACE_PHOTOS = T.StructType(
    [
        T.StructField("photo_id", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("image", IMAGE),
    ]
)

PHOTO_FILES = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("path", T.StringType()), T.StructField("content", T.BinaryType())])

FILM_FACTORS = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("features", T.ArrayType(T.DoubleType()))])

SCHEMAS = {
    "film_ratings": FILM_RATINGS,
    "film_catalog": FILM_CATALOG,
    "genre_names": GENRE_NAMES,
    "film_viewers": FILM_VIEWERS,
    "labeled_pages": LABELED_PAGES,
    "bike_hours": BIKE_HOURS,
    "face_photos": FACE_PHOTOS,
    "photo_files": PHOTO_FILES,
    "film_factors": FILM_FACTORS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
