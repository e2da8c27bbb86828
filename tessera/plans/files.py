"""Jobs that write tables as text or image files and load them from the files alone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import decompose
from tessera.operators.ordering import positions
from tessera.plans.recommend import rating_kfold_files
from tessera.session import job_dir, materialize
from tessera.sources import bikes, catalog, faces, images, pages, text
from tessera.sources.tables import BIKE_HOURS, LABELED_PAGES, read_table

BIKE_VALUES = ["yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit", "temp", "atemp", "hum", "windspeed", "casual", "registered", "cnt"]


def load_catalog_files(spark: SparkSession, listings_path: str, genres_path: str) -> DataFrame:
    """Title and genre names of each film in pipe-separated files."""
    return catalog.decode_genres(text.read_listings(spark, listings_path), text.read_genres(spark, genres_path))


def catalog_files_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write film listings, oldest revision first, and the genre dictionary as text; load both files."""
    out_dir = out_dir or job_dir(spark, "catalog_files")
    revisions = read_table(spark, data_dir, "film_catalog")
    ordered = revisions.repartitionByRange("updated_at", "item_id").sortWithinPartitions("updated_at", "item_id")
    text.write_lines(ordered.select("item_id", "title", "release_date", "video_release_date", "url", "genre_flags"), "|", f"{out_dir}/listings")
    text.write_lines(read_table(spark, data_dir, "genre_names").select("name", "idx"), "|", f"{out_dir}/genres")
    return load_catalog_files(spark, f"{out_dir}/listings", f"{out_dir}/genres")


def rating_files_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rating files of the five folds and load them into one table; broken lines go to quarantine."""
    out_dir = out_dir or job_dir(spark, "rating_files")
    rating_kfold_files(spark, data_dir, f"{out_dir}/folds")
    ratings, broken = text.read_rating_files(spark, f"{out_dir}/folds")
    broken.write.parquet(f"{out_dir}/quarantine")
    return ratings


def load_record_files(spark: SparkSession, pages_path: str, bikes_path: str, quarantine_path: str) -> DataFrame:
    """Page records and bike hours in one form: source, id, category and numbers."""
    page_rows, page_lines = text.read_records(spark, pages_path, LABELED_PAGES, "\t")
    parsed, bad_pages = pages.parse_pages(page_rows)
    bike_rows, bike_lines = text.read_records(spark, bikes_path, BIKE_HOURS, ",")
    reason = bikes.inconsistency(bike_rows)
    bad_bikes = bike_rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    broken = page_lines.unionByName(bike_lines).withColumn("reason", F.lit("bad_line"))
    for bad, columns in ((bad_pages, LABELED_PAGES.names), (bad_bikes, BIKE_HOURS.names)):
        broken = broken.unionByName(bad.select("file", F.to_json(F.struct(*columns)).alias("value"), "reason"))
    broken.write.parquet(quarantine_path)
    hours, _ = bikes.load_bike_hours(bike_rows.drop("file"))
    return parsed.select(F.lit("pages").alias("source"), "id", "category", F.concat("features", F.array("label")).alias("values")).unionByName(
        hours.select(F.lit("bikes").alias("source"), F.col("instant").alias("id"), F.col("season").cast("string").alias("category"), F.array(*[F.col(c).cast("double") for c in BIKE_VALUES]).alias("values"))
    )


def record_files_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write labeled pages as tab-separated and bike hours as comma-separated text; load both files."""
    out_dir = out_dir or job_dir(spark, "record_files")
    text.write_lines(read_table(spark, data_dir, "labeled_pages").select(*LABELED_PAGES.names), "\t", f"{out_dir}/pages")
    text.write_lines(read_table(spark, data_dir, "bike_hours").select(*BIKE_HOURS.names), ",", f"{out_dir}/bikes")
    return load_record_files(spark, f"{out_dir}/pages", f"{out_dir}/bikes", f"{out_dir}/quarantine")


def image_folder_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write photos as a tree of PNG files and load pixel vectors from it; files without an image go to quarantine."""
    out_dir = out_dir or job_dir(spark, "image_folder")
    images.write_image_files(read_table(spark, data_dir, "face_photos"), faces.valid_photo(), f"{out_dir}/photos")
    valid, bad = faces.split_photos(images.read_image_files(spark, f"{out_dir}/photos"))
    bad.write.parquet(f"{out_dir}/quarantine")
    return faces.pixel_vectors(valid.select("*", "image.height", "image.width"), keep=("photo_id", "subject", "height", "width"))


def load_photos(files: DataFrame, out_dir: str) -> DataFrame:
    """50 x 50 gray pixel vectors of the images among ``files`` (file_id, path, content), with size and subject.

    The subject is the first folder of the path, empty if there is none.  Files that are no complete image go to quarantine.
    """
    photos = materialize(images.decode_files(files, f"{out_dir}/images").withColumn("subject", F.when(F.contains("path", F.lit("/")), F.substring_index("path", "/", 1)).otherwise("")))
    valid = faces.valid_photo()
    photos.filter(~valid).select("file_id", "path").write.parquet(f"{out_dir}/quarantine")
    sized = photos.filter(valid).select("*", "image.height", "image.width")
    return faces.pixel_vectors(sized, keep=("file_id", "path", "subject", "height", "width"))


def load_photo_folder(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """The same for all files in a folder tree."""
    return load_photos(images.read_files(spark, path), out_dir)


def photo_archive_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pixel vectors of a photo archive that is kept as a table of files."""
    return load_photos(read_table(spark, data_dir, "photo_files"), out_dir or job_dir(spark, "photo_archive"))


def photo_archive_outliers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Photos ranked by how badly the ten components of the archive rebuild them, in gray levels.

    Also writes the mean image, the components and the projection of every photo.
    """
    out_dir = out_dir or job_dir(spark, "photo_outliers")
    photos = materialize(photo_archive_load(spark, data_dir, out_dir))
    found = decompose.exact_decomposition(photos, 10)
    spark.createDataFrame([(i, float(m)) for i, m in enumerate(found.mean)], "pixel int, mean double").write.parquet(f"{out_dir}/mean")
    cells = [(i, j, float(v)) for (i, j), v in np.ndenumerate(found.components)]
    spark.createDataFrame(cells, "pixel int, component int, value double").write.parquet(f"{out_dir}/components")
    decompose.project(photos, found.mean, found.components, id_col="file_id").write.parquet(f"{out_dir}/projections")
    errors = decompose.rebuilding_error(photos.select("file_id", "subject", "features"), found.mean, found.components)
    ranked = positions(errors, [F.desc("error"), "file_id"], name="rank")
    return ranked.select("file_id", "subject", "error", F.col("rank").cast("long"))
