"""Rating ingestion, current ratings and catalog jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import job_dir, reuse
from tessera.sources import catalog as cat
from tessera.sources import ratings as rt
from tessera.sources.tables import read_table
from tessera.streaming.common import latest_batch_folder, path_exists

#: Ratings whose sums by user and genre one task holds.
RATINGS_PER_TASK = 250_000


def _merge_into(table_dir: str, rows: DataFrame, reduce) -> DataFrame:
    """Merge rows into the newest version of a table and write the result as its next version.

    Versions are folders ``batch=N``; one that was not written to its end is passed over.
    A table has one writer at a time.
    """
    spark = rows.sparkSession
    latest = latest_batch_folder(spark, table_dir)
    if latest is not None:
        rows = spark.read.parquet(f"{table_dir}/batch={latest}").select(*rows.columns).unionByName(rows)
    version = 0 if latest is None else latest + 1
    while path_exists(spark, f"{table_dir}/batch={version}"):
        version += 1
    reduce(rows).write.parquet(f"{table_dir}/batch={version}")
    return spark.read.parquet(f"{table_dir}/batch={version}")


def ratings_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw rating feed and write the event and quarantine tables.

    Invalid ratings are written to ``quarantine`` with a reason, exact repeat
    deliveries are dropped, and the clean events are written to ``events``.
    Writing with mode overwrite makes a rerun produce the same tables.
    """
    out_dir = out_dir or job_dir(spark, "ratings_ingest")
    raw = read_table(spark, data_dir, "film_ratings")
    rt.quarantined_ratings(raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    rt.clean_events(raw).write.mode("overwrite").parquet(f"{out_dir}/events")
    return spark.read.parquet(f"{out_dir}/events").select(*rt.EVENT_COLUMNS)


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per (user, film), with received_at kept for later merges.

    Written once per application; every rating-model job starts here.  Repeat deliveries don't change the latest rating, so
    they needn't be dropped first.
    """

    def build():
        raw = read_table(spark, data_dir, "film_ratings")
        return rt.latest_by_pair(rt.valid_ratings(raw))

    return reuse(spark, ("current_ratings", data_dir), build)


def ratings_latest_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the clean events into the current-ratings table in ``out_dir``, and return it.

    Events may arrive in any batches and order, and more than once.
    """
    events = rt.clean_events(read_table(spark, data_dir, "film_ratings"))
    current = _merge_into(out_dir or job_dir(spark, "ratings_current"), events, rt.latest_by_pair)
    return current.select("user_id", "item_id", "rating", "rated_ts")


def ratings_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows whose user or film is missing from the user and catalog tables.

    Rows are first counted per (user, film) with a map-side partial aggregate,
    so the anti-joins see one row per pair instead of one per event.
    """
    pairs = read_table(spark, data_dir, "film_ratings").groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    users = read_table(spark, data_dir, "film_viewers").select("user_id").distinct()
    items = read_table(spark, data_dir, "film_catalog").select("item_id").distinct()
    unknown_user = pairs.join(users, "user_id", "left_anti").withColumn("reason", F.lit("unknown_user"))
    unknown_item = pairs.join(items, "item_id", "left_anti").withColumn("reason", F.lit("unknown_item"))
    cols = ["reason", "user_id", "item_id", "n"]
    return unknown_user.select(*cols).unionByName(unknown_item.select(*cols))


def rating_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and density of the current rating matrix."""
    cur = current_ratings(spark, data_dir)
    agg = cur.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
        F.avg("rating").alias("mean_rating"),
    )
    return agg.select(
        "ratings",
        "users",
        "items",
        F.try_divide(F.col("ratings").cast("double"), F.col("users").cast("double") * F.col("items")).alias("density"),
        "mean_rating",
    )


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listing per film."""
    return cat.latest_listing(read_table(spark, data_dir, "film_catalog"))


def catalog_latest_listing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge listing revisions into the current catalog table in ``out_dir``, and return it."""
    revisions = read_table(spark, data_dir, "film_catalog").select(*cat.LISTING_COLUMNS)
    return _merge_into(out_dir or job_dir(spark, "catalog_current"), revisions, cat.latest_listing).select(*cat.LISTING_COLUMNS)


def title_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film id to title, from current listings."""
    return cat.title_dictionary(current_listings(spark, data_dir))


def genre_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre dictionary without blank entries."""
    return cat.genre_dictionary(read_table(spark, data_dir, "genre_names"))


def item_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre names of each current listing."""
    return cat.decode_genres(current_listings(spark, data_dir), genre_dictionary(spark, data_dir))


def genre_taste_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, raters and mean rating of each genre by viewers of each occupation.

    Ratings are first summed for each user and genre, so that users are counted without a distinct.  Users are dealt to
    tasks by the number of ratings, so that the sums that a task holds don't grow with the table.
    """
    current = current_ratings(spark, data_dir).select("user_id", "item_id", "rating")
    tasks = current.count() // RATINGS_PER_TASK + 1
    genres = item_genres(spark, data_dir).select("item_id", F.explode("genres").alias("genre"))
    rated = current.join(genres.hint("shuffle_hash"), "item_id").select("user_id", "genre", "rating").repartition(tasks, "user_id")
    by_user = rated.groupBy("user_id", "genre").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    viewers = read_table(spark, data_dir, "film_viewers").select("user_id", F.lower(F.trim("occupation")).alias("occupation"))
    sums = by_user.join(viewers, "user_id").groupBy("occupation", "genre")
    return sums.agg(F.sum("n").alias("ratings"), F.count("*").alias("users"), (F.sum("total") / F.sum("n")).alias("mean_rating"))
