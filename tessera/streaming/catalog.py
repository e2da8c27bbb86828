"""Catalog stream: keep the current listing per film from listing revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import job_dir
from tessera.sources.catalog import LISTING_COLUMNS, latest_listing
from tessera.sources.tables import FILM_CATALOG, table_path
from tessera.streaming.common import file_stream, latest_batch_folder, run_available, use_rocksdb_state


def _upsert_into(out_dir: str):
    def upsert(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        prev = latest_batch_folder(spark, f"{out_dir}/current", before=batch_id)
        merged = updates.select(*LISTING_COLUMNS)
        if prev is not None:
            merged = spark.read.parquet(f"{out_dir}/current/batch={prev}").select(*LISTING_COLUMNS).unionByName(merged)
        latest_listing(merged).write.mode("overwrite").parquet(f"{out_dir}/current/batch={batch_id}")

    return upsert


def update_catalog(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Upsert newly arrived listing revisions into the current catalog table.

    A streaming aggregate keeps the newest revision per film in state and
    emits only films whose listing changed; each micro-batch merges those into
    a new version of the current table keyed by its batch id.  Older or
    repeated revisions change nothing, and a re-run batch rewrites only its
    own version.
    """
    use_rocksdb_state(spark)
    revisions = file_stream(spark, source, FILM_CATALOG, max_files_per_trigger)
    rest = [c for c in LISTING_COLUMNS if c not in ("item_id", "updated_at")]
    newest = revisions.groupBy("item_id").agg(F.max(F.struct("updated_at", *rest)).alias("best"))
    changed = newest.select("item_id", *[F.col(f"best.{c}").alias(c) for c in rest], F.col("best.updated_at").alias("updated_at"))
    run_available(
        changed.writeStream.outputMode("update")
        .foreachBatch(_upsert_into(out_dir))
        .option("checkpointLocation", f"{out_dir}/_checkpoints/catalog")
    )


def read_current_catalog(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = latest_batch_folder(spark, f"{out_dir}/current")
    if latest is None:
        return spark.createDataFrame([], FILM_CATALOG)
    return spark.read.parquet(f"{out_dir}/current/batch={latest}").select(*LISTING_COLUMNS)


def catalog_stream_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the catalog table into the current-listing table; return it."""
    out_dir = out_dir or job_dir(spark, "catalog_stream_upsert")
    update_catalog(spark, table_path(data_dir, "film_catalog"), out_dir)
    return read_current_catalog(spark, out_dir)
