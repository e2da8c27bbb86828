"""Face photos: validity rules and the 50 x 50 grayscale pixel transform."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import ship_package

SIDE = 50
#: Images whose pixel vectors a task holds at a time.
TURNED = 500


def valid_photo() -> F.Column:
    """Positive size, 1, 3 or 4 channels, and exactly height x width x channels bytes."""
    img = F.col("image")
    return F.coalesce(
        (img.height > 0)
        & (img.width > 0)
        & img.nChannels.isin(1, 3, 4)
        & (F.octet_length(img.data) == img.height * img.width * img.nChannels),
        F.lit(False),
    )


def split_photos(photos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid photos, quarantined photos with their origin and a reason)."""
    ok = valid_photo()
    valid = photos.filter(ok)
    bad = photos.filter(~ok).select("photo_id", "subject", F.col("image.origin").alias("origin"), F.lit("undecodable").alias("reason"))
    return valid, bad


def photo_listing(valid: DataFrame) -> DataFrame:
    """photo_id, subject, path (origin without 'file:'), height, width, channels."""
    return valid.select(
        "photo_id",
        "subject",
        F.regexp_replace(F.col("image.origin"), "^file:", "").alias("path"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("channels"),
    )


def gray_resized(data: bytes, height: int, width: int, channels: int, side: int = SIDE) -> np.ndarray:
    """Nearest-neighbour resize to side x side of the 8-bit gray image.

    Colour pixels are stored B, G, R (, alpha): gray = (77 R + 150 G + 29 B + 128) >> 8.
    Target (r, c) samples source row floor((r + 0.5) H / side), column floor((c + 0.5) W / side).
    """
    px = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    rows = ((2 * np.arange(side) + 1) * height) // (2 * side)
    cols = ((2 * np.arange(side) + 1) * width) // (2 * side)
    sub = px[rows][:, cols].astype(np.int64)
    if channels == 1:
        gray = sub[:, :, 0]
    else:
        gray = (77 * sub[:, :, 2] + 150 * sub[:, :, 1] + 29 * sub[:, :, 0] + 128) >> 8
    return gray.reshape(-1).astype(np.float64)


def _to_pixels(side: int):
    def run(batches):
        # Vectors take far more room than small images, so only some rows are turned at a time.
        for b in (b.slice(low, TURNED) for b in batches for low in range(0, max(1, b.num_rows), TURNED)):
            img = b.column("image")
            data = img.field("data").to_pylist()
            h = img.field("height").to_pylist()
            w = img.field("width").to_pylist()
            c = img.field("nChannels").to_pylist()
            vecs = [gray_resized(d, hh, ww, cc, side) for d, hh, ww, cc in zip(data, h, w, c)]
            flat = pa.array(np.concatenate(vecs) if vecs else np.zeros(0), type=pa.float64())
            offsets = pa.array(np.arange(len(vecs) + 1, dtype=np.int32) * side * side)
            kept = b.drop_columns(["image"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.ListArray.from_arrays(offsets, flat)], names=[*kept.schema.names, "features"])

    return run


def pixel_vectors(valid: DataFrame, side: int = SIDE, keep: Sequence[str] = ("photo_id", "subject")) -> DataFrame:
    """The ``keep`` columns and features: side*side gray values as doubles, row-major."""
    ship_package(valid.sparkSession)
    schema = T.StructType([*valid.select(*keep).schema.fields, T.StructField("features", T.ArrayType(T.DoubleType()))])
    return valid.select(*keep, "image").mapInArrow(_to_pixels(side), schema)
