"""Image files: folders of photos that this library writes, and archives of ordinary files.

In a folder written here a file is named for its photo and a folder for its subject, as hexadecimal
text, so that any name comes back exactly, on any file system.  An archive may hold any
files under any names; what a file is shows in its bytes alone.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ship_package

_NAME = r"/person-([0-9A-F]*)/([0-9]+)\.png$"
#: PNG colour type for each number of channels.
_COLOUR = {1: 0, 3: 2, 4: 6}


def png(data: bytes, height: int, width: int, channels: int) -> bytes:
    """PNG file of 8-bit pixels stored as gray, B G R or B G R A."""
    pixels = np.frombuffer(data, np.uint8).reshape(height, width, channels)
    pixels = pixels[:, :, {1: [0], 3: [2, 1, 0], 4: [2, 1, 0, 3]}[channels]].reshape(height, -1)
    rows = np.concatenate([np.zeros((height, 1), np.uint8), pixels], axis=1)

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    header = struct.pack(">IIBBBBB", width, height, 8, _COLOUR[channels], 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(rows.tobytes())) + chunk(b"IEND", b"")


def write_image_files(photos: DataFrame, valid, path: str) -> None:
    """Write each photo as a PNG file; photos that are not ``valid`` give files without an image.

    Tasks write to the shared folder themselves; one that is run again writes the same files.
    """
    ship_package(photos.sparkSession)

    def write(batches):
        store, root = fs.FileSystem.from_uri(path)
        for batch in batches:
            for row in batch.to_pylist():
                folder = f"{root}/person-{row['person']}"
                store.create_dir(folder, recursive=True)
                with store.open_output_stream(f"{folder}/{row['photo_id']}.png") as out:
                    out.write(png(row["data"], row["height"], row["width"], row["nChannels"]) if row["valid"] else b"no image")
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["files"])

    rows = photos.select("photo_id", F.hex(F.encode("subject", "UTF-8")).alias("person"), valid.alias("valid"), "image.height", "image.width", "image.nChannels", "image.data")
    rows.mapInArrow(write, "files long").agg(F.sum("files")).collect()


def read_image_files(spark: SparkSession, path: str) -> DataFrame:
    """photo_id, subject and image of every file; a file that does not decode has a size of -1."""
    files = spark.read.format("image").option("recursiveFileLookup", "true").option("dropInvalid", "false").load(path)
    origin = F.col("image.origin")
    return files.select(
        F.regexp_extract(origin, _NAME, 2).cast("long").alias("photo_id"),
        F.decode(F.unhex(F.regexp_extract(origin, _NAME, 1)), "UTF-8").alias("subject"),
        "image",
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """file_id (a hash of the path), path below ``path`` and content of every file in a folder tree.

    Spark's own readers pass over names that begin with a dot or an underscore; here every file counts.
    """
    ship_package(spark)
    store, root = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
    found = store.get_file_info(fs.FileSelector(root, recursive=True))
    names = [(f.path[len(root.rstrip("/")) + 1 :],) for f in found if f.type == fs.FileType.File]

    def read(batches):
        store, root = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
        for batch in batches:
            for low in range(0, batch.num_rows, 64):
                own = batch.slice(low, 64).column(0)
                content = [store.open_input_stream(f"{root.rstrip('/')}/{name}").read() for name in own.to_pylist()]
                yield pa.RecordBatch.from_arrays([own, pa.array(content, pa.binary())], ["path", "content"])

    files = spark.createDataFrame(names, "path string").repartition(max(1, len(names) // 1000 + 1), "path")
    return files.mapInArrow(read, "path string, content binary").select(F.xxhash64("path").alias("file_id"), "path", "content")


def is_complete_image(content: Column) -> Column:
    """Whether the bytes begin and end like a JPEG, PNG or BMP file."""
    size = F.conv(F.concat(*(F.hex(F.substring(content, i, 1)) for i in (6, 5, 4, 3))), 16, 10).cast("long")
    starts = lambda text: F.hex(F.substring(content, 1, len(text) // 2)) == text
    ends = lambda text: F.hex(F.substring(content, -(len(text) // 2), len(text) // 2)) == text
    jpeg, png, bmp = starts("FFD8FF") & ends("FFD9"), starts("89504E470D0A1A0A") & ends("49454E44AE426082"), starts("424D") & (size == F.octet_length(content))
    return F.coalesce(jpeg | png | bmp, F.lit(False))


def decode_files(files: DataFrame, path: str) -> DataFrame:
    """``files`` (file_id, path, content) with their decoded ``image`` in place of the content; null if there is none.

    Spark decodes image files only where they lie, so tasks copy the complete ones to ``path`` under plain names.
    """
    ship_package(files.sparkSession)

    def write(batches):
        store, root = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
        for batch in batches:
            for number, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                folder = f"{root}/{number % 997}"
                store.create_dir(folder, recursive=True)
                with store.open_output_stream(f"{folder}/{number}") as out:
                    out.write(content)
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["files"])

    whole = files.filter(is_complete_image(F.col("content"))).select("file_id", "content")
    copied = whole.mapInArrow(write, "files long").agg(F.sum("files")).first()[0]
    names = files.select("file_id", "path")
    if not copied:
        return names.withColumn("image", F.lit(None).cast("struct<origin: string, height: int, width: int, nChannels: int, mode: int, data: binary>"))
    decoded = files.sparkSession.read.format("image").option("recursiveFileLookup", "true").option("dropInvalid", "true").load(path)
    return names.join(decoded.select(F.regexp_extract("image.origin", "/(-?[0-9]+)$", 1).cast("long").alias("file_id"), "image"), "file_id", "left")
