"""Loading archives of ordinary image files."""

import os

import numpy as np
import pytest

from tessera.plans import files
from tessera.sources.faces import gray_resized
from tessera.sources.images import png


def bmp(pixels):
    """An uncompressed BMP file of (height, width, 3) pixels in B, G, R order."""
    height, width, _ = pixels.shape
    rows = b"".join(row.tobytes() + bytes(-3 * width % 4) for row in pixels[::-1])
    number = lambda n, size=4: int(n).to_bytes(size, "little")
    return b"BM" + number(54 + len(rows)) + bytes(4) + number(54) + number(40) + number(width) + number(height) + number(1, 2) + number(24, 2) + bytes(24) + rows


def test_any_folder_tree(spark, scratch):
    """Names are made up to be awkward; some files are cut or hold no image."""
    rng = np.random.default_rng(4)
    photo = lambda h, w, c=3: rng.integers(0, 256, (h, w, c), dtype=np.uint8)
    a, b, c = photo(40, 55), photo(61, 50, 4), photo(50, 50)
    tree = {
        "Ann_Lee/Ann_Lee_0001.png": (png(a.tobytes(), 40, 55, 3), a),
        "Ann_Lee/more/_copy #1 50%.JPG": (png(a.tobytes(), 40, 55, 3), a),
        "Ünal Ö./.hidden": (png(b.tobytes(), 61, 50, 4), b),
        "top.jpeg": (bmp(c), c),
        "Ann_Lee/cut.png": (png(a.tobytes(), 40, 55, 3)[:-9], None),
        "Ann_Lee/cut.bmp": (bmp(c)[:-1], None),
        "notes.txt": (b"no image", None),
        "empty": (b"", None),
    }
    for name, (content, _) in tree.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "wb") as out:
            out.write(content)
    got = {r["path"]: r for r in files.load_photo_folder(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert got.keys() == {name for name, (_, pixels) in tree.items() if pixels is not None}
    for name, row in got.items():
        pixels = tree[name][1]
        assert (row["height"], row["width"]) == pixels.shape[:2] and row["subject"] == (name.split("/")[0] if "/" in name else "")
        assert row["features"] == gray_resized(pixels.tobytes(), *pixels.shape).tolist()
    bad = {r["path"] for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert bad == tree.keys() - got.keys() and len({r["file_id"] for r in got.values()}) == 4


def test_outliers(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    photos = sorted(files.photo_archive_load(spark, data_dir, f"{scratch}/load").collect())
    total = spark.read.parquet(os.path.join(data_dir, "photo_files.parquet")).count()
    assert 0.9 * total < len(photos) < total
    assert spark.read.parquet(f"{scratch}/load/quarantine").count() == total - len(photos)
    x = np.array([r["features"] for r in photos])
    z = x - x.mean(axis=0)
    v = np.linalg.svd(z, full_matrices=False)[2][:10]
    error = dict(zip((r["file_id"] for r in photos), np.sqrt(((z - z @ v.T @ v) ** 2).mean(axis=1)), strict=True))
    rows = sorted(files.photo_archive_outliers(spark, data_dir, f"{scratch}/outliers").collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(photos) + 1)) and {r["file_id"]: r["error"] for r in rows} == pytest.approx(error)
    assert [r["error"] for r in rows] == sorted((r["error"] for r in rows), reverse=True)
