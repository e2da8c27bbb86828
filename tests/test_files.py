"""Tables written as text and image files come back from the files alone."""

import os

import pytest
from compare import assert_same_rows, duck_rows

from tessera.plans import bikes, faces, files, pages, ratings, recommend
from tessera.plans.sql import expected_sql
from tessera.sources import images, text

FOLDERS = ["sf0.001", "odd"]


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_files(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    _, expected = duck_rows(expected_sql()["item_genres"], data_dir)
    assert_same_rows(_rows(files.catalog_files_load(spark, data_dir)), [(i, t or "", g) for i, t, g in expected])


@pytest.mark.parametrize("folder", FOLDERS)
def test_rating_files(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    loaded = files.rating_files_load(spark, data_dir)
    expected = recommend.fold_sets(spark, data_dir).select("fold", "split", "user_id", "item_id", "rating")
    assert sorted(_rows(loaded)) == sorted(_rows(expected))


@pytest.mark.parametrize("folder", FOLDERS)
def test_record_files(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    loaded = _rows(files.record_files_load(spark, data_dir))
    parsed = [("pages", r["id"], r["category"], [*r["features"], r["label"]]) for r in pages.labeled_pages_parse(spark, data_dir).collect()]
    hours = [("bikes", r["instant"], str(r["season"]), [None if r[c] is None else float(r[c]) for c in files.BIKE_VALUES]) for r in bikes.bike_hours_load(spark, data_dir).collect()]
    assert sorted(map(repr, loaded)) == sorted(map(repr, parsed + hours))


@pytest.mark.parametrize("folder", FOLDERS)
def test_image_folder(spark, data_root, folder, scratch):
    data_dir = os.path.join(data_root, folder)
    loaded = files.image_folder_load(spark, data_dir, f"{scratch}/out")
    listed = {r["photo_id"]: r for r in faces.face_images_load(spark, data_dir).collect()}
    vectors = faces.face_pixel_vectors(spark, data_dir).collect()
    expected = [(r["photo_id"], r["subject"], listed[r["photo_id"]]["height"], listed[r["photo_id"]]["width"], r["features"]) for r in vectors]
    assert sorted(_rows(loaded)) == sorted(expected)


def test_images_of_all_kinds_and_names(spark, scratch):
    image = "struct<origin string, height int, width int, nChannels int, mode int, data binary>".replace(" string", ": string").replace(" int", ": int").replace(" binary", ": binary")
    # Made-up pixels, transparent ones among them, and a file without an image.
    photos = [(1, "ann", ("", 1, 2, 1, 0, bytes([0, 200]))), (2, "Ann", ("", 2, 1, 3, 16, bytes(range(6)))), (3, "a/b é", ("", 1, 2, 4, 24, bytes([9, 8, 7, 0, 1, 2, 3, 128]))), (4, "ann", ("", -1, -1, -1, -1, b""))]
    df = spark.createDataFrame(photos, f"photo_id long, subject string, image {image}")
    images.write_image_files(df, files.faces.valid_photo(), f"{scratch}/photos")
    back = {r["photo_id"]: (r["subject"], *r["image"][1:4], bytes(r["image"]["data"])) for r in images.read_image_files(spark, f"{scratch}/photos").collect()}
    assert back == {i: (name, *image[1:4], image[5]) for i, name, image in photos}


def test_odd_lines(spark, scratch):
    # Made-up files: repeated films, blank and short lines, and bytes that are no UTF-8.
    def put(name, content):
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "wb") as out:
            out.write(content)

    put("films/part-1", b"7|Old|||u|1|0\n\n8\n9|Caf\xe9|||u|0|1\r\n")
    put("films/part-2", b"7|New|||u|1|1\n5|No flags\n")
    put("genres/part-1", b"Drama|0\n|\nWar|1\nNone|\n")
    got = files.load_catalog_files(spark, f"{scratch}/films", f"{scratch}/genres")
    assert sorted(_rows(got)) == [(5, "No flags", []), (7, "New", ["Drama", "War"]), (9, "Caf�", ["War"])]

    put("folds/fold=1/split=base/part-1", b"1\t2\t3.0\t99\n\n1\t2\nx\t2\t3\n")
    put("folds/fold=2/split=test/part-1", b"4\t5\t1.0")
    good, broken = text.read_rating_files(spark, f"{scratch}/folds")
    assert sorted(_rows(good)) == [(1, "base", 1, 2, 3.0), (2, "test", 4, 5, 1.0)]
    assert sorted((r["value"], "fold=1/split=base" in r["file"]) for r in broken.collect()) == [("1\t2", True), ("x\t2\t3", True)]

    page = ['"u"', '"1"', '"a \\" b"', '"news"', *['"0.5"'] * 14, '"1"']
    put("pages/part-1", "\n".join(["\t".join(page), "\t".join(page[:-1]), "\t".join([*page[:-1], '"yes"'])]).encode())
    put("bikes/part-1", b"1,1,2023-01-01,1,0,1,0,0,0,0,1,0.1,0.2,,0.3,1,2,3\n2,1,2023-01-01,x,0,1,0,0,0,0,1,0.1,0.2,,0.3,1,2,3\n3,1,2023-01-01,1,0,1,0,0,0,0,1,0.1,0.2,,0.3,1,2,9\n")
    got = files.load_record_files(spark, f"{scratch}/pages", f"{scratch}/bikes", f"{scratch}/bad")
    assert sorted((r["source"], r["id"]) for r in got.collect()) == [("bikes", 1), ("pages", 1)]
    assert sorted(r["reason"] for r in spark.read.parquet(f"{scratch}/bad").collect()) == ["bad_label", "bad_line", "bad_line", "cnt_mismatch"]


def test_genres_without_listing_are_absent(spark, data_root):
    rows = ratings.genre_taste_by_occupation(spark, os.path.join(data_root, "odd")).collect()
    assert all(r["users"] <= r["ratings"] and 1 <= r["mean_rating"] <= 5 for r in rows)


def test_genre_sums_of_a_task_do_not_grow(spark, data_root, monkeypatch):
    data_dir = os.path.join(data_root, "odd")
    before = ratings.genre_taste_by_occupation(spark, data_dir)
    monkeypatch.setattr(ratings, "RATINGS_PER_TASK", 100)
    dealt = ratings.genre_taste_by_occupation(spark, data_dir)
    tasks = ratings.current_ratings(spark, data_dir).count() // 100 + 1
    assert "hashpartitioning(user_id#" in (plan := dealt._jdf.queryExecution().toString()) and f", {tasks})" in plan
    assert sorted(map(str, before.collect())) == sorted(map(str, dealt.collect()))


def test_rating_lines_are_not_numbered(spark, tmp_path):
    os.makedirs(tmp_path / "folds/fold=1/split=base")
    (tmp_path / "folds/fold=1/split=base/a.csv").write_bytes(b"1\t2\t3.0\r\n\r\n4\t5\r\n6\t7\t4\t9\n \n")
    good, broken = text.read_rating_files(spark, f"{tmp_path}/folds")
    assert sorted(map(tuple, good.collect())) == [(1, "base", 1, 2, 3.0), (1, "base", 6, 7, 4.0)]
    assert [r["value"] for r in broken.collect()] == ["4\t5"]
    assert "monotonically_increasing_id" not in good._jdf.queryExecution().toString()
