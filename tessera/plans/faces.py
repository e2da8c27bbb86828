"""Face-photo jobs: pixel vectors, mean face, PCA, SVD, eigenfaces, exports."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import decompose, similarity
from tessera.operators.ordering import positions
from tessera.session import input_version, job_dir, materialize, reuse
from tessera.sources import faces
from tessera.sources.tables import read_table

SIDE = faces.SIDE
WIDTH = SIDE * SIDE
K = 10
SPECTRUM = 300
_BASES: dict[tuple, decompose.Decomposition] = {}


def face_images_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """List valid photos; write undecodable ones to quarantine with their origin."""
    out_dir = out_dir or job_dir(spark, "face_images_load")
    valid, bad = faces.split_photos(read_table(spark, data_dir, "face_photos"))
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return faces.photo_listing(valid)


def pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 x 50 gray pixel vectors of valid photos, materialized once per application."""

    def build():
        valid, _ = faces.split_photos(read_table(spark, data_dir, "face_photos"))
        return faces.pixel_vectors(valid)

    return reuse(spark, ("face_pixels", data_dir), build)


def face_pixel_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """photo_id, subject, 2,500 gray values."""
    return pixels(spark, data_dir)


def basis(spark: SparkSession, data_dir: str) -> decompose.Decomposition:
    """Exact centred decomposition of the pixel matrix (fitted once per state of the photos)."""
    key = (spark.sparkContext.applicationId, data_dir, input_version(spark, data_dir))
    if key not in _BASES:
        _BASES[key] = decompose.exact_decomposition(pixels(spark, data_dir), K)
    return _BASES[key]


def mean_face(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pixel mean over all photos."""
    n, mean = decompose.mean_vector(pixels(spark, data_dir))
    rows = [(i, i // SIDE, i % SIDE, float(m)) for i, m in enumerate(mean)]
    return spark.createDataFrame(rows, "pixel int, y int, x int, mean double")


def _grid(spark: SparkSession, matrix: np.ndarray, row_name: str) -> DataFrame:
    rows = [(i, j, float(matrix[i, j])) for i in range(matrix.shape[0]) for j in range(matrix.shape[1])]
    return spark.createDataFrame(rows, f"{row_name} int, component int, value double")


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pixel, component, value) for the top ten eigenvectors of the covariance.

    They are found apart from the singular value decomposition, so that ``components_vs_v_check`` compares two results.
    """
    build = lambda: _grid(spark, decompose.covariance_components(pixels(spark, data_dir), K), "pixel")
    return reuse(spark, ("face_components", data_dir), build)


def face_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred pixel vectors projected onto the components."""
    b = basis(spark, data_dir)
    return decompose.project(pixels(spark, data_dir), b.mean, b.components, id_col="photo_id").select(
        "photo_id", "component", "value"
    )


def face_identification(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How often a photo's nearest other photo shows the same person, for each number of components.

    Undecodable photos go to quarantine, and the matches by all components are written.
    """
    out_dir = out_dir or job_dir(spark, "face_identification")
    subjects = face_images_load(spark, data_dir, out_dir).select("photo_id", "subject")
    cells = F.array_sort(F.collect_list(F.struct("component", "value")))
    points = materialize(face_projection(spark, data_dir).groupBy("photo_id").agg(cells.alias("cells")).select("photo_id", F.col("cells.value").alias("features")))
    matches = materialize(similarity.nearest_by_prefix(points, id_col="photo_id"))
    widest = matches.filter(F.col("width") == basis(spark, data_dir).k)
    widest.select(F.col("probe_id").alias("photo_id"), F.col("cand_id").alias("match_id"), "distance").write.mode("overwrite").parquet(f"{out_dir}/matches")
    own = subjects.select(F.col("photo_id").alias("probe_id"), "subject")
    other = subjects.select(F.col("photo_id").alias("cand_id"), F.col("subject").alias("match"))
    identified = F.count_if(F.col("subject") == F.col("match"))
    result = matches.join(own, "probe_id").join(other, "cand_id").groupBy("width").agg(identified.alias("identified"))
    photos = subjects.groupBy("subject").count().agg(F.sum("count").alias("n"), F.sum(F.when(F.col("count") > 1, F.col("count")).otherwise(0)).alias("known")).first()
    known = F.lit(photos["known"]).cast("long")
    return result.select(
        F.col("width").alias("components"),
        F.lit(photos["n"]).cast("long").alias("photos"),
        known.alias("identifiable"),
        "identified",
        F.try_divide(F.col("identified").cast("double"), known).alias("accuracy"),
    )


def svd_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts 'u' (row = photo_id), 's' (row 0) and 'v' (row = pixel) of the k = 10 SVD."""
    b = basis(spark, data_dir)
    s = b.singular_values[: b.k]
    u = decompose.project(pixels(spark, data_dir), b.mean, b.components, scale=s, id_col="photo_id").select(
        F.lit("u").alias("part"), F.col("photo_id").alias("row"), "component", "value"
    )
    sv = spark.createDataFrame([("s", 0, j, float(x)) for j, x in enumerate(s)], "part string, row long, component int, value double")
    v = _grid(spark, b.components, "row").select(F.lit("v").alias("part"), F.col("row").cast("long"), "component", "value")
    return u.unionByName(sv).unionByName(v)


def singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 300 largest singular values, descending."""
    b = basis(spark, data_dir)
    m = min(SPECTRUM, b.n, WIDTH)
    vals = b.singular_values[:m]
    top = vals[0] if len(vals) else 0.0
    vals = np.where(vals < decompose.RANK_TOLERANCE * top, 0.0, vals)
    return spark.createDataFrame([(i + 1, float(x)) for i, x in enumerate(vals)], "i int, value double")


def approx_singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest singular values and right vectors by randomized subspace iteration."""
    b = decompose.randomized_decomposition(pixels(spark, data_dir), K)
    rows = [(i + 1, float(b.singular_values[i]), [float(x) for x in b.components[:, i]]) for i in range(b.k)]
    return spark.createDataFrame(rows, "i int, value double, vector array<double>")


def spectrum_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum and share of the singular values (at most 300 rows)."""
    s = singular_values(spark, data_dir)
    upto = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(F.lit(0))
    cum = s.withColumn("cumulative", F.sum("value").over(upto))
    return cum.withColumn("share", F.try_divide(F.col("cumulative"), F.sum("value").over(whole))).select("i", "value", "cumulative", "share")


def eigenface_gallery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each component as a 50 x 50 grid: (component, y, x, value)."""
    pcs = principal_components(spark, data_dir)
    return pcs.select(
        "component", (F.col("pixel") / SIDE).cast("int").alias("y"), (F.col("pixel") % SIDE).alias("x"), "value"
    )


def compare_up_to_sign(a: DataFrame, b: DataFrame, keys: list[str], tol: float = 1e-6) -> DataFrame:
    """rows_a, rows_b, equal (same cells and | |a| - |b| | < tol everywhere), max_diff."""
    ja = a.select(*keys, F.col("value").alias("a"))
    jb = b.select(*keys, F.col("value").alias("b"))
    j = ja.join(jb, keys, "full_outer")
    diff = F.abs(F.abs("a") - F.abs("b"))
    agg = j.agg(
        F.count("a").alias("rows_a"),
        F.count("b").alias("rows_b"),
        F.sum(F.when(F.col("a").isNull() | F.col("b").isNull(), 1).otherwise(0)).alias("unmatched"),
        F.max(diff).alias("max_diff"),
        F.coalesce(F.bool_and(diff < tol), F.lit(True)).alias("close"),
    )
    return agg.select(
        "rows_a", "rows_b", ((F.col("unmatched") == 0) & F.col("close")).alias("equal"), "max_diff"
    )


def components_vs_v_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components against the SVD's right vectors, up to sign."""
    a = principal_components(spark, data_dir)
    v = svd_factors(spark, data_dir).filter(F.col("part") == "v").select(F.col("row").cast("int").alias("pixel"), "component", "value")
    return compare_up_to_sign(a, v, ["pixel", "component"])


def write_matrix(df: DataFrame, row: str, col: str, path: str) -> None:
    """One headerless CSV line per matrix row, in row order, as a single file."""
    lines = df.groupBy(row).agg(F.array_sort(F.collect_list(F.struct(col, "value"))).alias("cells"))
    text = lines.select(row, F.array_join(F.transform("cells", lambda c: c["value"].cast("string")), ",").alias("value"))
    text.repartition(1).sortWithinPartitions(row).select("value").write.mode("overwrite").text(path)


def read_matrix(spark: SparkSession, path: str, name: str) -> DataFrame:
    """(matrix, row, col, value) from a headerless CSV matrix file; row is the line number."""
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    numbered = positions(lines, ["_file", "_start", "_seq"], name="_line")
    return numbered.select(
        F.lit(name).alias("matrix"),
        (F.col("_line") - 1).cast("int").alias("row"),
        F.posexplode(F.split("value", ",")).alias("col", "text"),
    ).select("matrix", "row", F.col("col").cast("int"), F.col("text").cast("double").alias("value"))


def matrix_csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write components (2,500 lines) and singular values (one line); read both back."""
    out_dir = out_dir or job_dir(spark, "matrix_csv")
    pcs = principal_components(spark, data_dir)
    s = singular_values(spark, data_dir).select(F.lit(0).alias("row"), (F.col("i") - 1).alias("col"), "value")
    write_matrix(pcs, "pixel", "component", f"{out_dir}/pc")
    write_matrix(s, "row", "col", f"{out_dir}/s")
    return read_matrix(spark, f"{out_dir}/pc", "pc").unionByName(read_matrix(spark, f"{out_dir}/s", "s"))


def eigenface_decomposition(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Photos to components, projections, SVD, agreement check and files; shapes of each result."""
    out_dir = out_dir or job_dir(spark, "eigenface_decomposition")
    face_images_load(spark, data_dir, f"{out_dir}/load")
    check = components_vs_v_check(spark, data_dir).collect()[0]
    if not check["equal"]:
        raise ValueError(f"principal components differ from V (max difference {check['max_diff']})")
    matrix_csv_round_trip(spark, data_dir, f"{out_dir}/files").count()
    b = basis(spark, data_dir)
    n, k = b.n, b.k
    m = min(SPECTRUM, n, WIDTH)
    left = svd_factors(spark, data_dir).filter(F.col("part") == "u")
    u = left.agg(F.count_distinct("row").alias("rows"), F.count_distinct("component").alias("cols")).first()
    shapes = [
        ("pixels", n, WIDTH),
        ("components", WIDTH, k),
        ("projection", face_projection(spark, data_dir).select("photo_id").distinct().count(), k),
        ("u", u["rows"], u["cols"]),
        ("s", 1, k),
        ("v", WIDTH, k),
        ("s300", 1, m),
    ]
    return spark.createDataFrame(shapes, "result string, rows long, cols int")


def similar_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most similar other photos per photo by cosine of raw pixel vectors."""
    px = pixels(spark, data_dir)
    top = similarity.top_k_neighbours(px, px, 5, "cosine", exclude_self=True, id_col="photo_id")
    subjects = px.select("photo_id", "subject")
    return (
        top.join(subjects.withColumnRenamed("photo_id", "probe_id"), "probe_id")
        .join(subjects.select(F.col("photo_id").alias("cand_id"), F.col("subject").alias("other_subject")), "cand_id")
        .select(
            F.col("probe_id").alias("photo_id"),
            "rank",
            F.col("cand_id").alias("other_id"),
            (F.col("subject") == F.col("other_subject")).alias("same_subject"),
            F.col("score").alias("similarity"),
        )
    )
