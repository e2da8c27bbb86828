"""Matrix-factorization jobs: factor tables, recommendations, similar films,
error sweeps and the fold and holdout rating files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.vectors import cosine, dot
from tessera.operators import factorization as fz
from tessera.operators import metrics, similarity, splits
from tessera.plans.ratings import current_ratings, title_dictionary
from tessera.session import job_dir, materialize, remember, reuse
from tessera.sources.tables import read_table

SEED = 42
SWEEP_REGS = [0.05, 0.01, 0.005, 0.001]
FOLDS = 5
ORDER = ["rated_ts", "user_id", "item_id"]
#: First and last place among a user's ratings, and the most test rows overall.
CAPPED_HOLDOUTS = {"a": (1, 10, 100_000), "b": (11, 20, 100_000), "c": (1, 10, 1000), "d": (3, 3, 0)}


def factors(spark: SparkSession, data_dir: str, reg: float = 0.01, seed: int = SEED, rank: int = fz.RANK, iterations: int = 10) -> DataFrame:
    """Factor table fitted on current ratings, once per application."""

    def build():
        dealt = remember(spark, ("dealt_ratings", data_dir), lambda: fz.deal_ratings(current_ratings(spark, data_dir)))
        return fz.fit_factor_table(dealt, rank, iterations, reg, seed)

    return remember(spark, ("factors", data_dir, reg, seed, rank, iterations), build)


def als_factor_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """Fit ALS (rank 50, 10 iterations, lambda 0.01) and write the user and film factor tables."""
    out_dir = out_dir or job_dir(spark, "als_factor_tables")
    f = factors(spark, data_dir, seed=seed)
    fz.side(f, "user").write.mode("overwrite").parquet(f"{out_dir}/user_factors")
    fz.side(f, "item").write.mode("overwrite").parquet(f"{out_dir}/item_factors")
    return written_factors(spark, out_dir)


def written_factors(spark: SparkSession, path: str) -> DataFrame:
    """The factor tables that ``als_factor_tables`` wrote to a folder."""
    users, items = (spark.read.parquet(f"{path}/{side}_factors").select(F.lit(side).alias("side"), "id", "features") for side in ("user", "item"))
    return users.unionByName(items)


def _ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first k rows in ``order`` with rank 1..k.

    The limit is planned as a distributed top-k (each partition keeps k rows);
    the numbering window then sees only those k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _vector_of(f: DataFrame, side_name: str, id_value: int) -> list[float] | None:
    rows = f.filter((F.col("side") == side_name) & (F.col("id") == id_value)).select("features").limit(1).collect()
    return list(rows[0]["features"]) if rows else None


def user_recommendation_report(spark: SparkSession, data_dir: str, user: int = 789, item: int = 123, k: int = 10) -> DataFrame:
    """A user's top-rated films, one predicted rating and the top-k recommendations, with titles."""
    cur = current_ratings(spark, data_dir)
    titles = title_dictionary(spark, data_dir)
    f = factors(spark, data_dir)
    schema = "section string, rank int, item_id long, title string, rating double"
    w = Window.partitionBy("user_id").orderBy(F.desc("rating"), F.asc("item_id"))
    top = (
        cur.filter(F.col("user_id") == user)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(F.lit("top_rated").alias("section"), F.col("rank").cast("int"), "item_id", "rating")
    )
    u = _vector_of(f, "user", user)
    parts = [top]
    if u is not None:
        items = fz.side(f, "item", "item_id")
        predicted = items.filter(F.col("item_id") == item).select(
            F.lit("predicted").alias("section"), F.lit(1).alias("rank"), "item_id", dot("features", u).alias("rating")
        )
        scored = items.select("item_id", dot("features", u).alias("rating"))
        recommended = _ranked_top(scored, [F.desc("rating"), F.asc("item_id")], k).select(
            F.lit("recommended").alias("section"), "rank", "item_id", "rating"
        )
        parts += [predicted, recommended]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    has_ratings = cur.filter(F.col("user_id") == user).limit(1).count() > 0
    if not has_ratings:
        return spark.createDataFrame([], schema)
    return report.join(titles, "item_id", "left").select("section", "rank", "item_id", "title", "rating")


def als_regularization_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training MSE and RMSE for each lambda; the smallest MSE is marked best."""
    cur = current_ratings(spark, data_dir)
    results = None
    for pos, reg in enumerate(SWEEP_REGS):
        scored = fz.predict_pairs(factors(spark, data_dir, reg), cur.select("user_id", "item_id", "rating"))
        err = metrics.regression_error(scored, "predicted", "rating").select(F.lit(reg).alias("reg"), F.lit(pos).alias("_pos"), "n", "mse", "rmse")
        results = err if results is None else results.unionByName(err)
    best = Window.partitionBy(F.lit(0)).orderBy("mse", "_pos")
    return results.withColumn("best", F.row_number().over(best) == 1).select("reg", "n", "mse", "rmse", "best")


def similar_items_report(spark: SparkSession, data_dir: str, item: int = 50, k: int = 10) -> DataFrame:
    """The k films most similar to one film by cosine of learned factors, with titles."""
    f = factors(spark, data_dir)
    v = _vector_of(f, "item", item)
    schema = "rank int, item_id long, title string, similarity double"
    if v is None:
        return spark.createDataFrame([], schema)
    items = fz.side(f, "item", "item_id").select("item_id", cosine("features", v, fz.RANK).alias("similarity"))
    top = _ranked_top(items, [F.desc_nulls_last("similarity"), F.asc("item_id")], k)
    return top.join(title_dictionary(spark, data_dir), "item_id", "left").select(F.col("rank").cast("int"), "item_id", "title", "similarity")


def recommend_all_users(spark: SparkSession, data_dir: str, k: int = 10, factors_dir: str | None = None) -> DataFrame:
    """Top-k films by predicted rating for every user with factors, read from ``factors_dir`` or else fitted."""
    f = written_factors(spark, factors_dir) if factors_dir else factors(spark, data_dir)
    top = similarity.top_k_products(fz.side(f, "user"), fz.side(f, "item"), k)
    return top.select(F.col("probe_id").alias("user_id"), "rank", F.col("cand_id").alias("item_id"), F.col("score"))


def predict_missing_ratings(spark: SparkSession, data_dir: str, factors_dir: str | None = None) -> DataFrame:
    """Predicted ratings for (user, film) pairs whose rating arrived empty, by factors from ``factors_dir`` or else fitted."""
    f = written_factors(spark, factors_dir) if factors_dir else factors(spark, data_dir)
    raw = read_table(spark, data_dir, "film_ratings")
    pairs = raw.filter(F.col("rating").isNull()).select("user_id", "item_id").distinct()
    return fz.predict_pairs(f, pairs).select("user_id", "item_id", "predicted")


def user_top_rated(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Every user's k highest current ratings, ties by film id, with titles.

    The row-number filter is planned as a window group limit that keeps only k
    rows per user on the map side, so heavy raters do not skew the shuffle.
    """
    cur = current_ratings(spark, data_dir)
    w = Window.partitionBy("user_id").orderBy(F.desc("rating"), F.asc("item_id"))
    top = cur.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.join(title_dictionary(spark, data_dir), "item_id", "left").select(
        "user_id", F.col("rank").cast("int"), "item_id", "rating", "title"
    )


def approx_similar_items_all(spark: SparkSession, data_dir: str, k: int = 10, factors_dir: str | None = None) -> DataFrame:
    """Up to k most similar other films for every film with a nonzero factor vector.

    Computed exactly with the block top-k operator, which meets any recall bound.
    Vectors are read from ``factors_dir`` or else fitted.
    """
    items = fz.side(written_factors(spark, factors_dir) if factors_dir else factors(spark, data_dir), "item")
    nonzero = items.filter(F.exists("features", lambda x: x != 0.0))
    top = similarity.top_k_neighbours(nonzero, nonzero, k, "cosine", exclude_self=True)
    return top.select(F.col("probe_id").alias("item_id"), "rank", F.col("cand_id").alias("neighbor_id"), F.col("score").alias("similarity"))


def rating_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings with fold = floor((p - 1) 5 / n) + 1 over (rated_ts, user, film) order."""
    return reuse(
        spark,
        ("rating_folds", data_dir),
        lambda: splits.contiguous_folds(current_ratings(spark, data_dir).select("user_id", "item_id", "rating", "rated_ts"), ORDER, FOLDS),
    )


def fold_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(fold, split, user_id, item_id, rating, rated_ts) for all five folds."""
    folded = rating_folds(spark, data_dir)
    expanded = folded.select("*", F.explode(F.sequence(F.lit(1), F.lit(FOLDS))).alias("f"))
    return expanded.select(
        F.col("f").alias("fold"),
        F.when(F.col("f") == F.col("fold"), "test").otherwise("base").alias("split"),
        "user_id",
        "item_id",
        "rating",
        "rated_ts",
    )


def write_rating_files(sets: DataFrame, key: str, path: str) -> None:
    """Tab-separated user, film, rating, time files, one folder per (key, split).

    Files are sorted by user then film, and a large set is spread over several
    files, which are sorted when read in order of their names.
    """
    (
        sets.repartitionByRange(key, "split", "user_id", "item_id")
        .sortWithinPartitions(key, "split", "user_id", "item_id")
        .select(key, "split", "user_id", "item_id", "rating", "rated_ts")
        .write.mode("overwrite")
        .partitionBy(key, "split")
        .option("sep", "\t")
        .csv(path)
    )


def _write_split(ordered: DataFrame, split: Column, path: str) -> None:
    """Files as by ``write_rating_files`` for one key, from ratings whose partitions are already in order of user and film."""
    rows = ordered.select(split.alias("split"), "user_id", "item_id", "rating", "rated_ts").sortWithinPartitions("split", "user_id", "item_id")
    rows.write.mode("overwrite").partitionBy("split").option("sep", "\t").csv(path)


def rating_kfold_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five contiguous folds of current ratings; writes base and test files per fold.

    Files are laid out as by ``write_rating_files``, but ratings are put in order once for all folds.
    """
    out_dir = out_dir or job_dir(spark, "rating_kfold_files")
    ordered = materialize(rating_folds(spark, data_dir).repartitionByRange("user_id", "item_id"))
    for fold in range(1, FOLDS + 1):
        _write_split(ordered, F.when(F.col("fold") == fold, "test").otherwise("base"), f"{out_dir}/fold={fold}")
    return fold_sets(spark, data_dir)


def user_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """(holdout, split, user_id, item_id, rating, rated_ts) for sets 'a' (ranks 1-10) and 'b' (11-20).

    Only each user's 20 earliest ratings are ranked (a window group limit keeps
    20 rows per user before the shuffle); everything else is base in both sets.
    """
    cur = current_ratings(spark, data_dir).select("user_id", "item_id", "rating", "rated_ts")
    w = Window.partitionBy("user_id").orderBy(*ORDER)
    early = cur.withColumn("_p", F.row_number().over(w)).filter(F.col("_p") <= 20).select("user_id", "item_id", "_p")
    ranked = cur.join(early, ["user_id", "item_id"], "left")
    sets = ranked.select("*", F.explode(F.array(F.lit("a"), F.lit("b"))).alias("holdout"))
    lo = F.when(F.col("holdout") == "a", 1).otherwise(11)
    test = F.col("_p").isNotNull() & (F.col("_p") >= lo) & (F.col("_p") <= lo + 9)
    return sets.select("holdout", F.when(test, "test").otherwise("base").alias("split"), "user_id", "item_id", "rating", "rated_ts")


def rating_user_holdout_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-user earliest-ratings holdouts; writes base and test files per set."""
    out_dir = out_dir or job_dir(spark, "rating_user_holdout_files")
    sets = user_holdout(spark, data_dir)
    write_rating_files(sets, "holdout", out_dir)
    return sets


def rating_holdout_capped(spark: SparkSession, data_dir: str, out_dir: str | None = None, holdouts: dict[str, tuple[int, int, int]] = CAPPED_HOLDOUTS) -> DataFrame:
    """Test rows of holdouts given as (start, stop, max_test); writes base and test files for each.

    A holdout takes each user's ratings from place ``start`` to ``stop``, oldest first, until it has ``max_test`` rows (0: no limit).
    Ratings are put in order, and their places counted, once for all holdouts.
    """
    out_dir = out_dir or job_dir(spark, "rating_holdout_capped")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(*ORDER))
    by_user = current_ratings(spark, data_dir).select("user_id", "item_id", "rating", "rated_ts").repartitionByRange("user_id")
    placed = materialize(by_user.withColumn("place", place))
    found = None
    for name, (start, stop, most) in holdouts.items():
        test, chosen = splits.holdout_per_user(placed, ["user_id", "item_id"], ORDER, start, stop, most)
        _write_split(placed, F.when(chosen, "test").otherwise("base"), f"{out_dir}/{name}/holdout={name}")
        test = test.select(F.lit(name).alias("holdout"), F.col("position").cast("long"), "user_id", "item_id", F.col("rating").cast("double"), "rated_ts")
        found = test if found is None else found.unionByName(test)
    return found


def _fit_and_score(base: DataFrame, test: DataFrame, reg: float, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    f = fz.fit_factor_table(base, fz.RANK, 10, reg, seed)
    return fz.predict_pairs(f, base), fz.predict_pairs(f, test)


def als_kfold_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four folds, test on the fifth: training and held-out RMSE per fold."""
    folds = rating_folds(spark, data_dir)
    out = None
    for f in range(1, FOLDS + 1):
        base = folds.filter(F.col("fold") != f).select("user_id", "item_id", "rating")
        test = folds.filter(F.col("fold") == f).select("user_id", "item_id", "rating")
        scored_base, scored_test = _fit_and_score(base, test, 0.01)
        tr = metrics.regression_error(scored_base, "predicted", "rating")
        te = metrics.regression_error(scored_test, "predicted", "rating")
        tr_row, te_row = tr.collect()[0], te.collect()
        test_rows = test.count()
        row = (
            f,
            base.count(),
            test_rows,
            te_row[0]["n"] if te_row else 0,
            tr_row["rmse"],
            te_row[0]["rmse"] if te_row else None,
        )
        part = spark.createDataFrame([row], "fold int, train_rows long, test_rows long, scored_rows long, rmse_train double, rmse_test double")
        out = part if out is None else out.unionByName(part)
    return out


def als_user_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-lambda held-out RMSE on the 'a' per-user holdout; the smallest is best."""
    sets = reuse(spark, ("user_holdout", data_dir), lambda: user_holdout(spark, data_dir)).filter(F.col("holdout") == "a")
    base = sets.filter(F.col("split") == "base").select("user_id", "item_id", "rating")
    test = sets.filter(F.col("split") == "test").select("user_id", "item_id", "rating")
    dealt, rows = fz.deal_ratings(base), []
    for reg in SWEEP_REGS:
        scored = fz.predict_pairs(fz.fit_factor_table(dealt, reg=reg, seed=SEED), test)
        r = metrics.regression_error(scored, "predicted", "rating").collect()
        rows.append((reg, r[0]["n"] if r else 0, r[0]["rmse"] if r else None))
    valid = [(x[2], i) for i, x in enumerate(rows) if x[2] is not None]
    best = min(valid)[1] if valid else -1
    return spark.createDataFrame(
        [(reg, n, rmse, i == best) for i, (reg, n, rmse) in enumerate(rows)], "reg double, scored_rows long, rmse_test double, best boolean"
    )
