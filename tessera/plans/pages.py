"""Jobs over the labeled web pages: parsing, features, linear models, naive
Bayes, trees and their quality metrics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import bayes, features, linear, metrics, splits, tree
from tessera.session import job_dir, materialize, reuse
from tessera.sources import pages as pg
from tessera.sources.tables import PAGE_FEATURES, read_table

WIDTH = pg.WIDTH
SWEEP_ITERATIONS = [1, 5, 10, 50]
SWEEP_STEPS = [0.001, 0.01, 0.1, 1.0, 10.0]
SWEEP_L2 = [0.001, 0.01, 0.1, 1.0, 10.0]
HOLDOUT_REGS = [0.0, 0.001, 0.0025, 0.005, 0.01]


def parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed page rows, materialized once per application."""
    return reuse(spark, ("parsed_pages", data_dir), lambda: pg.parse_pages(read_table(spark, data_dir, "labeled_pages"))[0])


def labeled_pages_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw page records; write the parsed table and the quarantine."""
    out_dir = out_dir or job_dir(spark, "labeled_pages_parse")
    parsed, quarantined = pg.parse_pages(read_table(spark, data_dir, "labeled_pages"))
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    parsed.write.mode("overwrite").parquet(f"{out_dir}/parsed")
    return spark.read.parquet(f"{out_dir}/parsed")


def feature_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature count, mean and sample variance."""
    return features.column_stats_table(parsed_pages(spark, data_dir), WIDTH, names=PAGE_FEATURES)


def standardized_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with features scaled to zero mean and unit sample deviation."""

    def build():
        parsed = parsed_pages(spark, data_dir)
        stats = features.column_stats(parsed, WIDTH)
        return features.standardize(parsed, stats).select("id", "label", "features")

    return reuse(spark, ("standardized_pages", data_dir), build)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized page features: id, label, features."""
    return standardized_pages(spark, data_dir)


def page_category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category index and one-hot vector of each page."""
    parsed = parsed_pages(spark, data_dir)
    index = features.category_index(parsed, "category", value="category", idx="category_idx")
    joined = parsed.join(index, "category").select("id", "category", "category_idx")
    return features.one_hot(joined, "category_idx", index.count())


def feature_roc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and PR area of each raw feature used alone as a score."""
    parsed = parsed_pages(spark, data_dir)
    long = parsed.select("label", F.posexplode("features").alias("feature_index", "score"))
    areas = metrics.curve_areas(long, "score", by=["feature_index"])
    names = spark.createDataFrame(list(enumerate(PAGE_FEATURES)), "feature_index int, feature string")
    return names.join(areas, "feature_index").select("feature_index", "feature", "roc_area", "pr_area")


def _weights_table(spark: SparkSession, s: linear.GDSetting) -> DataFrame:
    rows = [(j, float(w), s.iterations_run) for j, w in enumerate(s.weights)]
    return spark.createDataFrame(rows, "feature_index int, weight double, iterations_run int")


def logistic_gd_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of gradient-descent logistic regression on standardized pages."""
    (s,) = linear.fit_gd(standardized_pages(spark, data_dir), [linear.GDSetting("logistic", 10, 1.0, 0.0)], WIDTH)
    return _weights_table(spark, s)


def svm_gd_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of gradient-descent linear SVM (L2 0.01) on standardized pages."""
    (s,) = linear.fit_gd(standardized_pages(spark, data_dir), [linear.GDSetting("hinge", 10, 1.0, 0.01, "l2")], WIDTH)
    return _weights_table(spark, s)


def page_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, probability and prediction of the default standardized logistic model."""
    data = standardized_pages(spark, data_dir)
    (s,) = linear.fit_gd(data, [linear.GDSetting("logistic", 10, 1.0, 0.0)], WIDTH)
    m = linear.margin(s.weights)
    return data.select(
        "id",
        "label",
        m.alias("margin"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-m))).alias("probability"),
        F.when(m > 0, 1.0).otherwise(0.0).alias("prediction"),
    )


def random_split_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded hash split of page ids into train (0.6) and test (0.4)."""
    return splits.hash_split(parsed_pages(spark, data_dir).select("id"), "id", (0.6, 0.4), ("train", "test"), seed=123)


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class priors and log likelihoods of naive Bayes on clipped features."""
    data = features.clip_negative(parsed_pages(spark, data_dir))
    return bayes.fit_naive_bayes(data, WIDTH).table(spark)


def decision_tree_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit an entropy tree (depth 5, 32 bins) and write its split structure."""
    out_dir = out_dir or job_dir(spark, "decision_tree_model")
    model = tree.fit_tree(parsed_pages(spark, data_dir))
    tree.tree_nodes(spark, model, PAGE_FEATURES).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def _scored(data: DataFrame, keep: list[str], key: str, predictions: list[tuple]) -> DataFrame:
    """One row per page and model with the model's prediction, from one scan of the pages."""
    each = [F.struct(F.lit(name).alias(key), prediction.alias("prediction")) for name, prediction in predictions]
    return data.select(*keep, F.inline(F.array(*each)))


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training accuracy, PR and ROC area of four classifiers on raw features."""
    data = parsed_pages(spark, data_dir)
    lr, svm = linear.fit_gd(
        data, [linear.GDSetting("logistic", 10, 1.0, 0.0), linear.GDSetting("hinge", 10, 1.0, 0.01, "l2")], WIDTH
    )
    nb = bayes.fit_naive_bayes(features.clip_negative(data), WIDTH)
    pages = tree.predict_tree(tree.fit_tree(data), features.clip_negative(data, out="clipped"))
    predictions = [
        ("logistic", linear.predict(lr.weights)),
        ("svm", linear.predict(svm.weights)),
        ("bayes", bayes.predict_naive_bayes(nb, "clipped")),
        ("tree", F.col("prediction")),
    ]
    scored = _scored(pages, ["label"], "model", predictions)
    return metrics.prediction_metrics(scored, by=["model"]).select("model", "accuracy", "pr_area", "roc_area")


def scaled_classifier_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logistic and SVM on standardized features, scored by prediction and by margin.

    Also writes the per-feature mean and sample variance of the raw features.
    """
    out_dir = out_dir or job_dir(spark, "scaled_classifier_comparison")
    feature_column_stats(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/feature_stats")
    data = standardized_pages(spark, data_dir)
    lr, svm = linear.fit_gd(
        data, [linear.GDSetting("logistic", 10, 1.0, 0.0), linear.GDSetting("hinge", 10, 1.0, 0.01, "l2")], WIDTH
    )
    scored = data.select(
        F.lit("logistic").alias("model"), "label", linear.margin(lr.weights).alias("margin")
    ).unionByName(data.select(F.lit("svm").alias("model"), "label", linear.margin(svm.weights).alias("margin")))
    scored = scored.withColumn("prediction", F.when(F.col("margin") > 0, 1.0).otherwise(0.0))
    by_prediction = metrics.prediction_metrics(scored, by=["model"])
    by_margin = metrics.curve_areas(scored, "margin", by=["model"]).select(
        "model", F.col("pr_area").alias("pr_area_raw"), F.col("roc_area").alias("roc_area_raw")
    )
    return by_prediction.join(by_margin, "model").select("model", "accuracy", "pr_area", "roc_area", "pr_area_raw", "roc_area_raw")


def category_naive_bayes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Naive Bayes on the one-hot page category alone; writes the category index."""
    out_dir = out_dir or job_dir(spark, "category_naive_bayes")
    parsed = parsed_pages(spark, data_dir)
    index = features.category_index(parsed, "category", value="category", idx="idx")
    index.write.mode("overwrite").parquet(f"{out_dir}/category_index")
    index = spark.read.parquet(f"{out_dir}/category_index")
    k = int(index.count())
    scored = parsed.select("label", "category").join(bayes.categorical_predictions(parsed, "category", k), "category")
    out = metrics.prediction_metrics(scored)
    return out.select(F.lit(k).alias("categories"), "accuracy", "pr_area", "roc_area")


def logistic_param_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen one-at-a-time settings trained together, with training metrics."""
    data = standardized_pages(spark, data_dir)
    grid = (
        [("iterations", float(v), linear.GDSetting("logistic", v, 1.0, 0.0)) for v in SWEEP_ITERATIONS]
        + [("step", v, linear.GDSetting("logistic", 10, v, 0.0)) for v in SWEEP_STEPS]
        + [("l2", v, linear.GDSetting("logistic", 10, 1.0, v, "l2")) for v in SWEEP_L2]
    )
    linear.fit_gd(data, [g[2] for g in grid], WIDTH)
    scored = _scored(data, ["label"], "setting", [(i, linear.predict(s.weights)) for i, (_, _, s) in enumerate(grid)])
    m = metrics.prediction_metrics(scored, by=["setting"])
    settings = spark.createDataFrame(
        [(i, p, v, s.iterations_run) for i, (p, v, s) in enumerate(grid)], "setting int, param string, value double, iterations_run int"
    )
    return settings.join(m, "setting").select("param", "value", "iterations_run", "accuracy", "pr_area", "roc_area")


def logistic_holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """60/40 hash split; L2 logistic per strength on train; metrics on both sides."""
    parsed = splits.hash_split(parsed_pages(spark, data_dir), "id", (0.6, 0.4), ("train", "test"), seed=123)
    train = parsed.filter(F.col("side") == "train")
    stats = features.column_stats(train, WIDTH)
    scaled = materialize(features.standardize(parsed, stats))
    models = linear.fit_gd(
        scaled.filter(F.col("side") == "train"), [linear.GDSetting("logistic", 10, 1.0, r, "l2") for r in HOLDOUT_REGS], WIDTH
    )
    scored = _scored(scaled, ["side", "label"], "reg", [(r, linear.predict(s.weights)) for r, s in zip(HOLDOUT_REGS, models)])
    return metrics.prediction_metrics(scored, by=["reg", "side"]).select("reg", "side", "rows", "accuracy", "pr_area", "roc_area")


def page_text_classification(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quality of naive Bayes on the words of the page text, on training and held-out pages.

    Words are runs of letters, marks and digits, in lower case; those not seen in training are ignored.  Weights are summed as
    decimals, so that the order of words can't change a score.  Writes both log likelihoods of every word,
    and score and prediction of every held-out page.  Without training pages of both labels there are no rows.
    """
    out_dir = out_dir or job_dir(spark, "page_text_classification")
    parsed, _ = pg.parse_pages(read_table(spark, data_dir, "labeled_pages"), keep=["boilerplate"])
    words = F.regexp_extract_all(F.coalesce("boilerplate", F.lit("")), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), 1)
    sided = splits.hash_split(parsed, "id", (0.6, 0.4), ("train", "test"), seed=123)
    # Rows may repeat, so each gets a number; the checkpoint keeps it.
    pages = materialize(sided.select(F.monotonically_increasing_id().alias("row"), "id", "side", "label", F.transform(words, F.lower).alias("words")))
    train = {r["label"]: r["count"] for r in pages.filter("side = 'train'").groupBy("label").count().collect()}
    if len(train) < 2:
        return spark.createDataFrame([], "side string, rows long, accuracy double, pr_area double, roc_area double")
    counts = pages.select("row", "side", "label", F.explode("words").alias("word")).groupBy("row", "side", "label", "word").agg(F.count("*").alias("n"))
    bayes.word_weights(counts.filter("side = 'train'")).write.mode("overwrite").parquet(f"{out_dir}/words")
    model = spark.read.parquet(f"{out_dir}/words")
    weight = (F.col("log_likelihood_1") - F.col("log_likelihood_0")).cast("decimal(18,15)")
    sums = counts.join(model, "word").groupBy("row").agg(F.sum(F.col("n").cast("decimal(12,0)") * weight).alias("sum"))
    prior = F.lit(math.log((train[1.0] + 1) / (train[0.0] + 1))).cast("decimal(18,15)")
    score = (F.coalesce("sum", F.lit(0).cast("decimal(38,15)")) + prior).cast("double")
    scored = pages.drop("words").join(sums, "row", "left").select("id", "side", "label", score.alias("score"))
    scored = materialize(scored.withColumn("prediction", (F.col("score") > 0).cast("double")))
    scored.filter("side = 'test'").drop("side").write.mode("overwrite").parquet(f"{out_dir}/predicted")
    areas = metrics.curve_areas(scored, "score", by=["side"])
    return metrics.accuracy(scored, by=["side"]).join(areas, "side").select("side", "rows", "accuracy", "pr_area", "roc_area")
