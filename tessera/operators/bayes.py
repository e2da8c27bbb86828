"""Multinomial naive Bayes on non-negative feature vectors.

With smoothing lambda, C classes, N rows and d features: log prior
ln((n_c + lambda) / (N + C lambda)) and log likelihood
ln((S_cj + lambda) / (S_c + d lambda)), where S_cj sums feature j over class
c.  Fitting is one grouped aggregate (one row per class reaches the driver);
prediction is an unrolled expression choosing the largest
prior + x . likelihood, ties to the smaller label.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import dot
from tessera.session import materialize


@dataclass
class NaiveBayesModel:
    labels: list[float]
    log_prior: list[float]
    log_likelihood: list[list[float]]

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (float(c), j, self.log_prior[i], self.log_likelihood[i][j])
            for i, c in enumerate(self.labels)
            for j in range(len(self.log_likelihood[i]))
        ]
        return spark.createDataFrame(rows, "label double, feature_index int, log_prior double, log_likelihood double")


def fit_naive_bayes(df: DataFrame, width: int, features: str = "features", label: str = "label", smoothing: float = 1.0) -> NaiveBayesModel:
    x = F.col(features)
    neg = F.sum(F.when(F.exists(x, lambda v: v < 0), 1).otherwise(0)).alias("negatives")
    sums = [F.sum(x[j]).alias(f"s{j}") for j in range(width)]
    rows = df.groupBy(F.col(label).cast("double").alias("label")).agg(F.count(F.lit(1)).alias("n"), neg, *sums).collect()
    rows = sorted(rows, key=lambda r: r["label"])
    if any(r["negatives"] for r in rows):
        raise ValueError("naive Bayes needs non-negative features")
    total = sum(r["n"] for r in rows)
    c = len(rows)
    labels, priors, likes = [], [], []
    for r in rows:
        s = [r[f"s{j}"] or 0.0 for j in range(width)]
        sc = sum(s)
        labels.append(r["label"])
        priors.append(math.log((r["n"] + smoothing) / (total + c * smoothing)))
        likes.append([math.log((sj + smoothing) / (sc + width * smoothing)) for sj in s])
    return NaiveBayesModel(labels, priors, likes)


def predict_naive_bayes(model: NaiveBayesModel, features: str = "features") -> Column:
    if not model.labels:
        return F.lit(None).cast("double")
    scores = [F.lit(p) + dot(F.col(features), ll) for p, ll in zip(model.log_prior, model.log_likelihood)]
    best_label, best_score = F.lit(model.labels[0]), scores[0]
    for lab, sc in zip(model.labels[1:], scores[1:]):
        better = sc > best_score
        best_label = F.when(better, F.lit(lab)).otherwise(best_label)
        best_score = F.when(better, sc).otherwise(best_score)
    return best_label


def categorical_predictions(df: DataFrame, category: str, categories: int, label: str = "label", smoothing: float = 1.0) -> DataFrame:
    """(category, prediction) by the same model on the one-hot vectors of a category, from counts alone.

    A row of class c has one feature, so S_c is the number of its rows and S_cj that of its rows in category j.
    """
    counts = df.groupBy(category, F.col(label).cast("double").alias("_label")).agg(F.count("*").alias("_n"))
    classes = sorted((r["_label"], r["n"]) for r in counts.groupBy("_label").agg(F.sum("_n").alias("n")).collect())
    total = sum(n for _, n in classes)

    def score(value: float, n: int) -> Column:
        here = F.sum(F.when(F.col("_label") == value, F.col("_n")).otherwise(0))
        prior = math.log((n + smoothing) / (total + len(classes) * smoothing))
        return F.lit(prior) + F.log((here + smoothing) / (n + categories * smoothing))

    # Ties go to the smaller label.
    best = F.max(F.lit(None)) if not classes else F.greatest(*(F.struct(score(c, n), F.lit(-c)) for c, n in classes), F.struct(F.lit(float("-inf")), F.lit(0.0)))["col2"] * -1
    return counts.groupBy(category).agg(best.cast("double").alias("prediction"))


def word_weights(counts: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """The same model with one feature per word, for labels 0 and 1: word, log_likelihood_0 and log_likelihood_1.

    ``counts`` has word, label and n, the occurrences of a word in one page.  The table has a row per
    distinct word and stays distributed; only the totals reach the driver.
    """
    sums = [F.sum(F.when(F.col("label") == c, F.col("n")).otherwise(0)).alias(f"_s{c}") for c in (0, 1)]
    words = materialize(counts.groupBy("word").agg(*sums))
    total = words.agg(F.count("*").alias("d"), F.sum("_s0").alias("s0"), F.sum("_s1").alias("s1")).first()
    likelihood = lambda c: F.log((F.col(f"_s{c}") + smoothing) / ((total[f"s{c}"] or 0) + total["d"] * smoothing))
    return words.select("word", *[likelihood(c).alias(f"log_likelihood_{c}") for c in (0, 1)])
