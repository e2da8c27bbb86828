"""Jobs over the hourly bike-rental records."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features, splits
from tessera.session import job_dir, materialize
from tessera.sources import bikes
from tessera.sources.tables import read_table

WEATHER = ["temp", "atemp", "hum", "windspeed"]


def bike_hours_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load with the declared schema, drop repeats, write clean and quarantined records."""
    out_dir = out_dir or job_dir(spark, "bike_hours_load")
    clean, quarantined = bikes.load_bike_hours(read_table(spark, data_dir, "bike_hours"))
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean")


def bike_season_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category index of the season field (values as text, code-point order)."""
    return features.category_index(read_table(spark, data_dir, "bike_hours"), "season")


def bike_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indexes of every categorical field, with each column's width."""
    return features.multi_category_index(read_table(spark, data_dir, "bike_hours"), bikes.CATEGORICAL)


def _demand_features(train: DataFrame) -> dict[str, Column]:
    """Weather values, and an indicator for each category value among the training hours, by name."""
    found = train.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in bikes.CATEGORICAL]).first()
    columns = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in WEATHER}
    return columns | {f"{c}={v}": F.coalesce((F.col(c) == v).cast("double"), F.lit(0.0)) for c in bikes.CATEGORICAL for v in found[c]}


def _predicted_hours(spark: SparkSession, data_dir: str, reg: float, out_dir: str) -> DataFrame | None:
    """Clean hours with their side and predicted rentals; the linear model is fitted on the training side.

    Writes the intercept and weights.  None without training hours.
    """
    hours = materialize(splits.hash_split(bike_hours_load(spark, data_dir, f"{out_dir}/load"), "instant", seed=123))
    train = hours.filter("side = 'train'")
    columns = _demand_features(train)
    x = array_to_vector(F.array(*columns.values())).alias("x")
    # The solver divides the penalty by the label's deviation; multiplying by it first gives the penalty as stated.
    deviation = train.agg(F.stddev_pop("cnt")).first()[0]
    if deviation is None:
        return None
    solver = LinearRegression(featuresCol="x", labelCol="y", solver="normal", standardization=False, regParam=reg * deviation)
    model = solver.fit(train.select(x, F.col("cnt").cast("double").alias("y")))
    weights = [("intercept", float(model.intercept)), *zip(columns, map(float, model.coefficients))]
    spark.createDataFrame(weights, "feature string, weight double").write.mode("overwrite").parquet(f"{out_dir}/weights")
    return model.setPredictionCol("predicted").transform(hours.select("instant", "dteday", "side", "cnt", x)).drop("x")


def bike_demand_regression(spark: SparkSession, data_dir: str, reg: float = 0.01, out_dir: str | None = None) -> DataFrame:
    """Error of a linear model of hourly rentals, on training and held-out hours.

    Writes the intercept and weights, and the prediction for every held-out hour.
    """
    out_dir = out_dir or job_dir(spark, "bike_demand")
    scored = _predicted_hours(spark, data_dir, reg, out_dir)
    if scored is None:
        raise ValueError("no training hours")
    scored.filter("side = 'test'").select("instant", "cnt", "predicted").write.mode("overwrite").parquet(f"{out_dir}/predicted")
    error = F.col("predicted") - F.col("cnt")
    sums = scored.groupBy("side").agg(F.count("*").alias("rows"), F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae"), F.var_pop("cnt").alias("variance"))
    return sums.select("side", "rows", F.sqrt("mse").alias("rmse"), "mae", (1 - F.try_divide("mse", "variance")).alias("r2"))


def bike_event_days(spark: SparkSession, data_dir: str, reg: float = 0.01, limit: float = 3.0, out_dir: str | None = None) -> DataFrame:
    """Days whose rentals over all stations depart from what season, calendar and weather explain, such as storms or festivals.

    ``z`` is the day's difference from the model in sample standard deviations over all days, and an event lies beyond
    ``limit``.  It is null where days don't differ.  Inconsistent records are quarantined first; without training hours there are no rows.
    """
    scored = _predicted_hours(spark, data_dir, reg, out_dir or job_dir(spark, "bike_events"))
    if scored is None:
        return spark.createDataFrame([], "dteday date, hours long, rentals long, expected double, z double, is_event boolean")
    days = materialize(scored.groupBy("dteday").agg(F.count("*").alias("hours"), F.sum("cnt").cast("long").alias("rentals"), F.sum("predicted").alias("expected")))
    difference = F.col("rentals") - F.col("expected")
    deviation = days.agg(F.stddev_samp(difference)).first()[0]
    z = difference / F.lit(deviation or None).cast("double")
    return days.withColumn("z", z).withColumn("is_event", F.coalesce(F.abs("z") > limit, F.lit(False)))
