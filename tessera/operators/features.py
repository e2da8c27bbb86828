"""Feature preparation: column statistics, standardization, category indexes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import positions


@dataclass(frozen=True)
class ColumnStats:
    """Count, means and sample variances of a fixed-width feature column."""

    n: int
    mean: list[float]
    variance: list[float | None]

    @property
    def std(self) -> list[float]:
        return [(v**0.5 if v is not None and v > 0 else 0.0) for v in self.variance]


def column_stats_table(df: DataFrame, width: int, features: str = "features", names: Sequence[str] | None = None) -> DataFrame:
    """One row per feature index: n, mean and sample variance (null when n < 2).

    A single pass computes all features' moments; the unrolled aggregates stay in
    generated code and aggregate partially before the final merge.
    """
    x = F.col(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    for j in range(width):
        aggs += [F.avg(x[j]).alias(f"m{j}"), F.var_samp(x[j]).alias(f"v{j}")]
    wide = df.agg(*aggs)
    names = list(names) if names is not None else [f"f{j}" for j in range(width)]
    rows = F.array(
        *[
            F.struct(F.lit(j).alias("feature_index"), F.lit(names[j]).alias("feature"), F.col(f"m{j}").alias("mean"), F.col(f"v{j}").alias("variance"))
            for j in range(width)
        ]
    )
    return wide.select("n", F.inline(rows)).select("feature_index", "feature", "n", "mean", "variance")


def column_stats(df: DataFrame, width: int, features: str = "features") -> ColumnStats:
    """Model-sized statistics brought to the driver (2 x width numbers)."""
    r = column_stats_table(df, width, features).orderBy("feature_index").collect()
    n = r[0]["n"] if r else 0
    return ColumnStats(n=n, mean=[x["mean"] or 0.0 for x in r], variance=[x["variance"] for x in r])


def standardize(df: DataFrame, stats: ColumnStats, features: str = "features", out: str = "features") -> DataFrame:
    """(x - mean) / sample std per feature; 0.0 when the std is 0 or undefined."""
    x = F.col(features)
    scaled = [
        ((x[j] - F.lit(m)) / F.lit(s)) if s > 0 else F.lit(0.0)
        for j, (m, s) in enumerate(zip(stats.mean, stats.std))
    ]
    return df.withColumn(out, F.array(*scaled))


def clip_negative(df: DataFrame, features: str = "features", out: str = "features") -> DataFrame:
    """Set negative entries to 0.0 (multinomial naive Bayes needs counts)."""
    return df.withColumn(out, F.transform(F.col(features), lambda v: F.greatest(v, F.lit(0.0))))


def category_index(df: DataFrame, column: str, value: str = "value", idx: str = "idx") -> DataFrame:
    """Distinct non-null values numbered 0..k-1 in ascending code-point order.

    Spark compares strings as UTF-8 bytes, which orders them by code point.
    Numbering uses a distributed prefix count, not a single-task window.
    """
    distinct = df.select(F.col(column).cast("string").alias(value)).filter(F.col(value).isNotNull()).distinct()
    return positions(distinct, [value], name="_p").select(value, (F.col("_p") - 1).cast("long").alias(idx))


def multi_category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Category indexes of several columns at once: (column, value, idx, width)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    distinct = df.select(F.inline(pairs)).filter(F.col("value").isNotNull()).distinct()
    numbered = positions(distinct, ["value"], groups=["column"], name="_p")
    widths = numbered.groupBy("column").agg(F.max("_p").cast("int").alias("width"))
    return numbered.join(F.broadcast(widths), "column").select(
        "column", "value", (F.col("_p") - 1).cast("long").alias("idx"), "width"
    )


def one_hot(df: DataFrame, idx: str, width: int, out: str = "one_hot") -> DataFrame:
    """k doubles with 1.0 at ``idx`` and 0.0 elsewhere."""
    return df.withColumn(
        out,
        F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda p: F.when(p == F.col(idx), 1.0).otherwise(0.0)),
    )
