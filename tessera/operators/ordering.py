"""Global running sums and row positions without a single-task window.

A window with no PARTITION BY sends every row to one task.  Here the rows are
range-partitioned on the ordering keys, each partition computes its own running
sums, and the totals of earlier partitions (one small row per partition and
group) are added as offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def prefix_sums(
    df: DataFrame,
    order: Sequence[Column | str],
    values: Sequence[str],
    groups: Sequence[str] = (),
    prefix: str = "cum_",
) -> DataFrame:
    """Inclusive running sums of ``values`` in ``order``, restarting per group.

    ``groups`` must have few distinct values (settings of a sweep, columns of
    a table): the per-partition totals table has one row per partition and
    group.  The ordering keys should be unique within a group.
    """
    keys = [*[F.col(g) for g in groups], *[F.col(o) if isinstance(o, str) else o for o in order]]
    ranged = (
        df.repartitionByRange(_partitions(df), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    # Partition ids come from sampled range bounds; pin them before reuse.
    ranged = materialize(ranged)
    local = Window.partitionBy("_part", *groups).orderBy("_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = ranged.select("*", *[F.sum(v).over(local).alias(f"_local_{v}") for v in values])
    totals = ranged.groupBy("_part", *groups).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *groups, *[F.coalesce(F.sum(f"_tot_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}") for v in values]
    )
    out = with_local.join(F.broadcast(offsets), ["_part", *groups])
    return out.select(
        *[c for c in df.columns],
        *[(F.col(f"_local_{v}") + F.col(f"_off_{v}")).alias(f"{prefix}{v}") for v in values],
    )


def positions(df: DataFrame, order: Sequence[Column | str], groups: Sequence[str] = (), name: str = "pos") -> DataFrame:
    """1-based position of each row in ``order`` (per group), computed in parallel."""
    one = "_one"
    out = prefix_sums(df.withColumn(one, F.lit(1)), order, [one], groups, prefix="_cum")
    return out.withColumnRenamed(f"_cum{one}", name).drop(one)
