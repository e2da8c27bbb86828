"""Labeled web pages: every field arrives as quoted text.

Parsing removes all double quotes, keeps the category as is, turns '?' into
0.0 and accepts only decimal numbers in the fourteen numeric fields and '0' or
'1' as the label.  Records failing any rule go to quarantine with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import clean_numeric, strip_quotes
from tessera.sources.tables import PAGE_FEATURES

WIDTH = len(PAGE_FEATURES)


def _annotated(raw: DataFrame) -> DataFrame:
    label = strip_quotes("label")
    urlid = strip_quotes("urlid")
    values = [clean_numeric(c) for c in PAGE_FEATURES]
    bad_fields = F.filter(
        F.array(*[F.when(v.isNull(), F.lit(c)) for c, v in zip(PAGE_FEATURES, values)]), lambda x: x.isNotNull()
    )
    reason = (
        F.when(~urlid.rlike(r"^[0-9]+$"), F.lit("bad_id"))
        .when(~label.isin("0", "1"), F.lit("bad_label"))
        .when(F.size(bad_fields) > 0, F.concat(F.lit("bad_number:"), F.array_join(bad_fields, ",")))
    )
    return raw.select(
        "*",
        reason.alias("_reason"),
        urlid.alias("_id"),
        strip_quotes("category").alias("_category"),
        F.array(*values).alias("_features"),
        label.alias("_label"),
    )


def parse_pages(raw: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(parsed, quarantined): parsed has id, category, features, label, and the raw columns to ``keep``."""
    a = _annotated(raw)
    parsed = a.filter(F.col("_reason").isNull()).select(
        F.col("_id").cast("long").alias("id"),
        F.col("_category").alias("category"),
        F.col("_features").alias("features"),
        F.col("_label").cast("double").alias("label"),
        *keep,
    )
    quarantined = a.filter(F.col("_reason").isNotNull()).select(*raw.columns, F.col("_reason").alias("reason"))
    return parsed, quarantined
