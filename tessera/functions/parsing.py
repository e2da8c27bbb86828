"""Text-to-number helpers used by the readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_quotes(c) -> Column:
    """Remove every double-quote character; nothing else changes."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(c, '"', "")


def is_decimal(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(DECIMAL_PATTERN)


def clean_numeric(c, missing: str = "?", fill: float = 0.0) -> Column:
    """Unquote, map the missing marker to ``fill`` and parse a decimal.

    Text that is neither the marker nor a decimal number gives null, so the
    caller can quarantine the row.
    """
    s = strip_quotes(c)
    return (
        F.when(s == F.lit(missing), F.lit(float(fill)))
        .when(is_decimal(s), s.cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )
