"""Whole-DataFrame rendering helpers for text-only sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType


def format_dates(df: DataFrame, pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Renders every date or timestamp column with ``pattern``; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType)):
            cols.append(F.date_format(F.col(f.name), pattern).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def stringify(df: DataFrame, null_text: str = "") -> DataFrame:
    """Every column cast to string, NULL rendered as ``null_text``."""
    return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit(null_text)).alias(c) for c in df.columns])
