"""Schema-level column operators: resolve, conform and require columns by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brasa.functions.dates import local_date
from brasa.rules import LOCAL_TIME_ZONE, UNCLASSIFIED_LABEL
from brasa.schemas import CURATED


class MissingColumnsError(ValueError):
    """Required columns are absent; the message names all of them."""


def ensure_date(df: DataFrame, tz: str = LOCAL_TIME_ZONE, source: str = "created_at") -> DataFrame:
    """Adds ``fecha`` from ``source`` only when the column is absent; existing NULLs stay."""
    if "fecha" in df.columns:
        return df
    return df.withColumn("fecha", local_date(F.col(source), tz))


def first_existing(df: DataFrame, names: Sequence[str], default: Column | None = None) -> Column | None:
    """The first of ``names`` that is a column of ``df`` (exact, case-sensitive), else ``default``.

    Resolved on the schema, not per row: an existing all-NULL column still wins.
    """
    for name in names:
        if name in df.columns:
            return F.col(name)
    return default


def select_normalized(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The six normalized columns, after any ``keep`` columns."""
    return df.select(*keep, "fecha", "username", "tipo_incidente", "ubicacion", "unidades", "text_clean")


def select_curated(df: DataFrame) -> DataFrame:
    """The six curated columns from whatever the input holds.

    ``texto`` comes from ``text_clean``, ``texto`` or ``text`` in that order; a missing
    type becomes 'No clasificado', other missing columns typed NULL. ``fecha`` is required.
    """
    require_columns(df, ["fecha"])
    null = F.lit(None).cast("string")
    return df.select(
        F.col("fecha").cast("date").alias("fecha"),
        first_existing(df, ["username"], null).alias("username"),
        first_existing(df, ["tipo_incidente"], F.lit(UNCLASSIFIED_LABEL)).alias("tipo_incidente"),
        first_existing(df, ["ubicacion"], null).alias("ubicacion"),
        first_existing(df, ["unidades"], null).alias("unidades"),
        first_existing(df, ["text_clean", "texto", "text"], null).alias("texto"),
    )


def conform(df: DataFrame, schema: StructType = CURATED) -> DataFrame:
    """Casts present columns to the schema's types (NULL when a value does not cast),
    adds absent ones as typed NULL and fixes the order."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def require_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Projects ``names`` in order; fails naming every missing one."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(missing))
    return df.select(*names)
