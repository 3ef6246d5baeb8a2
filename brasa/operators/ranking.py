"""Ordering, top-k and global row numbering that hold up on very large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brasa.scratch import ScratchTables
from brasa.session import shared_dir

CURATED_TIE_COLUMNS = ("username", "tipo_incidente", "ubicacion", "unidades", "texto")

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def newest_first_order(date_col: str = "fecha", ties: Sequence[str] = CURATED_TIE_COLUMNS) -> list[Column]:
    """Date descending with NULL last, then the tie columns ascending with NULL last."""
    return [F.col(date_col).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ties]]


def top_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` (fewer if fewer exist).

    Planned as TakeOrderedAndProject: every task keeps its own top ``n`` and only
    those reach the final merge, so the input is never fully sorted.
    """
    return df.orderBy(*order).limit(n)


def newest_rows(df: DataFrame, n: int, order: Sequence[Column], date_col: str = "fecha") -> DataFrame:
    """The first ``n`` rows in ``order``, which starts with the newest date; for an ``n`` too large for one task.

    Counts per date tell which dates the first ``n`` rows lie in; only rows of those
    dates are sorted and numbered, spread over many tasks.
    """
    stored = ScratchTables(df.sparkSession, "newest").put(df)
    newer = Window.orderBy(F.col("_date").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    dates = stored.groupBy(F.col(date_col).alias("_date")).agg(F.count("*").alias("_rows"))
    dates = dates.withColumn("_newer", F.coalesce(F.sum("_rows").over(newer), F.lit(0)))
    needed = dates.where(F.col("_newer") < n).select("_date")
    # One row per calendar date.
    rows = stored.join(F.broadcast(needed), F.col(date_col).eqNullSafe(F.col("_date")), "left_semi")
    return number_rows(rows, order, name="_n").where(F.col("_n") <= n).orderBy("_n").drop("_n")


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "n", small: bool = False) -> DataFrame:
    """Numbers rows 1, 2, ... without gaps in ``order`` (which must be total).

    ``small=True`` is for an already bounded input (a top-k result): one window
    over it. Otherwise the table is range-partitioned on the full sort key, so a
    date holding a third of all rows is still spread over many tasks; each row gets
    its position inside its sorted partition, the per-partition counts (one row per
    partition) are turned into offsets, and offset + position gives the number. The
    sorted, positioned table is checkpointed so both passes see the same partitions.
    Without an ``order`` rows are numbered as they lie, and nothing is sorted or shuffled.
    """
    if small:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    shared_dir(df.sparkSession)
    positioned = (df.orderBy(*order) if order else df).withColumn("_mid", F.monotonically_increasing_id())
    positioned = positioned.checkpoint(eager=True)
    positioned = positioned.withColumn("_part", F.shiftright("_mid", _PARTITION_SHIFT)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    )
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the sorted table: bounded by the partition count.
    numbered = positioned.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("long")).drop(
        "_mid", "_part", "_pos", "_offset"
    )
