"""Deduplication: by post id with a deterministic survivor, or by incident content."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_COLUMNS = ("tweet_id", "id", "id_str", "tweetId")
CONTENT_COLUMNS = ("fecha", "username", "ubicacion", "text_clean")


def _survivor_order(df: DataFrame, order_by: Sequence[Column]) -> list[Column]:
    """The caller's order, then every column, so the survivor never depends on partitioning."""
    return [*order_by, *[F.col(c).desc_nulls_last() for c in df.columns]]


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order_by`` (ties broken on all columns).

    Planned as a ranking window limited to rank 1, which Spark splits into a
    map-side partial limit before the shuffle and a final one after it.
    """
    w = Window.partitionBy(*keys).orderBy(*_survivor_order(df, order_by))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_landing(df: DataFrame, key: str = "tweet_id") -> DataFrame:
    """One row per post id: greatest ``ingest_ts``, then greatest ``text`` (NULL lowest)."""
    return keep_first(df, [key], [F.col("ingest_ts").desc_nulls_last(), F.col("text").desc_nulls_last()])


def dedup_keys(df: DataFrame, keep: Sequence[str] | None = None) -> list[str]:
    """Id columns present (all of them, as one composite key); else content columns present."""
    if keep is not None:
        keys = [c for c in keep if c in df.columns]
    else:
        keys = [c for c in ID_COLUMNS if c in df.columns] or [c for c in CONTENT_COLUMNS if c in df.columns]
    if not keys:
        raise ValueError("no deduplication key: none of the id or content columns is present")
    return keys


def deduplicate(df: DataFrame, keep: Sequence[str] | None = None, order_by: Sequence[Column] = ()) -> DataFrame:
    """One row per key: all present id columns, else the present content columns.

    NULL keys compare equal. The survivor is the first row in ``order_by`` and then
    in the order of the remaining columns, so reruns give the same rows.
    """
    return keep_first(df, dedup_keys(df, keep), order_by)
