"""An incident table keyed by post id, merged batch by batch (upsert).

The store keeps versions as partitions ``version=<n>``; a merge reads the latest
version, combines it with the incoming rows and writes the next version, so a
merge that fails half-way leaves the previous version intact and readers never
see a partial table. Only the latest version is read back.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.operators.dedup import keep_first

KEY = "tweet_id"
# Raw text of the surviving landing, kept to break ties on later merges.
TIE_TEXT = "landing_text"


def read_versions(spark: SparkSession, path: str) -> DataFrame | None:
    """Every stored version, or None when the store does not exist yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def latest_version(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """(latest version number or 0, that version's rows)."""
    versions = read_versions(spark, path)
    if versions is None:
        return 0, None
    v = versions.agg(F.max("version")).first()[0] or 0
    return int(v), versions.where(F.col("version") == F.lit(v)).drop("version")


def merge(spark: SparkSession, path: str, incoming: DataFrame) -> DataFrame:
    """Merges ``incoming`` (one row per id, with ``ingest_ts`` and ``landing_text``) into the store.

    A stored row is replaced when the incoming landing wins (greater ingest_ts,
    then greater text, NULL lowest); new ids are inserted. Returns the new version.
    """
    v, current = latest_version(spark, path)
    rows = incoming if current is None else current.unionByName(incoming)
    winners = keep_first(rows, [KEY], [F.col("ingest_ts").desc_nulls_last(), F.col(TIE_TEXT).desc_nulls_last()])
    winners.withColumn("version", F.lit(v + 1)).write.mode("append").partitionBy("version").parquet(path)
    return latest_version(spark, path)[1]
