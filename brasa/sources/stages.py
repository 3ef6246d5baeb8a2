"""Stage tables: each pipeline stage replaces its table on every run."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brasa.sources.csv_export import CSV_OPTIONS, CSV_READ_OPTIONS


class MissingStageError(RuntimeError):
    """The upstream stage has not been written yet."""


def stage_path(base: str, stage: str) -> str:
    """Folder of stage ``stage`` under ``base``."""
    return f"{base.rstrip('/')}/{stage}"


def write_stage(df: DataFrame, base: str, stage: str, fmt: str = "parquet", run_ts: str | None = None) -> str:
    """Replaces stage ``stage`` under ``base`` and returns its folder.

    With ``run_ts`` the rows are added as partition ``run_ts=<value>`` of the stage
    instead, leaving other snapshots in place. CSV output has a header line.
    """
    path = stage_path(base, stage)
    if run_ts is not None:
        writer = df.withColumn("run_ts", F.lit(run_ts)).write.partitionBy("run_ts").mode("append")
    else:
        writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.format(fmt).save(path)
    return path


def read_stage(
    spark: SparkSession, base: str, stage: str, fmt: str = "parquet", schema: StructType | None = None
) -> DataFrame:
    """Loads a stage table; a missing stage raises ``MissingStageError`` naming it.

    CSV stages are read with their header (multi-line values allowed); without a
    schema every CSV column is text.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    try:
        return reader.load(stage_path(base, stage))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingStageError(f"stage '{stage}' has not been written under {base}; run it first") from exc
        raise
