"""Delimited-text export of the curated table for spreadsheet users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brasa.schemas import CURATED, CURATED_COLUMNS

# RFC 4180 quoting, surrounding spaces kept; an empty text is written "" and NULL as nothing.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = CSV_OPTIONS | {"multiLine": "true", "nullValue": None, "emptyValue": ""}


def write_csv(df: DataFrame, path: str) -> None:
    """Replaces the folder ``path`` with the curated columns as CSV, one header line per file."""
    df.select(*CURATED_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads an export back with its header and the curated schema; an unquoted empty
    field is NULL and a quoted one is ''."""
    return spark.read.schema(CURATED).options(**CSV_READ_OPTIONS).csv(path)
