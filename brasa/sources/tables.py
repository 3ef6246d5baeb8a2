"""Reading the feed's landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brasa.schemas import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def present_fields(spark: SparkSession, path: str, schema: StructType) -> StructType:
    """The fields of ``schema`` that the table at ``path`` has: a declared field that its
    files lack would be read as NULL, and a missing column go unnoticed."""
    found = spark.read.parquet(path).columns
    return StructType([field for field in schema.fields if field.name in found])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed table as Parquet; feed tables are read with their declared schema, and
    snapshots with what their files have of it."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if name == "runs":
        schema = present_fields(spark, table_path(base, name), schema)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))
