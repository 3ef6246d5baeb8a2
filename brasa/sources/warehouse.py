"""Appending curated rows to an external table: a path, a catalog table or JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_table(df: DataFrame, table: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Appends ``df`` to ``table``; earlier rows stay and nothing is deduplicated.

    ``table`` is a storage path for file formats, a catalog name when ``fmt`` is
    ``"table"``, and ignored for ``jdbc`` (the url and dbtable come in ``options``).
    Other formats (a warehouse connector) need their jar on the classpath.
    """
    writer = df.write.mode("append").options(**(options or {}))
    if fmt == "table":
        writer.saveAsTable(table)
    elif fmt == "jdbc":
        writer.format("jdbc").save()
    else:
        writer.format(fmt).save(table)
