"""Intermediate tables of one job, stored in the shared folder and deleted when done with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brasa.session import fresh_path


class ScratchTables:
    """Stores intermediate results as Parquet and deletes those no longer needed.

    A stored result cuts the lineage: a plan that reads it several times does not
    compute it again, and a lost executor repeats one step, not all of them. A
    written table is used rather than ``checkpoint()`` because a checkpoint keeps
    the size estimate of the plan it replaced, and join estimates multiply from
    step to step. Only tables that this object wrote can be dropped through it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._written: dict[int, tuple[DataFrame, str]] = {}

    def put(self, df: DataFrame) -> DataFrame:
        """Writes ``df`` and returns the stored table."""
        path = fresh_path(self._spark, "scratch", self._label)
        df.write.parquet(path)
        stored = self._spark.read.schema(df.schema).parquet(path)
        self._written[id(stored)] = (stored, path)
        return stored

    def all(self) -> list[DataFrame]:
        """The tables that are still stored."""
        return [table for table, _ in self._written.values()]

    def drop(self, *tables: DataFrame) -> None:
        """Deletes the files of ``tables``, which ``put`` returned earlier."""
        for table in tables:
            _, written = self._written.pop(id(table))
            path = self._spark._jvm.org.apache.hadoop.fs.Path(written)
            path.getFileSystem(self._spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
