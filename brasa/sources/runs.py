"""The snapshot store: curated tables kept per run label, partitioned by ``run_ts``.

Run labels are text and compared as text ('9' sorts after '10'); the store is
always read with ``run_ts STRING`` declared so partition discovery never turns
labels into numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.schemas import CURATED_COLUMNS, RUNS
from brasa.sources.tables import present_fields

LATEST = ("latest", "")


class EmptyStoreError(RuntimeError):
    """The snapshot store holds no run."""


class UnknownRunError(LookupError):
    """The requested run label is not in the store."""


class RunExistsError(RuntimeError):
    """A snapshot with this run label is already stored."""


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """A snapshot store folder (``run_ts=<label>`` partitions), labels kept as text."""
    return spark.read.schema(present_fields(spark, path, RUNS)).parquet(path)


def run_labels(store: DataFrame) -> DataFrame:
    """The distinct run labels of a store."""
    return store.select("run_ts").distinct()


def latest_run(store: DataFrame) -> str:
    """The greatest run label in plain string order; an empty store is an error."""
    latest = store.agg(F.max("run_ts").alias("m")).first()["m"]
    if latest is None:
        raise EmptyStoreError("the snapshot store holds no run")
    return latest


def resolve_run(store: DataFrame, run_ts: str | None = "latest") -> str:
    """``run_ts`` itself when stored, the latest for 'latest', '' or None; unknown labels fail."""
    if run_ts is None or run_ts in LATEST:
        return latest_run(store)
    if store.where(F.col("run_ts") == F.lit(run_ts)).limit(1).count() == 0:
        raise UnknownRunError(f"run '{run_ts}' is not in the snapshot store")
    return run_ts


def read_run(store: DataFrame, run_ts: str | None = "latest") -> DataFrame:
    """Every row of one run (repeats kept), chosen by label; the filter is a literal so it
    prunes partitions of a partitioned store and row groups of a flat one."""
    label = resolve_run(store, run_ts)
    return store.where(F.col("run_ts") == F.lit(label))


def two_latest_runs(store: DataFrame) -> tuple[str, str]:
    """The greatest and second greatest distinct labels; fewer than two runs is an error."""
    top = [r["run_ts"] for r in run_labels(store).orderBy(F.col("run_ts").desc()).limit(2).collect()]
    if len(top) < 2:
        raise EmptyStoreError("the snapshot store needs at least two runs to compare")
    return top[0], top[1]


def write_snapshot(curated: DataFrame, path: str, run_ts: str, store: DataFrame | None = None) -> None:
    """Adds ``curated`` to the store at ``path`` as partition ``run_ts``; an existing label is refused.

    ``store`` is the store as currently readable (defaults to reading ``path`` when
    it exists); the check runs before anything is written.
    """
    if store is not None and store.where(F.col("run_ts") == F.lit(run_ts)).limit(1).count() > 0:
        raise RunExistsError(f"run '{run_ts}' is already stored; choose a new label")
    rows = curated.select(*CURATED_COLUMNS).withColumn("run_ts", F.lit(run_ts))
    rows.write.mode("append").partitionBy("run_ts").parquet(path)
