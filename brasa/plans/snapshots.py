"""Jobs over stored snapshots of the curated table, the shared sheet and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.functions.classify import classify
from brasa.functions.text import strip_dispatch_prefix
from brasa.operators.columns import require_columns
from brasa.plans.common import stage_root
from brasa.plans.incidents import curated_incidents
from brasa.plans.pipeline import WITH_CURATED_SQL, text_core_sql, tipo_sql
from brasa.schemas import CURATED_COLUMNS
from brasa.session import job_path
from brasa.sources.csv_export import read_csv, write_csv
from brasa.sources.runs import latest_run as latest_label
from brasa.sources.runs import read_run, read_store, two_latest_runs, write_snapshot
from brasa.sources.sheet import append_rows, conform_sheet_rows, read_sheet, sheet_text_rows
from brasa.sources.tables import read_table
from brasa.sources.warehouse import append_table

SIX = ", ".join(CURATED_COLUMNS)

RUN_SCAN_SQL = "SELECT * FROM runs WHERE run_ts = (SELECT max(run_ts) FROM runs)"


def run_scan(spark: SparkSession, base: str, run_ts: str = "latest") -> DataFrame:
    """Every row of one stored snapshot by label ('latest' or '' for the greatest)."""
    return read_run(read_table(spark, base, "runs"), run_ts)


LATEST_RUN_SQL = "SELECT run_ts, count(*) AS rows FROM runs WHERE run_ts = (SELECT max(run_ts) FROM runs) GROUP BY 1"


def latest_run(spark: SparkSession, base: str) -> DataFrame:
    """The latest run label and its row count; an empty store is an error."""
    store = read_table(spark, base, "runs")
    label = latest_label(store)
    return store.where(F.col("run_ts") == F.lit(label)).groupBy("run_ts").agg(F.count(F.lit(1)).alias("rows"))


WAREHOUSE_EXPORT_LATEST_SQL = f"SELECT {SIX} FROM runs WHERE run_ts = (SELECT max(run_ts) FROM runs)"


def export_run(store: DataFrame, target: str, run_ts: str = "latest", fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Appends the six curated columns of one run to ``target``; returns the appended rows.

    Fails before writing when the run is unknown, the store empty, or any of the
    six columns is missing (the error names all of them).
    """
    rows = require_columns(read_run(store, run_ts), CURATED_COLUMNS)
    append_table(rows, target, fmt, options)
    return rows


def warehouse_export_latest(spark: SparkSession, base: str, run_ts: str = "latest",
                            target: str | None = None) -> DataFrame:
    """Appends the latest (or given) snapshot's six curated columns to the warehouse table."""
    target = target or job_path(spark, "warehouse", "incidentes")
    return export_run(read_table(spark, base, "runs"), target, run_ts)




def sheet_append(store: DataFrame, sheet_path: str, existing: DataFrame, run_ts: str = "latest") -> DataFrame:
    """Appends one run's incidents to the sheet store as text rows after the existing ones."""
    return append_rows(sheet_text_rows(read_run(store, run_ts)), sheet_path, existing)


SHEET_ROWS_CONFORM_SQL = (
    "SELECT row_no, CASE WHEN regexp_matches(fecha, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN "
    "CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE) END AS fecha, "
    + ", ".join(f"CASE WHEN {c} = 'nan' THEN NULL ELSE {c} END AS {c}" for c in CURATED_COLUMNS[1:])
    + " FROM sheet_rows"
)


def sheet_rows_conform(spark: SparkSession, base: str) -> DataFrame:
    """The sheet's text rows read back into the typed curated schema."""
    return conform_sheet_rows(read_table(spark, base, "sheet_rows"))


RELABEL_SNAPSHOTS_SQL = (
    f"WITH r AS (SELECT *, {tipo_sql(text_core_sql('texto'))} AS current FROM runs) "
    "SELECT run_ts, fecha, username, texto, tipo_incidente AS stored, current FROM r "
    "WHERE tipo_incidente IS DISTINCT FROM current"
)


def relabel_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Stored snapshot rows whose label differs from what the current rules give their text."""
    runs = read_table(spark, base, "runs")
    current = classify(strip_dispatch_prefix(F.col("texto")))
    out = runs.select("run_ts", "fecha", "username", "texto", F.col("tipo_incidente").alias("stored"),
                      current.alias("current"))
    return out.where(~F.col("stored").eqNullSafe(F.col("current")))


SNAPSHOT_DIFF_SQL = (
    "WITH l AS (SELECT DISTINCT run_ts FROM runs ORDER BY run_ts DESC LIMIT 2), "
    "a AS (SELECT max(run_ts) AS latest, min(run_ts) AS prev FROM l), "
    f"cur AS (SELECT {SIX} FROM runs WHERE run_ts = (SELECT latest FROM a)), "
    f"old AS (SELECT {SIX} FROM runs WHERE run_ts = (SELECT prev FROM a)) "
    f"(SELECT 'added' AS change, * FROM (SELECT * FROM cur EXCEPT SELECT * FROM old)) UNION ALL "
    f"(SELECT 'removed', * FROM (SELECT * FROM old EXCEPT SELECT * FROM cur))"
)


def snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    """Rows present in only one of the two latest snapshots, as 'added' or 'removed'."""
    store = read_table(spark, base, "runs")
    latest, previous = two_latest_runs(store)
    cur = store.where(F.col("run_ts") == F.lit(latest)).select(*CURATED_COLUMNS)
    old = store.where(F.col("run_ts") == F.lit(previous)).select(*CURATED_COLUMNS)
    added = cur.subtract(old).select(F.lit("added").alias("change"), *CURATED_COLUMNS)
    removed = old.subtract(cur).select(F.lit("removed").alias("change"), *CURATED_COLUMNS)
    return added.unionByName(removed)


RUN_HISTORY_SQL = (
    f"WITH g AS (SELECT run_ts, {SIX}, count(*) AS c FROM runs GROUP BY ALL) "
    "SELECT run_ts, tipo_incidente, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows FROM g GROUP BY ALL"
)


def run_history(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot and type: stored rows and distinct rows (two aggregations, no join)."""
    runs = read_table(spark, base, "runs")
    g = runs.groupBy("run_ts", *CURATED_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    return g.groupBy("run_ts", "tipo_incidente").agg(
        F.sum("c").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )


SHEET_DUPLICATES_SQL = (
    f"SELECT {SIX}, count(*) AS copies, min(row_no) AS first_row, max(row_no) AS last_row FROM sheet_rows "
    "GROUP BY ALL HAVING count(*) >= 2"
)


def sheet_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Sheet rows appended more than once by repeated exports."""
    sheet = read_table(spark, base, "sheet_rows")
    g = sheet.groupBy(*CURATED_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row")
    )
    return g.where(F.col("copies") >= 2)


INCIDENT_HISTORY_SQL = (
    f"SELECT {SIX}, min(run_ts) AS first_run, max(run_ts) AS last_run, count(DISTINCT run_ts) AS runs "
    "FROM runs GROUP BY ALL"
)


def incident_history(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct stored incident with the first and last runs that held it."""
    runs = read_table(spark, base, "runs")
    return runs.groupBy(*CURATED_COLUMNS).agg(
        F.min("run_ts").alias("first_run"), F.max("run_ts").alias("last_run"),
        F.countDistinct("run_ts").alias("runs"),
    )


CURATED_CSV_EXPORT_SQL = WITH_CURATED_SQL + "SELECT * FROM curated"


def curated_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Writes the curated table as CSV with a header (folder replaced) and returns it read back."""
    path = stage_root(spark, base) + "/curated_csv"
    write_csv(curated_incidents(spark, base), path)
    return read_csv(spark, path)


def snapshot_curated(spark: SparkSession, base: str, store_path: str, label: str) -> DataFrame:
    """Stores the curated table built from ``posts`` as run ``label`` of the store at
    ``store_path`` and returns the rows stored under it; an existing label is refused."""
    store = read_store(spark, store_path)
    write_snapshot(curated_incidents(spark, base), store_path, label, store=store)
    return read_run(read_store(spark, store_path), label).select("run_ts", *CURATED_COLUMNS)


__all__ = [
    "curated_csv_export",
    "export_run",
    "incident_history",
    "latest_run",
    "read_sheet",
    "relabel_snapshots",
    "run_history",
    "run_scan",
    "sheet_append",
    "sheet_duplicates",
    "sheet_rows_conform",
    "snapshot_curated",
    "snapshot_diff",
    "warehouse_export_latest",
]
