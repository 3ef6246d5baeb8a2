import os
import tempfile

import pytest
from pyspark.sql import functions as F

from brasa.plans import snapshots as sn
from brasa.schemas import CURATED_COLUMNS
from brasa.sources.runs import EmptyStoreError, RunExistsError, UnknownRunError, read_store
from brasa.sources.tables import read_table
from tests.conftest import assert_same, data_dir, rows_of

CASES = [
    ("run_scan", sn.RUN_SCAN_SQL),
    ("latest_run", sn.LATEST_RUN_SQL),
    ("warehouse_export_latest", sn.WAREHOUSE_EXPORT_LATEST_SQL),
    ("sheet_rows_conform", sn.SHEET_ROWS_CONFORM_SQL),
    ("relabel_snapshots", sn.RELABEL_SNAPSHOTS_SQL),
    ("snapshot_diff", sn.SNAPSHOT_DIFF_SQL),
    ("run_history", sn.RUN_HISTORY_SQL),
    ("sheet_duplicates", sn.SHEET_DUPLICATES_SQL),
    ("incident_history", sn.INCIDENT_HISTORY_SQL),
    ("curated_csv_export", sn.CURATED_CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, sf):
    base = data_dir(sf)
    assert_same(getattr(sn, name)(spark, base), base, sql)


def test_run_labels_compare_as_text(spark, sf01):
    assert sn.run_scan(spark, sf01).select("run_ts").distinct().collect()[0][0] == "9"
    assert sn.run_scan(spark, sf01, "").select("run_ts").distinct().collect()[0][0] == "9"
    assert sn.run_scan(spark, sf01, "10").where(F.col("run_ts") != "10").count() == 0
    with pytest.raises(UnknownRunError):
        sn.run_scan(spark, sf01, "20990101T000000Z")


def test_empty_store_fails(spark, sf01):
    empty = read_table(spark, sf01, "runs").limit(0)
    with pytest.raises(EmptyStoreError):
        sn.export_run(empty, tempfile.mkdtemp(prefix="wh-") + "/t")


def test_export_names_all_missing_columns(spark, sf01):
    store = read_table(spark, sf01, "runs").drop("texto", "unidades")
    target = tempfile.mkdtemp(prefix="wh-") + "/t"
    with pytest.raises(ValueError, match="unidades, texto"):
        sn.export_run(store, target)
    assert not os.path.exists(target)


def test_export_names_columns_that_the_files_lack(spark, sf001):
    base = tempfile.mkdtemp(prefix="runs-")
    read_table(spark, sf001, "runs").drop("texto", "unidades").write.parquet(base + "/runs.parquet")
    with pytest.raises(ValueError, match="unidades, texto"):
        sn.warehouse_export_latest(spark, base, target=base + "/t")
    assert not os.path.exists(base + "/t")


def test_export_appends_again_on_rerun(spark, sf01):
    store = read_table(spark, sf01, "runs")
    target = tempfile.mkdtemp(prefix="wh-") + "/t"
    first = sn.export_run(store, target).count()
    sn.export_run(store, target)
    assert spark.read.parquet(target).count() == 2 * first


def test_snapshot_store_round_trip_and_refusal(spark, sf001):
    store_path = tempfile.mkdtemp(prefix="store-") + "/runs"
    read_table(spark, sf001, "runs").write.partitionBy("run_ts").parquet(store_path)
    before = rows_of(read_store(spark, store_path))
    stored = sn.snapshot_curated(spark, sf001, store_path, "20250110T030000Z")
    from brasa.plans.incidents import curated_incidents

    assert rows_of(stored.drop("run_ts")) == rows_of(curated_incidents(spark, sf001))
    after = read_store(spark, store_path)
    assert rows_of(after.where(F.col("run_ts") != "20250110T030000Z")) == before
    with pytest.raises(RunExistsError):
        sn.snapshot_curated(spark, sf001, store_path, "9")
    assert rows_of(read_store(spark, store_path)) == rows_of(after)


def test_sheet_append_numbers_after_existing(spark, sf01):
    sheet = read_table(spark, sf01, "sheet_rows")
    path = tempfile.mkdtemp(prefix="sheet-") + "/rows"
    sheet.write.parquet(path)
    existing = sn.read_sheet(spark, path)
    m = sheet.agg(F.max("row_no")).first()[0]
    store = read_table(spark, sf01, "runs")
    appended = sn.sheet_append(store, path, existing)
    k = sn.run_scan(spark, sf01).count()
    nums = sorted(r[0] for r in appended.select("row_no").collect())
    assert nums == list(range(m + 1, m + k + 1))
    assert appended.where(F.col("texto").isNull() | F.col("fecha").isNull()).count() == 0
    # appended twice: rows repeat, numbering continues
    again = sn.sheet_append(store, path, sn.read_sheet(spark, path))
    assert sorted(r[0] for r in again.select("row_no").collect()) == list(range(m + k + 1, m + 2 * k + 1))
    assert sn.read_sheet(spark, path).count() == sheet.count() + 2 * k
