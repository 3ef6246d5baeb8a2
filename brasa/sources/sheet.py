"""The shared spreadsheet: text rows numbered from 1, appended after the existing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.functions.format import format_dates, stringify
from brasa.operators.ranking import number_rows
from brasa.schemas import CURATED, CURATED_COLUMNS, SHEET_ROWS

SHEET_MISSING_TEXT = "nan"


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """The sheet store's rows (row_no and six text columns)."""
    return spark.read.schema(SHEET_ROWS).parquet(path)


def sheet_text_rows(curated: DataFrame) -> DataFrame:
    """Curated rows as the sheet shows them: dates as yyyy-MM-dd, every value text, NULL as ''."""
    return stringify(format_dates(curated.select(*CURATED_COLUMNS)))


def next_row_no(sheet: DataFrame) -> int:
    """The largest row number in the sheet (0 when empty)."""
    m = sheet.agg(F.max("row_no").alias("m")).first()["m"]
    return int(m or 0)


def append_rows(rows: DataFrame, path: str, existing: DataFrame) -> DataFrame:
    """Appends ``rows`` (already text) to the sheet store at ``path`` after ``existing``.

    Row numbers continue from the largest existing one without gaps,
    in the order in which the rows are stored. No header
    and no deduplication: rows already in the sheet are appended again. Returns
    the appended rows.
    """
    start = next_row_no(existing)
    numbered = number_rows(rows, [], name="_n")
    appended = numbered.select((F.col("_n") + F.lit(start)).alias("row_no"), *rows.columns)
    appended.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(SHEET_ROWS).parquet(path).where(F.col("row_no") > start)


def conform_sheet_rows(sheet: DataFrame) -> DataFrame:
    """Sheet text back into the typed curated schema: yyyy-MM-dd dates (NULL when they do
    not parse), the text 'nan' as NULL, '' kept, case and spaces kept."""
    def text(c: str):
        return F.when(F.col(c) == SHEET_MISSING_TEXT, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)

    iso_day = F.col("fecha").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    fecha = F.when(iso_day, F.try_to_date(F.col("fecha"), "yyyy-MM-dd"))
    return sheet.select(
        "row_no", fecha.alias("fecha"), *[text(f.name) for f in CURATED.fields if f.name != "fecha"]
    )
