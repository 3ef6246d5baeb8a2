"""Column-level jobs: one text, date, unit or schema function applied to every row of a
landed table. They expose each step of the normalizer on its own, for inspection
and for callers who need one field without the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.functions import (
    canonical_units,
    classify,
    format_dates,
    join_units,
    local_date,
    location,
    normalize_dashes,
    single_line,
    squeeze,
    stringify,
    strip_dispatch_prefix,
    strip_radio_codes,
    strip_unit_code,
    strip_urls,
    strip_words,
    tokenize,
    unit_codes,
)
from brasa.functions.units import unit_prefix
from brasa.operators.columns import conform, ensure_date, first_existing, require_columns
from brasa.operators.posts import union_batches
from brasa.plans.pipeline import (
    _SP,
    _UNIT_ALT,
    _R,
    _sql_str,
    fecha_sql,
    single_line_sql,
    text_clean_sql,
    text_core_sql,
    tipo_sql,
    ubicacion_sql,
    unidades_sql,
    unit_list_sql,
)
from brasa.schemas import CURATED, CURATED_COLUMNS
from brasa.sources.tables import read_table
from brasa.sources.timelines import format_ingest_ts, ingest, with_lineage


def _posts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "posts")


def _core():
    from brasa.functions.text import clean_text

    return strip_dispatch_prefix(clean_text(F.col("text")))


_CORE_SQL = text_core_sql(text_clean_sql("text"))

SINGLE_LINE_TEXT_SQL = f"SELECT tweet_id, {single_line_sql('text')} AS text FROM posts"


def single_line_text(spark: SparkSession, base: str) -> DataFrame:
    """Each post's text on one line, Unicode white space stripped, NULL as ''."""
    return _posts(spark, base).select("tweet_id", single_line(F.col("text")).alias("text"))


LOCAL_DATE_SQL = f"SELECT tweet_id, created_at, {fecha_sql('created_at')} AS fecha FROM posts"


def local_date_query(spark: SparkSession, base: str) -> DataFrame:
    """Each post's local calendar date in the feed's time zone."""
    return _posts(spark, base).select("tweet_id", "created_at", local_date(F.col("created_at")).alias("fecha"))


STRIP_URLS_SQL = "SELECT tweet_id, regexp_replace(text, 'https?://[^ \\t\\n\\x0B\\f\\r]+', '', 'g') AS text FROM posts"


def strip_urls_query(spark: SparkSession, base: str) -> DataFrame:
    """Each post's text without its lower-case links."""
    return _posts(spark, base).select("tweet_id", strip_urls(F.col("text")).alias("text"))


NORMALIZE_DASHES_SQL = "SELECT tweet_id, translate(text, '–—−', '---') AS text FROM posts"


def normalize_dashes_query(spark: SparkSession, base: str) -> DataFrame:
    """Each post's text with en dash, em dash and minus sign as '-'."""
    return _posts(spark, base).select("tweet_id", normalize_dashes(F.col("text")).alias("text"))


SQUEEZE_SPACES_SQL = f"SELECT tweet_id, trim(regexp_replace(text, '{_SP}+', ' ', 'g'), ' ') AS text FROM posts"


def squeeze_spaces(spark: SparkSession, base: str) -> DataFrame:
    """Each post's text with white-space runs as one space, trimmed."""
    return _posts(spark, base).select("tweet_id", squeeze(F.col("text")).alias("text"))


STRIP_DISPATCH_PREFIX_SQL = f"SELECT tweet_id, {_CORE_SQL} AS text_core FROM posts"


def strip_dispatch_prefix_query(spark: SparkSession, base: str) -> DataFrame:
    """Each post's cleaned text without its leading dispatch clause."""
    return _posts(spark, base).select("tweet_id", _core().alias("text_core"))


TOKENIZE_SQL = f"SELECT tweet_id, string_split(upper({_CORE_SQL}), ' ') AS tokens FROM posts"


def tokenize_query(spark: SparkSession, base: str) -> DataFrame:
    """Each post's upper-cased incident text split on single spaces."""
    return _posts(spark, base).select("tweet_id", tokenize(_core()).alias("tokens"))


UNIT_CODES_SQL = f"SELECT tweet_id, {unit_list_sql(_CORE_SQL)} AS units FROM posts"


def unit_codes_query(spark: SparkSession, base: str) -> DataFrame:
    """Each post's unit codes in order, hyphenated."""
    return _posts(spark, base).select("tweet_id", unit_codes(_core()).alias("units"))


CANONICAL_UNITS_SQL = (
    f"SELECT tweet_id, {unit_list_sql(_CORE_SQL)} AS units, list_transform(list_filter(string_split(upper("
    f"{_CORE_SQL}), ' '), lambda x: regexp_full_match(x, '({_UNIT_ALT})-?[0-9]{{1,3}}')), "
    "lambda x: regexp_replace(x, '^([A-Z]+)([0-9]+)$', '1-2')) AS legacy_units FROM posts"
)


def canonical_units_query(spark: SparkSession, base: str) -> DataFrame:
    """Each post's unit codes with the missing hyphen inserted, beside the historical
    form in which every unhyphenated code read ``1-2``."""
    from brasa.rules import DEFAULT_RULES

    upper = F.upper(_core())
    legacy = F.regexp_extract_all(canonical_units(upper, legacy=True),
                                  F.lit(r"(?<![^ ])(1-2|(" + DEFAULT_RULES.prefix_alternation + r")-?[0-9]{1,3})(?![^ ])"), 1)
    return _posts(spark, base).select("tweet_id", unit_codes(_core()).alias("units"), legacy.alias("legacy_units"))


UNIT_PREFIXES_SQL = (
    f"SELECT tweet_id, list_transform({unit_list_sql(_CORE_SQL)}, lambda x: regexp_extract(x, '^([A-Z]+)', 1)) "
    "AS prefixes FROM posts"
)


def unit_prefixes_query(spark: SparkSession, base: str) -> DataFrame:
    """Each post's unit prefixes, aligned with its unit codes."""
    return _posts(spark, base).select(
        "tweet_id", F.transform(unit_codes(_core()), unit_prefix).alias("prefixes")
    )


CLASSIFY_INCIDENT_SQL = f"SELECT tweet_id, {tipo_sql(_CORE_SQL)} AS tipo_incidente FROM posts"


def classify_incident(spark: SparkSession, base: str) -> DataFrame:
    """Each post's incident type by the ordered keyword rules."""
    return _posts(spark, base).select("tweet_id", classify(_core()).alias("tipo_incidente"))


STRIP_RADIO_CODES_SQL = (
    f"SELECT tweet_id, regexp_replace({_CORE_SQL}, {_sql_str(_R.radio_code_pattern)}, ' ', 'g') AS text FROM posts"
)


def strip_radio_codes_query(spark: SparkSession, base: str) -> DataFrame:
    """Each post's incident text with radio codes blanked."""
    return _posts(spark, base).select("tweet_id", strip_radio_codes(_core()).alias("text"))


STRIP_UNIT_CODE_SQL = f"SELECT tweet_id, regexp_replace({_CORE_SQL}, '(?i)^({_UNIT_ALT})-?[0-9]{{1,3}}$', ' ') AS text FROM posts"


def strip_unit_code_query(spark: SparkSession, base: str) -> DataFrame:
    """Each post's incident text, blanked when all of it is one unit code."""
    return _posts(spark, base).select("tweet_id", strip_unit_code(_core()).alias("text"))


STRIP_INCIDENT_WORDS_SQL = (
    f"SELECT tweet_id, regexp_replace({_CORE_SQL}, {_sql_str('(?i)' + '|'.join(_R.noise_words))}, ' ', 'g') AS text "
    "FROM posts"
)


def strip_incident_words(spark: SparkSession, base: str) -> DataFrame:
    """Each post's incident text with the incident words blanked."""
    return _posts(spark, base).select("tweet_id", strip_words(_core()).alias("text"))


LOCATION_SQL = f"SELECT tweet_id, {ubicacion_sql(_CORE_SQL)} AS ubicacion FROM posts"


def location_query(spark: SparkSession, base: str) -> DataFrame:
    """Each post's location text with the country suffix, NULL when empty."""
    return _posts(spark, base).select("tweet_id", location(_core()).alias("ubicacion"))


JOIN_UNITS_SQL = f"SELECT tweet_id, {unidades_sql(_CORE_SQL)} AS unidades FROM posts"


def join_units_query(spark: SparkSession, base: str) -> DataFrame:
    """Each post's unit codes joined by ', ' ('' when none)."""
    return _posts(spark, base).select("tweet_id", join_units(unit_codes(_core())).alias("unidades"))


FORMAT_DATES_SQL = "SELECT run_ts, strftime(fecha, '%Y-%m-%d') AS fecha, username, tipo_incidente, ubicacion, unidades, texto FROM runs"


def format_dates_query(spark: SparkSession, base: str) -> DataFrame:
    """Stored snapshot rows with their dates rendered as yyyy-MM-dd."""
    return format_dates(read_table(spark, base, "runs"))


STRINGIFY_SQL = (
    "SELECT " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), '') AS {c}" for c in ["run_ts", *CURATED_COLUMNS]) + " FROM runs"
)


def stringify_query(spark: SparkSession, base: str) -> DataFrame:
    """Stored snapshot rows with every value as text, NULL as ''."""
    return stringify(read_table(spark, base, "runs"))


FIRST_EXISTING_SQL = "SELECT run_ts, texto FROM runs"


def first_existing_query(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot text taken from the first of text_clean, texto, text that the table has."""
    runs = read_table(spark, base, "runs")
    return runs.select("run_ts", first_existing(runs, ["text_clean", "texto", "text"]).alias("texto"))


REQUIRE_COLUMNS_SQL = "SELECT " + ", ".join(CURATED_COLUMNS) + " FROM runs"


def require_columns_query(spark: SparkSession, base: str) -> DataFrame:
    """The six curated columns of the snapshot rows, failing if any is missing."""
    return require_columns(read_table(spark, base, "runs"), CURATED_COLUMNS)


def conform_schema(spark: SparkSession, base: str) -> DataFrame:
    """Sheet rows cast to the curated schema (values that do not cast become NULL)."""
    return conform(read_table(spark, base, "sheet_rows"), CURATED)


ENSURE_DATE_SQL = f"SELECT *, {fecha_sql('created_at')} AS fecha FROM posts"


def ensure_date_query(spark: SparkSession, base: str) -> DataFrame:
    """Posts with a local date column added (kept if already present)."""
    return ensure_date(_posts(spark, base))


def ingest_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Posts re-stamped with their requested handle and one landing time for the batch."""
    posts = _posts(spark, base).drop("ingest_ts")
    return with_lineage(posts, F.col("source_username"), format_ingest_ts())


def union_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Raw posts from both landing paths (the posts table and freshly ingested pages),
    each with its local date, concatenated by column name with duplicates kept."""
    pages = ingest(read_table(spark, base, "responses"), read_table(spark, base, "profiles"))
    return union_batches(ensure_date(_posts(spark, base)), pages)
