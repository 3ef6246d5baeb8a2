"""Jobs over the curated incident table: normalize, curate, preview, cap, number, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.operators.dedup import latest_landing
from brasa.operators.posts import original_posts
from brasa.operators.ranking import newest_first_order, newest_rows, number_rows, top_rows
from brasa.plans.common import stage_root
from brasa.plans.pipeline import (
    CURATED_INCIDENTS_SQL,
    NORMALIZED_POSTS_SQL,
    WITH_CURATED_SQL,
    curate_posts,
    normalize,
)
from brasa.schemas import CURATED, CURATED_COLUMNS, POSTS
from brasa.sources.stages import read_stage, write_stage
from brasa.sources.tables import read_table

__all__ = [
    "CURATED_INCIDENTS_SQL",
    "NORMALIZED_POSTS_SQL",
    "curate_incidents",
    "curated_incidents",
    "normalize_posts",
]


def curated_incidents(spark: SparkSession, base: str) -> DataFrame:
    """The curated incident table built from ``posts`` in ``base`` (lazy, nothing stored)."""
    return curate_posts(read_table(spark, base, "posts"))


def normalize_posts(spark: SparkSession, base: str) -> DataFrame:
    """Every raw post normalized (one row per row, repeats kept); replaces the normalized stage."""
    out = normalize(read_table(spark, base, "posts"))
    root = stage_root(spark, base)
    write_stage(out, root, "normalized")
    return read_stage(spark, root, "normalized")


def curate_incidents(spark: SparkSession, base: str) -> DataFrame:
    """The deduplicated curated incident table; replaces the curated stage."""
    root = stage_root(spark, base)
    write_stage(curated_incidents(spark, base), root, "curated")
    return read_stage(spark, root, "curated", schema=CURATED)


RECENT_INCIDENTS_SQL = (
    WITH_CURATED_SQL
    + "SELECT CAST(row_number() OVER (ORDER BY fecha DESC NULLS LAST, username NULLS LAST, "
    "tipo_incidente NULLS LAST, ubicacion NULLS LAST, unidades NULLS LAST, texto NULLS LAST) AS BIGINT) AS n, "
    "fecha, username, tipo_incidente, ubicacion, unidades FROM curated "
    "ORDER BY n LIMIT 50"
)


def recent_incidents(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    """The operator's preview: the newest ``n`` incidents, numbered from 1, without their text."""
    top = top_rows(curated_incidents(spark, base), n, newest_first_order())
    return number_rows(top, newest_first_order(), small=True).select(
        "n", "fecha", "username", "tipo_incidente", "ubicacion", "unidades"
    )


ROW_CAP_SQL = (
    WITH_CURATED_SQL
    + "SELECT * FROM curated ORDER BY fecha DESC NULLS LAST, username NULLS LAST, tipo_incidente NULLS LAST, "
    "ubicacion NULLS LAST, unidades NULLS LAST, texto NULLS LAST LIMIT 100000"
)


def row_cap(spark: SparkSession, base: str, limit: int = 100_000) -> DataFrame:
    """The curated table cut to its newest ``limit`` rows, for size-bounded consumers."""
    return newest_rows(curated_incidents(spark, base), limit, newest_first_order()).select(*CURATED_COLUMNS)


NUMBER_ROWS_SQL = (
    WITH_CURATED_SQL
    + "SELECT CAST(row_number() OVER (ORDER BY fecha DESC NULLS LAST, username NULLS LAST, "
    "tipo_incidente NULLS LAST, ubicacion NULLS LAST, unidades NULLS LAST, texto NULLS LAST) AS BIGINT) AS n, "
    "fecha, username, tipo_incidente, ubicacion, unidades, texto FROM curated"
)


def number_all_rows(spark: SparkSession, base: str) -> DataFrame:
    """The whole curated table numbered from 1, newest incidents first."""
    numbered = number_rows(curated_incidents(spark, base), newest_first_order())
    return numbered.select("n", *CURATED_COLUMNS)


NEWEST_FIRST_SQL = (
    WITH_CURATED_SQL
    + "SELECT * FROM curated ORDER BY fecha DESC NULLS LAST, username NULLS LAST, tipo_incidente NULLS LAST, "
    "ubicacion NULLS LAST, unidades NULLS LAST, texto NULLS LAST"
)


def newest_first(spark: SparkSession, base: str) -> DataFrame:
    """The curated table sorted newest date first, NULL dates last, ties on the other columns."""
    return curated_incidents(spark, base).orderBy(*newest_first_order())


def stage_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """The raw posts stored as a delimited-text stage (replaced) and read back unchanged."""
    root = stage_root(spark, base)
    write_stage(read_table(spark, base, "posts"), root, "posts_csv", fmt="csv")
    return read_stage(spark, root, "posts_csv", fmt="csv", schema=POSTS)


STAGE_ROUND_TRIP_SQL = "SELECT * FROM posts"

ORIGINAL_POSTS_SQL = "SELECT * FROM posts WHERE kind IS NULL OR kind NOT IN ('retweets', 'replies')"


def original_posts_query(spark: SparkSession, base: str) -> DataFrame:
    """Raw posts without reposts and replies, all columns unchanged."""
    return original_posts(read_table(spark, base, "posts"))


DEDUP_BY_ID_SQL = (
    "SELECT tweet_id, author_id, username, name, verified, created_at, text, lang, ingest_ts, source_username, kind "
    "FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY ingest_ts DESC NULLS LAST, "
    "text DESC NULLS LAST, author_id DESC NULLS LAST, username DESC NULLS LAST, name DESC NULLS LAST, "
    "verified DESC NULLS LAST, created_at DESC NULLS LAST, lang DESC NULLS LAST, source_username DESC NULLS LAST, "
    "kind DESC NULLS LAST) AS r FROM posts) WHERE r = 1"
)


def dedup_by_id(spark: SparkSession, base: str) -> DataFrame:
    """One raw row per post id, keeping the latest landing."""
    return latest_landing(read_table(spark, base, "posts"))


def dedup_by_content(spark: SparkSession, base: str) -> DataFrame:
    """Normalized posts deduplicated on content (no id column): one row per
    (fecha, username, ubicacion, text_clean), NULL equal to NULL, curated columns."""
    from brasa.plans.pipeline import curate

    return curate(normalize(read_table(spark, base, "posts")))


DEDUP_BY_CONTENT_SQL = (
    "WITH posts_c AS (" + NORMALIZED_POSTS_SQL + ") "
    "SELECT DISTINCT fecha, username, tipo_incidente, ubicacion, unidades, text_clean AS texto FROM posts_c"
)


def curated_columns(spark: SparkSession, base: str) -> DataFrame:
    """The curated projection of the normalized table, without deduplication."""
    from brasa.operators.columns import select_curated

    return select_curated(normalize(read_table(spark, base, "posts")))


CURATED_COLUMNS_SQL = (
    "WITH posts_c AS (" + NORMALIZED_POSTS_SQL + ") "
    "SELECT fecha, username, tipo_incidente, ubicacion, unidades, text_clean AS texto FROM posts_c"
)


def latest_landings(
    spark: SparkSession, base: str, originals_first: bool = True, only: DataFrame | None = None
) -> DataFrame:
    """Original posts, one per id (latest landing), with every normalized field and the raw columns.

    Landings of one post can differ in kind. Reposts and replies are dropped before the
    latest landing is chosen; with ``originals_first=False`` after, which loses a post
    whose latest landing is one. ``only`` (tweet_id) names the posts wanted, if not all.
    """
    from brasa.plans.pipeline import with_incident_fields
    from brasa.functions.text import clean_text
    from brasa.operators.columns import ensure_date

    posts = read_table(spark, base, "posts")
    if only is not None:
        posts = posts.join(only, "tweet_id", "left_semi")
    posts = latest_landing(original_posts(posts)) if originals_first else original_posts(latest_landing(posts))
    dated = ensure_date(posts)
    return with_incident_fields(dated.withColumn("text_clean", clean_text(F.col("text"))))
