"""Incidents keyed by post id, merged from batches of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brasa.operators.dedup import latest_landing
from brasa.operators.posts import original_posts
from brasa.plans.pipeline import ORIGINAL_FILTER_SQL, incident_fields_sql, normalize
from brasa.session import fresh_path
from brasa.sources.incident_store import TIE_TEXT, merge
from brasa.sources.tables import read_table

UPSERT_COLUMNS = ["tweet_id", "ingest_ts", "fecha", "username", "tipo_incidente", "ubicacion", "unidades", "text_clean"]


def incoming_incidents(posts: DataFrame) -> DataFrame:
    """A batch of posts as store rows: originals, latest landing per id, normalized."""
    latest = latest_landing(original_posts(posts))
    n = normalize(latest, keep=("tweet_id", "ingest_ts", "text"))
    return n.withColumnRenamed("text", TIE_TEXT)


def merge_posts(spark: SparkSession, store: str, posts: DataFrame) -> DataFrame:
    """Merges a batch of posts into the incident store at ``store``; returns the merged table."""
    return merge(spark, store, incoming_incidents(posts)).select(*UPSERT_COLUMNS)


UPSERT_INCIDENTS_BY_ID_SQL = (
    "WITH o AS (SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY "
    "ingest_ts DESC NULLS LAST, text DESC NULLS LAST, author_id DESC NULLS LAST, username DESC NULLS LAST, "
    "name DESC NULLS LAST, verified DESC NULLS LAST, created_at DESC NULLS LAST, lang DESC NULLS LAST, "
    f"source_username DESC NULLS LAST, kind DESC NULLS LAST) AS r FROM posts WHERE {ORIGINAL_FILTER_SQL}) WHERE r = 1), "
    f"n AS ({incident_fields_sql('o')}) "
    "SELECT tweet_id, ingest_ts, fecha, username, tipo_incidente, ubicacion, unidades, text_clean FROM n"
)


def upsert_incidents_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Merges the landed posts into a new incident store keyed by post id and returns it."""
    return merge_posts(spark, fresh_path(spark, "incident_store", "by_id"), read_table(spark, base, "posts"))
