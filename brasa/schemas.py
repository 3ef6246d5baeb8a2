"""Declared schemas of the feed's tables and of every stage the pipeline stores."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, B, D, I, L, TS = StringType(), BooleanType(), DateType(), IntegerType(), LongType(), TimestampType()

PROFILES = _schema(("id", S), ("username", S), ("name", S), ("verified", B))
WATCHLIST = _schema(("handle", S), ("max_results", I), ("active", B), ("added_at", TS))
RESPONSES = _schema(("response_id", L), ("source_username", S), ("status", I), ("fetched_at", TS), ("body", S))
POSTS = _schema(
    ("tweet_id", S), ("author_id", S), ("username", S), ("name", S), ("verified", B), ("created_at", S),
    ("text", S), ("lang", S), ("ingest_ts", S), ("source_username", S), ("kind", S),
)
RAW = _schema(
    ("tweet_id", S), ("author_id", S), ("username", S), ("name", S), ("verified", B), ("created_at", S),
    ("text", S), ("lang", S), ("ingest_ts", S), ("source_username", S), ("fecha", D),
)
NORMALIZED = _schema(
    ("fecha", D), ("username", S), ("tipo_incidente", S), ("ubicacion", S), ("unidades", S), ("text_clean", S)
)
CURATED = _schema(
    ("fecha", D), ("username", S), ("tipo_incidente", S), ("ubicacion", S), ("unidades", S), ("texto", S)
)
RUNS = _schema(("run_ts", S), *[(f.name, f.dataType) for f in CURATED.fields])
SHEET_ROWS = _schema(
    ("row_no", L), ("fecha", S), ("username", S), ("tipo_incidente", S), ("ubicacion", S), ("unidades", S),
    ("texto", S),
)
REVIEWS = _schema(("tweet_id", S), ("reviewer", S), ("label", S), ("reviewed_at", TS))

# One landed timeline page, as the social API returns it.
TIMELINE_POST = _schema(("id", S), ("author_id", S), ("created_at", S), ("text", S), ("lang", S))
TIMELINE_USER = _schema(("id", S), ("username", S), ("name", S), ("verified", B))
TIMELINE_BODY = _schema(
    ("data", ArrayType(TIMELINE_POST)),
    ("includes", _schema(("users", ArrayType(TIMELINE_USER)))),
    ("meta", _schema(("result_count", I))),
)

CURATED_COLUMNS = [f.name for f in CURATED.fields]

TABLE_SCHEMAS = {
    "profiles": PROFILES,
    "watchlist": WATCHLIST,
    "responses": RESPONSES,
    "posts": POSTS,
    "runs": RUNS,
    "sheet_rows": SHEET_ROWS,
    "reviews": REVIEWS,
}
