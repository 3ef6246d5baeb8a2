"""Landed timeline responses: validity, parsing, flattening and author lookup.

A response body is the social API's JSON page: ``data`` holds the posts and
``includes.users`` the author profiles. Parsing happens on executors with
``from_json`` against a declared schema; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasa.functions.dates import local_date
from brasa.functions.json_text import complete_json
from brasa.functions.text import single_line
from brasa.rules import LOCAL_TIME_ZONE
from brasa.schemas import TIMELINE_BODY

REASON_STATUS = "status"
REASON_INVALID_JSON = "invalid_json"


class ResponseError(RuntimeError):
    """A landed response could not be flattened."""


def failure_reason(status: Column, body: Column) -> Column:
    """'status' for a non-200 status, 'invalid_json' when the body is not a JSON object, else NULL.

    The lenient parsers stop after the first value, so the body is also read as the only
    element of an array: text after the object, a second object and single quotes are
    invalid. So is an object that repeats a key, as its value would be ambiguous.
    """
    alone = F.concat(F.lit("["), body, F.lit("]"))
    is_object = (
        F.json_object_keys(body).isNotNull()
        & F.coalesce(F.json_array_length(alone) == 1, F.lit(False))
        & F.try_parse_json(alone).isNotNull()
    )
    return (
        F.when(F.coalesce(status != 200, F.lit(True)), F.lit(REASON_STATUS))
        .when(body.isNull() | ~F.coalesce(is_object, F.lit(False)), F.lit(REASON_INVALID_JSON))
    )


def check_responses(responses: DataFrame, on_error: str = "return") -> DataFrame:
    """Responses that cannot be flattened, with a ``reason`` column.

    ``on_error="fail"`` raises ``ResponseError`` naming the first failure's status and
    body instead (the check runs as one distributed job and stops at the first hit).
    """
    bad = responses.withColumn("reason", failure_reason(F.col("status"), F.col("body"))).where(
        F.col("reason").isNotNull()
    )
    if on_error == "fail":
        first = bad.select("status", "body", "reason").limit(1).collect()
        if first:
            r = first[0]
            raise ResponseError(f"response failed ({r['reason']}): HTTP {r['status']}: {r['body']}")
    return bad


def valid_responses(responses: DataFrame) -> DataFrame:
    """Responses with status 200 whose body is a JSON object."""
    return responses.where(failure_reason(F.col("status"), F.col("body")).isNull())


def parse_timelines(responses: DataFrame, body: str = "body") -> DataFrame:
    """Valid responses with their body parsed into ``page`` (data, includes.users, meta)."""
    return valid_responses(responses).withColumn("page", F.from_json(F.col(body), TIMELINE_BODY))


def read_timelines(spark, path: str) -> DataFrame:
    """Timeline pages stored one JSON document per line, parsed with the declared schema."""
    return spark.read.schema(TIMELINE_BODY).json(path)


def flatten_posts(parsed: DataFrame) -> DataFrame:
    """One row per element of ``page.data`` (pages without data give none), with its
    position ``pos`` from 0 and the element as ``post``."""
    return parsed.select("*", F.posexplode(F.col("page.data")).alias("pos", "post"))


def author_entry(users: Column, author_id: Column) -> Column:
    """The last entry of ``users`` whose id equals ``author_id``; NULL if none."""
    return F.try_element_at(F.filter(users, lambda u: u["id"] == author_id), F.lit(-1))


def with_requested_profile(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Adds ``_profile``: the profile whose username equals ``source_username`` ignoring case.

    Joined per response, before the posts are exploded.
    """
    prof = profiles.select(
        F.lower("username").alias("_handle"),
        F.struct(F.col("id"), F.col("username"), F.col("name"), F.col("verified")).alias("_profile"),
    )
    # Usernames are unique ignoring case; keep one profile per handle all the same.
    prof = prof.groupBy("_handle").agg(F.min_by("_profile", F.col("_profile.id")).alias("_profile"))
    joined = df.join(prof, F.lower(df["source_username"]) == F.col("_handle"), "left")
    return joined.drop("_handle")


def attach_authors(posts: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """Adds ``author``: the post's entry in its own page's ``includes.users`` (last
    duplicate wins), else the whole requested profile (see ``with_requested_profile``),
    else NULL. The two sources are never mixed field by field."""
    if "_profile" not in posts.columns:
        if profiles is None:
            raise ValueError("profiles are needed to resolve authors missing from the page")
        posts = with_requested_profile(posts, profiles)
    entry = author_entry(F.col("page.includes.users"), F.col("post.author_id"))
    return posts.withColumn("author", F.coalesce(entry, F.col("_profile"))).drop("_profile")


def format_ingest_ts(at: dt.datetime | None = None) -> str:
    """A landing time as yyyy-MM-ddTHH:mm:ssZ in UTC; now when not given."""
    at = at or dt.datetime.now(dt.timezone.utc)
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def with_lineage(df: DataFrame, source: Column, at: str | Column | None = None) -> DataFrame:
    """Adds ``source_username`` and one landing time ``ingest_ts`` for the whole batch."""
    ts = at if isinstance(at, Column) else F.lit(at or format_ingest_ts())
    return df.withColumn("source_username", source).withColumn("ingest_ts", ts)


def raw_posts(
    pages: DataFrame,
    profiles: DataFrame,
    ingest_ts: str | Column | None = None,
    tz: str = LOCAL_TIME_ZONE,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The posts of parsed pages as the raw post table (``schemas.RAW``), after the page's columns named in ``keep``.

    Text becomes single-line; ``fecha`` is the local date.
    """
    posts = attach_authors(flatten_posts(with_requested_profile(pages, profiles)))
    ts = ingest_ts if isinstance(ingest_ts, Column) else F.lit(ingest_ts or format_ingest_ts())
    return posts.select(
        *keep,
        F.col("post.id").alias("tweet_id"),
        F.col("post.author_id").alias("author_id"),
        F.col("author.username").alias("username"),
        F.col("author.name").alias("name"),
        F.col("author.verified").alias("verified"),
        F.col("post.created_at").alias("created_at"),
        single_line(F.col("post.text")).alias("text"),
        F.col("post.lang").alias("lang"),
        ts.alias("ingest_ts"),
        F.col("source_username"),
        local_date(F.col("post.created_at"), tz).alias("fecha"),
    )


def ingest(
    responses: DataFrame,
    profiles: DataFrame,
    ingest_ts: str | Column | None = None,
    tz: str = LOCAL_TIME_ZONE,
) -> DataFrame:
    """Landed responses to the raw post table (``schemas.RAW``).

    Invalid responses contribute nothing (see ``check_responses``); a page landed
    twice gives its rows twice.
    """
    return raw_posts(parse_timelines(responses), profiles, ingest_ts, tz)


def parse_cut_timelines(responses: DataFrame) -> DataFrame:
    """Responses whose page was cut short, with the posts and users that are complete as ``page``.

    A page was cut short if its body is no valid JSON, but the beginning of a JSON object.
    """
    broken = responses.where(failure_reason(F.col("status"), F.col("body")) == REASON_INVALID_JSON)
    pages = complete_json(broken, "body").where(failure_reason(F.col("status"), F.col("completed")).isNull())
    pages = pages.withColumn("page", F.from_json("completed", TIMELINE_BODY))

    def whole(items: Column, path: str, is_last: Column) -> Column:
        """``items`` without the last one if the cut goes through it; ``path`` has the brackets around it, innermost first."""
        cut = F.endswith("still_open", F.lit(path)) & ((F.length("still_open") > len(path)) | ~F.col("is_between")) & is_last
        return F.when(cut, F.slice(items, F.lit(1), F.greatest(F.size(items) - 1, F.lit(0)))).otherwise(items)

    last_key = lambda text: F.try_element_at(F.json_object_keys(text), F.lit(-1))
    in_data = F.coalesce(last_key(F.col("completed")) == "data", F.lit(False))
    in_users = F.coalesce(
        (last_key(F.col("completed")) == "includes") & (last_key(F.get_json_object("completed", "$.includes")) == "users"), F.lit(False)
    )
    page = F.struct(
        whole(F.col("page.data"), "[{", in_data).alias("data"),
        F.struct(whole(F.col("page.includes.users"), "[{{", in_users).alias("users")).alias("includes"),
    )
    return pages.withColumn("page", page).drop("completed", "still_open", "is_between")
