"""Jobs from landed timeline responses: ingest, checks, end-to-end incidents, accounts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.functions.dates import parse_instant
from brasa.functions.handles import handle_form
from brasa.operators.posts import latest_per_account
from brasa.plans.common import stage_root
from brasa.plans.pipeline import (
    PAGES_CTE,
    VALID_RESPONSE_SQL,
    curate,
    handle_form_sql,
    incident_fields_sql,
    instant_sql,
    normalize,
    raw_posts_cte,
)
from brasa.schemas import CURATED, NORMALIZED, RAW
from brasa.scratch import ScratchTables
from brasa.sources.stages import read_stage, write_stage
from brasa.sources.tables import read_table
from brasa.sources.timelines import (
    check_responses,
    flatten_posts,
    ingest,
    parse_cut_timelines,
    parse_timelines,
    raw_posts,
    with_requested_profile,
    attach_authors,
)

log = logging.getLogger(__name__)

QUARANTINE_COLUMNS = ("response_id", "status", "reason")


def _quarantine(responses: DataFrame) -> DataFrame:
    return check_responses(responses).select(*QUARANTINE_COLUMNS)


def ingest_timelines(spark: SparkSession, base: str, ingest_ts: str | None = None) -> DataFrame:
    """Landed responses to the raw post table; invalid responses go to the quarantine.

    Replaces the raw and quarantine stages and returns the stored raw table.
    """
    responses = read_table(spark, base, "responses")
    root = stage_root(spark, base)
    write_stage(_quarantine(responses), root, "quarantine")
    write_stage(ingest(responses, read_table(spark, base, "profiles"), ingest_ts), root, "raw")
    return read_stage(spark, root, "raw", schema=RAW)


def ingest_timelines_sql(ingest_ts: str) -> str:
    """The raw post table in DuckDB SQL, for a fixed landing time."""
    return f"WITH {raw_posts_cte(ingest_ts)} SELECT * FROM raw"


RESPONSE_CHECK_SQL = (
    "SELECT response_id, source_username, status, CASE WHEN status <> 200 THEN 'status' ELSE 'invalid_json' END "
    f"AS reason, body FROM responses WHERE NOT {VALID_RESPONSE_SQL}"
)


def response_check(spark: SparkSession, base: str) -> DataFrame:
    """Responses that cannot be flattened, with the reason, for retrying the fetches."""
    return check_responses(read_table(spark, base, "responses")).select(
        "response_id", "source_username", "status", "reason", "body"
    )


DISPATCH_TO_INCIDENTS_SQL = (
    f"WITH {raw_posts_cte('1970-01-01T00:00:00Z')}, raw_n AS ({incident_fields_sql('raw', created_at=None)}) "
    "SELECT DISTINCT fecha, username, tipo_incidente, ubicacion, unidades, text_clean AS texto FROM raw_n"
)


def dispatch_to_incidents(spark: SparkSession, base: str, ingest_ts: str | None = None) -> DataFrame:
    """End to end: landed responses to curated incidents, storing every stage.

    Each stage reads the one stored before it, so a failed later stage can be rerun
    alone, and each stored table cuts the lineage of the next.
    """
    root = stage_root(spark, base)
    responses = read_table(spark, base, "responses")
    write_stage(_quarantine(responses), root, "quarantine")
    write_stage(ingest(responses, read_table(spark, base, "profiles"), ingest_ts), root, "raw")
    write_stage(normalize(read_stage(spark, root, "raw", schema=RAW)), root, "normalized")
    write_stage(curate(read_stage(spark, root, "normalized", schema=NORMALIZED)), root, "curated")
    return read_stage(spark, root, "curated", schema=CURATED)


def incident_pipeline(spark: SparkSession, base: str, ingest_ts: str | None = None) -> DataFrame:
    """Landed responses to curated incidents as one lazy plan (nothing stored)."""
    responses = read_table(spark, base, "responses")
    raw = ingest(responses, read_table(spark, base, "profiles"), ingest_ts)
    return curate(normalize(raw))



def salvage_responses(spark: SparkSession, base: str, ingest_ts: str | None = None) -> DataFrame:
    """The complete posts of timeline pages that were cut short, which ingestion sets aside."""
    pages = parse_cut_timelines(read_table(spark, base, "responses"))
    return raw_posts(pages, read_table(spark, base, "profiles"), ingest_ts, keep=("response_id",))


def timeline_scan(spark: SparkSession, base: str) -> DataFrame:
    """Valid responses with their page parsed into nested rows (data, includes, meta)."""
    parsed = parse_timelines(read_table(spark, base, "responses"))
    return parsed.select("response_id", "source_username", "page.data", "page.includes", "page.meta")


FLATTEN_POSTS_SQL = (
    f"WITH {PAGES_CTE}, e AS (SELECT response_id, source_username, unnest(data) AS t, "
    "unnest(generate_series(0, len(data) - 1)) AS pos FROM pages) "
    "SELECT response_id, CAST(pos AS INTEGER) AS pos, t.id AS tweet_id, t.author_id AS author_id, "
    "t.created_at AS created_at, t.text AS text, t.lang AS lang, source_username FROM e"
)


def flatten_posts_query(spark: SparkSession, base: str) -> DataFrame:
    """One row per post element of every valid page, fields as landed."""
    flat = flatten_posts(parse_timelines(read_table(spark, base, "responses")))
    return flat.select(
        "response_id", "pos", F.col("post.id").alias("tweet_id"), "post.author_id", "post.created_at", "post.text",
        "post.lang", "source_username",
    )


AUTHOR_LOOKUP_SQL = (
    f"WITH {raw_posts_cte('')}, e AS (SELECT response_id, t.id AS tweet_id, t.author_id AS author_id, "
    "a.username AS username, a.name AS name, a.verified AS verified FROM authored) SELECT * FROM e"
)


def author_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each landed post's author: its page's includes entry, else the requested profile."""
    pages = with_requested_profile(parse_timelines(read_table(spark, base, "responses")),
                                   read_table(spark, base, "profiles"))
    posts = attach_authors(flatten_posts(pages))
    return posts.select(
        "response_id", F.col("post.id").alias("tweet_id"), F.col("post.author_id").alias("author_id"),
        "author.username", "author.name", "author.verified",
    )


PAGE_CONSISTENCY_SQL = (
    f"WITH {PAGES_CTE} SELECT response_id, source_username, CAST(coalesce(len(data), 0) AS INTEGER) AS posts, "
    "declared, CAST(coalesce(len(users), 0) AS INTEGER) AS authors_listed, "
    "CAST(coalesce(len(list_filter(data, lambda p: NOT coalesce(list_contains(list_transform(users, "
    "lambda u: u.id), p.author_id), false))), 0) AS INTEGER) AS missing_authors, "
    "count(*) OVER (PARTITION BY body) AS copies FROM pages"
)


def page_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Per valid page: posts, declared count, listed authors, posts without a listed
    author, and how many valid pages have exactly the same body."""
    pages = parse_timelines(read_table(spark, base, "responses"))
    data, users = F.col("page.data"), F.col("page.includes.users")

    def size0(c):
        return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))

    missing = F.filter(
        data, lambda p: ~F.coalesce(F.exists(users, lambda u: u["id"] == p["author_id"]), F.lit(False))
    )
    # Many empty pages share one body. Their counts are stored first, as adaptive execution then can split the join.
    pages = pages.withColumn("_body", F.sha2("body", 256))
    copies = ScratchTables(spark, "copies").put(pages.groupBy("_body").agg(F.count("*").alias("copies")))
    return pages.join(copies, "_body").select(
        "response_id",
        "source_username",
        size0(data).alias("posts"),
        F.col("page.meta.result_count").alias("declared"),
        size0(users).alias("authors_listed"),
        size0(missing).alias("missing_authors"),
        "copies",
    )


PROFILE_HISTORY_SQL = (
    f"WITH {PAGES_CTE}, o AS (SELECT response_id, fetched_at, unnest(users) AS u, "
    "unnest(generate_series(1, len(users))) AS pos FROM pages), "
    "l AS (SELECT u.id AS id, u.username AS username, u.name AS name, u.verified AS verified, fetched_at, "
    "response_id FROM (SELECT *, row_number() OVER (PARTITION BY response_id, u.id ORDER BY pos DESC) AS r FROM o) "
    "WHERE r = 1), "
    "c AS (SELECT *, CASE WHEN lag(response_id) OVER w IS NULL OR lag(username) OVER w IS DISTINCT FROM username "
    "OR lag(name) OVER w IS DISTINCT FROM name OR lag(verified) OVER w IS DISTINCT FROM verified THEN 1 ELSE 0 END "
    "AS s FROM l WINDOW w AS (PARTITION BY id ORDER BY fetched_at, response_id)), "
    "v AS (SELECT * FROM c WHERE s = 1) "
    "SELECT id, username, name, verified, timezone('UTC', fetched_at) AS valid_from, "
    "timezone('UTC', lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at, response_id)) AS valid_to FROM v"
)


def profile_history(spark: SparkSession, base: str) -> DataFrame:
    """Versions of each author profile seen in landed pages (slowly changing dimension).

    A version starts at the first observation of a user id and whenever its
    (username, name, verified) differs from the previous observation.
    """
    pages = parse_timelines(read_table(spark, base, "responses"))
    obs = pages.select("response_id", "fetched_at", F.posexplode("page.includes.users").alias("pos", "u"))
    last = Window.partitionBy("response_id", F.col("u.id")).orderBy(F.col("pos").desc())
    obs = obs.withColumn("_r", F.row_number().over(last)).where(F.col("_r") == 1).select(
        F.col("u.id").alias("id"), "u.username", "u.name", "u.verified", "fetched_at", "response_id"
    )
    return profile_versions(obs)


def profile_versions(obs: DataFrame) -> DataFrame:
    """Version rows from (id, username, name, verified, fetched_at, response_id) observations.

    Observations are first ordered within (id, day) chunks, keeping only those that
    differ from the previous one in the same chunk; then only those candidates, a
    handful per chunk, are ordered per id to drop the ones that repeat the last
    observation of the previous chunk. A frequently listed account is thus never
    ordered as a whole in one task.
    """
    attrs = F.struct("username", "name", "verified")
    chunked = obs.withColumn("_a", attrs).withColumn("_chunk", F.to_date(F.col("fetched_at")))
    w1 = Window.partitionBy("id", "_chunk").orderBy("fetched_at", "response_id")
    prev = F.lag("_a").over(w1)
    flagged = chunked.withColumn("_first", prev.isNull() & F.lag("response_id").over(w1).isNull()).withColumn(
        "_diff", ~F.coalesce(prev.eqNullSafe(F.col("_a")), F.lit(False))
    )
    candidates = flagged.where(F.col("_first") | F.col("_diff"))
    last_of_chunk = chunked.groupBy("id", "_chunk").agg(
        F.max_by("_a", F.struct("fetched_at", "response_id")).alias("_last")
    )
    w2 = Window.partitionBy("id").orderBy("_chunk")
    chunk_prev = last_of_chunk.select("id", "_chunk", F.lag("_last").over(w2).alias("_prev_last"))
    joined = candidates.join(chunk_prev, ["id", "_chunk"])
    keep = ~F.col("_first") | ~F.coalesce(F.col("_prev_last").eqNullSafe(F.col("_a")), F.lit(False))
    keep = keep | F.col("_prev_last").isNull() & F.col("_first")
    versions = joined.where(keep)
    w3 = Window.partitionBy("id").orderBy("fetched_at", "response_id")
    return versions.select(
        "id", "username", "name", "verified", F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(w3).alias("valid_to"),
    )


ACCOUNT_RESOLVE_SQL = (
    "SELECT w.handle, p.id, p.username, p.name, p.verified, w.max_results, w.active FROM watchlist w "
    f"JOIN profiles p ON {handle_form_sql('w.handle')} = lower(p.username)"
)


def resolve_accounts(watchlist: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Watch-list rows matched to profiles by handle form, and the rows matching none."""
    forms = watchlist.withColumn("_form", handle_form(F.col("handle")))
    prof = profiles.withColumn("_handle", F.lower("username"))
    cond = forms["_form"] == prof["_handle"]
    matched = forms.join(prof, cond, "inner").select(
        "handle", "id", prof["username"], "name", "verified", "max_results", "active"
    )
    unmatched = forms.join(prof, cond, "left_anti").drop("_form")
    return matched, unmatched


def account_resolve(spark: SparkSession, base: str) -> DataFrame:
    """Resolves the watch list to profiles; handles naming no account are reported as errors
    (logged and stored as the ``unresolved_handles`` stage)."""
    matched, unmatched = resolve_accounts(read_table(spark, base, "watchlist"), read_table(spark, base, "profiles"))
    root = stage_root(spark, base)
    write_stage(unmatched, root, "unresolved_handles")
    bad = read_stage(spark, root, "unresolved_handles")
    for row in bad.select("handle").toLocalIterator():
        log.error("watch-list handle names no account: %r", row["handle"])
    return matched


POSTS_PER_ACCOUNT_SQL = (
    f"WITH w AS (SELECT {handle_form_sql('handle')} AS account, max(max_results) AS mr FROM watchlist "
    "WHERE active AND max_results > 0 GROUP BY 1), "
    f"p AS (SELECT {handle_form_sql('source_username')} AS account, tweet_id, coalesce(arg_min(created_at, (ingest_ts, "
    f"{instant_sql('created_at')}, created_at)) FILTER (WHERE {instant_sql('created_at')} IS NOT NULL), max(created_at)) "
    "AS created_at FROM posts GROUP BY ALL), "
    f"r AS (SELECT p.*, w.mr, row_number() OVER (PARTITION BY p.account ORDER BY {instant_sql('created_at')} "
    "DESC NULLS LAST, try_cast(tweet_id AS DECIMAL(38,0)) DESC NULLS LAST, tweet_id DESC) AS rank "
    "FROM p JOIN w USING (account)) "
    "SELECT account, tweet_id, created_at, CAST(rank AS BIGINT) AS rank FROM r WHERE rank <= mr"
)


def posts_per_account(spark: SparkSession, base: str) -> DataFrame:
    """At most the requested number of newest posts for each active watched account.

    Landings of a post may disagree on when it was written: the earliest landing with a readable time counts.
    """
    wl = read_table(spark, base, "watchlist")
    limits = (
        wl.where(F.col("active") & (F.col("max_results") > 0))
        .groupBy(handle_form(F.col("handle")).alias("account"))
        .agg(F.max("max_results").alias("max_results"))
    )
    posts = read_table(spark, base, "posts").withColumn("account", handle_form(F.col("source_username")))
    written = parse_instant(F.col("created_at"))
    first = F.min(F.when(written.isNotNull(), F.struct("ingest_ts", written.alias("written"), "created_at")))
    posts = posts.join(limits, "account", "left_semi").groupBy("account", "tweet_id").agg(
        F.coalesce(first["created_at"], F.max("created_at")).alias("created_at")
    )
    ranked = latest_per_account(posts, limits)
    return ranked.select("account", "tweet_id", "created_at", "rank")


WATCHLIST_COVERAGE_SQL = (
    f"WITH w AS (SELECT DISTINCT {handle_form_sql('handle')} AS account FROM watchlist), "
    f"pr AS (SELECT DISTINCT {handle_form_sql('username')} AS account FROM profiles), "
    f"r AS (SELECT {handle_form_sql('source_username')} AS account, count(*) AS responses, "
    "count(*) FILTER (WHERE status <> 200) AS failed FROM responses GROUP BY 1), "
    f"p AS (SELECT {handle_form_sql('source_username')} AS account, count(DISTINCT tweet_id) AS posts, "
    "max(ingest_ts) AS last_ingest_ts FROM posts GROUP BY 1) "
    "SELECT w.account, pr.account IS NOT NULL AS resolved, coalesce(r.responses, 0) AS responses, "
    "coalesce(r.failed, 0) AS failed, coalesce(p.posts, 0) AS posts, p.last_ingest_ts FROM w "
    "LEFT JOIN pr ON w.account = pr.account LEFT JOIN r ON w.account = r.account "
    "LEFT JOIN p ON w.account = p.account"
)


def watchlist_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per watched handle form: resolves or not, responses landed and failed, posts, last landing."""
    w = read_table(spark, base, "watchlist").select(handle_form(F.col("handle")).alias("account")).distinct()
    pr = read_table(spark, base, "profiles").select(handle_form(F.col("username")).alias("account")).distinct()
    r = read_table(spark, base, "responses").groupBy(handle_form(F.col("source_username")).alias("account")).agg(
        F.count(F.lit(1)).alias("responses"), F.count(F.when(F.col("status") != 200, 1)).alias("failed")
    )
    p = read_table(spark, base, "posts").groupBy(handle_form(F.col("source_username")).alias("account")).agg(
        F.countDistinct("tweet_id").alias("posts"), F.max("ingest_ts").alias("last_ingest_ts")
    )
    out = (
        w.join(pr.withColumn("_p", F.lit(True)), "account", "left")
        .join(r, "account", "left")
        .join(p, "account", "left")
    )
    return out.select(
        "account",
        F.coalesce("_p", F.lit(False)).alias("resolved"),
        F.coalesce("responses", F.lit(0)).cast("long").alias("responses"),
        F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
        F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
        "last_ingest_ts",
    )


HANDLE_VARIANTS_SQL = (
    "WITH s AS (SELECT username AS sp, true AS prof FROM profiles UNION ALL SELECT handle, false FROM watchlist "
    "UNION ALL SELECT source_username, false FROM responses UNION ALL SELECT source_username, false FROM posts "
    "UNION ALL SELECT username, false FROM posts), "
    f"f AS (SELECT {handle_form_sql('sp')} AS account, sp, prof FROM s WHERE sp IS NOT NULL) "
    "SELECT account, list_sort(list_distinct(list(sp))) AS spellings, bool_or(prof) AS in_profiles FROM f "
    "GROUP BY account HAVING count(DISTINCT sp) >= 2"
)


def handle_variants(spark: SparkSession, base: str) -> DataFrame:
    """Account forms spelled in more than one way across profiles, watch list, responses and posts.

    Each source is first reduced to its distinct spellings, so the posts table
    contributes a handful of rows per account before anything is shuffled far.
    """
    def spellings(table: str, column: str, is_profile: bool) -> DataFrame:
        df = read_table(spark, base, table).select(F.col(column).alias("sp")).where(F.col("sp").isNotNull())
        return df.distinct().withColumn("prof", F.lit(is_profile))

    s = (
        spellings("profiles", "username", True)
        .unionByName(spellings("watchlist", "handle", False))
        .unionByName(spellings("responses", "source_username", False))
        .unionByName(spellings("posts", "source_username", False))
        .unionByName(spellings("posts", "username", False))
    )
    f = s.groupBy(handle_form(F.col("sp")).alias("account"), "sp").agg(F.max("prof").alias("prof"))
    g = f.groupBy("account").agg(
        F.array_sort(F.collect_list("sp")).alias("spellings"), F.max("prof").alias("in_profiles")
    )
    return g.where(F.size("spellings") >= 2)
