"""Jobs that keep the feed and its rules in order: what was missed, mislabelled, or stored by older rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.functions.dates import parse_instant
from brasa.functions.handles import handle_form
from brasa.functions.text import clean_text, strip_dispatch_prefix
from brasa.functions.units import describe_unit, unit_codes
from brasa.operators.dedup import latest_landing
from brasa.operators.periods import count_within, uncovered
from brasa.plans.ingest import PROFILE_HISTORY_SQL, profile_history
from brasa.plans.pipeline import (
    LATEST_LANDING_CTE,
    PAGES_CTE,
    VALID_RESPONSE_SQL,
    handle_form_sql,
    incident_fields_sql,
    instant_sql,
    text_clean_sql,
    text_core_sql,
    tipo_sql,
    with_incident_fields,
)
from brasa.plans.quality import CANONICAL_LABEL_SQL, UNIT_DESCRIPTION_SQL, review_labels, rule_predictions
from brasa.schemas import RUNS
from brasa.session import fresh_path
from brasa.sources.runs import read_store
from brasa.sources.tables import read_table
from brasa.sources.timelines import failure_reason, parse_timelines

TIMELINE_GAPS_SQL = f"""
WITH {PAGES_CTE},
posts_of AS (SELECT response_id, source_username, fetched_at, unnest(data).created_at AS created_at FROM pages),
covered AS (
    SELECT {handle_form_sql("source_username")} AS account, min({instant_sql("created_at")}) AS a,
           any_value(timezone('UTC', fetched_at)) AS b
    FROM posts_of GROUP BY response_id, source_username HAVING a <= b
),
ends AS (
    SELECT *, max(b) OVER (PARTITION BY account ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until
    FROM covered
),
failed AS (
    SELECT {handle_form_sql("source_username")} AS account, timezone('UTC', fetched_at) AS at
    FROM responses WHERE NOT {VALID_RESPONSE_SQL}
)
SELECT account, until AS gap_start, a AS gap_end,
       (SELECT count(*) FROM failed f WHERE f.account = ends.account AND f.at > until AND f.at < a) AS failed_fetches
FROM ends WHERE until < a
"""


def timeline_gaps(spark: SparkSession, base: str) -> DataFrame:
    """The periods that each account's fetched pages left uncovered, to be fetched again.

    A valid page covers all time from its oldest post to when it was fetched; one without a
    readable post time covers nothing. ``failed_fetches`` counts the account's responses
    without a valid page that came in during the gap: the likely reason for it.
    """
    responses = read_table(spark, base, "responses")
    account = handle_form(F.col("source_username")).alias("account")
    times = F.transform("page.data", lambda post: parse_instant(post["created_at"]))
    pages = parse_timelines(responses).select(account, F.array_min(times).alias("start"), F.col("fetched_at").alias("end"))
    failed = responses.where(failure_reason(F.col("status"), F.col("body")).isNotNull()).select(account, "fetched_at")
    return count_within(uncovered(pages, "account"), failed, "account", "fetched_at", "failed_fetches")


_PHRASES_SQL = """
    SELECT DISTINCT tweet_id, reviewed, missed, array_to_string(w[i:i + n - 1], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, len(w))) AS i FROM words), (VALUES (1), (2), (3)) AS sizes(n)
    WHERE i + n - 1 <= len(w)
"""

RULE_CANDIDATES_SQL = f"""
WITH {LATEST_LANDING_CTE},
named AS (SELECT tweet_id, {CANONICAL_LABEL_SQL} AS reviewed, reviewed_at, reviewer FROM reviews),
labels AS (
    SELECT tweet_id, reviewed FROM named WHERE reviewed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY reviewed_at DESC NULLS LAST, reviewer NULLS LAST, reviewed) = 1
),
cores AS (SELECT tweet_id, {text_core_sql(text_clean_sql("text"))} AS core FROM latest),
words AS (
    SELECT tweet_id, reviewed, reviewed IS DISTINCT FROM {tipo_sql("core")} AS missed, string_split(upper(core), ' ') AS w
    FROM labels JOIN cores USING (tweet_id) WHERE core <> ''
),
phrases AS ({_PHRASES_SQL}),
counts AS (SELECT reviewed, phrase, count(*) FILTER (WHERE missed) AS missed, count(*) AS posts FROM phrases GROUP BY ALL)
SELECT reviewed, phrase, missed, CAST(sum(posts) OVER (PARTITION BY phrase) - posts AS BIGINT) AS others
FROM counts QUALIFY missed > 0
"""


def phrases(words: Column, longest: int = 3) -> Column:
    """The distinct runs of one to ``longest`` consecutive elements of an array, each joined by a space."""

    def runs(size: int) -> Column:
        starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1))
        return F.coalesce(F.transform(starts, lambda i: F.array_join(F.slice(words, i, F.lit(size)), " ")), F.array().cast("array<string>"))

    return F.array_distinct(F.concat(*[runs(size) for size in range(1, longest + 1)]))


def rule_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Words and phrases of reviewed posts that the keyword rules mislabel.

    For each label given by reviewers and each phrase of one to three words: ``missed`` posts with that label
    to which the rules give another one, and ``others``, posts of other labels that hold the
    phrase as well. A phrase with many of the first and few of the second makes a good rule.
    """
    labels = review_labels(read_table(spark, base, "reviews"))
    posts = latest_landing(read_table(spark, base, "posts").join(labels.select("tweet_id"), "tweet_id", "left_semi"))
    core = F.upper(strip_dispatch_prefix(clean_text(F.col("text"))))
    posts = posts.select("tweet_id", core.alias("core")).join(rule_predictions(posts), "tweet_id").join(labels, "tweet_id")
    missed = (~F.col("reviewed").eqNullSafe(F.col("predicted"))).cast("long").alias("missed")
    words = posts.where(F.col("core") != "").select("reviewed", missed, F.split("core", " ").alias("words"))
    found = words.select("reviewed", "missed", F.explode(phrases(F.col("words"))).alias("phrase"))
    counts = found.groupBy("phrase", "reviewed").agg(F.sum("missed").alias("missed"), F.count("*").alias("posts"))
    # One row for each label: a phrase brings no more than ten together.
    each = F.collect_list(F.struct("reviewed", "missed", "posts"))
    counts = counts.groupBy("phrase").agg(F.sum("posts").alias("all"), each.alias("each")).select("phrase", "all", F.inline("each"))
    return counts.where("missed > 0").select("reviewed", "phrase", "missed", (F.col("all") - F.col("posts")).alias("others"))


REPAIR_SNAPSHOTS_SQL = f"""
WITH repaired AS ({incident_fields_sql("(SELECT run_ts, fecha, username, texto FROM runs WHERE texto IS NOT NULL)", "texto", None)})
SELECT run_ts, fecha, username, tipo_incidente, ubicacion, unidades, text_clean AS texto FROM repaired
UNION SELECT run_ts, fecha, username, tipo_incidente, ubicacion, unidades, texto FROM runs WHERE texto IS NULL
"""


def repaired_rows(store: DataFrame) -> DataFrame:
    """Snapshot rows with type, location, units and text as the current rules read their stored text.

    Rows without text stay as they are; rows of one run that are then equal become one.
    """
    columns = [field.name for field in RUNS.fields]
    fresh = store.select("run_ts", "fecha", "username", "texto", clean_text(F.col("texto")).alias("text_clean"))
    fresh = with_incident_fields(fresh.where(F.col("texto").isNotNull())).drop("texto").withColumnRenamed("text_clean", "texto")
    return fresh.select(columns).unionByName(store.where(F.col("texto").isNull()).select(columns)).distinct()


def rebuild_store(store: DataFrame, path: str) -> DataFrame:
    """Writes all snapshots of ``store``, repaired, to the new folder ``path`` and returns them as stored.

    The old store is only read, so it stays whole if the job fails; ``path`` must not exist yet, and holds a
    partition for each run label once the job has succeeded.
    """
    repaired_rows(store).write.partitionBy("run_ts").parquet(path)
    return read_store(store.sparkSession, path).select([field.name for field in RUNS.fields])


def repair_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Every stored snapshot rebuilt from its texts under the current rules."""
    return rebuild_store(read_table(spark, base, "runs"), fresh_path(spark, "snapshots", "repaired"))


# A whole token of letters, an optional hyphen and digits: what looks like the code of a unit.
_CODE = r"(?<![^ ])[A-Z]+-?[0-9]+(?![^ ])"

UNIT_DESCRIPTION_COVERAGE_SQL = f"""
WITH tokens AS (SELECT unnest(string_split(upper({text_core_sql(text_clean_sql("text"))}), ' ')) AS token FROM posts),
codes AS (
    SELECT regexp_extract(token, '^[A-Z]+') AS prefix, length(regexp_extract(token, '[0-9]+$')) AS digits
    FROM tokens WHERE regexp_full_match(token, '[A-Z]+-?[0-9]+')
),
named AS (SELECT *, {UNIT_DESCRIPTION_SQL} AS description FROM codes)
SELECT prefix, description, count(*) AS mentions, count(*) FILTER (WHERE description IS NOT NULL AND digits <= 3) AS described,
       described / mentions AS share
FROM named GROUP BY prefix, description
"""


def unit_description_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per unit prefix: how many codes posts name, and what share of them the unit dictionary describes."""
    core = F.upper(strip_dispatch_prefix(clean_text(F.col("text"))))
    codes = read_table(spark, base, "posts").select(F.explode(F.regexp_extract_all(core, F.lit(_CODE), F.lit(0))).alias("code"))
    counts = codes.groupBy(F.regexp_extract("code", "^[A-Z]+", 0).alias("prefix")).agg(
        F.count("*").alias("mentions"), F.count(F.when(F.size(unit_codes(F.col("code"), upper=True)) > 0, 1)).alias("described")
    )
    description, share = describe_unit(F.col("prefix")), F.col("described") / F.col("mentions")
    return counts.select("prefix", description.alias("description"), "mentions", "described", share.alias("share"))


AUTHOR_AT_POSTING_SQL = f"""
WITH versions AS ({PROFILE_HISTORY_SQL}),
timed AS (SELECT tweet_id, author_id, created_at, {instant_sql("created_at")} AS written FROM posts)
SELECT tweet_id, author_id, created_at, username, name, verified, valid_from
FROM timed LEFT JOIN versions ON id = author_id AND written >= valid_from AND (valid_to IS NULL OR written < valid_to)
"""


def versions_at(posts: DataFrame, versions: DataFrame) -> DataFrame:
    """``posts`` (tweet_id, author_id, created_at) with the version of their author that was valid at ``created_at``.

    ``versions`` are valid from ``valid_from``, included, to ``valid_to``, excluded or open if NULL. A post without
    a readable time, or from before its author was first seen, has none; every post gives one row.
    """
    versions = versions.withColumnRenamed("id", "author_id")
    at = parse_instant(posts["created_at"])
    valid = (at >= versions["valid_from"]) & (versions["valid_to"].isNull() | (at < versions["valid_to"]))
    joined = posts.join(versions, (posts["author_id"] == versions["author_id"]) & valid, "left")
    return joined.select(*[posts[c] for c in posts.columns], "username", "name", "verified", "valid_from")


def author_at_posting(spark: SparkSession, base: str) -> DataFrame:
    """Every stored post with its author's handle, name and verification as they were when it was written."""
    posts = read_table(spark, base, "posts").select("tweet_id", "author_id", "created_at")
    return versions_at(posts, profile_history(spark, base))
