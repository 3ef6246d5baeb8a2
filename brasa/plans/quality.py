"""Data-quality and review jobs over raw posts and reviewer labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.functions.classify import classify
from brasa.functions.dates import ingest_ts_valid, parse_instant
from brasa.functions.handles import handle_form, is_repost, mention_handle
from brasa.functions.text import UNICODE_WHITESPACE, clean_text, strip_dispatch_prefix
from brasa.functions.units import describe_unit, unit_codes, unit_prefix
from brasa.operators.columns import ensure_date
from brasa.operators.dedup import latest_landing
from brasa.operators.posts import original_posts
from brasa.plans.common import stage_root
from brasa.plans.pipeline import (
    LATEST_LANDING_CTE,
    ORIGINAL_FILTER_SQL,
    POSTS_NORMALIZED_CTE,
    _sql_str,
    curate_posts,
    handle_form_sql,
    instant_sql,
    text_clean_sql,
    text_core_sql,
    tipo_sql,
    unit_list_sql,
)
from brasa.rules import DEFAULT_RULES
from brasa.sources.stages import write_stage
from brasa.sources.tables import read_table

_WS = _sql_str(UNICODE_WHITESPACE)
_INGEST_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def post_checks(posts: DataFrame) -> DataFrame:
    """Adds ``reasons``: names of the failed checks, in order no_text, bad_time, no_author, bad_ingest."""
    no_text = F.col("text").isNull() | (F.btrim(F.col("text"), F.lit(UNICODE_WHITESPACE)) == "")
    bad_time = parse_instant(F.col("created_at")).isNull()
    no_author = F.col("username").isNull()
    bad_ingest = ~ingest_ts_valid(F.col("ingest_ts"))
    checks = [(no_text, "no_text"), (bad_time, "bad_time"), (no_author, "no_author"), (bad_ingest, "bad_ingest")]
    return posts.withColumn("reasons", F.array_compact(F.array(*[F.when(c, F.lit(n)) for c, n in checks])))


def split_valid(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows passing every check, unchanged; failing rows with their ``reasons``)."""
    checked = post_checks(posts)
    passing = checked.where(F.size("reasons") == 0).drop("reasons")
    failing = checked.where(F.size("reasons") > 0)
    return passing, failing


VALIDATE_POSTS_SQL = (
    "WITH c AS (SELECT tweet_id, created_at, ingest_ts, list_filter([CASE WHEN text IS NULL OR "
    f"trim(text, {_WS}) = '' THEN 'no_text' END, CASE WHEN {instant_sql('created_at')} IS NULL THEN 'bad_time' END, "
    "CASE WHEN username IS NULL THEN 'no_author' END, CASE WHEN NOT coalesce(regexp_matches(ingest_ts, "
    f"'{_INGEST_RE}') AND try_cast(ingest_ts AS TIMESTAMPTZ) IS NOT NULL, false) THEN 'bad_ingest' END], "
    "lambda x: x IS NOT NULL) AS reasons FROM posts) SELECT * FROM c WHERE len(reasons) > 0"
)


def validate_posts(spark: SparkSession, base: str) -> DataFrame:
    """Posts failing the raw stage's checks, with reasons; stores the failing rows as the
    ``rejected_posts`` quarantine and the passing rows, unchanged, as ``validated_posts``."""
    passing, failing = split_valid(read_table(spark, base, "posts"))
    root = stage_root(spark, base)
    write_stage(passing, root, "validated_posts")
    write_stage(failing, root, "rejected_posts")
    return spark.read.parquet(f"{root}/rejected_posts").select("tweet_id", "created_at", "ingest_ts", "reasons")


INVALID_UNIT_CODES_SQL = (
    f"WITH t AS (SELECT tweet_id, unnest(string_split(upper({text_clean_sql('text')}), ' ')) AS token FROM posts) "
    "SELECT token, count(*) AS occurrences, count(DISTINCT tweet_id) AS posts FROM t "
    "WHERE regexp_full_match(token, '[A-Z]+-?[0-9]+') AND NOT "
    f"regexp_full_match(token, '({DEFAULT_RULES.prefix_alternation})-?[0-9]{{1,3}}') GROUP BY token"
)


def invalid_unit_codes(spark: SparkSession, base: str) -> DataFrame:
    """Code-like tokens (letters, optional '-', digits) that are not valid unit codes.

    Only code-like tokens are extracted from each text, so the explode emits a few
    rows per post rather than every word; counts are then aggregated in two steps
    (per token and post, then per token) instead of a distinct count.
    """
    upper = F.upper(clean_text(F.col("text")))
    codes = F.regexp_extract_all(upper, F.lit(r"(?<![^ ])([A-Z]+-?[0-9]+)(?![^ ])"), 1)
    posts = read_table(spark, base, "posts")
    tokens = posts.select("tweet_id", F.explode(codes).alias("token"))
    invalid = tokens.where(~F.col("token").rlike(DEFAULT_RULES.unit_pattern))
    per_post = invalid.groupBy("token", "tweet_id").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("token").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("posts")
    )


REINGEST_EDITS_SQL = (
    "WITH r AS (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY ingest_ts ASC NULLS LAST, "
    "text DESC NULLS LAST) AS rf, row_number() OVER (PARTITION BY tweet_id ORDER BY ingest_ts DESC NULLS LAST, "
    "text DESC NULLS LAST) AS rl FROM posts) "
    "SELECT tweet_id, count(*) AS landings, count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END) "
    "AS texts, max(CASE WHEN rf = 1 THEN text END) AS first_text, max(CASE WHEN rl = 1 THEN text END) AS last_text "
    "FROM r GROUP BY tweet_id HAVING count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END) >= 2"
)


def reingest_edits(spark: SparkSession, base: str) -> DataFrame:
    """Posts landed more than once whose text changed between landings."""
    posts = read_table(spark, base, "posts").select("tweet_id", "text", "ingest_ts")
    by_id = Window.partitionBy("tweet_id")
    first = by_id.orderBy(F.col("ingest_ts").asc_nulls_last(), F.col("text").desc_nulls_last())
    last = by_id.orderBy(F.col("ingest_ts").desc_nulls_last(), F.col("text").desc_nulls_last())
    ranked = posts.withColumn("_rf", F.row_number().over(first)).withColumn("_rl", F.row_number().over(last))
    g = ranked.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("landings"),
        (F.countDistinct("text") + F.max(F.col("text").isNull().cast("int"))).alias("texts"),
        F.max(F.when(F.col("_rf") == 1, F.col("text"))).alias("first_text"),
        F.max(F.when(F.col("_rl") == 1, F.col("text"))).alias("last_text"),
    )
    return g.where(F.col("texts") >= 2).withColumn("texts", F.col("texts").cast("long"))


def first_landings(posts: DataFrame) -> DataFrame:
    """Per post id: the first landing time and the created_at and requested handle of a
    first-landing row (among equally early rows, one that carries a created_at)."""
    order = F.struct(
        "ingest_ts", F.col("created_at").isNull().alias("no_time"), "created_at", "source_username"
    )
    first = F.min_by(F.struct("source_username", "created_at"), order)
    g = posts.groupBy("tweet_id").agg(F.min("ingest_ts").alias("first_ingest_ts"), first.alias("_f"))
    return g.select("tweet_id", "_f.source_username", "_f.created_at", "first_ingest_ts")


LATE_ARRIVALS_SQL = (
    "WITH f AS (SELECT tweet_id, min(ingest_ts) AS first_ingest_ts, "
    "arg_min_null({'s': source_username, 'c': created_at}, (ingest_ts, created_at IS NULL, created_at, "
    "source_username)) AS x "
    "FROM posts GROUP BY tweet_id), "
    f"d AS (SELECT tweet_id, x.s AS source_username, x.c AS created_at, first_ingest_ts, "
    f"(epoch_us({instant_sql('first_ingest_ts')}) - epoch_us({instant_sql('x.c')})) / 3600000000.0 AS delay_hours "
    "FROM f) SELECT * FROM d WHERE delay_hours >= 24"
)


def late_arrivals(spark: SparkSession, base: str, min_hours: float = 24.0) -> DataFrame:
    """Posts whose first landing came ``min_hours`` or more after they were written."""
    f = first_landings(read_table(spark, base, "posts"))
    delay = (
        F.unix_micros(parse_instant(F.col("first_ingest_ts"))) - F.unix_micros(parse_instant(F.col("created_at")))
    ) / F.lit(3_600_000_000.0)
    out = f.withColumn("delay_hours", delay)
    return out.where(F.col("delay_hours") >= min_hours)


def account_latencies(posts: DataFrame) -> DataFrame:
    """(account, tweet_id, latency seconds): first landing of the id minus its created_at.

    Landings of an id may disagree on created_at: the earliest one that has a readable time counts.
    """
    written = parse_instant(F.col("created_at"))
    f = posts.groupBy("tweet_id").agg(
        F.min("ingest_ts").alias("landed"),
        F.min(F.when(written.isNotNull(), F.struct("ingest_ts", written.alias("written")))).alias("first"),
    )
    latency = F.unix_seconds(parse_instant(F.col("landed"))) - F.unix_seconds("first.written")
    f = f.select("tweet_id", latency.alias("latency")).where(F.col("latency").isNotNull())
    accounts = posts.select(handle_form(F.col("source_username")).alias("account"), "tweet_id").distinct()
    return accounts.join(f, "tweet_id")


def nearest_rank(hist: DataFrame, key: str, value: str, pcts: dict[str, int]) -> DataFrame:
    """Lower nearest-rank percentiles from a (key, value, count) histogram.

    The histogram has one row per distinct value, so the per-key ordering runs
    over distinct values rather than raw rows. Percentiles are integers (50 for
    p50) and compared in integer arithmetic.
    """
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_cum", F.sum("_n").over(w)).withColumn("_tot", F.sum("_n").over(Window.partitionBy(key)))
    aggs = [F.min(F.when(F.col("_cum") * 100 >= F.col("_tot") * p, F.col(value))).alias(name) for name, p in pcts.items()]
    return cum.groupBy(key).agg(F.max("_tot").cast("long").alias("posts"), *aggs, F.max(value).alias("max_" + value))


INGEST_LATENCY_BY_ACCOUNT_SQL = (
    f"WITH f AS (SELECT tweet_id, min(ingest_ts) AS fi, arg_min(created_at, (ingest_ts, {instant_sql('created_at')})) "
    f"FILTER (WHERE {instant_sql('created_at')} IS NOT NULL) AS c FROM posts GROUP BY tweet_id), "
    f"l AS (SELECT tweet_id, CAST(floor(epoch_us({instant_sql('fi')}) / 1000000) AS BIGINT) - "
    f"CAST(floor(epoch_us({instant_sql('c')}) / 1000000) AS BIGINT) AS latency FROM f), "
    f"a AS (SELECT DISTINCT {handle_form_sql('source_username')} AS account, tweet_id FROM posts), "
    "j AS (SELECT account, latency FROM a JOIN l USING (tweet_id) WHERE latency IS NOT NULL), "
    "h AS (SELECT account, latency, count(*) AS n FROM j GROUP BY ALL), "
    "c AS (SELECT *, sum(n) OVER (PARTITION BY account ORDER BY latency ROWS UNBOUNDED PRECEDING) AS cum, "
    "sum(n) OVER (PARTITION BY account) AS tot FROM h) "
    "SELECT account, CAST(max(tot) AS BIGINT) AS posts, min(CASE WHEN cum * 100 >= tot * 50 THEN latency END) AS p50, "
    "min(CASE WHEN cum * 100 >= tot * 95 THEN latency END) AS p95, max(latency) AS max_latency FROM c GROUP BY account"
)


def ingest_latency_by_account(spark: SparkSession, base: str) -> DataFrame:
    """Per requested account: posts, median and 95th-percentile landing delay, and the maximum."""
    lat = account_latencies(read_table(spark, base, "posts"))
    hist = lat.groupBy("account", "latency").agg(F.count(F.lit(1)).alias("_n"))
    out = nearest_rank(hist, "account", "latency", {"p50": 50, "p95": 95})
    return out.select("account", "posts", "p50", "p95", F.col("max_latency"))


def label_form(label: Column) -> Column:
    """A review label compared loosely: surrounding white space trimmed, lower-cased."""
    return F.lower(F.btrim(label, F.lit(UNICODE_WHITESPACE)))


REVIEW_AGREEMENT_SQL = (
    f"WITH r AS (SELECT tweet_id, reviewer, lower(trim(label, {_WS})) AS f FROM reviews WHERE label IS NOT NULL) "
    "SELECT tweet_id, count(*) AS reviews, count(DISTINCT reviewer) AS reviewers, count(DISTINCT f) AS labels, "
    "count(DISTINCT f) = 1 AS agreed FROM r GROUP BY tweet_id HAVING count(*) >= 2"
)


def review_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Agreement between reviewers on posts labeled more than once."""
    r = read_table(spark, base, "reviews").where(F.col("label").isNotNull()).withColumn("_f", label_form(F.col("label")))
    g = r.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.countDistinct("reviewer").alias("reviewers"),
        F.countDistinct("_f").alias("labels"),
    )
    return g.where(F.col("reviews") >= 2).withColumn("agreed", F.col("labels") == 1)


def canonical_label(label: Column) -> Column:
    """The rule label a review label names (ignoring case and surrounding space); NULL if none."""
    mapping = F.create_map(*[F.lit(x) for lab in DEFAULT_RULES.labels for x in (lab.lower(), lab)])
    return F.try_element_at(mapping, label_form(label))


def review_labels(reviews: DataFrame) -> DataFrame:
    """Per reviewed post: the latest review naming a rule label (ties: smallest reviewer), canonical."""
    r = reviews.withColumn("reviewed", canonical_label(F.col("label"))).where(F.col("reviewed").isNotNull())
    w = Window.partitionBy("tweet_id").orderBy(F.col("reviewed_at").desc_nulls_last(), F.col("reviewer").asc_nulls_last(),
                                               F.col("reviewed").asc())
    return r.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("tweet_id", "reviewed")


CANONICAL_LABEL_SQL = "CASE lower(trim(label, " + _WS + ")) " + " ".join(
    f"WHEN {_sql_str(lab.lower())} THEN {_sql_str(lab)}" for lab in DEFAULT_RULES.labels
) + " END"

RULE_VS_REVIEW_SQL = (
    f"WITH {LATEST_LANDING_CTE}, rv AS (SELECT tweet_id, {CANONICAL_LABEL_SQL} AS reviewed, reviewed_at, reviewer "
    "FROM reviews), rl AS (SELECT tweet_id, reviewed FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id "
    "ORDER BY reviewed_at DESC NULLS LAST, reviewer ASC NULLS LAST, reviewed) AS r FROM rv WHERE reviewed IS NOT NULL) "
    f"WHERE r = 1), pr AS (SELECT tweet_id, {tipo_sql(text_core_sql(text_clean_sql('text')))} AS predicted FROM latest) "
    "SELECT reviewed, predicted, count(*) AS posts FROM rl JOIN pr USING (tweet_id) GROUP BY ALL"
)


def rule_predictions(posts: DataFrame) -> DataFrame:
    """(tweet_id, predicted): the keyword rules on each post's latest landing."""
    latest = latest_landing(posts)
    return latest.select("tweet_id", classify(strip_dispatch_prefix(clean_text(F.col("text")))).alias("predicted"))


def rule_vs_review(spark: SparkSession, base: str) -> DataFrame:
    """Confusion table: review label against the keyword classifier's label."""
    labels = review_labels(read_table(spark, base, "reviews"))
    reviewed = read_table(spark, base, "posts").join(labels.select("tweet_id"), "tweet_id", "left_semi")
    pred = rule_predictions(reviewed)
    return labels.join(pred, "tweet_id").groupBy("reviewed", "predicted").agg(F.count(F.lit(1)).alias("posts"))


MENTION_COUNTS_SQL = (
    f"WITH {LATEST_LANDING_CTE}, m AS (SELECT lower(coalesce(nullif(regexp_extract(text, '^RT @([A-Za-z0-9_]+):', 1), ''), "
    "nullif(regexp_extract(text, '^@([A-Za-z0-9_]+)', 1), ''))) AS handle, "
    "coalesce(regexp_matches(text, '^RT @([A-Za-z0-9_]+):'), false) AS rt, lower(username) AS u FROM latest) "
    "SELECT handle, count(*) FILTER (WHERE rt) AS reposts, count(*) FILTER (WHERE NOT rt) AS replies, "
    "count(DISTINCT u) AS by_accounts FROM m WHERE handle IS NOT NULL GROUP BY handle"
)


def mentions(posts: DataFrame) -> DataFrame:
    """(tweet_id, source account, mentioned handle, is_repost) for reposts and replies, one per post id."""
    latest = latest_landing(posts.select("tweet_id", "ingest_ts", "text", "username"))
    m = latest.select(
        "tweet_id", F.lower("username").alias("account"), mention_handle(F.col("text")).alias("handle"),
        is_repost(F.col("text")).alias("is_repost"),
    )
    return m.where(F.col("handle").isNotNull())


def mention_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each account is reposted or replied to, and by how many accounts."""
    m = mentions(read_table(spark, base, "posts"))
    return m.groupBy("handle").agg(
        F.count(F.when(F.col("is_repost"), 1)).alias("reposts"),
        F.count(F.when(~F.col("is_repost"), 1)).alias("replies"),
        F.countDistinct("account").alias("by_accounts"),
    )


#: The dictionary's description of the unit prefix in column ``prefix``.
UNIT_DESCRIPTION_SQL = "CASE prefix " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in DEFAULT_RULES.units.items()) + " END"

UNIT_DESCRIPTIONS_SQL = (
    f"WITH u AS (SELECT tweet_id, {unit_list_sql(text_core_sql(text_clean_sql('text')))} AS l FROM posts), "
    "e AS (SELECT tweet_id, unnest(l) AS unit, unnest(generate_series(1, len(l))) AS pos FROM u) "
    "SELECT tweet_id, CAST(pos AS INTEGER) AS pos, unit, regexp_extract(unit, '^([A-Z]+)', 1) AS prefix, CASE "
    "regexp_extract(unit, '^([A-Z]+)', 1) "
    + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in DEFAULT_RULES.units.items())
    + " END AS description FROM e"
)


def unit_descriptions(spark: SparkSession, base: str) -> DataFrame:
    """Every unit mentioned in each post (repeats kept) with its position, prefix and description."""
    posts = read_table(spark, base, "posts")
    units = unit_codes(strip_dispatch_prefix(clean_text(F.col("text"))))
    e = posts.select("tweet_id", F.posexplode(units).alias("pos", "unit"))
    return e.select(
        "tweet_id", (F.col("pos") + 1).cast("int").alias("pos"), "unit", unit_prefix(F.col("unit")).alias("prefix"),
        describe_unit(unit_prefix(F.col("unit"))).alias("description"),
    )


REVIEWED_INCIDENTS_SQL = f"""
WITH {POSTS_NORMALIZED_CTE},
named AS (SELECT tweet_id, {CANONICAL_LABEL_SQL} AS label, reviewed_at, reviewer FROM reviews),
labelled AS (
    SELECT p.fecha, p.username, p.tipo_incidente, p.ubicacion, p.unidades, p.text_clean AS texto, n.label, n.reviewed_at, n.reviewer
    FROM posts_n p LEFT JOIN named n ON n.tweet_id = p.tweet_id AND n.label IS NOT NULL WHERE {ORIGINAL_FILTER_SQL}
)
SELECT fecha, username, coalesce(label, tipo_incidente) AS tipo_incidente, ubicacion, unidades, texto, label IS NOT NULL AS reviewed
FROM labelled QUALIFY row_number() OVER (
    PARTITION BY fecha, username, ubicacion, texto ORDER BY reviewed_at DESC NULLS LAST, reviewer NULLS LAST, label) = 1
"""


def with_reviewed_types(incidents: DataFrame, posts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Curated ``incidents`` of ``posts`` with the type that reviewers gave them, where they did.

    The latest review that names a type counts, whichever of an incident's posts it is about (ties: smallest
    reviewer, then smallest label). ``reviewed`` tells where the type comes from. Only reviewed posts are cleaned and
    grouped, so beside the incidents themselves no more rows move than there are reviews.
    """
    order = F.struct((-F.unix_micros("reviewed_at")).alias("age"), "reviewer", canonical_label(F.col("label")).alias("label"))
    usable = reviews.where(canonical_label(F.col("label")).isNotNull()).groupBy("tweet_id").agg(F.min(order).alias("review"))
    found = ensure_date(original_posts(posts).join(usable, "tweet_id"))
    key = {"fecha": F.col("fecha"), "username": F.col("username"), "texto": clean_text(F.col("text"))}
    found = found.groupBy(*[c.alias(f"_{name}") for name, c in key.items()]).agg(F.min("review").alias("review"))
    same = [incidents[name].eqNullSafe(F.col(f"_{name}")) for name in key]
    joined = incidents.join(found, same, "left").withColumn("tipo_incidente", F.coalesce("review.label", "tipo_incidente"))
    return joined.select(*incidents.columns, F.col("review").isNotNull().alias("reviewed"))


def reviewed_incidents(spark: SparkSession, base: str) -> DataFrame:
    """The curated incident table with the reviewers' types in place of the rules' wherever a post was reviewed."""
    posts = read_table(spark, base, "posts")
    return with_reviewed_types(curate_posts(posts), posts, read_table(spark, base, "reviews"))
