"""Reporting jobs over the curated incidents and the latest post landings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.functions.classify import classify
from brasa.functions.dates import local_hour, parse_instant
from brasa.functions.text import clean_text, strip_dispatch_prefix
from brasa.functions.units import describe_unit, split_units, unit_prefix
from brasa.operators.dedup import latest_landing
from brasa.operators.posts import original_posts, tweet_number
from brasa.operators.ranking import number_rows, top_rows
from brasa.operators.sessions import episodes
from brasa.plans.incidents import curated_incidents, latest_landings
from brasa.plans.pipeline import (
    LATEST_LANDING_CTE,
    LATEST_ORIGINALS_CTE,
    ORIGINALS_LATEST_CTE,
    ORIGINAL_FILTER_SQL,
    POSTS_NORMALIZED_CTE,
    WITH_CURATED_SQL,
    instant_sql,
    normalize,
    tipo_sql,
    text_clean_sql,
    text_core_sql,
)
from brasa.rules import DEFAULT_RULES
from brasa.sources.tables import read_table

DAILY_INCIDENT_COUNTS_SQL = (
    WITH_CURATED_SQL + "SELECT fecha, tipo_incidente, count(*) AS incidents FROM curated GROUP BY ALL"
)


def daily_incident_counts(spark: SparkSession, base: str) -> DataFrame:
    """Curated incidents per local date and type (NULL date is its own group)."""
    return curated_incidents(spark, base).groupBy("fecha", "tipo_incidente").agg(F.count(F.lit(1)).alias("incidents"))


ACCOUNT_MONTHLY_ACTIVITY_SQL = (
    WITH_CURATED_SQL
    + "SELECT username, CAST(date_trunc('month', fecha) AS DATE) AS month, count(*) AS incidents, "
    "count(DISTINCT tipo_incidente) AS types, count(*) FILTER (WHERE unidades <> '') AS with_units "
    "FROM curated GROUP BY ALL"
)


def account_monthly_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per account and month: incidents, distinct types and incidents naming units."""
    cur = curated_incidents(spark, base).withColumn("month", F.trunc("fecha", "month"))
    return cur.groupBy("username", "month").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.countDistinct("tipo_incidente").alias("types"),
        F.count(F.when(F.col("unidades") != "", 1)).alias("with_units"),
    )


def _unit_occurrences(cur: DataFrame, value) -> DataFrame:
    """One row per curated row and distinct value of ``value`` (an array column), with its repeat count."""
    values = cur.withColumn("_all", value)
    exploded = values.select("*", F.explode(F.array_distinct("_all")).alias("_v"))
    return exploded.withColumn("_occ", F.size("_all") - F.size(F.array_remove("_all", F.col("_v"))))


UNIT_DISPATCH_COUNTS_SQL = (
    WITH_CURATED_SQL
    + ", u AS (SELECT fecha, CASE WHEN unidades IS NULL OR unidades = '' THEN [] "
    "ELSE string_split(unidades, ', ') END AS l FROM curated), "
    "d AS (SELECT fecha, l, unnest(list_distinct(l)) AS unit FROM u) "
    "SELECT unit, count(*) AS incidents, sum(len(list_filter(l, lambda x: x = unit))) AS mentions, "
    "min(fecha) AS first_fecha, max(fecha) AS last_fecha FROM d GROUP BY unit"
)


def unit_dispatch_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per unit code: incidents naming it, total mentions, first and last date."""
    occ = _unit_occurrences(curated_incidents(spark, base), split_units(F.col("unidades")))
    return occ.groupBy(F.col("_v").alias("unit")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum("_occ").cast("long").alias("mentions"),
        F.min("fecha").alias("first_fecha"),
        F.max("fecha").alias("last_fecha"),
    )


UNIT_TYPE_ACTIVITY_SQL = (
    WITH_CURATED_SQL
    + ", u AS (SELECT tipo_incidente, list_transform(CASE WHEN unidades IS NULL OR unidades = '' THEN [] "
    "ELSE string_split(unidades, ', ') END, lambda x: regexp_extract(x, '^([A-Z]+)', 1)) AS l FROM curated), "
    "d AS (SELECT tipo_incidente, l, unnest(list_distinct(l)) AS prefix FROM u) "
    "SELECT prefix, CASE prefix "
    + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in DEFAULT_RULES.units.items())
    + " END AS description, tipo_incidente, sum(len(list_filter(l, lambda x: x = prefix))) AS mentions, "
    "count(*) AS incidents FROM d GROUP BY prefix, tipo_incidente"
)


def unit_type_activity(spark: SparkSession, base: str) -> DataFrame:
    """Dispatch volume per unit prefix (with its description) and incident type."""
    prefixes = F.transform(split_units(F.col("unidades")), unit_prefix)
    occ = _unit_occurrences(curated_incidents(spark, base), prefixes)
    agg = occ.groupBy(F.col("_v").alias("prefix"), "tipo_incidente").agg(
        F.sum("_occ").cast("long").alias("mentions"), F.count(F.lit(1)).alias("incidents")
    )
    return agg.select("prefix", describe_unit(F.col("prefix")).alias("description"), "tipo_incidente",
                      "mentions", "incidents")


LOCATION_HOTSPOTS_SQL = (
    WITH_CURATED_SQL
    + ", g AS (SELECT ubicacion, count(*) AS incidents, count(DISTINCT username) AS accounts, "
    "max(fecha) AS last_fecha FROM curated WHERE ubicacion IS NOT NULL GROUP BY ubicacion) "
    "SELECT CAST(row_number() OVER (ORDER BY incidents DESC, ubicacion) AS BIGINT) AS rank, * FROM g "
    "ORDER BY rank LIMIT 100"
)


def location_hotspots(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` locations with most incidents, with reporting accounts and latest date."""
    per_account = (
        curated_incidents(spark, base)
        .where(F.col("ubicacion").isNotNull())
        .groupBy("ubicacion", "username")
        .agg(F.count(F.lit(1)).alias("n"), F.max("fecha").alias("last"))
    )
    g = per_account.groupBy("ubicacion").agg(
        F.sum("n").cast("long").alias("incidents"), F.count("username").alias("accounts"),
        F.max("last").alias("last_fecha"),
    )
    order = [F.col("incidents").desc(), F.col("ubicacion").asc()]
    return number_rows(top_rows(g, k, order), order, name="rank", small=True).select(
        "rank", "ubicacion", "incidents", "accounts", "last_fecha"
    )


TYPE_MIX_BY_ACCOUNT_SQL = (
    WITH_CURATED_SQL
    + ", g AS (SELECT username, tipo_incidente, count(*) AS incidents FROM curated GROUP BY ALL) "
    "SELECT username, tipo_incidente, incidents, "
    "incidents / sum(incidents) OVER (PARTITION BY username) AS share FROM g"
)


def type_mix_by_account(spark: SparkSession, base: str) -> DataFrame:
    """Each account's share of its incidents per type."""
    g = curated_incidents(spark, base).groupBy("username", "tipo_incidente").agg(F.count(F.lit(1)).alias("incidents"))
    total = F.sum("incidents").over(Window.partitionBy("username"))
    return g.withColumn("share", F.col("incidents") / total)


HOURLY_PATTERN_SQL = (
    f"WITH {LATEST_LANDING_CTE}, o AS (SELECT *, {text_core_sql(text_clean_sql('text'))} AS core, "
    "hour(timezone('America/Santiago', " + instant_sql("created_at") + ")) AS h "
    f"FROM latest WHERE {ORIGINAL_FILTER_SQL}) "
    f"SELECT CAST(h AS INTEGER) AS hour, {tipo_sql('core')} AS tipo_incidente, count(*) AS posts "
    "FROM o WHERE h IS NOT NULL GROUP BY ALL"
)


def hourly_pattern(spark: SparkSession, base: str) -> DataFrame:
    """Original posts (latest landing per id) per local hour of day and incident type."""
    posts = read_table(spark, base, "posts").select("tweet_id", "ingest_ts", "text", "created_at", "kind")
    posts = original_posts(latest_landing(posts))
    typed = posts.select(
        local_hour(F.col("created_at")).alias("hour"),
        classify(strip_dispatch_prefix(clean_text(F.col("text")))).alias("tipo_incidente"),
    )
    return typed.where(F.col("hour").isNotNull()).groupBy("hour", "tipo_incidente").agg(
        F.count(F.lit(1)).alias("posts")
    )


BUSIEST_DAYS_SQL = (
    WITH_CURATED_SQL
    + ", t AS (SELECT fecha, tipo_incidente, count(*) AS c FROM curated WHERE fecha IS NOT NULL GROUP BY ALL), "
    "d AS (SELECT fecha, sum(c) AS incidents, arg_min_null(tipo_incidente, (-c, tipo_incidente)) AS top_type "
    "FROM t GROUP BY fecha) "
    "SELECT CAST(row_number() OVER (ORDER BY incidents DESC, fecha DESC) AS BIGINT) AS rank, fecha, "
    "CAST(incidents AS BIGINT) AS incidents, top_type FROM d ORDER BY rank LIMIT 20"
)


def busiest_days(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` dates with most incidents and each date's most frequent type."""
    t = (
        curated_incidents(spark, base)
        .where(F.col("fecha").isNotNull())
        .groupBy("fecha", "tipo_incidente")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    d = t.groupBy("fecha").agg(
        F.sum("c").cast("long").alias("incidents"),
        F.min_by("tipo_incidente", F.struct((-F.col("c")).alias("c"), F.col("tipo_incidente"))).alias("top_type"),
    )
    order = [F.col("incidents").desc(), F.col("fecha").desc()]
    return number_rows(top_rows(d, k, order), order, name="rank", small=True).select(
        "rank", "fecha", "incidents", "top_type"
    )


ROLLING_7DAY_COUNTS_SQL = (
    WITH_CURATED_SQL
    + ", c AS (SELECT tipo_incidente, fecha, count(*) AS n FROM curated WHERE fecha IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT tipo_incidente, min(fecha) AS lo, max(fecha) AS hi FROM c GROUP BY ALL), "
    "days AS (SELECT tipo_incidente, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS fecha FROM r), "
    "j AS (SELECT d.tipo_incidente, d.fecha, coalesce(c.n, 0) AS incidents FROM days d LEFT JOIN c "
    "ON d.tipo_incidente IS NOT DISTINCT FROM c.tipo_incidente AND d.fecha = c.fecha) "
    "SELECT tipo_incidente, fecha, CAST(incidents AS BIGINT) AS incidents, CAST(sum(incidents) OVER "
    "(PARTITION BY tipo_incidente ORDER BY fecha ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS last_7_days "
    "FROM j"
)


def rolling_7day_counts(spark: SparkSession, base: str) -> DataFrame:
    """Daily incidents per type over every day of the type's span, with a trailing 7-day total."""
    c = (
        curated_incidents(spark, base)
        .where(F.col("fecha").isNotNull())
        .groupBy("tipo_incidente", "fecha")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    days = c.groupBy("tipo_incidente").agg(F.min("fecha").alias("lo"), F.max("fecha").alias("hi")).select(
        "tipo_incidente", F.explode(F.sequence("lo", "hi")).alias("fecha")
    )
    full = days.join(c, ["tipo_incidente", "fecha"], "left").select(
        "tipo_incidente", "fecha", F.coalesce("n", F.lit(0)).cast("long").alias("incidents")
    )
    w = Window.partitionBy("tipo_incidente").orderBy("fecha").rowsBetween(-6, 0)
    return full.withColumn("last_7_days", F.sum("incidents").over(w).cast("long"))


UNUSUAL_DAYS_SQL = (
    WITH_CURATED_SQL
    + ", c AS (SELECT fecha, count(*) AS n FROM curated WHERE fecha IS NOT NULL GROUP BY ALL), "
    "days AS (SELECT CAST(unnest(generate_series((SELECT min(fecha) FROM c), (SELECT max(fecha) FROM c), "
    "INTERVAL 1 DAY)) AS DATE) AS fecha), "
    "j AS (SELECT d.fecha, coalesce(c.n, 0) AS incidents FROM days d LEFT JOIN c USING (fecha)), "
    "w AS (SELECT fecha, incidents, "
    "count(*) OVER p AS k, sum(incidents) OVER p AS s1, sum(incidents * incidents) OVER p AS s2 FROM j "
    "WINDOW p AS (ORDER BY fecha ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)), "
    "m AS (SELECT fecha, incidents, CAST(s1 AS DOUBLE) / 28 AS mean, "
    "sqrt(CAST(28 * s2 - s1 * s1 AS DOUBLE) / 784) AS sd FROM w WHERE k = 28) "
    "SELECT fecha, CAST(incidents AS BIGINT) AS incidents, mean, sd FROM m WHERE incidents > mean + 3 * sd"
)


def unusual_days(spark: SparkSession, base: str, window_days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Days whose incident count exceeds the mean plus ``sigmas`` population SDs of the
    ``window_days`` preceding calendar days (missing days count 0).

    The daily series has one row per calendar day, so its un-partitioned window is
    bounded by the calendar span, not by the data volume. Moments are computed from
    integer sums so results are exact up to the final division and square root.
    """
    c = curated_incidents(spark, base).where(F.col("fecha").isNotNull()).groupBy("fecha").agg(
        F.count(F.lit(1)).alias("n")
    )
    span = c.agg(F.min("fecha").alias("lo"), F.max("fecha").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("fecha"))
    series = days.join(c, "fecha", "left").select("fecha", F.coalesce("n", F.lit(0)).cast("long").alias("incidents"))
    w = Window.orderBy("fecha").rowsBetween(-window_days, -1)
    stats = series.select(
        "fecha",
        "incidents",
        F.count(F.lit(1)).over(w).alias("k"),
        F.sum("incidents").over(w).alias("s1"),
        F.sum(F.col("incidents") * F.col("incidents")).over(w).alias("s2"),
    ).where(F.col("k") == window_days)
    n = float(window_days)
    out = stats.select(
        "fecha",
        "incidents",
        (F.col("s1").cast("double") / n).alias("mean"),
        F.sqrt((F.lit(window_days) * F.col("s2") - F.col("s1") * F.col("s1")).cast("double") / (n * n)).alias("sd"),
    )
    return out.where(F.col("incidents") > F.col("mean") + sigmas * F.col("sd"))


CO_DISPATCH_PAIRS_SQL = (
    WITH_CURATED_SQL
    + ", u AS (SELECT list_distinct(CASE WHEN unidades IS NULL OR unidades = '' THEN [] "
    "ELSE string_split(unidades, ', ') END) AS l FROM curated), "
    "a AS (SELECT l, unnest(l) AS unit_a FROM u), b AS (SELECT unit_a, unnest(l) AS unit_b FROM a) "
    "SELECT unit_a, unit_b, count(*) AS incidents FROM b WHERE unit_a < unit_b GROUP BY ALL"
)


def co_dispatch_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Per unordered pair of distinct unit codes: curated incidents naming both.

    Incidents are first counted per distinct (sorted) unit list, with a map-side
    partial step, so a team dispatched together thousands of times is one row
    before its pairs are enumerated; pairs are then weighted by that count.
    """
    units = curated_incidents(spark, base).select(F.array_sort(F.array_distinct(split_units(F.col("unidades")))).alias("l"))
    lists = units.where(F.size("l") > 1).groupBy("l").agg(F.count(F.lit(1)).alias("n"))
    a = lists.select("l", "n", F.explode("l").alias("unit_a"))
    b = a.select("unit_a", "n", F.explode("l").alias("unit_b")).where(F.col("unit_a") < F.col("unit_b"))
    return b.groupBy("unit_a", "unit_b").agg(F.sum("n").cast("long").alias("incidents"))


FIRST_ALARM_SQL = (
    f"WITH {ORIGINALS_LATEST_CTE}, f AS (SELECT *, {instant_sql('created_at')} AS t, "
    "try_cast(tweet_id AS DECIMAL(38,0)) AS num FROM latest_n WHERE fecha IS NOT NULL AND ubicacion IS NOT NULL) "
    "SELECT fecha, ubicacion, arg_min_null(tweet_id, (t, num, tweet_id)) AS tweet_id, "
    "arg_min_null(created_at, (t, num, tweet_id)) AS created_at, arg_min_null(username, (t, num, tweet_id)) AS username, "
    "arg_min_null(tipo_incidente, (t, num, tweet_id)) AS tipo_incidente, count(*) AS reports FROM f GROUP BY ALL"
)


def first_alarm(spark: SparkSession, base: str) -> DataFrame:
    """Per local date and location: the earliest original post reporting it, and how many did."""
    posts = latest_landings(spark, base).where(F.col("fecha").isNotNull() & F.col("ubicacion").isNotNull())
    order = F.struct(
        parse_instant(F.col("created_at")).alias("t"), tweet_number(F.col("tweet_id")).alias("num"),
        F.col("tweet_id").alias("id"),
    )
    first = F.min_by(F.struct("tweet_id", "created_at", "username", "tipo_incidente"), order)
    agg = posts.groupBy("fecha", "ubicacion").agg(first.alias("_f"), F.count(F.lit(1)).alias("reports"))
    return agg.select("fecha", "ubicacion", "_f.tweet_id", "_f.created_at", "_f.username", "_f.tipo_incidente",
                      "reports")


INCIDENT_EPISODES_SQL = (
    f"WITH {LATEST_ORIGINALS_CTE}, p AS (SELECT username, ubicacion, tipo_incidente, {instant_sql('created_at')} AS t, "
    "try_cast(tweet_id AS DECIMAL(38,0)) AS num, tweet_id FROM latest_n WHERE username IS NOT NULL "
    "AND ubicacion IS NOT NULL), q AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR "
    "t - lag(t) OVER w > INTERVAL 2 HOUR THEN 1 ELSE 0 END AS s FROM p WHERE t IS NOT NULL "
    "WINDOW w AS (PARTITION BY username, ubicacion ORDER BY t, num, tweet_id)), "
    "e AS (SELECT *, sum(s) OVER (PARTITION BY username, ubicacion ORDER BY t, num, tweet_id "
    "ROWS UNBOUNDED PRECEDING) AS episode FROM q) "
    "SELECT username, ubicacion, CAST(episode AS BIGINT) AS episode, timezone('UTC', min(t)) AS start, "
    "timezone('UTC', max(t)) AS \"end\", count(*) AS posts, arg_min_null(tipo_incidente, (t, num, tweet_id)) "
    "AS tipo_incidente FROM e GROUP BY ALL"
)


def incident_episodes(spark: SparkSession, base: str, gap: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """An account's successive original posts about one location, split into episodes
    wherever the quiet gap exceeds ``gap``."""
    posts = latest_landings(spark, base, originals_first=False).select(
        "username", "ubicacion", "tipo_incidente", "tweet_id", parse_instant(F.col("created_at")).alias("t")
    ).where(F.col("username").isNotNull() & F.col("ubicacion").isNotNull() & F.col("t").isNotNull())
    return episodes(posts, ["username", "ubicacion"], "t", gap, first_value="tipo_incidente")


REPOST_GROUPS_SQL = (
    f"WITH {POSTS_NORMALIZED_CTE} SELECT fecha, username, text_clean, count(DISTINCT tweet_id) AS ids, "
    "arg_min_null(tweet_id, (try_cast(tweet_id AS DECIMAL(38,0)), tweet_id)) AS first_id, "
    "arg_max_null(tweet_id, (try_cast(tweet_id AS DECIMAL(38,0)), tweet_id)) AS last_id, count(*) AS landings "
    f"FROM posts_n WHERE {ORIGINAL_FILTER_SQL} AND text_clean IS NOT NULL GROUP BY ALL "
    "HAVING count(DISTINCT tweet_id) >= 2"
)


def repost_groups(spark: SparkSession, base: str) -> DataFrame:
    """Dispatches an account posted more than once on one local day under different ids."""
    posts = original_posts(read_table(spark, base, "posts"))
    n = normalize(posts, keep=("tweet_id",)).where(F.col("text_clean").isNotNull())
    order = F.struct(tweet_number(F.col("tweet_id")).alias("num"), F.col("tweet_id").alias("id"))
    g = n.groupBy("fecha", "username", "text_clean").agg(
        F.countDistinct("tweet_id").alias("ids"),
        F.min_by("tweet_id", order).alias("first_id"),
        F.max_by("tweet_id", order).alias("last_id"),
        F.count(F.lit(1)).alias("landings"),
    )
    return g.where(F.col("ids") >= 2)
