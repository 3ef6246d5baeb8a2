"""The incident pipeline: landed responses -> raw posts -> normalized -> curated.

Every stage is a lazy DataFrame transform built from built-in expressions. The
only shuffle is the deduplication in ``curate``; normalization is one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.functions.classify import classify_upper
from brasa.functions.location import location_text
from brasa.functions.text import clean_text, strip_dispatch_prefix
from brasa.functions.units import join_units, unit_codes
from brasa.operators.columns import ensure_date, select_curated
from brasa.operators.dedup import deduplicate
from brasa.operators.posts import original_posts
from brasa.rules import DEFAULT_RULES, Rules



def with_incident_fields(df: DataFrame, text_clean: str = "text_clean", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds ``tipo_incidente``, ``ubicacion`` and ``unidades`` computed from cleaned text.

    The dispatch clause is cut once into ``_core``; its upper-cased form and the
    location text get their own projection too, since several expressions read
    each (Catalyst keeps a non-trivial column that is read more than once instead
    of inlining it into every reader).
    """
    core = df.withColumn("_core", strip_dispatch_prefix(F.col(text_clean)))
    parts = core.withColumn("_upper", F.upper(F.col("_core"))).withColumn(
        "_loc", location_text(F.col("_core"), rules)
    )
    return parts.select(
        *[F.col(c) for c in df.columns],
        classify_upper(F.col("_upper"), rules).alias("tipo_incidente"),
        F.when(F.length("_loc") > 0, F.concat(F.col("_loc"), F.lit(rules.location_suffix))).alias("ubicacion"),
        join_units(unit_codes(F.col("_upper"), rules, upper=True)).alias("unidades"),
    )


def normalize(raw: DataFrame, rules: Rules = DEFAULT_RULES, keep: Sequence[str] = ()) -> DataFrame:
    """Raw posts to the normalized table: one row out per row in, no shuffle.

    ``fecha`` is derived from ``created_at`` only when the input has no such column.
    ``keep`` names extra input columns to carry in front (for example ``tweet_id``).
    """
    dated = ensure_date(raw, rules.time_zone)
    base = dated.select(*keep, "fecha", "username", clean_text(F.col("text")).alias("text_clean"))
    out = with_incident_fields(base, rules=rules)
    return out.select(*keep, "fecha", "username", "tipo_incidente", "ubicacion", "unidades", "text_clean")


def curate(normalized: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Normalized rows to curated incidents: deduplicate, then fix the six output columns.

    Without ``keep`` the key is every present id column, else the content columns
    (fecha, username, ubicacion, text_clean), NULL equal to NULL.
    """
    return select_curated(deduplicate(normalized, keep))


def curate_posts(posts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw posts to the curated incident table in one plan.

    Reposts and replies are dropped; rows are made distinct on (fecha, username,
    text_clean) before the incident fields are derived. Location, type and units are
    functions of the cleaned text, so this equals distinct on (fecha, username,
    ubicacion, text_clean), while the regex work runs once per incident and the
    shuffle carries three columns. The distinct is a hash aggregate with a map-side
    partial step.
    """
    if "kind" in posts.columns:
        posts = original_posts(posts)
    dated = ensure_date(posts, rules.time_zone)
    keys = dated.select("fecha", "username", clean_text(F.col("text")).alias("text_clean")).distinct()
    out = with_incident_fields(keys, rules=rules)
    return out.select(
        "fecha", "username", "tipo_incidente", "ubicacion", "unidades", F.col("text_clean").alias("texto")
    )


# ---------------------------------------------------------------------------
# The same rules in DuckDB SQL, used by the tests as an independent statement of
# what normalization and curation return. DuckDB's RE2 has no look-around, so the
# dispatch-clause boundaries are written as explicit character classes.
# ---------------------------------------------------------------------------


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_R = DEFAULT_RULES
_SP = r"[ \t\n\x0B\f\r]"
_NOT_WORD = r"[^\p{L}\p{Nd}_\n\r\x{85}\x{2028}\x{2029}]"
_ANY = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"
_UNIT_ALT = _R.prefix_alternation


def fecha_sql(created_at: str) -> str:
    """Local date of an ISO-8601 instant string, in DuckDB SQL."""
    return (
        f"CASE WHEN regexp_matches({created_at}, {_sql_str(_ISO)}) THEN CAST(timezone("
        f"{_sql_str(_R.time_zone)}, try_cast({created_at} AS TIMESTAMPTZ)) AS DATE) END"
    )


def text_clean_sql(text: str) -> str:
    """text_clean in DuckDB SQL."""
    no_url = f"regexp_replace({text}, 'https?://[^ \\t\\n\\x0B\\f\\r]+', '', 'g')"
    dashes = f"translate({no_url}, '–—−', '---')"
    return f"trim(regexp_replace({dashes}, '{_SP}+', ' ', 'g'), ' ')"


def text_core_sql(text_clean: str) -> str:
    """text_core (dispatch clause removed) in DuckDB SQL."""
    pattern = f"^{_SP}*(?i:SALEN?){_NOT_WORD}(?:{_ANY}*?{_NOT_WORD})??(?i:A){_SP}+"
    return f"regexp_replace({text_clean}, {_sql_str(pattern)}, '')"


def tipo_sql(core: str) -> str:
    """tipo_incidente in DuckDB SQL."""
    whens = []
    for label, kws in _R.incident_rules:
        cond = " OR ".join(f"contains(upper({core}), {_sql_str(k)})" for k in kws)
        whens.append(f"WHEN {cond} THEN {_sql_str(label)}")
    return "CASE " + " ".join(whens) + f" ELSE {_sql_str(_R.default_label)} END"


def unit_list_sql(core: str) -> str:
    """The unit codes of text_core as a DuckDB list, hyphenated, in order."""
    tokens = f"string_split(upper({core}), ' ')"
    kept = f"list_filter({tokens}, lambda x: regexp_full_match(x, '({_UNIT_ALT})-?[0-9]{{1,3}}'))"
    return f"list_transform({kept}, lambda x: regexp_replace(x, '^([A-Z]+)([0-9]+)$', '\\1-\\2'))"


def unidades_sql(core: str) -> str:
    """unidades in DuckDB SQL."""
    return f"coalesce(array_to_string({unit_list_sql(core)}, ', '), '')"


def ubicacion_sql(core: str) -> str:
    """ubicacion in DuckDB SQL."""
    radio = f"regexp_replace({core}, {_sql_str(_R.radio_code_pattern)}, ' ', 'g')"
    unit = f"regexp_replace({radio}, '(?i)^({_UNIT_ALT})-?[0-9]{{1,3}}$', ' ')"
    words = "(?i)" + "|".join(_R.noise_words)
    noise = f"regexp_replace({unit}, {_sql_str(words)}, ' ', 'g')"
    raw = f"trim(regexp_replace({noise}, '{_SP}+', ' ', 'g'), ' ')"
    return f"CASE WHEN length({raw}) > 0 THEN {raw} || {_sql_str(_R.location_suffix)} END"


def incident_fields_sql(source: str, text: str = "text", created_at: str | None = "created_at") -> str:
    """SELECT over ``source`` adding fecha (when ``created_at`` is given), text_clean,
    text_core, tipo_incidente, ubicacion and unidades to all its columns."""
    fecha = f", {fecha_sql(created_at)} AS fecha" if created_at else ""
    inner = f"SELECT *{fecha}, {text_clean_sql(text)} AS text_clean FROM {source}"
    core = f"SELECT *, {text_core_sql('text_clean')} AS text_core FROM ({inner})"
    return (
        f"SELECT *, {tipo_sql('text_core')} AS tipo_incidente, {ubicacion_sql('text_core')} AS ubicacion, "
        f"{unidades_sql('text_core')} AS unidades FROM ({core})"
    )


# posts with every normalized field added, as a CTE body named posts_n.
POSTS_NORMALIZED_CTE = f"posts_n AS ({incident_fields_sql('posts')})"

# Original posts only.
ORIGINAL_FILTER_SQL = "(kind IS NULL OR kind NOT IN ('retweets', 'replies'))"

# The curated incident table, as a CTE body named curated (needs posts_n).
CURATED_CTE = (
    "curated AS (SELECT DISTINCT fecha, username, tipo_incidente, ubicacion, unidades, text_clean AS texto "
    f"FROM posts_n WHERE {ORIGINAL_FILTER_SQL})"
)

# Prefix for queries that read the curated table.
WITH_CURATED_SQL = f"WITH {POSTS_NORMALIZED_CTE}, {CURATED_CTE} "

NORMALIZED_POSTS_SQL = (
    f"WITH {POSTS_NORMALIZED_CTE} "
    "SELECT fecha, username, tipo_incidente, ubicacion, unidades, text_clean FROM posts_n"
)

CURATED_INCIDENTS_SQL = WITH_CURATED_SQL + "SELECT * FROM curated"

# Latest landing per post id (greatest ingest_ts, then greatest text, NULL lowest;
# remaining ties broken on every other column), originals only, normalized: CTE latest_n.
LATEST_LANDING_CTE = (
    "latest AS (SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY "
    "ingest_ts DESC NULLS LAST, text DESC NULLS LAST, author_id DESC NULLS LAST, username DESC NULLS LAST, "
    "name DESC NULLS LAST, verified DESC NULLS LAST, created_at DESC NULLS LAST, lang DESC NULLS LAST, "
    "source_username DESC NULLS LAST, kind DESC NULLS LAST) AS r FROM posts) WHERE r = 1)"
)
LATEST_ORIGINALS_CTE = (
    f"{LATEST_LANDING_CTE}, latest_n AS ({incident_fields_sql('(SELECT * FROM latest WHERE ' + ORIGINAL_FILTER_SQL + ')')})"
)

# The same with reposts and replies dropped before the latest landing is chosen.
ORIGINALS_LATEST_CTE = (
    LATEST_LANDING_CTE.replace("FROM posts)", f"FROM posts WHERE {ORIGINAL_FILTER_SQL})")
    + f", latest_n AS ({incident_fields_sql('latest')})"
)


def instant_sql(created_at: str) -> str:
    """An ISO-8601 instant string as TIMESTAMPTZ in DuckDB SQL; NULL when it does not parse."""
    return f"CASE WHEN regexp_matches({created_at}, {_sql_str(_ISO)}) THEN try_cast({created_at} AS TIMESTAMPTZ) END"


def handle_form_sql(handle: str) -> str:
    """The canonical account form of a handle in DuckDB SQL."""
    from brasa.functions.text import UNICODE_WHITESPACE

    return f"lower(regexp_replace(trim({handle}, {_sql_str(UNICODE_WHITESPACE)}), '^@', ''))"


def single_line_sql(text: str) -> str:
    """Single-line text (NULL to '', line feeds to spaces, Unicode white space stripped) in DuckDB SQL."""
    from brasa.functions.text import UNICODE_WHITESPACE

    return f"trim(replace(coalesce({text}, ''), chr(10), ' '), {_sql_str(UNICODE_WHITESPACE)})"


# Valid responses: status 200 and a body that parses as a JSON object.
VALID_RESPONSE_SQL = (
    "(status = 200 AND body IS NOT NULL AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' "
    "ELSE false END)"
)
_POST_STRUCT = '[{"id":"VARCHAR","author_id":"VARCHAR","created_at":"VARCHAR","text":"VARCHAR","lang":"VARCHAR"}]'
_USER_STRUCT = '[{"id":"VARCHAR","username":"VARCHAR","name":"VARCHAR","verified":"BOOLEAN"}]'

# Valid pages with their posts and users lists: CTE pages.
PAGES_CTE = (
    f"pages AS (SELECT response_id, source_username, fetched_at, body, "
    f"from_json(json_extract(body, '$.data'), '{_POST_STRUCT}') AS data, "
    f"from_json(json_extract(body, '$.includes.users'), '{_USER_STRUCT}') AS users, "
    "TRY_CAST(json_extract(body, '$.meta.result_count') AS INTEGER) AS declared "
    f"FROM responses WHERE {VALID_RESPONSE_SQL})"
)


def raw_posts_cte(ingest_ts: str) -> str:
    """CTE chain ending in raw: the ingested raw post table with a fixed landing time."""
    return (
        f"{PAGES_CTE}, "
        "page_posts AS (SELECT response_id, source_username, users, unnest(data) AS t FROM pages), "
        "prof AS (SELECT lower(username) AS h, arg_min_null({'id': id, 'username': username, 'name': name, "
        "'verified': verified}, id) AS p FROM profiles GROUP BY 1), "
        "authored AS (SELECT pp.*, coalesce(list_filter(users, lambda u: u.id = t.author_id)[-1], prof.p) AS a "
        "FROM page_posts pp LEFT JOIN prof ON lower(pp.source_username) = prof.h), "
        f"raw AS (SELECT t.id AS tweet_id, t.author_id AS author_id, a.username AS username, a.name AS name, "
        f"a.verified AS verified, t.created_at AS created_at, {single_line_sql('t.text')} AS text, t.lang AS lang, "
        f"{_sql_str(ingest_ts)} AS ingest_ts, source_username, {fecha_sql('t.created_at')} AS fecha FROM authored)"
    )
