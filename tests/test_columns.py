import pytest

from brasa.plans import columns as co
from tests.conftest import assert_same, data_dir

CASES = [
    ("single_line_text", co.SINGLE_LINE_TEXT_SQL),
    ("local_date_query", co.LOCAL_DATE_SQL),
    ("strip_urls_query", co.STRIP_URLS_SQL),
    ("normalize_dashes_query", co.NORMALIZE_DASHES_SQL),
    ("squeeze_spaces", co.SQUEEZE_SPACES_SQL),
    ("strip_dispatch_prefix_query", co.STRIP_DISPATCH_PREFIX_SQL),
    ("tokenize_query", co.TOKENIZE_SQL),
    ("unit_codes_query", co.UNIT_CODES_SQL),
    ("canonical_units_query", co.CANONICAL_UNITS_SQL),
    ("unit_prefixes_query", co.UNIT_PREFIXES_SQL),
    ("classify_incident", co.CLASSIFY_INCIDENT_SQL),
    ("strip_radio_codes_query", co.STRIP_RADIO_CODES_SQL),
    ("strip_unit_code_query", co.STRIP_UNIT_CODE_SQL),
    ("strip_incident_words", co.STRIP_INCIDENT_WORDS_SQL),
    ("location_query", co.LOCATION_SQL),
    ("join_units_query", co.JOIN_UNITS_SQL),
    ("format_dates_query", co.FORMAT_DATES_SQL),
    ("stringify_query", co.STRINGIFY_SQL),
    ("first_existing_query", co.FIRST_EXISTING_SQL),
    ("require_columns_query", co.REQUIRE_COLUMNS_SQL),
    ("ensure_date_query", co.ENSURE_DATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, sf):
    base = data_dir(sf)
    assert_same(getattr(co, name)(spark, base), base, sql)


def test_posts_of_both_paths_have_dates(spark, sf01):
    dated = co.union_accounts(spark, sf01).where("created_at IS NOT NULL AND fecha IS NULL")
    assert dated.where("try_cast(created_at AS timestamp) IS NOT NULL").isEmpty()


def test_unsql_column_jobs_run(spark, sf01):
    for fn in (co.conform_schema, co.ingest_lineage, co.union_accounts):
        assert fn(spark, sf01).count() > 0
