import pytest

from brasa.plans import columns
from brasa.plans import ingest as ing
from brasa.schemas import POSTS, PROFILES, RESPONSES
from tests.conftest import assert_same, data_dir

CASES = [
    ("response_check", ing.RESPONSE_CHECK_SQL),
    ("dispatch_to_incidents", ing.DISPATCH_TO_INCIDENTS_SQL),
    ("incident_pipeline", ing.DISPATCH_TO_INCIDENTS_SQL),
    ("flatten_posts_query", ing.FLATTEN_POSTS_SQL),
    ("author_lookup", ing.AUTHOR_LOOKUP_SQL),
    ("page_consistency", ing.PAGE_CONSISTENCY_SQL),
    ("profile_history", ing.PROFILE_HISTORY_SQL),
    ("account_resolve", ing.ACCOUNT_RESOLVE_SQL),
    ("posts_per_account", ing.POSTS_PER_ACCOUNT_SQL),
    ("watchlist_coverage", ing.WATCHLIST_COVERAGE_SQL),
    ("handle_variants", ing.HANDLE_VARIANTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, sf):
    base = data_dir(sf)
    assert_same(getattr(ing, name)(spark, base), base, sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_ingest_timelines_fixed_landing_time(spark, sf):
    base = data_dir(sf)
    ts = "2024-06-01T03:00:00Z"
    assert_same(ing.ingest_timelines(spark, base, ingest_ts=ts), base, ing.ingest_timelines_sql(ts))


def test_every_response_is_checked_or_flattened(spark, sf01):
    from brasa.sources.tables import read_table
    from brasa.sources.timelines import parse_timelines

    responses = read_table(spark, sf01, "responses")
    bad = ing.response_check(spark, sf01).select("response_id")
    good = parse_timelines(responses).select("response_id")
    assert bad.intersect(good).count() == 0
    assert bad.count() + good.count() == responses.count()


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A made-up page, one failed response, and one stored post of another account."""
    folder = str(tmp_path_factory.mktemp("landed"))
    body = (
        '{"data": [{"id": "1", "author_id": "7", "created_at": "2024-01-01T02:00:00Z", "text": " a\\nb ", "lang": "es"}, {"id": "2"}],'
        ' "includes": {"users": [{"id": "7", "username": "Uno", "name": "U", "verified": true}]}, "meta": {"result_count": 2}}'
    )
    tables = {
        "responses": (RESPONSES, [(1, "uno", 200, None, body), (2, "uno", 429, None, "{}")]),
        "profiles": (PROFILES, [("8", "UNO", "Other", False)]),
        "posts": (POSTS, [("3", "9", "dos", "D", None, "2024-01-01T04:00:00Z", "c", "es", "2024-01-02T00:00:00Z", "@Dos", None)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_values_of_a_parsed_page(spark, landed):
    (page,) = ing.timeline_scan(spark, landed).collect()
    assert (page.response_id, page.source_username, page.meta.result_count) == (1, "uno", 2)
    assert [tuple(post) for post in page.data] == [("1", "7", "2024-01-01T02:00:00Z", " a\nb ", "es"), ("2", None, None, None, None)]
    assert [tuple(user) for user in page.includes.users] == [("7", "Uno", "U", True)]


def test_values_of_joined_and_restamped_posts(spark, landed):
    rows = {r.tweet_id: r for r in columns.union_accounts(spark, landed).collect()}
    assert {i: (r.username, r.text, r.source_username, str(r.fecha)) for i, r in rows.items()} == {
        "1": ("Uno", "a b", "uno", "2023-12-31"), "2": ("UNO", "", "uno", "None"), "3": ("dos", "c", "@Dos", "2024-01-01"),
    }
    assert rows["1"].ingest_ts == rows["2"].ingest_ts > rows["3"].ingest_ts == "2024-01-02T00:00:00Z"
    (post,) = columns.ingest_lineage(spark, landed).collect()
    assert (post.tweet_id, post.text, post.source_username) == ("3", "c", "@Dos") and post.ingest_ts > "2024-01-02T00:00:00Z"
