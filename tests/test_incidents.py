import pytest
from pyspark.sql import functions as F

from brasa.plans import incidents as inc
from tests.conftest import assert_same, data_dir


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_normalize_posts_matches_sql(spark, sf):
    base = data_dir(sf) if sf != "odd" else data_dir("odd")
    assert_same(inc.normalize_posts(spark, base), base, inc.NORMALIZED_POSTS_SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_curate_incidents_matches_sql(spark, sf):
    base = data_dir(sf)
    assert_same(inc.curate_incidents(spark, base), base, inc.CURATED_INCIDENTS_SQL)


def test_curate_is_idempotent(spark, sf01):
    cur = inc.curated_incidents(spark, sf01)
    again = cur.distinct()
    assert cur.count() == again.count()


def test_recent_and_cap_and_numbering(spark, sf01):
    assert_same(inc.recent_incidents(spark, sf01), sf01, inc.RECENT_INCIDENTS_SQL)
    assert_same(inc.row_cap(spark, sf01), sf01, inc.ROW_CAP_SQL)
    assert_same(inc.number_all_rows(spark, sf01), sf01, inc.NUMBER_ROWS_SQL)


def test_row_cap_small_limit_keeps_newest(spark, sf01):
    capped = inc.row_cap(spark, sf01, limit=7).collect()
    first = inc.number_all_rows(spark, sf01).where(F.col("n") <= 7).orderBy("n").drop("n").collect()
    assert capped == first


def test_newest_first_is_in_order(spark, sf01):
    rows = inc.newest_first(spark, sf01).collect()
    key = [(r.fecha is None, -r.fecha.toordinal() if r.fecha else 0, r.username is None, r.username or "") for r in rows]
    assert rows and key == sorted(key)


def test_dedup_variants(spark, sf01):
    assert_same(inc.dedup_by_id(spark, sf01), sf01, inc.DEDUP_BY_ID_SQL)
    assert_same(inc.original_posts_query(spark, sf01), sf01, inc.ORIGINAL_POSTS_SQL)
    assert_same(inc.dedup_by_content(spark, sf01), sf01, inc.DEDUP_BY_CONTENT_SQL)
    assert_same(inc.curated_columns(spark, sf01), sf01, inc.CURATED_COLUMNS_SQL)


def test_laws_partitioning_zone_and_row_count(spark, sf01):
    from brasa.sources.tables import read_table
    from tests.conftest import rows_of

    base = rows_of(inc.curated_incidents(spark, sf01))
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
        assert rows_of(inc.curated_incidents(spark, sf01)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
    posts = read_table(spark, sf01, "posts")
    from brasa.plans.pipeline import normalize

    assert normalize(posts).count() == posts.count()


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_stage_round_trip(spark, sf):
    assert_same(inc.stage_round_trip(spark, data_dir(sf)), data_dir(sf), inc.STAGE_ROUND_TRIP_SQL)


def test_latest_landings_hold_every_original_post(spark):
    ids = "SELECT DISTINCT tweet_id FROM posts WHERE kind IS NULL OR kind NOT IN ('retweets', 'replies')"
    assert_same(inc.latest_landings(spark, data_dir("odd")).select("tweet_id"), data_dir("odd"), ids)
