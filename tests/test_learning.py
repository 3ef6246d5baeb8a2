import tempfile

from pyspark.sql import functions as F

from brasa.plans import learning as lrn
from brasa.plans import upsert as up
from brasa.plans.incidents import curated_incidents
from brasa.sources.tables import read_table
from brasa.rules import DEFAULT_RULES
from tests.conftest import assert_same, data_dir, rows_of


def test_learned_types_beat_rules_on_holdout(spark):
    for sf in ("sf0.01", "odd"):
        base = data_dir(sf)
        pred = lrn.learn_incident_type(spark, base).cache()
        assert pred.count() == pred.select("tweet_id").distinct().count()
        assert pred.where(~F.col("predicted").isin(*DEFAULT_RULES.labels)).count() == 0
        assert pred.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
        acc = lrn.holdout_accuracy(spark, base, pred)
        assert acc["model"] >= acc["rules"] and acc["model"] >= 0.85, acc
        pred.unpersist()


def test_forecast_covers_next_week_per_type(spark, sf01):
    f = lrn.incident_volume_forecast(spark, sf01)
    last = curated_incidents(spark, sf01).agg(F.max("fecha")).first()[0]
    days = {r[0] for r in f.select("fecha").distinct().collect()}
    assert len(days) == 7 and min(days) > last
    assert f.where(F.col("expected") < 0).count() == 0
    assert f.groupBy("tipo_incidente").count().where("count != 7").count() == 0


def test_upsert_matches_sql(spark):
    for sf in ("sf0.01", "odd"):
        base = data_dir(sf)
        assert_same(up.upsert_incidents_by_id(spark, base), base, up.UPSERT_INCIDENTS_BY_ID_SQL)


def test_upsert_batches_give_the_same_table(spark, sf01):
    posts = read_table(spark, sf01, "posts")
    store = tempfile.mkdtemp(prefix="upsert-") + "/store"
    for piece in posts.randomSplit([1.0, 1.0, 1.0], seed=5):
        merged = up.merge_posts(spark, store, piece)
    assert_same(merged, sf01, up.UPSERT_INCIDENTS_BY_ID_SQL)
    # Merging a batch already merged changes nothing.
    again = up.merge_posts(spark, store, posts)
    assert rows_of(again) == rows_of(merged)
