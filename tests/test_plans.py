"""Physical plans: the shapes that matter at scale, read from explain()."""

import contextlib
import io

from brasa.plans import analytics, incidents, quality, snapshots
from brasa.plans.pipeline import normalize
from brasa.sources.tables import read_table
from brasa.sources.timelines import ingest


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_normalize_has_no_hash_shuffle_and_no_python(spark, sf01):
    plan = plan_of(normalize(read_table(spark, sf01, "posts")))
    assert "hashpartitioning" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_curate_shuffles_once_on_its_key(spark, sf01):
    plan = plan_of(incidents.curated_incidents(spark, sf01))
    assert plan.count("hashpartitioning(") == 1
    assert "ReadSchema: struct<username:string,created_at:string,text:string,kind:string>" in plan


def test_run_filter_reaches_the_scan(spark, sf01):
    plan = plan_of(snapshots.run_scan(spark, sf01, "10"))
    assert "PushedFilters: [IsNotNull(run_ts), EqualTo(run_ts,10)]" in plan


def test_ingest_broadcasts_the_small_profiles(spark, sf01):
    plan = plan_of(ingest(read_table(spark, sf01, "responses"), read_table(spark, sf01, "profiles"), "x"))
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan


def test_deduplication_reads_only_needed_columns(spark, sf01):
    hourly = plan_of(analytics.hourly_pattern(spark, sf01))
    assert "ReadSchema: struct<tweet_id:string,created_at:string,text:string,ingest_ts:string,kind:string>" in hourly
    mentions = plan_of(quality.mention_counts(spark, sf01))
    assert "ReadSchema: struct<tweet_id:string,username:string,text:string,ingest_ts:string>" in mentions
