"""Upkeep jobs against SQL on the landed tables, and against plain Python on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from brasa.operators.periods import count_within, uncovered
from brasa.plans import ingest, quality, upkeep
from brasa.sources.runs import read_run, read_store
from tests.conftest import assert_same, data_dir

CASES = [
    ("timeline_gaps", upkeep.TIMELINE_GAPS_SQL),
    ("rule_candidates", upkeep.RULE_CANDIDATES_SQL),
    ("repair_snapshots", upkeep.REPAIR_SNAPSHOTS_SQL),
    ("unit_description_coverage", upkeep.UNIT_DESCRIPTION_COVERAGE_SQL),
    ("author_at_posting", upkeep.AUTHOR_AT_POSTING_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, sf):
    base = data_dir(sf)
    assert_same(getattr(upkeep, name)(spark, base), base, sql)


def day(hours: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)


def test_uncovered_stretches_and_what_lies_inside(spark):
    pick = random.Random(4)
    periods = [(f"a{i % 3}", a := pick.randint(0, 2000), a + pick.choice([0, 1, 5, 30])) for i in range(150)]
    periods += [periods[0], ("a0", 100, 90), ("one", 5, 9), ("touch", 1, 3), ("touch", 3, 4), ("inside", 0, 99), ("inside", 50, 60)]
    instants = [(f"a{i % 3}", pick.randint(0, 2000)) for i in range(400)]
    want = []
    for key in {k for k, _, _ in periods}:
        hours = sorted({h for k, a, b in periods if k == key for h in range(2 * a, 2 * b + 1)})  # half hours that are covered
        for a, b in zip(hours, hours[1:], strict=False):
            if b - a > 1:
                want.append((key, day(a / 2), day(b / 2), sum(k == key and a < 2 * t < b for k, t in instants)))
    times = [(k, day(a), day(b)) for k, a, b in periods] + [("a0", None, day(1)), ("a1", day(1), None)]
    gaps = uncovered(spark.createDataFrame(times, "key string, start timestamp, end timestamp"), "key")
    at = spark.createDataFrame([(k, day(t)) for k, t in instants], "key string, at timestamp")
    assert sorted(map(tuple, count_within(gaps, at, "key", "at", "n").collect())) == sorted(want)


def test_repaired_store_keeps_every_run_and_needs_no_second_repair(spark, sf01, tmp_path):
    once = upkeep.repair_snapshots(spark, sf01)
    again = upkeep.rebuild_store(once, str(tmp_path / "again"))
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()
    stored = read_store(spark, str(tmp_path / "again"))
    counts = {r.run_ts: r["count"] for r in once.groupBy("run_ts").count().collect()}
    assert "9" in counts and read_run(stored, "9").count() == counts["9"]


def test_phrases_of_a_text(spark):
    row = spark.range(1).select(upkeep.phrases(F.split(F.lit("A B A B"), " ")).alias("p"), upkeep.phrases(F.split(F.lit("A"), " ")).alias("q")).first()
    assert sorted(row.p) == ["A", "A B", "A B A", "B", "B A", "B A B"] and row.q == ["A"]


def test_time_of_a_post_whose_landings_disagree(spark, tmp_path):
    # Made-up landings: the least text, the first landing and the first readable one all differ.
    early, late, other = "2024-01-02T00:00:00.000Z", "2024-01-02T05:00:00+05:00", "02/01/2024 00:00"
    rows = [
        ("1", "Acc", other, "2024-01-02T01:00:00Z"), ("1", "@acc", "2024-01-02T00:30:00Z", "2024-01-02T02:00:00Z"),
        ("1", "acc", early, "2024-01-02T03:00:00Z"), ("2", "acc", late, "2024-01-02T04:00:00Z"), ("3", "acc", other, "2024-01-02T04:00:00Z"),
        ("3", "acc", None, "2024-01-02T01:00:00Z"),
    ]
    posts = spark.createDataFrame(rows, "tweet_id string, source_username string, created_at string, ingest_ts string")
    got = {r.tweet_id: r.latency for r in quality.account_latencies(posts).collect()}
    assert got == {"1": 1800, "2": 14400}
    posts.write.parquet(str(tmp_path / "posts.parquet"))
    watched = spark.createDataFrame([("@Acc", 5, True, None)], "handle string, max_results int, active boolean, added_at timestamp")
    watched.write.parquet(str(tmp_path / "watchlist.parquet"))
    ranked = ingest.posts_per_account(spark, str(tmp_path)).orderBy("rank").collect()
    assert [(r.tweet_id, r.created_at) for r in ranked] == [("1", "2024-01-02T00:30:00Z"), ("2", late), ("3", other)]
