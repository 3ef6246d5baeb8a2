"""Approximate jobs against exact answers computed in DuckDB."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from brasa.plans import approx as ap
from brasa.plans.pipeline import WITH_CURATED_SQL, ORIGINALS_LATEST_CTE
from brasa.plans.quality import INGEST_LATENCY_BY_ACCOUNT_SQL
from tests.conftest import duck


def test_distinct_units_within_bounds(spark, sf01):
    truth = dict(duck(sf01).sql(
        WITH_CURATED_SQL + "SELECT fecha, count(DISTINCT u) FROM (SELECT fecha, unnest(CASE WHEN unidades = '' "
        "OR unidades IS NULL THEN [NULL] ELSE string_split(unidades, ', ') END) AS u FROM curated "
        "WHERE fecha IS NOT NULL) GROUP BY fecha"
    ).fetchall())
    got = {r.fecha: r.units for r in ap.approx_distinct_units_daily(spark, sf01).collect()}
    assert set(got) == set(truth)
    close = sum(abs(got[d] - t) <= 0.05 * t for d, t in truth.items())
    assert close >= 0.95 * len(truth)
    assert all(abs(got[d] - t) <= 0.15 * t for d, t in truth.items())
    assert all(got[d] == 0 for d, t in truth.items() if t == 0)


def test_latency_quantiles_within_rank_error(spark, sf01):
    con = duck(sf01)
    sql = INGEST_LATENCY_BY_ACCOUNT_SQL.split(" h AS (")[0].rstrip(", ") + " SELECT account, latency FROM j"
    values = defaultdict(list)
    for account, latency in con.sql(sql).fetchall():
        values[account].append(latency)
    got = {r.account: r for r in ap.approx_latency_quantiles(spark, sf01).collect()}
    assert set(got) == set(values)
    for account, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[account].posts == n
        for q, v in ((0.5, got[account].p50), (0.9, got[account].p90), (0.99, got[account].p99)):
            lo = vs[max(0, math.floor(q * n - 0.01 * n) - 1)]
            hi = vs[min(n - 1, math.ceil(q * n + 0.01 * n))]
            assert lo <= v <= hi


def test_top_locations_bounds(spark, sf01):
    counts = Counter(dict(duck(sf01).sql(
        WITH_CURATED_SQL + "SELECT ubicacion, count(*) FROM curated WHERE ubicacion IS NOT NULL GROUP BY 1"
    ).fetchall()))
    n = sum(counts.values())
    got = {r.ubicacion: r.incidents for r in ap.approx_top_locations(spark, sf01).collect()}
    assert all(loc in got for loc, c in counts.items() if c > 0.002 * n)
    assert all(counts[loc] >= 0.001 * n for loc in got)
    assert all(abs(got[loc] - counts[loc]) <= 0.0005 * n for loc in got)


def test_review_sample_is_balanced_and_reproducible(spark, sf01):
    typed = dict(duck(sf01).sql(
        f"WITH {ORIGINALS_LATEST_CTE} SELECT tweet_id, tipo_incidente FROM latest_n"
    ).fetchall())
    sizes = Counter(typed.values())
    s1 = ap.review_sample(spark, sf01, m=50, seed=3).collect()
    s2 = ap.review_sample(spark, sf01, m=50, seed=3).collect()
    assert sorted(r.tweet_id for r in s1) == sorted(r.tweet_id for r in s2)
    assert len({r.tweet_id for r in s1}) == len(s1)
    drawn = Counter(r.tipo_incidente for r in s1)
    for t, c in sizes.items():
        p = min(1.0, 50 / c)
        mean, sd = c * p, math.sqrt(c * p * (1 - p))
        assert abs(drawn.get(t, 0) - mean) <= 3.3 * sd + 1e-9
    assert all(typed[r.tweet_id] == r.tipo_incidente for r in s1)
