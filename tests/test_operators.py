"""Skew-handling operators against plain-Python versions on rows built here."""

import datetime as dt
import random

from pyspark.sql import functions as F

from brasa.operators.ranking import newest_first_order, number_rows
from brasa.plans.ingest import profile_versions


def test_number_rows_with_a_hot_date(spark):
    rnd = random.Random(1)
    hot = dt.date(2024, 2, 3)
    rows = []
    for i in range(3000):
        day = hot if rnd.random() < 0.6 else (None if rnd.random() < 0.05 else dt.date(2024, 1, 1 + rnd.randrange(28)))
        rows.append((day, f"u{rnd.randrange(5)}", "T", None if i % 7 == 0 else f"loc{i % 50}", "", f"text {i}"))
    df = spark.createDataFrame(
        rows, "fecha date, username string, tipo_incidente string, ubicacion string, unidades string, texto string"
    ).repartition(7)
    got = {r.texto: r.n for r in number_rows(df, newest_first_order()).collect()}

    def key(r):
        fecha, *rest = r
        nulls_last = [(v is None, v or "") for v in rest]
        return (fecha is None, -(fecha.toordinal()) if fecha else 0, nulls_last)

    want = {r[5]: i + 1 for i, r in enumerate(sorted(rows, key=key))}
    assert got == want


def _brute_episodes(events, gap):
    out = []
    by_key = {}
    for k, t, i, label in events:
        by_key.setdefault(k, []).append((t, int(i), i, label))
    for k, evs in by_key.items():
        evs.sort()
        ep, start, prev, n, first = 0, None, None, 0, None
        for t, _, _, label in evs:
            if prev is None or (t - prev) > gap:
                if prev is not None:
                    out.append((k, ep, start, prev, n, first))
                ep, start, n, first = ep + 1, t, 0, label
            n += 1
            prev = t
        out.append((k, ep, start, prev, n, first))
    return sorted(out)


def test_profile_versions_across_days(spark):
    rnd = random.Random(3)
    obs, rid = [], 0
    start = dt.datetime(2024, 5, 1, 22, 0)
    for uid in ("1", "2"):
        t = start
        name = "A"
        for _ in range(200):
            t += dt.timedelta(hours=rnd.choice([1, 3, 9, 20]))
            if rnd.random() < 0.15:
                name = rnd.choice(["A", "B", None])
            rid += 1
            obs.append((uid, "h" + uid, name, True, t, rid))
    df = spark.createDataFrame(obs, "id string, username string, name string, verified boolean, fetched_at timestamp, response_id long")
    got = sorted((r.id, r.valid_from, r.valid_to, r.name) for r in profile_versions(df).collect())
    want = []
    for uid in ("1", "2"):
        seq = sorted((o for o in obs if o[0] == uid), key=lambda o: (o[4], o[5]))
        starts = [o for i, o in enumerate(seq) if i == 0 or seq[i - 1][1:4] != o[1:4]]
        for i, o in enumerate(starts):
            want.append((uid, o[4], starts[i + 1][4] if i + 1 < len(starts) else None, o[2]))
    assert got == sorted(want, key=lambda x: (x[0], x[1], x[2] or dt.datetime.max, x[3] or ""))
