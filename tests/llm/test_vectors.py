"""Vector operators against brute force over small made-up vectors, with NULLs, ties, repeated rows and odd lengths."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from brasa.llm.clusters import cluster_vectors, hilbert_keys
from brasa.llm.top_k import top_scores
from brasa.llm.vectors import integer_vectors
from brasa.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, vector string"


def made_up_rows() -> list[tuple]:
    pick = np.random.default_rng(5)
    rows = [(i, pick.normal(size=6).astype(np.float32).tolist()) for i in range(90)]
    rows += [(i, rows[3][1]) for i in range(90, 130)]  # a third of all rows are equal
    rows += [(200, None), (201, [None] * 6), (202, [float("nan")] * 6), (203, [1.0, float("inf")] * 3), rows[7], rows[20]]
    return [(i, v, "clash") for i, v in rows]


@pytest.fixture(scope="module")
def whole(spark):
    return integer_vectors(spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5), scale=64)


def expected() -> tuple[np.ndarray, np.ndarray]:
    rows = [(i, v) for i, v, _ in made_up_rows() if i < 200]
    return np.array([i for i, _ in rows]), np.floor(64 * np.array([v for _, v in rows], np.float64)).astype(np.int64)


@pytest.mark.parametrize("block_rows", [4, 1 << 14])
def test_top_scores(whole, block_rows):
    ids, x = expected()
    want = []
    for i, v in zip(ids, x, strict=True):
        if i % 20 == 0:
            order = sorted((-int(s), int(j)) for j, s in zip(ids, x @ v, strict=True) if i != j)[:7]
            want += [(int(i), place + 1, j, -s) for place, (s, j) in enumerate(order)]
    got = top_scores(whole, F.col("vec_id") % 20 == 0, k=7, block_rows=block_rows).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_top_scores_of_few_large_and_unlike_vectors(spark):
    big = 1 << 30  # products need more than the 53 bits of a float
    rows = [(0, [big, 1]), (1, [big, 3]), (2, [-big, 5]), (None, [1, 1]), (20, [1, 2, 3]), (3, [4, 5, 6]), (40, []), (60, [9])]
    got = top_scores(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0, k=3).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, big * big + 3), (0, 2, 2, 5 - big * big), (20, 1, 3, 32)]


def test_whitening(whole):
    ids, x = expected()
    n = len(x)
    centred = x - x.mean(axis=0)
    variance, directions = np.linalg.eigh(centred.T @ centred / n)
    variance, directions = variance[::-1], directions[:, ::-1]
    got = whiten(whole, most=4).collect()
    assert len(got) == 4 * n
    far = {int(i): int(d) for i, d in zip(ids, ((n * x - x.sum(axis=0)) ** 2).sum(axis=1), strict=True)}
    white = {int(i): w for i, w in zip(ids, centred @ directions / np.sqrt(variance), strict=True)}
    signs = {r.component: np.sign(r.whitened * white[0][r.component - 1]) for r in got if r.vec_id == 0}
    for r in got:
        assert (r.n, r.deviation) == (n, far[r.vec_id]) and r.identity_error < 1e-12
        assert r.whitened * signs[r.component] == pytest.approx(white[r.vec_id][r.component - 1], abs=1e-10)
        assert r.explained == pytest.approx(variance[r.component - 1] / variance.sum())


def test_whitening_leaves_out_what_does_not_vary(spark):
    pick = np.random.default_rng(6)
    rows = [(i, [int(a), int(b), int(a + b), 10**6]) for i, (a, b) in enumerate(pick.integers(-50, 50, (60, 2)))]
    schema = "vec_id long, vector array<long>"
    got = whiten(spark.createDataFrame([*rows, (99, [1])], schema)).collect()
    assert {r.component for r in got} == {1, 2} and len(got) == 120 and got[0].identity_error < 1e-8
    assert sum(r.explained for r in got if r.vec_id == 0) == pytest.approx(1)
    assert whiten(spark.createDataFrame([(i, [3, 4]) for i in range(5)], schema)).count() == 0


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3)])
def test_hilbert_curve_visits_neighbours(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
    keys = [k.tobytes() for k in hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_clusters(whole):
    ids, x = expected()
    starts = whole.where("vec_id IN (1, 2, 3, 90)").orderBy("vec_id")  # the last two are equal, so one stays empty
    centroids = np.array([x[list(ids).index(i)] for i in (1, 2, 3, 90)])
    for _ in range(4):
        apart = np.square(x[:, None] - centroids).sum(axis=2)
        own = [x[apart.argmin(axis=1) == k] for k in range(4)]
        centroids = np.array([o.sum(axis=0) // len(o) if len(o) else c for o, c in zip(own, centroids, strict=True)])
    apart = np.square(x[:, None] - centroids).sum(axis=2)
    cluster, distance = apart.argmin(axis=1), apart.min(axis=1)
    want = [
        (int(i), int(k), int(d), int(distance[cluster == k].sum()), int(distance.sum()), centroids[k].tolist())
        for i, k, d in zip(ids, cluster, distance, strict=True)
    ]
    got = cluster_vectors(whole, starts, length=6, rounds=4).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_empty_tables(whole):
    none = whole.limit(0)
    assert top_scores(none, F.col("vec_id") % 20 == 0).count() == 0
    assert whiten(none).count() == 0
    assert cluster_vectors(none, none, length=6).count() == 0
    assert cluster_vectors(whole, none, length=6).count() == 0
