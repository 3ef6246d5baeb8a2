"""Graph and similarity jobs against brute-force versions computed in plain Python."""

from collections import defaultdict

import numpy as np
import pytest

from brasa.operators.graph import connected_components
from brasa.plans.incidents import latest_landings
from brasa.plans.pipeline import CURATED_INCIDENTS_SQL


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(m), len(m)) for m in groups.values() for n in m}


def _posts(spark, base):
    return [
        r for r in latest_landings(spark, base).select("tweet_id", "username", "fecha", "text_clean").collect()
        if r.fecha is not None and r.text_clean is not None
    ]


def _shingles(text):
    w = text.upper().split(" ")
    return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)} if len(w) >= 3 else {text.upper()}


def _common_wording(spark, count=200):
    """Invented posts of one day: all share five of ten words, the last two share nine of eleven."""
    words = [[*"abcde", *(f"{i}-{k}" for k in range(5))] for i in range(count)]
    words[-1] = [*words[-2][:9], "other"]
    return spark.createDataFrame([("day", f"{i:04}", w) for i, w in enumerate(words)], "fecha string, rep string, set array<string>")


def test_components_of_a_long_path(spark):
    path = [0, *range(149, 0, -1)]
    edges = spark.createDataFrame(list(zip(path, path[1:], strict=False)), "src long, dst long")
    found = connected_components(edges, max_rounds=30).collect()
    assert len(found) == 150 and {r.component for r in found} == {0}
