"""Cut pages, reviewed incident types and silent accounts, against SQL and plain Python."""

from __future__ import annotations

import json

import pytest

from brasa.plans import quality
from brasa.sources.timelines import parse_cut_timelines
from tests.conftest import assert_same, data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reviewed_incidents(spark, sf):
    base = data_dir(sf)
    assert_same(quality.reviewed_incidents(spark, base), base, quality.REVIEWED_INCIDENTS_SQL)


def complete(items: list[dict], body: str, cut: int) -> list[str]:
    """Ids of the items whose text ends before ``cut``."""
    return [item["id"] for item in items if body.index(json.dumps(item)) + len(json.dumps(item)) <= cut]


def test_pages_cut_at_every_place(spark):
    # A made-up page with brackets, quotes and escapes inside its texts.
    posts = [
        {"id": "p1", "text": 'a "quoted" ]}{[ text, \\', "tags": [{"n": 1.5e3}, -2, True, None], "lang": "es"},
        {"id": "p2", "text": "línea\n\t", "urls": [], "more": {"a": [[]]}},
        {"id": "p3"},
    ]
    users = [{"id": "u1", "name": "N", "verified": True}, {"id": "u2", "name": "M", "verified": False}]
    orders = [
        {"data": posts, "includes": {"users": users, "places": [{"id": "x"}]}, "errors": [{"id": "e"}], "meta": {"result_count": 3}},
        {"meta": {"next": None}, "includes": {"media": [{"id": "m"}], "users": users}, "data": posts},
    ]
    rows, want = [], {}
    for page in orders:
        body = json.dumps(page)
        for cut in range(1, len(body)):
            want[len(rows)] = (complete(posts, body, cut), complete(users, body, cut))
            rows.append((len(rows), 200, body[:cut]))
    for body in ["", None, "[", "[1, 2", "{}", '{"data": [{"id": "1"}] x', '{"data": [{"id": "1"},, ', '{"data": [{"id": "1"}]}', '{"a": tru ', "{,", "oops"]:
        rows.append((-len(rows), 200, body))
    rows.append((-len(rows), 500, '{"data": [{"id": "1"}, '))
    found = parse_cut_timelines(spark.createDataFrame(rows, "response_id long, status int, body string")).collect()
    ids = lambda items: [item.id for item in items or []]
    assert {r.response_id: (ids(r.page.data), ids(r.page.includes and r.page.includes.users)) for r in found} == want
