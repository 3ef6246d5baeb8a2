import pytest

from brasa.plans import quality as q
from tests.conftest import assert_same, data_dir

CASES = [
    ("validate_posts", q.VALIDATE_POSTS_SQL),
    ("invalid_unit_codes", q.INVALID_UNIT_CODES_SQL),
    ("reingest_edits", q.REINGEST_EDITS_SQL),
    ("late_arrivals", q.LATE_ARRIVALS_SQL),
    ("ingest_latency_by_account", q.INGEST_LATENCY_BY_ACCOUNT_SQL),
    ("review_agreement", q.REVIEW_AGREEMENT_SQL),
    ("rule_vs_review", q.RULE_VS_REVIEW_SQL),
    ("mention_counts", q.MENTION_COUNTS_SQL),
    ("unit_descriptions", q.UNIT_DESCRIPTIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, sf):
    base = data_dir(sf)
    assert_same(getattr(q, name)(spark, base), base, sql)
