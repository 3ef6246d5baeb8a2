import pytest

from brasa.plans import analytics as an
from tests.conftest import assert_same, data_dir

CASES = [
    ("daily_incident_counts", an.DAILY_INCIDENT_COUNTS_SQL),
    ("account_monthly_activity", an.ACCOUNT_MONTHLY_ACTIVITY_SQL),
    ("unit_dispatch_counts", an.UNIT_DISPATCH_COUNTS_SQL),
    ("unit_type_activity", an.UNIT_TYPE_ACTIVITY_SQL),
    ("location_hotspots", an.LOCATION_HOTSPOTS_SQL),
    ("type_mix_by_account", an.TYPE_MIX_BY_ACCOUNT_SQL),
    ("hourly_pattern", an.HOURLY_PATTERN_SQL),
    ("busiest_days", an.BUSIEST_DAYS_SQL),
    ("rolling_7day_counts", an.ROLLING_7DAY_COUNTS_SQL),
    ("unusual_days", an.UNUSUAL_DAYS_SQL),
    ("co_dispatch_pairs", an.CO_DISPATCH_PAIRS_SQL),
    ("first_alarm", an.FIRST_ALARM_SQL),
    ("incident_episodes", an.INCIDENT_EPISODES_SQL),
    ("repost_groups", an.REPOST_GROUPS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, sf):
    base = data_dir(sf)
    assert_same(getattr(an, name)(spark, base), base, sql)
