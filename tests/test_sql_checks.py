"""Each query with independent SQL returns the same rows as that SQL over the same tables."""

from __future__ import annotations

import pytest

from aerolake import jobs, oracles
from tests.compare import assert_same_rows
from tests.conftest import LANDED_TABLES

NAMES = sorted(oracles.all_sql())


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    assert_same_rows(df, sf_small, oracles.all_sql()[name], LANDED_TABLES)


@pytest.mark.parametrize("name", ["station_load", "measurement_flatten", "hourly_mean", "weather_clean",
                                  "pollution_fact_load", "calendar_load", "indicator_rejects", "sensor_catalog",
                                  "stale_stations", "full_page_responses", "duplicate_batch_keys", "weather_load",
                                  "measurement_windows", "weather_windows", "measurement_rejects", "station_attribute_history",
                                  "pollution_episodes", "weather_gap_requests", "full_page_followups", "reading_reconciliation"])
def test_matches_reference_sql_on_dirty_data(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(df, odd_dir, oracles.all_sql()[name], LANDED_TABLES)


def test_indicator_load_fails_on_a_repeated_active_key(spark, odd_dir):
    """The dirty copy repeats a country-year of an active country: the load must stop."""
    with pytest.raises(Exception, match="repeated"):
        jobs.indicator_load(spark, odd_dir).collect()
