"""Test that queries with a SQL equivalent exactly match the DuckDB results."""

import pytest

from forecastlake.operators.skew import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_FILL_SETTING,
    HOT_KEY_ROWS_SETTING,
)
from forecastlake.registry import get_all_queries
from tests.helpers import assert_matches_sql, settings, statements

QUERIES = get_all_queries()
STATEMENTS = statements()
LAKE_QUERIES = {
    "list_snapshots",
    "load_newest_file",
    "load_newest_per_city",
    "transform_dry_run",
}
SKEW_HANDLING_QUERIES = [
    "ambiguous_city_names",
    "city_alias_groups",
    "city_attribute_history",
    "compact_forecast_table",
    "error_by_lead_day",
    "fetch_failure_streaks",
    "forecast_revisions",
    "forecast_version_history",
    "hazard_warning_scores",
    "lagged_ensemble",
    "land_snapshots",
    "latest_forecast_per_city",
    "load_newest_per_city",
    "migrate_history_to_city_ids",
    "nearest_cities",
    "neighbour_temperature_check",
    "parse_payloads",
    "quarantine_implausible_forecasts",
    "rain_probability_reliability",
    "rain_systems",
    "retire_delisted_cities",
    "skill_over_persistence",
    "stand_in_forecasts",
    "stream_failure_recovery",
    "stream_revision_alerts",
    "superseded_lake_objects",
    "unchanged_payloads",
]


@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
def test_matches_sql_with_hot_keys_split_and_broadcast_disabled(
    spark, awkward_dir, name
):
    large_data_conf = {
        HOT_KEY_ROWS_SETTING: 2,
        HOT_KEY_FILL_SETTING: 0,
        BROADCAST_BYTES_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.ansi.enabled": "false",
    }
    with settings(spark, large_data_conf):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), STATEMENTS[name], awkward_dir
        )
