"""Test each report on small inputs with hand-computed results and exact boundary values."""

import math
from datetime import date, datetime, timedelta

import pytest

from forecastlake.plans import queries
from tests.helpers import (
    NOON,
    assert_same_rows,
    document,
    entry,
    make_forecast,
    make_payload,
    collect_rows,
    snapshot,
    write_tables,
)

CITY, TODAY = "Aldmere", NOON.date()


def hours_after_noon(hours: float) -> datetime:
    return NOON + timedelta(hours=hours)


def text(hours: float) -> str:
    return str(hours_after_noon(hours))


def series(*points, city=CITY, field="celsius") -> list[dict]:
    """Build the rows of a single fetch from (hours after noon, value) pairs."""
    return [
        make_forecast(city, pos, hours_after_noon(hours), city=city, **{field: value})
        for pos, (hours, value) in enumerate(points)
    ]


def issues(hours: float, *leads, **kwargs) -> list[dict]:
    """Build one row per fetch for a single forecast time from (lead hours, temperature) pairs."""
    return [
        make_forecast(
            f"{hours} {lead}",
            0,
            hours_after_noon(hours),
            celsius,
            hours_after_noon(hours - lead),
            **kwargs,
        )
        for lead, celsius in leads
    ]


def make_located_snapshot(
    city_id: int, lat: float, lon: float, hours: float = 0, kelvin: float = 280.15
) -> dict:
    entries = [entry(hours_after_noon(24), kelvin)]
    coord = {"lat": lat, "lon": lon}
    return snapshot(
        f"{city_id} {hours}",
        entries,
        hours_after_noon(hours),
        city_id=city_id,
        coord=coord,
    )


@pytest.fixture
def check(spark, tmp_path):
    def run_and_compare(
        query_name: str, expected: list[tuple], columns: str = "*", **tables
    ) -> None:
        result_df = getattr(queries, query_name)(
            spark, write_tables(tmp_path, **tables)
        )
        result_df = result_df.select(*columns.split())
        expected_rows = [
            dict(zip(result_df.columns, row, strict=True)) for row in expected
        ]
        assert_same_rows(collect_rows(result_df), expected_rows)

    return run_and_compare


def test_stale_cities_fall_back_to_nearest_fresh_city_at_any_distance(check):
    stale = [
        make_located_snapshot(city_id, 0, city_id / 100, hours=-24)
        for city_id in range(1, 7)
    ]
    fresh = [
        make_located_snapshot(10, 0, 0.2, kelvin=290.15),
        make_located_snapshot(10, 0, 0.2, -1),
        make_located_snapshot(11, 0, 90),
    ]
    expected = [*((city_id, 10, 17.0) for city_id in range(1, 7)), (7, 11, 7.0)]
    snapshots = [*stale, make_located_snapshot(7, 0, 150, hours=-24), *fresh]
    columns = "city_id neighbour_id temperature_celsius"
    check("stand_in_forecasts", expected, columns, snapshots=snapshots)


def test_nearest_cities_breaks_ties_by_lower_id_for_equivalent_coordinates(check):
    coords = [(10, 180), (10, -180), (10, 180), (90, 5), (90, -60), (90, 5)]
    antimeridian_ids, pole_ids = [0, 1, 2], [3, 4, 5]
    expected = [
        (city_id, rank, neighbour_id)
        for city_id in range(6)
        for order in [
            (
                antimeridian_ids + pole_ids
                if city_id in antimeridian_ids
                else pole_ids + antimeridian_ids
            )
        ]
        for rank, neighbour_id in enumerate(
            (other_id for other_id in order if other_id != city_id), start=1
        )
    ]
    snapshots = [
        make_located_snapshot(city_id, *coord) for city_id, coord in enumerate(coords)
    ]
    check("nearest_cities", expected, "city_id place neighbour_id", snapshots=snapshots)


def test_outage_requires_more_than_half_of_requested_cities_to_fail(check):
    requests = [
        ("a", 0, 401),
        ("b", 0.5, 401),
        ("a", 1, 503),
        ("a", 2, 503),
        ("b", 2, 200),
    ]
    requests += [("a", 5, 500), ("a", 5.5, 200), ("a", 7, None)]
    log = [
        make_payload(n, city, hours_after_noon(hours), status)
        for n, (city, hours, status) in enumerate(requests)
    ]
    expected = [
        (hours_after_noon(0), hours_after_noon(2), 2, 2, 3, 2),
        (hours_after_noon(7), hours_after_noon(8), 1, 1, 1, 0),
    ]
    check("service_outages", expected, payloads=2 * log)


def test_each_hazard_is_scored_on_its_own_measurement(check):
    rows = issues(0, (24, -1.0), (0, -2.0), wind_speed=None)
    rows += issues(3, (24, 999.0), (1, None), wind_speed=14.0)
    rows += issues(6, (47, 35.0), (23, 0.0), wind_speed=-1.0)
    expected = [
        ("frost", 1, 2, 1, 0, 0),
        ("heat", 1, 2, 0, 0, 1),
        ("wind", 1, 1, 1, 0, 0),
    ]
    columns = "hazard lead_day case_count hits misses false_alarms"
    check("hazard_warning_scores", expected, columns, forecast_history=2 * rows)


def test_persistence_baseline_requires_only_its_own_outcome(check):
    rows = issues(0, (3, 10.0)) + issues(48, (24, 13.0), (48, 20.0), (0, 14.0))
    check("skill_over_persistence", [(1, 1, 1.0, 4.0, 0.75)], forecast_history=rows)


def test_file_is_superseded_only_by_later_valid_file_from_same_day(check):
    files = [(-13, document()), (-12, document()), (0, ""), (1, document()), (2, "{}")]
    names = [f"raw_weather_a_2024-03-30_00000{n}.json" for n in range(5)]
    lake_files = [
        {"object_name": name, "created_at": hours_after_noon(hours), "content": content}
        for name, (hours, content) in zip(names, files)
    ]
    expected = [(names[1], names[3]), (names[2], names[3])]
    check(
        "superseded_lake_objects",
        expected,
        "snapshot_name superseded_by",
        lake_files=lake_files,
    )


def test_request_rate_peak_breaks_ties_by_earliest_minute(check):
    requests = [(0, 200), (59, 429), (60, 200), (61, 200), (43_200, 429)]
    log = [
        make_payload(n, CITY, NOON + timedelta(seconds=s), status)
        for n, (s, status) in enumerate(requests)
    ]
    expected = [
        (TODAY, 4, 1, NOON, 2),
        (TODAY + timedelta(1), 1, 1, hours_after_noon(12), 1),
    ]
    check("request_rate_peaks", expected, payloads=[*log, log[2]])


def test_reverted_city_name_creates_new_version(check):
    names = ["Old", "Old", "New", "Old"]
    snapshots = [
        snapshot(str(n), [], hours_after_noon(n), city=name)
        for n, name in enumerate(names)
    ]
    expected = [
        ("Old", 1, hours_after_noon(0), hours_after_noon(2)),
        ("New", 2, hours_after_noon(2), hours_after_noon(3)),
        ("Old", 3, hours_after_noon(3), None),
    ]
    columns = "city_name version valid_from valid_to"
    check("city_attribute_history", expected, columns, snapshots=snapshots)


def test_daily_summary_uses_latest_finite_values_per_utc_day(check):
    rows = series((0, 2.0), (3, math.nan), (11, 6.0), (12, None)) + issues(0, (5, 50.0))
    rows[0]["description"], rows[1]["description"] = " Blizzard ", None
    expected = [
        (CITY, TODAY, 3, 2.0, 6.0, 4.0, 1010.0, 3.0, "blizzard"),
        (CITY, TODAY + timedelta(1), 1, None, None, None, 1010.0, 3.0, "clear sky"),
    ]
    check("daily_city_summary", expected, forecast_history=rows)


def test_degree_days_accumulate_across_months(check):
    rows = series(
        (0, 4.0), (1, 5.0), (2, 12.0), (24, 60.0), (25, 60.01), (48, 15.0), (72, 18.0)
    )
    expected = [
        (CITY, date(2024, 3, 1), 2, 10.0, 42.0, 10.0),
        (CITY, date(2024, 4, 1), 2, 3.0, 0.0, 13.0),
    ]
    check("monthly_degree_days", expected, forecast_history=rows)


def test_extreme_cities_ranks_top_ten_and_breaks_ties_by_name(check):
    names = "abcdefghijk"
    rows = [
        row
        for n, name in enumerate(names)
        for row in series((0, n), (1, 61.0), city=name)
    ]
    rankings = {"hottest": names[::-1], "coldest": names, "windiest": names}
    expected = [
        (category, *ranked)
        for category in rankings
        for ranked in enumerate(rankings[category][:10], 1)
    ]
    check(
        "daily_extreme_cities",
        expected,
        "category place city_name",
        forecast_history=rows,
    )


def test_rollup_distinguishes_null_country_from_grand_total(check):
    entries = [
        entry(hours_after_noon(0), 283.15, rain={"mm": 1.0}),
        entry(hours_after_noon(12), 293.15, rain={"mm": 0.0}),
    ]
    snapshots = [
        snapshot("a", entries, country="PT"),
        snapshot("b", [entry(hours_after_noon(0), None)], city_id=2),
    ]
    expected = [
        ("country_day", "PT", TODAY, 1, 1, 10.0, 3.0, 1.0),
        ("country_day", "PT", TODAY + timedelta(1), 1, 1, 20.0, 3.0, 0.0),
        ("country_day", None, TODAY, 1, 1, None, 3.0, 0.0),
        ("country", "PT", None, 1, 2, 15.0, 3.0, 0.5),
        ("country", None, None, 1, 1, None, 3.0, 0.0),
        ("all", None, None, 2, 3, 15.0, 3.0, 1 / 3),
    ]
    check("country_rollup", expected, snapshots=snapshots)


def test_wind_rose_wraps_at_north_and_applies_calm_threshold(check):
    winds = [(0.5, 360), (2.5, 22), (1.0, 23), (0.4, 90), (1.0, 361), (121.0, 0)]
    entries = [
        entry(hours_after_noon(n), speed=speed, deg=deg)
        for n, (speed, deg) in enumerate(winds)
    ]
    expected = [
        (1, "N", 2, 0.5, 1.5, 2.5),
        (1, "NE", 1, 0.25, 1.0, 1.0),
        (1, "calm", 1, 0.25, 0.4, 0.4),
    ]
    check("wind_rose", expected, snapshots=[snapshot("only", entries)])


def test_revision_reversal_is_counted_across_unchanged_forecast(check):
    rows = issues(0, (5, 10.0), (4, 13.0), (3, 13.0), (2, 99.0), (1, 9.0), (0, 8.0))
    expected = [
        (CITY, text(0), 5, 10.0, 8.0, 4.0, 8.0, 1),
        (CITY, text(3), 1, 5.0, 5.0, 0.0, 0.0, 0),
    ]
    check(
        "forecast_revisions", expected, forecast_history=2 * rows + issues(3, (0, 5.0))
    )


def test_day_ahead_requires_24_hour_lead_and_preserves_nulls(check):
    rows = issues(0, (23.9, 1.0), (24, 2.0), (48, None), (71.9, 4.0))
    expected = [(CITY, text(0), 2.0, None, None, "clear sky", hours_after_noon(-24))]
    check("day_ahead_forecasts", expected, forecast_history=rows)


def test_ensemble_member_weight_halves_each_day(check):
    rows = issues(0, (48, 14.0), (24, 12.0), (0, 10.0))
    check(
        "lagged_ensemble",
        [(CITY, text(0), 3, 19.5 / 1.75, 12.0, 2.0)],
        forecast_history=2 * rows,
    )


CASES = issues(0, (48, 14.0), (24, 12.0), (23, 50.0), (0, 10.0), (-1, 50.0))
CASES += issues(48, (24, 9.0), (0, 10.0))


def test_errors_are_measured_against_latest_forecast_as_of_forecast_time(check):
    expected = [(CITY, 1, 2, 0.5, 1.5, math.sqrt(2.5)), (CITY, 2, 1, 4.0, 4.0, 4.0)]
    check("error_by_lead_day", expected, forecast_history=2 * CASES)


def test_linear_regression_of_error_on_lead_time(check):
    check(
        "lead_bias_regression",
        [(CITY, 3, 3.5, -3.0, math.sqrt(1.5))],
        forecast_history=CASES,
    )


def test_running_bias_does_not_decay_on_days_without_cases(check):
    expected = [(CITY, TODAY, 3.0, 3.0), (CITY, TODAY + timedelta(2), -1.0, 2.6)]
    check("running_bias_estimate", expected, forecast_history=CASES)


def test_rain_probability_of_one_falls_in_last_bin(check):
    forecasts = [
        (-30, 0.9, "sun"),
        (-24, 1.0, "sun"),
        (-2, 0.0, "Light SNOW"),
        (-1, 0.0, None),
    ]
    snapshots = [
        snapshot(str(h), [entry(NOON, description=d, pop=pop)], hours_after_noon(h))
        for h, pop, d in forecasts
    ]
    check(
        "rain_probability_reliability",
        [(1, 9, 2, 0.95, 1.0, 0.005)],
        snapshots=snapshots,
    )


PAYLOAD_LOG = [
    make_payload(n, CITY, hours_after_noon(n), status)
    for n, status in enumerate([399, 400, None, 200, 500])
]


def test_failure_streak_ends_at_next_success(check):
    expected = [
        (CITY, 1, hours_after_noon(1), hours_after_noon(2), 2, hours_after_noon(3)),
        (CITY, 4, hours_after_noon(4), hours_after_noon(4), 1, None),
    ]
    check("fetch_failure_streaks", expected, payloads=2 * PAYLOAD_LOG)


def test_unchanged_payloads_ignores_intervening_failures(check):
    check(
        "unchanged_payloads",
        [(3, CITY, hours_after_noon(3), 0, hours_after_noon(0))],
        payloads=2 * PAYLOAD_LOG,
    )
