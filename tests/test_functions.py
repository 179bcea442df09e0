"""Test column functions against plain Python, using a session time zone that observes DST."""

import json
import math
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from forecastlake.functions import json_text, naming, times, weather
from forecastlake.functions.columns import is_one_of
from forecastlake.functions.geo import great_circle_km
from forecastlake.session import create_local_df
from tests.awkward import INVALID_TIMES, EDGE_CASE_BODIES, CITY_QUERIES
from tests.helpers import collect_rows, settings


def evaluate(spark, column, values, sql_type="STRING"):
    """Evaluate an expression with ``values`` as input column ``x`` and return the results."""
    df = create_local_df(spark, [(value,) for value in values], f"x {sql_type}")
    return [row["y"] for row in collect_rows(df.select(column.alias("y")))]


def test_celsius_rounds_half_away_from_zero_after_double_subtraction(spark):
    kelvins = [273.275, 273.025, 274.155, 0.0, None, math.inf]
    actual = evaluate(spark, weather.kelvin_to_celsius("x"), kelvins, "DOUBLE")
    assert actual == [0.13, -0.13, 1.0, -273.15, None, math.inf]


def test_celsius_matches_decimal_rounding_for_every_thousandth_of_a_degree(spark):
    kelvin_df = spark.range(180_000, 340_000).selectExpr("id / 1000 AS kelvin")
    for row in collect_rows(
        kelvin_df.withColumn("celsius", weather.kelvin_to_celsius("kelvin"))
    ):
        expected = Decimal(repr(row["kelvin"] - 273.15)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        assert repr(row["celsius"]) == repr(float(expected) + 0.0)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris", "Pacific/Kiritimati"])
def test_epoch_to_text_uses_utc_in_any_session_time_zone(spark, zone):
    expected = {
        1711852200: "2024-03-31 02:30:00",
        1729989000: "2024-10-27 00:30:00",
        1729992600: "2024-10-27 01:30:00",
        -1: "1969-12-31 23:59:59",
        2**62: None,
        None: None,
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(spark, times.epoch_to_text("x"), expected, "BIGINT") == [
            *expected.values()
        ]


def test_parse_forecast_time_accepts_only_valid_times_in_canonical_format(spark):
    actual = evaluate(
        spark, times.parse_forecast_time("x"), ["2024-03-31 02:30:00", *INVALID_TIMES]
    )
    assert actual == [datetime(2024, 3, 31, 2, 30)] + [None] * len(INVALID_TIMES)


def test_days_between_ignores_dst_transition(spark):
    start = datetime(2024, 3, 30, 12)
    days = times.days_between(F.expr(f"TIMESTAMP_NTZ '{start}'"), "x")
    end_times = [
        start + timedelta(1),
        start + timedelta(1, microseconds=-1),
        start - timedelta(0.5),
    ]
    full_day, partial_day, negative_half_day = evaluate(
        spark, days, end_times, "TIMESTAMP_NTZ"
    )
    assert (full_day, negative_half_day) == (1, -0.5) and partial_day < 1


def test_forecast_week_starts_on_monday(spark):
    time_strings = ["2024-03-31 23:00:00", "2024-04-01 00:00:00", "soon"]
    weeks = evaluate(spark, times.forecast_week("x"), time_strings)
    assert weeks == [date(2024, 3, 25), date(2024, 4, 1), None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_first_description_does_not_fall_back_to_later_conditions(spark, ansi):
    mist = {"description": "mist"}
    arrays = [
        [mist, {"description": "rain"}],
        [None, mist],
        [{"description": None}, mist],
        [],
        None,
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        description_col = weather.first_description("x")
        actual = evaluate(
            spark, description_col, arrays, "ARRAY<STRUCT<description: STRING>>"
        )
    assert actual == ["mist", None, None, None, None]


def test_city_round_trips_through_snapshot_name(spark):
    name = naming.snapshot_name(
        "x", F.expr("TIMESTAMP_NTZ '2024-03-31 02:30:05.999999'")
    )
    expected = [
        f"raw_weather_{city.lower()}_2024-03-31_023005.json" for city in CITY_QUERIES
    ]
    assert evaluate(spark, name, CITY_QUERIES) == expected
    assert evaluate(spark, naming.city_from_snapshot_name(name), CITY_QUERIES) == [
        city.lower() for city in CITY_QUERIES
    ]
    invalid_names = [
        f"{expected[0]}.bak",
        f"_{expected[0]}",
        f"{expected[0]}\n",
        "notes.txt",
    ]
    assert (
        evaluate(spark, naming.city_from_snapshot_name("x"), invalid_names)
        == [None] * 4
    )


def test_city_round_trips_through_request_url(spark):
    url_col = naming.request_url("https://example.invalid/f", "x")
    assert evaluate(spark, url_col, ["São ~a&b*", None]) == [
        "https://example.invalid/f?q=S%C3%A3o+%7Ea%26b*",
        None,
    ]
    assert [
        unquote_plus(url.split("?q=")[1])
        for url in evaluate(spark, url_col, CITY_QUERIES)
    ] == CITY_QUERIES


def test_json_checks_match_standard_library(spark):
    def try_parse_json(text):
        try:
            return [json.loads(text)]
        except (TypeError, ValueError):
            return []

    bodies = [*EDGE_CASE_BODIES, None]
    assert evaluate(spark, json_text.is_json("x"), bodies) == [
        bool(try_parse_json(body)) for body in bodies
    ]
    assert evaluate(spark, json_text.is_json_object("x"), bodies) == [
        any(isinstance(value, dict) for value in try_parse_json(body))
        for body in bodies
    ]


def test_is_one_of_handles_unescaped_special_characters(spark):
    values = ["it's", 'a "b"', "back\\slash", "${name}", "湾", "", "other"]
    assert evaluate(spark, is_one_of("x", values[:-1]), values) == [True] * 6 + [False]
    assert evaluate(spark, is_one_of("x", []), ["any"]) == [False]


def test_great_circle_distance_handles_antimeridian(spark):
    km = evaluate(
        spark, great_circle_km("0", "179.5", "0", "x"), [-179.5, 179.5, -0.5], "DOUBLE"
    )
    assert km == pytest.approx([math.radians(1) * 6371, 0, math.pi * 6371])
