"""Tests for decoding, flattening and encoding forecast documents."""

import json
import math
import re

import pytest

from forecastlake.operators import quality
from forecastlake.operators.entries import flatten
from forecastlake.operators.history import get_latest_forecasts
from forecastlake.operators.payloads import decode_documents, validate_payloads
from forecastlake.plans.forecasts import flatten_with_repaired_units
from forecastlake.plans.queries import serialize_snapshots
from forecastlake.schemas import FORECAST_COLUMNS, FULL_DOCUMENT_TYPE
from forecastlake.sources.envelope_lake import EnvelopeLake
from tests.helpers import (
    NOON,
    document,
    entry,
    make_forecast,
    make_df,
    make_payload,
    read_rows,
    collect_rows,
    snapshot,
)
from tests.porto import PORTO, PORTO_ROWS


def test_document_flattens_to_one_row_per_entry(spark):
    decoded_df = decode_documents(
        make_df(spark, "payloads", [make_payload(1, body=PORTO)])
    )
    flat_df = flatten(decoded_df, origin=[])
    assert flat_df.select(*FORECAST_COLUMNS).collect() == PORTO_ROWS
    assert [
        row.pos for row in flatten(decoded_df, [], first_per_time=True).collect()
    ] == [0, 1, 3]
    null_counts = {
        row.column_name: row.null_count
        for row in quality.count_nulls(flat_df).collect()
    }
    assert null_counts == dict(zip(FORECAST_COLUMNS, [0, 0, 0, 1, 1, 1]))


@pytest.mark.parametrize("size", [0, 3, 50])
def test_profile_counts_all_rows_regardless_of_preview_limit(spark, size):
    rows = [make_forecast("only", pos, NOON, celsius=None) for pos in range(size)]
    profile = quality.profile(make_df(spark, "forecast_history", rows))
    assert [row.pos for row in profile.preview] == [*range(min(size, 20))]
    assert (profile.row_count, profile.null_counts["temperature_celsius"]) == (
        size,
        size,
    )


def test_flatten_keeps_null_entries_and_treats_null_times_as_equal(spark):
    entries_by_name = {
        "none": None,
        "empty": [],
        "nulls": [None, entry(None), entry(NOON)],
    }
    snapshots_df = make_df(
        spark, "snapshots", [snapshot(*item) for item in entries_by_name.items()]
    )
    assert [
        (row.city_name, row.pressure) for row in flatten(snapshots_df).collect()
    ] == [
        ("Aldmere", None),
        ("Aldmere", 1010),
        ("Aldmere", 1010),
    ]
    assert [
        row.pos for row in flatten(snapshots_df, first_per_time=True).collect()
    ] == [0, 2]


def test_deduplicates_per_city_unless_keys_are_overridden(spark):
    snapshots = [
        snapshot(city, [entry(NOON)], city=city) for city in ("Aldmere", "Brant")
    ]
    flat_df = flatten(make_df(spark, "snapshots", snapshots))
    assert get_latest_forecasts(get_latest_forecasts(flat_df)).count() == 2
    (latest_row,) = get_latest_forecasts(flat_df, keys=["forecast_time"]).collect()
    assert latest_row.city_name == "Brant"


def test_validation_distinguishes_json_like_strings_from_non_string_values(spark):
    values = [12, -1.5, True, False, ["mist"], {"a": 1}]
    cases = [(value, "wrong_type") for value in values]
    cases += [(text, "ok") for text in [*map(json.dumps, values), "fog\n5", None]]
    documents = [
        (
            {
                "city": {"name": name},
                "list": [None, {}, entry(NOON, description=description)],
            },
            verdict,
        )
        for value, verdict in cases
        for name, description in [(value, "mist"), ("Aldmere", value)]
    ]
    rows = [
        make_payload(request_id, body=json.dumps(doc))
        for request_id, (doc, _) in enumerate(documents)
    ]
    validated_rows = (
        validate_payloads(make_df(spark, "payloads", rows))
        .orderBy("request_id")
        .collect()
    )
    assert [row.verdict for row in validated_rows] == [
        verdict for _, verdict in documents
    ]
    assert all(
        row.city is None and row.list is None for row in validated_rows if row.corrupt
    )


def test_validation_rejects_injection_into_json_wrapper(spark):
    # Injection attempts crafted for this test, each built around a valid document.
    suffixes = [
        ",null]",
        ",null]} x",
        "]}",
        f",{PORTO}]}}",
        '],"more":[1',
        f'],"values":[{PORTO}',
    ]
    bodies = [
        *(PORTO + suffix for suffix in suffixes),
        f'1],"values":[{{}},{PORTO}',
        "1,2]",
        "1,2",
    ]
    payloads_df = make_df(
        spark, "payloads", [make_payload(n, body=body) for n, body in enumerate(bodies)]
    )
    assert set(
        validate_payloads(payloads_df).select("corrupt", "verdict").collect()
    ) == {(True, "not_json")}
    assert EnvelopeLake.scratch(spark).land(payloads_df) == 0


def test_type_mismatch_in_unused_field_nulls_only_that_field(spark):
    entries = [
        entry(1, humidity={"percent": [5]}, rain=[{"mm": 1}], pop="some"),
        entry(2, pop=0.5),
    ]
    bodies = [
        document(entries=entries),
        document(entries=[*entries, entry(3, kelvin="warm")]),
    ]
    payloads_df = make_df(
        spark, "payloads", [make_payload(n, body=body) for n, body in enumerate(bodies)]
    )
    valid_row, corrupt_row = (
        decode_documents(payloads_df, FULL_DOCUMENT_TYPE)
        .orderBy("request_id")
        .collect()
    )

    actual = [
        (item.dt, *item.main, item.wind.deg, item.pop, item.rain)
        for item in valid_row.list
    ]
    assert actual == [
        (1, 280.15, 1010, None, 90, None, None),
        (2, 280.15, 1010, 50, 90, 0.5, None),
    ]
    assert corrupt_row.corrupt and corrupt_row.list is None


def test_units_are_repaired_per_document_except_when_only_value_is_zero(spark):
    def make_temperature_snapshot(name, *values):
        return snapshot(name, [entry(NOON, value) for value in values])

    snapshots = [
        make_temperature_snapshot("a", 12.5, 0.0, -3.0, None),
        make_temperature_snapshot("b", 0.0),
        snapshot("c", [entry(NOON, 12.5), entry(NOON, pressure=101_350)]),
    ]
    rows = flatten_with_repaired_units(make_df(spark, "snapshots", snapshots)).collect()
    assert [(row.temperature_celsius, row.pressure, row.repairs) for row in rows] == [
        (12.5, 1010, ["celsius"]),
        (0.0, 1010, ["celsius"]),
        (-3.0, 1010, ["celsius"]),
        (None, 1010, []),
        (-273.15, 1010, []),
        (-260.65, 1010, []),
        (7.0, 1014, ["pascals"]),
    ]


def _to_json_value(value):
    """Replace NaN and infinity, which JSON cannot represent, with strings that Spark can parse."""
    if isinstance(value, dict):
        return {key: _to_json_value(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_to_json_value(item) for item in value]
    return (
        json.dumps(value)
        if isinstance(value, float) and not math.isfinite(value)
        else value
    )


def test_snapshot_serialization_round_trips(spark, any_dir):
    serialized = {
        row["snapshot_name"]: row
        for row in collect_rows(serialize_snapshots(spark, any_dir))
    }
    archived = read_rows(any_dir, "snapshots")
    assert len(serialized) == len(archived)
    for row in archived:
        actual = serialized[row["snapshot_name"]]
        expected = _to_json_value({"city": row["city"], "list": row["list"]})
        assert json.loads(actual["body"]) == expected
        assert actual["entries"] == (None if row["list"] is None else len(row["list"]))
        json_keys = re.findall(r'"\w+" :', actual["body"])
        assert re.findall(r'\n +("\w+" :)', actual["body"]) == json_keys
