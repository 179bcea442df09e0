"""Generators for small input tables with a high proportion of edge cases.

All data is synthetic, including the intentionally malformed documents.
"""

import json
import math
import random
from datetime import datetime, timedelta

from tests.helpers import (
    add_parquet_file,
    entry,
    make_forecast,
    make_payload,
    to_epoch_seconds,
    snapshot,
)

# A new 64-day time series block starts on 11 March, and European DST starts on 31 March.
HISTORY_START = datetime(2024, 3, 4)
ARCHIVE_START = datetime(2024, 3, 29)

CITY_NAMES = [
    "Aldmere",
    "aldmere",
    "Aldmere ",
    "Åby & Weir_2",
    "湾",
    "\U0001f327ford",
    "ﬁnby",
    " ",
    None,
]
CITY_QUERIES = [
    "Aldmere",
    "ALDMERE",
    " Aldmere",
    "Åby & Weir_2,XA",
    "Old ~a*b+%/",
    "Бродгард",
    "",
]
DESCRIPTIONS = [
    "light rain",
    " Light RAIN ",
    "Heavy Snow",
    "clear sky",
    "\tmist",
    "ÉTÉ",
    "",
    " ",
]
POSITIONS = [
    (50.25, 0.5),
    (50.25, 0.5),
    (50.25, 0.5),
    (49.9, -0.31),
    (51.0, 1.0),
    (50.61, 2.17),
    (60.2, 180.0),
    (60.7, -179.6),
    (61.13, 179.2),
    (89.7, 20.3),
    (-90.0, 0.0),
    (91.0, 0.0),
    (math.nan, 3.0),
    (None, None),
]
INVALID_TIMES = [
    None,
    "",
    "soon",
    "2024-02-30 00:00:00",
    "2024-03-10 24:00:00",
    "2024-03-10T03:00:00",
    "2024-3-10 03:00:00",
    "2024-03-10 03:00:00\n",
    " 2024-03-10 03:00:00",
    "2024-03-10",
]
EDGE_CASE_BODIES = [
    "",
    " ",
    "{}",
    " { } ",
    "[]",
    "[{}]",
    "null",
    "12",
    '"text"',
    "<html></html>",
    "{'cod': 200}",
    '{"cod": 200} and more',
    '{"cod": 200}{"cod": 200}',
    '{"cod": 200},{"cod": 200}',
    '{"cod": 200}}',
    '{"cod": 200}]',
    '{"list": [{"dt": 1711756800}',
    '{"cod": 200}',
    '{"cod": true, "extra": [[1, 2.5], [], null], "City": {"name": 1}}',
    '{"cod": {"deep": [null]}, "nothing": null}',
    '{"city": null, "list": null}',
    '{"city": {}, "list": []}',
    '{"city": "Aldmere"}',
    '{"city": {"name": 12}, "list": [{"dt": 1711756800}]}',
    '{"city": {"name": "12"}, "list": [{"dt": 1711756800}, {}, null]}',
    '{"city": {"name": ["Aldmere"]}}',
    '{"list": "none"}',
    '{"list": ""}',
    '{"list": {"dt": 1711756800}}',
    '{"list": [3]}',
    '{"list": [{"dt": "1711756800"}]}',
    '{"list": [{"dt": 1711756800.5}]}',
    '{"list": [{"main": {"temp": "280"}}]}',
    '{"list": [{"main": {"temp": "NaN"}}]}',
    '{"list": [{"main": {"temp": 2.8e2, "humidity": "damp"}}]}',
    '{"list": [{"main": {"pressure": 1010.5}}]}',
    '{"list": [{"wind": [1]}]}',
    '{"list": [{"wind": {"speed": true}}]}',
    '{"list": [{"weather": {"description": "mist"}}]}',
    '{"list": [{"weather": [null, {"description": "mist"}]}]}',
    '{"list": [{"weather": [{"description": "mist"}, {"description": false}]}]}',
]


def _maybe_edge_case(rng, default, edge_cases, share=0.12):
    return rng.choice(edge_cases) if rng.random() < share else default


def _random_measurement(rng, low, high, extra_edge_cases):
    edge_cases = [None, math.nan, math.inf, -math.inf, *extra_edge_cases]
    return _maybe_edge_case(rng, round(rng.uniform(low, high), 2), edge_cases)


def _random_fetch_time(rng, start, days):
    """Sample from a small set of timestamps to produce ties and exact boundary values."""
    minutes = rng.choice([0, 0, 20, 150, 180, 210, 1400, 1420])
    return start + timedelta(
        rng.randrange(days), 0, rng.choice([0, 0, 0, 1, 999_999]), 0, minutes
    )


def _generate_forecast_times(rng, fetched_at, count):
    day_start = fetched_at.replace(hour=0, minute=0, second=0, microsecond=0)
    step_minutes = _maybe_edge_case(rng, 180, [60, 150, 420], share=0.2)
    return [
        day_start + timedelta(minutes=step_minutes * index) for index in range(count)
    ]


def _generate_entries(rng, fetched_at):
    times = _generate_forecast_times(rng, fetched_at, 20)
    times += rng.sample(times, rng.choice([0, 0, 3]))
    entries = []
    for time in _maybe_edge_case(rng, times, [times[::-1]]):
        base_entry = entry(
            _maybe_edge_case(rng, to_epoch_seconds(time), [None], share=0.04),
            kelvin=_random_measurement(rng, 275, 290, [0.0, 183.15, 333.15, 999.9]),
            pressure=_maybe_edge_case(rng, rng.randint(990, 1030), [None, 101300]),
            speed=_random_measurement(rng, 0, 16, [0.0, 0.5, 120.0, -1.0]),
            description=rng.choice([*DESCRIPTIONS, None]),
            humidity=_maybe_edge_case(rng, rng.randint(5, 100), [None, 0, 140]),
            deg=_maybe_edge_case(
                rng, rng.randint(0, 360), [None, 22, 23, 337, 338, 360, 361, -1], 0.4
            ),
            pop=_random_measurement(rng, 0, 1, [0.0, 0.3, 1.0, 1.5]),
            rain=rng.choice(
                [None, None, {"mm": _random_measurement(rng, 0, 4, [0.0, -1.0])}]
            ),
        )
        missing_fields = [
            {"main": None},
            {"wind": None},
            {"weather": None},
            {"weather": []},
        ]
        missing_fields.append({"weather": [None, {"description": "rain"}]})
        entries.append(
            _maybe_edge_case(
                rng,
                base_entry | _maybe_edge_case(rng, {}, missing_fields),
                [None],
                share=0.03,
            )
        )
    return _maybe_edge_case(rng, entries, [None, [], [None], entries + entries[:2]])


def _generate_snapshots(rng):
    rows = []
    for index in range(160):
        city_id = rng.randrange(len(POSITIONS))
        lat, lon = _maybe_edge_case(rng, POSITIONS[city_id], POSITIONS[-3:])
        row = snapshot(
            f"{rng.choice('aZé')}{index}",
            None,
            _random_fetch_time(rng, ARCHIVE_START, 4),
            city=CITY_NAMES[city_id % len(CITY_NAMES)],
            city_id=_maybe_edge_case(rng, city_id, [None], share=0.05),
            query=_maybe_edge_case(
                rng, f"city {city_id}", [f"pair {city_id // 2}", *CITY_QUERIES], 0.1
            ),
            coord={"lat": lat, "lon": lon},
            country=_maybe_edge_case(rng, "XA" if city_id % 2 else "XB", [None, "xa"]),
            timezone=rng.choice([None, 0, 19_800, -39_600]),
        )
        row["list"] = _generate_entries(rng, row["fetched_at"])
        rows.append(
            _maybe_edge_case(
                rng, row, [row | {"city": None, "city_query": "nowhere"}], 0.03
            )
        )
    return rows


def _generate_history(rng, snapshots):
    fetches = [
        (f"old {index}", _random_fetch_time(rng, HISTORY_START, 28))
        for index in range(260)
    ]
    fetches += [(row["snapshot_name"], row["fetched_at"]) for row in snapshots[:30]]
    rows = []
    for snapshot_name, fetched_at in fetches:
        city = rng.choice([*CITY_NAMES, "Aldmere", "Aldmere"])
        base_temp = {"Aldmere": -3, "湾": 35}.get(city, 15)
        forecasts = [
            make_forecast(
                snapshot_name,
                pos,
                _maybe_edge_case(rng, time, INVALID_TIMES, share=0.04),
                _random_measurement(
                    rng,
                    base_temp - 4,
                    base_temp + 4,
                    [0.0, 0.0, 0.0, 35.0, 60.0, -90.0, 60.01],
                ),
                fetched_at,
                city,
                pressure=_maybe_edge_case(
                    rng, rng.randint(1009, 1010), [None, 850, 1100, 1101]
                ),
                wind_speed=_maybe_edge_case(
                    rng, 14.0, [None, math.nan, 0.0, 3.5, 120.0, -1.0], 0.3
                ),
                description=rng.choice([*DESCRIPTIONS, None]),
            )
            for pos, time in enumerate(
                _generate_forecast_times(rng, fetched_at, rng.choice([20, 20, 21, 34]))
            )
        ]
        rows += forecasts * _maybe_edge_case(rng, 1, [2, 3])
    for day, celsius in enumerate(
        [None, None, math.nan, math.nan, 4.0, 4.0, 5.0, 5.0, 4.0]
    ):
        fetched_at = HISTORY_START + timedelta(day)
        for pos, time in enumerate(["2024-03-12 12:00:00", "1969-12-31 22:30:00"]):
            rows.append(
                make_forecast(
                    f"steady {day}", pos, time, celsius, fetched_at, "Steadby"
                )
            )
    return rows


def _nullify_non_finite(value):
    if isinstance(value, dict):
        return {key: _nullify_non_finite(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_nullify_non_finite(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value


def _serialize_bodies(snapshots, indent=None):
    documents = [{"city": row["city"], "list": row["list"]} for row in snapshots]
    return [json.dumps(_nullify_non_finite(doc), indent=indent) for doc in documents]


def _generate_outages():
    """Generate outage hours at the DST transition, an hour with no requests, and near-outage hours."""
    statuses_by_hour = {
        1: [503, None, 503, 200],
        2: [503, 500, 404],
        4: [401, 401, 401],
        5: [503, 503],
        6: [503, 503, 503, 200, 200, 200],
    }
    rows = []
    for hour, statuses in statuses_by_hour.items():
        fetched_at = ARCHIVE_START + timedelta(2, hours=hour)
        request_statuses = statuses * (4 if hour == 2 else 1)
        for city_id, status in enumerate(request_statuses):
            rows.append(
                make_payload(1_000 + len(rows), f"city {city_id}", fetched_at, status)
            )
    return rows + rows[:2]


def _generate_payloads(rng, snapshots):
    valid_bodies = _serialize_bodies(snapshots[:40])
    responses = [
        (200, body)
        for body in [*EDGE_CASE_BODIES, None, *valid_bodies, *valid_bodies[:2] * 40]
    ]
    responses += [
        (status, valid_bodies[0]) for status in [None, 399, 400, 499, 500, 503] * 8
    ]
    rng.shuffle(responses)
    rows = [
        make_payload(
            request_id,
            rng.choice(CITY_QUERIES),
            _random_fetch_time(rng, ARCHIVE_START, 3),
            status,
            body,
        )
        for request_id, (status, body) in enumerate(responses)
    ]
    rows.append(make_payload(-1, "Aldmere", ARCHIVE_START - timedelta(2), 503, None))
    return rows + rng.sample(rows, 25) + _generate_outages()


def _generate_lake_files(rng, snapshots):
    rows = []
    for index, content in enumerate(
        [*EDGE_CASE_BODIES, *_serialize_bodies(snapshots[40:100], indent=2)]
    ):
        city = rng.choice([*CITY_QUERIES, *(f"town_{i}" for i in range(12))]).lower()
        name = f"raw_weather_{city}_2024-03-30_{index:06d}.json"
        rows.append(
            {
                "object_name": _maybe_edge_case(
                    rng, name, [f"_{name}", f"{name}.bak", f"{name}\n"]
                ),
                "created_at": _random_fetch_time(rng, ARCHIVE_START, 3),
                "content": content,
            }
        )
    largest_file = max(rows, key=lambda row: len(row["content"]))
    return [
        *rows,
        largest_file
        | {"object_name": "notes", "created_at": ARCHIVE_START + timedelta(4)},
    ]


def _generate_locations(rng):
    queries = [*CITY_QUERIES, *CITY_QUERIES[:3], "never fetched", None]
    added_times = [
        None,
        HISTORY_START,
        ARCHIVE_START + timedelta(1.5),
        ARCHIVE_START + timedelta(30),
    ]
    return [
        {
            "location_id": location_id,
            "city_query": query,
            "added_at": rng.choice(added_times),
        }
        for location_id, query in enumerate(queries)
    ]


def write_edge_case_tables(folder, seed: int = 7) -> str:
    """Write all five input tables, each in random row order and split across three Parquet files."""
    rng = random.Random(seed)
    snapshots = _generate_snapshots(rng)
    tables = {
        "forecast_history": _generate_history(rng, snapshots),
        "payloads": _generate_payloads(rng, snapshots),
        "lake_files": _generate_lake_files(rng, snapshots),
        "locations": _generate_locations(rng),
        "snapshots": snapshots,
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            add_parquet_file(folder, name, rows[part::3])
    return str(folder)
