"""Generators for small input tables with numbers and timestamps at the limits of their types.

All data is synthetic.
"""

import itertools
import json
import sys
from datetime import datetime, timedelta

from tests.helpers import (
    NOON,
    entry,
    make_forecast,
    make_payload,
    to_epoch_seconds,
    snapshot,
    write_tables,
)

LONGS = [2**63 - 1, -(2**63), 0, 2**63 - 1]
DOUBLES = [sys.float_info.max, -sys.float_info.max, 5e-324, 280.0, 12.0]
EPOCHS = [
    *LONGS,
    9_223_372_036_854,
    -9_223_372_036_854,
    1_000 * to_epoch_seconds(NOON),
    -(10**11),
]
DAYS = [
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "2024-03-10",
    "2024-04-01",
    "9999-12-31",
]
FETCH_TIMES = [datetime(1, 1, 2), NOON - timedelta(21), NOON - timedelta(20.5), NOON]
FETCH_TIMES += [NOON + timedelta(1.5), datetime(9999, 12, 30, 23, 59, 59, 999_999)]


def _generate_snapshots():
    longs = itertools.cycle(LONGS[:3])
    doubles = itertools.cycle(DOUBLES)
    rows = []
    for (city_index, city_id), fetched_at in itertools.product(
        enumerate([*LONGS[:3], 1, 2]), FETCH_TIMES
    ):
        entries = [
            entry(
                dt,
                kelvin=next(doubles),
                pressure=next(longs),
                speed=next(doubles),
                humidity=next(longs),
                deg=LONGS[0],
                pop=next(doubles),
                rain={"mm": next(doubles)},
            )
            for dt in [*EPOCHS, to_epoch_seconds(NOON + timedelta(2))]
        ]
        city_fields = {
            "coord": {"lat": 90 - city_index / 10, "lon": 180.0},
            "timezone": next(longs),
        }
        rows.append(
            snapshot(
                str(len(rows)),
                entries,
                fetched_at,
                f"c{city_index}",
                city_id,
                **city_fields,
            )
        )
    return rows


def _generate_history():
    longs = itertools.cycle(LONGS[:3])
    doubles = itertools.cycle(DOUBLES)
    times = [f"{day} {hour:02d}:00:00" for day in DAYS for hour in range(0, 24, 3)]
    positions = [-(2**31), 2**31 - 1, *range(len(times))]
    return [
        make_forecast(
            str(index),
            pos,
            time,
            next(doubles),
            fetched_at,
            city,
            pressure=next(longs),
            wind_speed=next(doubles),
        )
        for index, (city, fetched_at) in enumerate(
            itertools.product("abcde", FETCH_TIMES)
        )
        for pos, time in zip(positions, times)
    ]


def write_extreme_tables(folder) -> str:
    """Write all five input tables with extreme values."""
    snapshots = _generate_snapshots()
    payloads, lake_files = [], []
    for index, row in enumerate(snapshots):
        body = json.dumps({"city": row["city"], "list": row["list"]})
        if index % 7 == 0:
            body = '{"deep":' + 2_000 * "[" + 2_000 * "]" + "}"
        if index % 7 == 1:
            body = '{"list": [{"main": {"temp": 1e999}}], "\\ud800": ' + 500 * "9" + "}"
        status = [200, 200, 200, -(2**31), 2**31 - 1][index % 5]
        fetched_at = FETCH_TIMES[-(index % 2)]
        payloads.append(
            make_payload(LONGS[0] - index, row["city_query"], fetched_at, status, body)
        )
        name = f"raw_weather_{index}_9999-99-99_999999.json"
        lake_files.append(
            {"object_name": name, "created_at": fetched_at, "content": body}
        )
    return write_tables(
        folder,
        locations=[
            {
                "location_id": LONGS[1],
                "city_query": "c0",
                "added_at": datetime(9999, 1, 1),
            }
        ],
        payloads=payloads,
        lake_files=lake_files,
        snapshots=snapshots,
        forecast_history=_generate_history(),
    )
