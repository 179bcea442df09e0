"""DuckDB SQL for the forecast views."""

from forecastlake.sql_fragments import (
    ARCHIVED_ENTRIES,
    FORECAST_SELECT_LIST,
    HISTORY_SELECT_LIST,
    ZERO_CELSIUS,
    entries,
    finite_or_null,
    first_per_group,
)

_NEWEST_FIRST = "fetched_at DESC, snapshot_name DESC"

EXPLODE_FORECASTS_SQL = f"""
SELECT snapshot_name, fetched_at, city.id AS city_id, city_name, pos, dt,
    entry.main.temp AS kelvin, pressure, entry.main.humidity AS humidity, wind_speed,
    entry.wind.deg AS wind_deg, entry.pop AS pop, entry.rain.mm AS rain_mm, description
FROM {ARCHIVED_ENTRIES}"""

FLATTEN_FORECASTS_SQL = f"SELECT {HISTORY_SELECT_LIST} FROM {ARCHIVED_ENTRIES}"

REPAIR_UNITS_SQL = f"""
WITH judged AS (
    SELECT *, entry.main.temp AS sent, pressure BETWEEN 85000 AND 110000 AS pascals,
        sent IS NOT NULL AND avg((sent != 0 AND sent BETWEEN -90 AND 60)::INTEGER)
            OVER (PARTITION BY snapshot_name) > 0.5 AS celsius
    FROM {ARCHIVED_ENTRIES})
SELECT city_name, forecast_time,
    if(celsius, round(sent, 2), temperature_celsius) AS temperature_celsius,
    if(pascals, round(pressure / 100)::BIGINT, pressure) AS pressure,
    wind_speed, description, snapshot_name, fetched_at, pos,
    if(celsius, ['celsius'], []) || if(pascals, ['pascals'], []) AS repairs
FROM judged WHERE celsius OR pascals"""

LATEST_SNAPSHOT_SQL = f"FROM {first_per_group('snapshots', 'city.name', _NEWEST_FIRST)}"

LATEST_FORECAST_PER_CITY_SQL = f"""
SELECT {FORECAST_SELECT_LIST} FROM {first_per_group(entries(f"({LATEST_SNAPSHOT_SQL})"), "city_name, dt", "pos")}"""

DEDUP_FORECASTS_SQL = (
    f"FROM {first_per_group('forecast_history', 'city_name, forecast_time')}"
)

PREVIEW_ROWS_SQL = """
SELECT (row_number() OVER (
    ORDER BY city_name NULLS LAST, fetched_at, snapshot_name, pos))::INTEGER AS place, *
FROM forecast_history QUALIFY place <= 20"""

_SNAPSHOTS_WITH_TIMES = """snapshots
    WHERE city.id IS NOT NULL AND len([entry FOR entry IN list IF entry.dt IS NOT NULL]) > 0"""
_LATEST_BY_ID = entries(
    first_per_group(_SNAPSHOTS_WITH_TIMES, "city.id", _NEWEST_FIRST)
)

LOCAL_DAY_OUTLOOK_SQL = f"""
SELECT city.id AS city_id,
    make_timestamp((dt + coalesce(city.timezone, 0)) * 1000000)::DATE AS local_date,
    city_name, count(*) AS points,
    round(min({finite_or_null("entry.main.temp")}) - {ZERO_CELSIUS}, 2) AS low_celsius,
    round(max({finite_or_null("entry.main.temp")}) - {ZERO_CELSIUS}, 2) AS high_celsius,
    max({finite_or_null("entry.pop")}) AS max_pop, coalesce(sum({finite_or_null("entry.rain.mm")}), 0) AS rain_mm
FROM {first_per_group(_LATEST_BY_ID, "city.id, dt", "pos")} WHERE dt IS NOT NULL GROUP BY ALL"""
