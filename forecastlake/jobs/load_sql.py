"""DuckDB SQL equivalents of the load jobs."""

from forecastlake.sql_fragments import (
    ARCHIVED_ENTRIES,
    FORECAST_SELECT_LIST,
    LAKE,
    decoded,
    entries,
    first_per_group,
    null_counts,
)

_LATEST_FIRST = "fetched_at DESC, snapshot_name DESC"
_LATEST_FILE = entries(decoded(f"(FROM {LAKE} ORDER BY {_LATEST_FIRST} LIMIT 1)"))
_LATEST_PER_CITY = entries(
    decoded(
        first_per_group(f"{LAKE} WHERE city_key IS NOT NULL", "city_key", _LATEST_FIRST)
    )
)

LOAD_NEWEST_FILE_SQL = f"SELECT {FORECAST_SELECT_LIST} FROM {first_per_group(_LATEST_FILE, 'forecast_time', 'pos')}"

LOAD_NEWEST_PER_CITY_SQL = f"""
SELECT {FORECAST_SELECT_LIST} FROM {first_per_group(_LATEST_PER_CITY, "city_name, forecast_time")}"""

TRANSFORM_DRY_RUN_SQL = (
    f"WITH batch AS MATERIALIZED {_LATEST_PER_CITY} {null_counts('batch')}"
)

APPEND_AND_COUNT_ROWS_SQL = f"""
WITH loads AS (
    SELECT 1 AS load_number, count(*) AS rows_written FROM forecast_history
    UNION ALL
    SELECT unnest([2, 3]), count(*) FROM (SELECT DISTINCT city_name, dt FROM {ARCHIVED_ENTRIES}))
SELECT load_number, load_number > 1 AS table_existed,
    (sum(rows_written) OVER (ORDER BY load_number) - rows_written)::BIGINT AS rows_before,
    rows_written, rows_before + rows_written AS rows_after
FROM loads"""

LOAD_OUTSIDE_WAREHOUSE_SQL = """
WITH loaded AS (
    SELECT DISTINCT 1 + (fetched_at >= '2024-03-18')::INTEGER AS batch, city_name, forecast_time
    FROM forecast_history)
SELECT load_number, load_number > 1 AS namespace_existed, load_number > 1 AS table_existed,
    count(*) FILTER (batch < load_number) AS rows_before,
    count(*) FILTER (batch = load_number) AS rows_written, count(batch) AS total_rows,
    min(forecast_time) AS earliest_forecast, max(forecast_time) AS latest_forecast,
    count(DISTINCT city_name) AS unique_cities
FROM (VALUES (1), (2)) AS loads(load_number) LEFT JOIN loaded ON batch <= load_number
GROUP BY load_number"""
