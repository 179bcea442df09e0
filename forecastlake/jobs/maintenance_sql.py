"""DuckDB SQL equivalents of the maintenance jobs."""

from forecastlake.sql_fragments import (
    DEDUPLICATED_ENTRIES,
    HISTORY_SELECT_LIST,
    VALID_TIME,
)

BACKFILL_UNLOADED_SNAPSHOTS_SQL = f"""
SELECT {HISTORY_SELECT_LIST} FROM {DEDUPLICATED_ENTRIES}
WHERE snapshot_name NOT IN (SELECT snapshot_name FROM forecast_history)"""

APPEND_WITH_NEW_COLUMNS_SQL = f"""
SELECT fetched_at::DATE AS fetch_date, count(*) AS row_count,
    count(entry.main.humidity) AS humidity_rows, count(entry.wind.deg) AS wind_deg_rows,
    count(entry.rain.mm) AS rain_rows, avg(entry.main.humidity) AS mean_humidity
FROM (FROM forecast_history UNION ALL BY NAME FROM {DEDUPLICATED_ENTRIES}) GROUP BY ALL"""

REBUILD_FETCH_DATES_SQL = f"""
WITH dates AS (
    SELECT fetched_at::DATE AS fetch_date, bool_or(archived) AS rebuilt,
        count(*) FILTER (NOT archived) AS rows_before
    FROM (
        SELECT fetched_at, true AS archived FROM snapshots
        UNION ALL SELECT fetched_at, false FROM forecast_history)
    GROUP BY ALL),
afterwards AS (
    SELECT fetched_at, snapshot_name FROM {DEDUPLICATED_ENTRIES}
    UNION ALL
    SELECT fetched_at, snapshot_name FROM forecast_history
    WHERE fetched_at::DATE IN (SELECT fetch_date FROM dates WHERE NOT rebuilt))
SELECT dates.*, count(snapshot_name) AS rows_after,
    count(DISTINCT snapshot_name) AS snapshots_after
FROM dates LEFT JOIN afterwards ON fetched_at::DATE = fetch_date GROUP BY ALL"""

COMPACT_FORECAST_TABLE_SQL = f"""
SELECT {HISTORY_SELECT_LIST}, ({VALID_TIME})::DATE AS forecast_date, count(*) AS copies
FROM forecast_history GROUP BY ALL"""
