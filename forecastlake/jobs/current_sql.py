"""DuckDB SQL equivalents of the current forecast upsert and the forecast version history."""

from forecastlake.sql_fragments import (
    ARCHIVED_ENTRIES,
    FORECAST_SELECT_LIST,
    HISTORY_SELECT_LIST,
    NEWEST_ROW_FIRST,
    TIMED_FORECASTS,
    first_per_group,
)

UPSERT_CURRENT_FORECASTS_SQL = f"""
SELECT {HISTORY_SELECT_LIST},
    CASE WHEN in_target THEN 'kept'
        WHEN bool_or(in_target) OVER (PARTITION BY city_name, forecast_time) THEN 'updated'
        ELSE 'inserted' END AS action
FROM (
    SELECT {HISTORY_SELECT_LIST}, true AS in_target FROM forecast_history
    UNION ALL SELECT {HISTORY_SELECT_LIST}, false FROM {ARCHIVED_ENTRIES})
WHERE city_name IS NOT NULL AND forecast_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city_name, forecast_time ORDER BY {NEWEST_ROW_FIRST}, in_target DESC) = 1"""

FORECAST_VERSION_HISTORY_SQL = f"""
WITH changes AS (
    SELECT *, (temperature_celsius, pressure, wind_speed, description) AS said
    FROM {first_per_group(TIMED_FORECASTS, "city_name, ts, fetched_at")}
    QUALIFY said IS DISTINCT FROM lag(said) OVER (PARTITION BY city_name, ts ORDER BY fetched_at))
SELECT {FORECAST_SELECT_LIST}, (row_number() OVER in_order)::INTEGER AS version,
    fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY city_name, ts ORDER BY fetched_at)"""
