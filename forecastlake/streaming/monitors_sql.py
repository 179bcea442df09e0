"""DuckDB SQL reference queries for the final output of each streaming monitor."""

from forecastlake.sql_fragments import (
    DEDUPLICATED_ENTRIES,
    IS_USABLE,
    DISTINCT_REQUESTS,
)

_CLASSIFIED_REQUESTS = (
    f"(SELECT * EXCLUDE (body), {IS_USABLE} AS success FROM {DISTINCT_REQUESTS})"
)

STREAM_FETCH_HEALTH_SQL = f"""
SELECT date_trunc('hour', fetched_at) - to_hours(hours_back) AS window_start,
    count(*) AS requests,
    count(*) FILTER (status IS NULL) AS no_response,
    count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status >= 500) AS server_errors,
    count(*) FILTER (status < 400 AND NOT success) AS unusable,
    count(*) FILTER (success) AS usable,
    avg((NOT success)::INTEGER) AS failure_rate
FROM (SELECT *, unnest(range(6)) AS hours_back FROM {_CLASSIFIED_REQUESTS}) GROUP BY ALL"""

STREAM_AUDIT_BY_CITY_SQL = """
SELECT city_name, count(*) AS total_rows,
    min(forecast_time) AS earliest_forecast, max(forecast_time) AS latest_forecast,
    max(fetched_at) AS last_fetched_at,
    count(*) FILTER (forecast_time IS NULL OR temperature_celsius IS NULL OR pressure IS NULL
        OR wind_speed IS NULL OR description IS NULL) AS incomplete_rows
FROM forecast_history GROUP BY city_name"""

STREAM_REVISION_ALERTS_SQL = f"""
SELECT snapshot_name, dt, city.id AS city_id, fetched_at,
    lag(snapshot_name) OVER in_order AS previous_snapshot,
    round(entry.main.temp - lag(entry.main.temp) OVER in_order, 2) AS revision
FROM {DEDUPLICATED_ENTRIES} WHERE city.id IS NOT NULL AND dt IS NOT NULL AND isfinite(entry.main.temp)
WINDOW in_order AS (PARTITION BY city.id, dt ORDER BY fetched_at, snapshot_name)
QUALIFY abs(revision) >= 5"""

STREAM_FAILURE_RECOVERY_SQL = f"""
WITH judged AS MATERIALIZED {_CLASSIFIED_REQUESTS}
SELECT failure.request_id, failure.city_query, failure.fetched_at,
    rerun.request_id AS recovered_by, rerun.fetched_at AS recovered_at
FROM (FROM judged WHERE NOT success) AS failure
LEFT JOIN (FROM judged WHERE success) AS rerun
    ON rerun.city_query = failure.city_query AND rerun.fetched_at > failure.fetched_at
    AND rerun.fetched_at <= failure.fetched_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (
    PARTITION BY failure.request_id ORDER BY rerun.fetched_at, rerun.request_id) = 1"""
