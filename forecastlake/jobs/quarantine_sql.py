"""DuckDB SQL equivalents of the quarantine jobs."""

from forecastlake.sql_fragments import (
    HAS_MEMBER,
    IS_JSON,
    DISTINCT_REQUESTS,
    VALID_TIME,
    decoded,
)

VALIDATE_AND_QUARANTINE_PAYLOADS_SQL = f"""
SELECT request_id, city_query, fetched_at,
    CASE WHEN status IS NULL THEN 'no_response'
        WHEN status >= 400 THEN 'http_error'
        WHEN NOT {IS_JSON} THEN 'not_json'
        WHEN NOT {HAS_MEMBER} THEN 'empty'
        WHEN corrupt THEN 'wrong_type'
        WHEN coalesce(len(list), 0) = 0 THEN 'no_entries'
        ELSE 'ok' END AS verdict,
    CASE WHEN verdict = 'ok' THEN len(list)::INTEGER END AS entries
FROM {decoded(DISTINCT_REQUESTS)}"""

QUARANTINE_IMPLAUSIBLE_FORECASTS_SQL = f"""
FROM (
    SELECT DISTINCT snapshot_name, pos, city_name, forecast_time,
        temperature_celsius, pressure, wind_speed,
        list_filter([
            CASE WHEN city_name IS NULL OR trim(city_name, ' ') = '' THEN 'no_city' END,
            CASE WHEN ({VALID_TIME}) IS NULL THEN 'no_time' END,
            CASE WHEN temperature_celsius NOT BETWEEN -90 AND 60 THEN 'temperature' END,
            CASE WHEN pressure NOT BETWEEN 850 AND 1100 THEN 'pressure' END,
            CASE WHEN wind_speed NOT BETWEEN 0 AND 120 THEN 'wind' END
        ], lambda reason: reason IS NOT NULL) AS reasons
    FROM forecast_history)
WHERE len(reasons) > 0"""
