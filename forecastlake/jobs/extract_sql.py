"""DuckDB SQL equivalents of the extract jobs."""

from forecastlake.sql_fragments import (
    HAS_MEMBER,
    IS_JSON,
    SNAPSHOT_NAME,
    first_per_group,
)

EXTRACT_AND_LAND_SQL = f"""
SELECT city_query, fetched_at, status,
    CASE WHEN status IS NULL OR status >= 400 OR NOT {IS_JSON} THEN 'failed'
        WHEN {HAS_MEMBER} THEN 'landed' ELSE 'empty' END AS outcome,
    CASE WHEN outcome = 'landed' THEN {SNAPSHOT_NAME} END AS snapshot_name
FROM (SELECT DISTINCT city_query FROM locations WHERE city_query IS NOT NULL)
LEFT JOIN {first_per_group("payloads", "city_query", "fetched_at DESC, request_id DESC")}
    USING (city_query)"""

REQUEST_URLS_SQL = """
SELECT location_id, city_query, 'https://forecast.example.invalid/forecast?q='
    || replace(replace(replace(url_encode(city_query), '%20', '+'), '~', '%7E'), '%2A', '*') AS url
FROM locations"""
