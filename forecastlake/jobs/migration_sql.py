"""DuckDB SQL equivalent of the warehouse table's migration to city IDs."""

from forecastlake.sql_fragments import VALID_TIME, city_in_name

MIGRATE_HISTORY_TO_CITY_IDS_SQL = f"""
WITH identified AS (
    SELECT snapshot_name, lower(city_query) AS request, city.id AS id
    FROM snapshots WHERE city.id IS NOT NULL),
requests AS (SELECT request, list(DISTINCT id) AS ids FROM identified GROUP BY request)
SELECT coalesce(id, CASE WHEN len(ids) = 1 THEN ids[1] END) AS city_id,
    CASE WHEN id IS NOT NULL THEN 'snapshot' WHEN len(ids) = 1 THEN 'request'
        WHEN len(ids) > 1 THEN 'ambiguous' ELSE 'unknown' END AS matched_by,
    city_name, {VALID_TIME} AS forecast_at, temperature_celsius, pressure, wind_speed, description,
    snapshot_name, fetched_at, pos
FROM (SELECT DISTINCT *, {city_in_name("snapshot_name")} AS asked FROM forecast_history)
LEFT JOIN identified USING (snapshot_name) LEFT JOIN requests ON requests.request = asked"""
