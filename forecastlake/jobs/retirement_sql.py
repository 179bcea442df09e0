"""DuckDB SQL for the expected live and cold row counts after archiving delisted cities."""

from forecastlake.sql_fragments import city_in_name

RETIRE_DELISTED_CITIES_SQL = f"""
WITH stored AS (
    SELECT 'payloads' AS table_name, lower(city_query) AS city_key FROM payloads
    UNION ALL SELECT 'lake_files', lower({city_in_name("object_name")}) FROM lake_files
    UNION ALL SELECT 'snapshots', lower(city_query) FROM snapshots
    UNION ALL SELECT 'forecast_history', lower({city_in_name("snapshot_name")})
    FROM forecast_history),
listed AS (SELECT DISTINCT lower(city_query) AS wanted FROM locations)
SELECT table_name, city_key, count(*) AS rows_before,
    count(*) FILTER (city_key IS NULL OR wanted IS NOT NULL) AS rows_live,
    rows_before - rows_live AS rows_cold
FROM stored LEFT JOIN listed ON city_key = wanted GROUP BY table_name, city_key"""
