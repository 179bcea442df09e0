"""DuckDB reference SQL for the output tables of the streaming loads."""

from forecastlake.sql_fragments import (
    ARCHIVED_ENTRIES,
    FORECAST_SELECT_LIST,
    IS_USABLE,
    LAKE,
    NEWEST_ROW_FIRST,
    DISTINCT_REQUESTS,
    decoded,
    entries,
    first_per_group,
)

INCREMENTAL_LOAD_SQL = f"""
SELECT snapshot_name, {FORECAST_SELECT_LIST}
FROM {first_per_group(entries(decoded(LAKE)), "snapshot_name, dt", "pos")}"""

STREAM_INGEST_PAYLOADS_SQL = f"""
SELECT request_id, fetched_at, {FORECAST_SELECT_LIST}
FROM {first_per_group(entries(decoded(f"{DISTINCT_REQUESTS} WHERE {IS_USABLE}")), "request_id, dt", "pos")}"""

STREAM_CURRENT_FORECASTS_SQL = f"""
SELECT {FORECAST_SELECT_LIST}, snapshot_name, fetched_at,
    count(DISTINCT snapshot_name) OVER (PARTITION BY city_name, dt) AS snapshots_seen
FROM {ARCHIVED_ENTRIES} WHERE city_name IS NOT NULL AND dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_name, dt ORDER BY {NEWEST_ROW_FIRST}) = 1"""
