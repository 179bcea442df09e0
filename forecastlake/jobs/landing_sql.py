"""DuckDB SQL for the expected contents of the envelope lake after each landing job."""

from forecastlake.sql_fragments import IS_OBJECT, IS_USABLE, LAKE, SNAPSHOT_NAME

LAND_SNAPSHOTS_SQL = f"""
SELECT {SNAPSHOT_NAME} AS snapshot_name, city_query, fetched_at,
    fetched_at::DATE AS fetch_date, body
FROM payloads WHERE {IS_USABLE}
QUALIFY row_number() OVER (
    PARTITION BY snapshot_name ORDER BY fetched_at DESC, request_id DESC) = 1"""

COMPACT_LAKE_TO_ENVELOPES_SQL = f"""
SELECT snapshot_name, city_key AS city_query, fetched_at, fetched_at::DATE AS fetch_date, body
FROM {LAKE} WHERE city_key IS NOT NULL AND {IS_OBJECT}"""
