"""DuckDB reference SQL for the archive of decoded documents."""

from forecastlake.sql_fragments import LAKE, decoded

_FULL_JSON_SCHEMA = """{
    "city": {
        "id": "BIGINT", "name": "VARCHAR", "coord": {"lat": "DOUBLE", "lon": "DOUBLE"},
        "country": "VARCHAR", "timezone": "BIGINT"},
    "list": [{
        "dt": "BIGINT", "main": {"temp": "DOUBLE", "pressure": "BIGINT", "humidity": "BIGINT"},
        "wind": {"speed": "DOUBLE", "deg": "BIGINT"}, "weather": [{"description": "VARCHAR"}],
        "pop": "DOUBLE", "rain": {"mm": "DOUBLE"}}]}"""

STREAM_ARCHIVE_SNAPSHOTS_SQL = f"""
WITH sound AS MATERIALIZED (FROM {decoded(LAKE)} WHERE NOT corrupt)
SELECT snapshot_name, coalesce(city_key, '') AS city_query, fetched_at,
    unnest(json_transform(body, '{_FULL_JSON_SCHEMA}'))
FROM sound"""
