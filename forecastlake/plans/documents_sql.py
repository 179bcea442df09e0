"""DuckDB SQL for the raw document reports."""

from forecastlake.sql_fragments import (
    IS_OBJECT,
    IS_USABLE,
    LAKE,
    DISTINCT_REQUESTS,
    SNAPSHOT_NAME,
    decoded,
)

LIST_SNAPSHOTS_SQL = f"""
SELECT snapshot_name, fetched_at, strlen(body) AS size_bytes, city_key,
    row_number() OVER (ORDER BY fetched_at DESC, snapshot_name DESC) = 1 AS is_newest,
    city_key IS NOT NULL AND row_number() OVER (
        PARTITION BY city_key ORDER BY fetched_at DESC, snapshot_name DESC
    ) = 1 AS is_newest_for_city
FROM {LAKE}"""

SCAN_SNAPSHOTS_SQL = f"""
SELECT snapshot_name, fetched_at, corrupt, city.name AS city_name,
    CASE WHEN NOT corrupt THEN coalesce(len(list), 0)::INTEGER END AS entries,
    list_min([entry.dt FOR entry IN list]) AS first_dt,
    list_max([entry.dt FOR entry IN list]) AS last_dt
FROM {decoded(LAKE)}"""

SUPERSEDED_LAKE_OBJECTS_SQL = f"""
WITH objects AS MATERIALIZED (
    SELECT snapshot_name, fetched_at, strlen(body) AS size_bytes, city_key,
        list_max([entry.dt FOR entry IN list]) IS NOT NULL AS good
    FROM {decoded(LAKE)} WHERE city_key IS NOT NULL)
SELECT * EXCLUDE (good), first(CASE WHEN good THEN snapshot_name END IGNORE NULLS) OVER (
    PARTITION BY city_key, fetched_at::DATE ORDER BY fetched_at DESC, snapshot_name DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS superseded_by
FROM objects QUALIFY superseded_by IS NOT NULL"""

FILTER_VALID_PAYLOADS_SQL = f"FROM payloads WHERE {IS_USABLE}"

PARSE_PAYLOADS_SQL = f"""
SELECT request_id, {SNAPSHOT_NAME} AS snapshot_name, corrupt, city, list
FROM {decoded(DISTINCT_REQUESTS)} WHERE status < 400"""

# Every non-root JSON node in ``documents``, with its path and type.
_JSON_NODES = r"""(
    SELECT documents.* EXCLUDE (body), node.type,
        replace(regexp_replace(substr(node.fullkey, 3), '\[\d+\]', '[]', 'g'), '"', '') AS path
    FROM documents, json_tree(body) AS node WHERE node.fullkey != '$')"""

INFER_DOCUMENT_SCHEMA_SQL = f"""
WITH documents AS MATERIALIZED (SELECT snapshot_name, body FROM {LAKE} WHERE {IS_OBJECT}),
paths AS (
    SELECT path, count(DISTINCT snapshot_name) FILTER (type != 'NULL') AS documents,
        list_sort(list_distinct(list(CASE type
            WHEN 'OBJECT' THEN 'struct' WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN NULL
            WHEN 'BIGINT' THEN 'long' WHEN 'UBIGINT' THEN 'long' ELSE lower(type) END))) AS kinds
    FROM {_JSON_NODES} GROUP BY path)
SELECT path,
    CASE WHEN len(kinds) = 1 THEN kinds[1] WHEN kinds = ['double', 'long'] THEN 'double'
        ELSE 'string' END AS inferred_type,
    len(kinds) > 1 AND kinds != ['double', 'long'] AS conflict, documents
FROM paths"""

PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH documents AS MATERIALIZED (
    SELECT request_id, fetched_at::DATE AS day, body FROM payloads WHERE {IS_USABLE})
SELECT path,
    CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
    count(DISTINCT request_id) AS payload_count, min(day) AS first_date, max(day) AS last_date,
    min(day) > (SELECT min(day) FROM documents) AS appeared,
    max(day) < (SELECT max(day) FROM documents) AS vanished
FROM {_JSON_NODES} GROUP BY path, json_type"""
