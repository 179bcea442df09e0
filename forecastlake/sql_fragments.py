"""Shared fragments for the DuckDB reference SQL that the tests compare each query against.

The reference SQL lives next to each query, in modules ending in ``_sql``. It defines the expected
results, favoring clarity over scalability, and no job depends on it.
"""

NEWEST_ROW_FIRST = "fetched_at DESC, snapshot_name DESC, pos"
FORECAST_SELECT_LIST = (
    "city_name, forecast_time, temperature_celsius, pressure, wind_speed, description"
)
HISTORY_SELECT_LIST = f"{FORECAST_SELECT_LIST}, snapshot_name, fetched_at, pos"
ZERO_CELSIUS = "273.15::DOUBLE"

_VALID_JSON_BODY = "CASE WHEN json_valid(body) THEN body END"
IS_JSON = "coalesce(json_valid(body), false)"
IS_OBJECT = f"coalesce(json_type({_VALID_JSON_BODY}) = 'OBJECT', false)"
HAS_MEMBER = f"({IS_OBJECT} AND len(json_keys({_VALID_JSON_BODY})) > 0)"
IS_USABLE = f"coalesce(status < 400 AND {HAS_MEMBER}, false)"

_WHOLE = ["BIGINT", "UBIGINT"]
_NUMBER = ["BIGINT", "UBIGINT", "DOUBLE"]
_EXPECTED_PATH_TYPES = {
    "city": ["OBJECT"],
    "city.name": ["VARCHAR"],
    "list": ["ARRAY"],
    "list[*]": ["OBJECT"],
    "list[*].dt": _WHOLE,
    "list[*].main": ["OBJECT"],
    "list[*].main.temp": _NUMBER,
    "list[*].main.pressure": _WHOLE,
    "list[*].wind": ["OBJECT"],
    "list[*].wind.speed": _NUMBER,
    "list[*].weather": ["ARRAY"],
    "list[*].weather[*]": ["OBJECT"],
    "list[*].weather[*].description": ["VARCHAR"],
}
_HAS_EXPECTED_TYPES = " AND ".join(
    f"list_has_all({[*types, 'NULL']}, json_type('[' || {_VALID_JSON_BODY} || ']', '$[*].{path}'))"
    for path, types in _EXPECTED_PATH_TYPES.items()
)
_PRUNED_JSON_SCHEMA = """{
    "city": {"name": "VARCHAR"},
    "list": [{
        "dt": "BIGINT", "main": {"temp": "DOUBLE", "pressure": "BIGINT"},
        "wind": {"speed": "DOUBLE"}, "weather": [{"description": "VARCHAR"}]}]}"""

SNAPSHOT_NAME = """
    'raw_weather_' || lower(city_query) || strftime(fetched_at, '_%Y-%m-%d_%H%M%S') || '.json'"""
DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM payloads)"

_SNAPSHOT_NAME_PATTERN = r"(?s)^raw_weather_(.*)_\d{4}-\d{2}-\d{2}_\d{6}\.json$"


def city_in_name(name_expr: str) -> str:
    """Build SQL that extracts the city from a snapshot name, or null if the name doesn't match."""
    return f"""CASE WHEN regexp_matches({name_expr}, '{_SNAPSHOT_NAME_PATTERN}')
        THEN regexp_extract({name_expr}, '{_SNAPSHOT_NAME_PATTERN}', 1) END"""


LAKE = f"""(
    SELECT object_name AS snapshot_name, created_at AS fetched_at, content AS body,
        {city_in_name("object_name")} AS city_key
    FROM lake_files)"""

VALID_TIME = """CASE
    WHEN strftime(try_cast(forecast_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = forecast_time
        AND length(forecast_time) = 19
    THEN try_cast(forecast_time AS TIMESTAMP) END"""
TIMED_FORECASTS = f"""(
    SELECT DISTINCT *, {VALID_TIME} AS ts,
        (epoch_us(ts) - epoch_us(fetched_at)) / 86400e6 AS lead_days
    FROM forecast_history WHERE city_name IS NOT NULL AND ts IS NOT NULL)"""
CURRENT_FORECASTS = f"""(
    SELECT * FROM {TIMED_FORECASTS}
    QUALIFY row_number() OVER (PARTITION BY city_name, ts ORDER BY {NEWEST_ROW_FIRST}) = 1)"""
CONDITION = "nullif(lower(trim(description, ' ')), '')"


def finite_or_null(expr: str) -> str:
    """Build SQL that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def first_per_group(relation: str, keys: str, order: str = NEWEST_ROW_FIRST) -> str:
    """Build a subquery that selects the first row of each group."""
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1)"


def decoded(relation: str) -> str:
    """Build a subquery that parses ``body`` and adds ``corrupt``, ``city`` and ``list``."""
    return f"""(
        SELECT * EXCLUDE (document), document.city AS city, document.list AS list
        FROM (
            SELECT *, NOT ({IS_OBJECT} AND {_HAS_EXPECTED_TYPES}) AS corrupt,
                json_transform(CASE WHEN NOT corrupt THEN body END, '{_PRUNED_JSON_SCHEMA}') AS document
            FROM {relation}))"""


def entries(snapshots: str) -> str:
    """Build a subquery that unnests ``list`` into ``entry``, ``pos``, ``dt`` and the forecast columns."""
    return f"""(
        SELECT *, entry.dt AS dt, city.name AS city_name,
            strftime(make_timestamp(entry.dt * 1000000), '%Y-%m-%d %H:%M:%S') AS forecast_time,
            round(entry.main.temp - {ZERO_CELSIUS}, 2) AS temperature_celsius,
            entry.main.pressure AS pressure, entry.wind.speed AS wind_speed,
            entry.weather[1].description AS description
        FROM (
            SELECT COLUMNS(lambda name: name NOT IN ('list', 'body')),
                unnest(list) AS entry, (generate_subscripts(list, 1) - 1)::INTEGER AS pos
            FROM {snapshots}))"""


def null_counts(relation: str, per: str = "") -> str:
    """Build a query that returns ``row_count`` and ``null_count`` for each forecast column.

    ``per`` lists the grouping columns, if any, and must end with a comma.
    """
    return " UNION ALL ".join(
        f"""SELECT {per} '{name}' AS column_name, count(*) AS row_count,
            count(*) - count({name}) AS null_count FROM {relation} GROUP BY ALL"""
        for name in FORECAST_SELECT_LIST.split(", ")
    )


ARCHIVED_ENTRIES = entries("snapshots")
DEDUPLICATED_ENTRIES = first_per_group(ARCHIVED_ENTRIES, "snapshot_name, dt", "pos")
CURRENT_ENTRIES = first_per_group(
    f"(SELECT *, city.id AS city_id FROM {ARCHIVED_ENTRIES} WHERE city.id IS NOT NULL AND dt IS NOT NULL)",
    "city_id, dt",
)
