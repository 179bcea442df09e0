"""Schema definitions. All timestamps are in UTC and stored without a time zone."""

CITY_TYPE = """STRUCT<
    id: BIGINT,
    name: STRING,
    coord: STRUCT<lat: DOUBLE, lon: DOUBLE>,
    country: STRING,
    timezone: BIGINT>"""

ENTRY_TYPE = """STRUCT<
    dt: BIGINT,
    main: STRUCT<temp: DOUBLE, pressure: BIGINT, humidity: BIGINT>,
    wind: STRUCT<speed: DOUBLE, deg: BIGINT>,
    weather: ARRAY<STRUCT<description: STRING>>,
    pop: DOUBLE,
    rain: STRUCT<mm: DOUBLE>>"""

FULL_DOCUMENT_TYPE = f"STRUCT<city: {CITY_TYPE}, list: ARRAY<{ENTRY_TYPE}>>"

# The document fields that load jobs depend on. Only these can cause a document to be corrupt.
PRUNED_DOCUMENT_TYPE = """STRUCT<
    city: STRUCT<name: STRING>,
    list: ARRAY<STRUCT<
        dt: BIGINT,
        main: STRUCT<temp: DOUBLE, pressure: BIGINT>,
        wind: STRUCT<speed: DOUBLE>,
        weather: ARRAY<STRUCT<description: STRING>>>>>"""

FORECAST_KEY = ("city_name", "forecast_time")
FORECAST_VALUES = ("temperature_celsius", "pressure", "wind_speed", "description")
FORECAST_COLUMNS = FORECAST_KEY + FORECAST_VALUES
LINEAGE_COLUMNS = ("snapshot_name", "fetched_at", "pos")
HISTORY_COLUMNS = FORECAST_COLUMNS + LINEAGE_COLUMNS
VERSION_COLUMNS = ("version", "valid_from", "valid_to")

# Partition column for tables whose rows are updated by new fetches.
WEEK_COLUMN = "forecast_week"

TABLE_SCHEMAS = {
    "locations": "location_id BIGINT, city_query STRING, added_at TIMESTAMP_NTZ",
    "payloads": """request_id BIGINT, city_query STRING, fetched_at TIMESTAMP_NTZ,
        status INT, body STRING, error STRING""",
    "lake_files": "object_name STRING, created_at TIMESTAMP_NTZ, content STRING",
    "snapshots": f"""snapshot_name STRING, city_query STRING, fetched_at TIMESTAMP_NTZ,
        city {CITY_TYPE}, list ARRAY<{ENTRY_TYPE}>""",
    "forecast_history": """city_name STRING, forecast_time STRING, temperature_celsius DOUBLE,
        pressure BIGINT, wind_speed DOUBLE, description STRING,
        snapshot_name STRING, fetched_at TIMESTAMP_NTZ, pos INT""",
}
