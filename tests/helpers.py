"""Helpers for building test tables and comparing results against reference SQL."""

import importlib
import json
import math
import os
import pkgutil
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import forecastlake
from forecastlake.schemas import TABLE_SCHEMAS

NOON = datetime(2024, 3, 30, 12)


def to_epoch_seconds(time: datetime) -> int:
    return int((time - datetime(1970, 1, 1)).total_seconds())


def entry(
    time, kelvin=280.15, pressure=1010, speed=3.0, description="clear sky", **overrides
):
    """Build one forecast entry for a document's ``list`` field."""
    return {
        "dt": to_epoch_seconds(time) if isinstance(time, datetime) else time,
        "main": {
            "temp": kelvin,
            "pressure": pressure,
            "humidity": overrides.pop("humidity", 50),
        },
        "wind": {"speed": speed, "deg": overrides.pop("deg", 90)},
        "weather": [{"description": description}],
        **overrides,
    }


def document(city="Aldmere", entries=None) -> str:
    """Build a pretty-printed JSON document, with two entries by default."""
    if entries is None:
        entries = [entry(NOON), entry(NOON + timedelta(hours=3))]
    return json.dumps({"cod": "200", "city": {"name": city}, "list": entries}, indent=2)


def make_payload(request_id, city="Aldmere", fetched_at=NOON, status=200, body=...):
    """Build a ``payloads`` row, with a successful response by default."""
    return {
        "request_id": request_id,
        "city_query": city,
        "fetched_at": fetched_at,
        "status": status,
        "body": document(city) if body is ... else body,
    }


def snapshot(name, entries, fetched_at=NOON, city="Aldmere", city_id=1, **overrides):
    """Build a ``snapshots`` row."""
    return {
        "snapshot_name": name,
        "city_query": overrides.pop("query", city),
        "fetched_at": fetched_at,
        "city": {"id": city_id, "name": city, **overrides},
        "list": entries,
    }


def make_forecast(
    name, pos, time, celsius=7.0, fetched_at=NOON, city="Aldmere", **overrides
):
    """Build a ``forecast_history`` row."""
    return {
        "city_name": city,
        "forecast_time": str(time) if isinstance(time, datetime) else time,
        "temperature_celsius": celsius,
        "pressure": 1010,
        "wind_speed": 3.0,
        "description": "clear sky",
        "snapshot_name": name,
        "fetched_at": fetched_at,
        "pos": pos,
        **overrides,
    }


def make_arrow_table(name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def make_df(spark, name: str, rows):
    """Create a DataFrame from dict rows using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(TABLE_SCHEMAS[name])
    )


def add_parquet_file(folder, name: str, rows) -> None:
    """Append one Parquet file to a table in the data directory."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(folder, **rows_by_table) -> str:
    """Write the given rows to a data directory. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        add_parquet_file(folder, name, rows_by_table.get(name, []))
    return str(folder)


def store_document(folder, name: str, content: str, hours: int = 0) -> None:
    """Write a file to a document lake and set its modification time to ``hours`` after `NOON`."""
    path = Path(folder) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content)
    mtime = to_epoch_seconds(NOON + timedelta(hours=hours))
    os.utime(path, (mtime, mtime))


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def list_files(folder) -> set[Path]:
    return {path for path in Path(folder).rglob("*") if path.is_file()}


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def statements() -> dict[str, str]:
    """Return the ``<QUERY>_SQL`` constants from all ``*_sql`` modules, keyed by query name."""
    return {
        name.removesuffix("_SQL").lower(): statement
        for module in pkgutil.walk_packages(forecastlake.__path__, "forecastlake.")
        if module.name.endswith("_sql")
        for name, statement in vars(importlib.import_module(module.name)).items()
        if name.endswith("_SQL")
    }


def run_sql(statement: str, data_dir: str, tables=TABLE_SCHEMAS) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE TABLE {name} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(statement))


def _sort_key(value):
    if isinstance(value, dict):
        floats_last = sorted(value.values(), key=lambda item: isinstance(item, float))
        return str([_sort_key(item) for item in floats_last])
    if isinstance(value, list):
        return str([_sort_key(item) for item in value])
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _values_equal(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _values_equal(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a 1e-9 tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"\nfound    {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result_df, statement: str, data_dir: str, tables=TABLE_SCHEMAS
) -> int:
    """Assert that a DataFrame matches the result of a DuckDB query and return the row count."""
    expected = run_sql(statement, data_dir, tables)
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_rows(result_df), expected.to_pylist())
    return expected.num_rows
