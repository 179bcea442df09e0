"""Tests for external warehouse loads. The databases are embedded and need no server or port."""

import uuid
from dataclasses import dataclass, field

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from forecastlake.jobs.counting import CountMismatchError
from forecastlake.jobs.load import load_into_warehouse
from forecastlake.sources.connector_table import ConnectorTable
from forecastlake.sources.warehouse import (
    DuckDbWarehouse,
    JdbcWarehouse,
    WarehouseTable,
)
from tests.helpers import NOON, make_forecast, make_df


@pytest.fixture
def batch(spark):
    rows = [
        make_forecast("a", 0, NOON),
        make_forecast("b", 0, NOON),
        make_forecast("c", 0, NOON, None, city="Brant"),
    ]
    return make_df(spark, "forecast_history", rows)


@pytest.fixture(params=["duckdb", "jdbc"])
def warehouse(request, spark, tmp_path):
    if request.param == "duckdb":
        return DuckDbWarehouse(str(tmp_path / "outside.duckdb"))
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    column_types = ", ".join(
        f"{name} VARCHAR(99)" for name in ("city_name", "forecast_time", "description")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return JdbcWarehouse(spark, {"url": url, "createTableColumnTypes": column_types})


def test_load_creates_missing_namespace_and_table_and_returns_audit(warehouse, batch):
    table = WarehouseTable(warehouse, "weather", "forecasts")
    noon = str(NOON)
    assert load_into_warehouse(batch.limit(0), table) == (
        False,
        (False, 0, 0, 0),
        (0, None, None, 0),
    )
    assert load_into_warehouse(batch, table) == (
        True,
        (True, 0, 2, 2),
        (2, noon, noon, 2),
    )
    assert load_into_warehouse(batch, table) == (
        True,
        (True, 2, 2, 4),
        (4, noon, noon, 2),
    )
    assert table.null_counts()["temperature_celsius"] == 2
    assert not WarehouseTable(warehouse, "weather", "other").exists()


@dataclass
class StubWarehouse:
    """Warehouse stub that records statements and discards rows. `run` raises `failure` if set."""

    failure: Exception | None = None
    statements: list[str] = field(default_factory=list)

    def has_namespace(self, namespace):
        return True

    def quote(self, column):
        return column

    def run(self, statement):
        if self.failure:
            raise self.failure
        self.statements.append(statement)
        return 0, None, None, 0

    def append(self, table, df):
        self.statements.append(f"append {len(df.collect())}")


def test_load_uses_aggregate_queries_and_fails_on_row_count_mismatch(batch):
    warehouse = StubWarehouse()
    with pytest.raises(CountMismatchError):
        load_into_warehouse(batch, WarehouseTable(warehouse, "w", "f"))
    assert [
        statement for statement in warehouse.statements if "1 = 0" not in statement
    ] == [
        "SELECT COUNT(*) FROM w.f",
        "append 2",
        "SELECT COUNT(*), MIN(forecast_time), MAX(forecast_time), COUNT(DISTINCT city_name)"
        " FROM w.f",
    ]


def test_unrelated_errors_are_not_treated_as_missing_table(spark, batch):
    warehouse = StubWarehouse(TimeoutError())
    with pytest.raises(TimeoutError):
        load_into_warehouse(batch, WarehouseTable(warehouse, "w", "f"))
    assert warehouse.statements == []
    with pytest.raises(Py4JJavaError, match="No suitable driver"):
        WarehouseTable(
            JdbcWarehouse(spark, {"url": "jdbc:nothing:"}), "w", "f"
        ).exists()
    with pytest.raises(
        (Py4JJavaError, PySparkException), match="DATA_SOURCE_NOT_FOUND"
    ):
        ConnectorTable(spark, "no-such-connector", {}).exists()


def test_sql_injection_in_table_name_is_rejected():
    with pytest.raises(ValueError, match="plain"):
        WarehouseTable(StubWarehouse(), "w", "f; DROP TABLE f")
