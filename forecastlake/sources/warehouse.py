"""Forecast tables in an external SQL warehouse, with counts and audits pushed down to it."""

import re
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from pathlib import Path
from typing import Protocol

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from forecastlake.operators.quality import AuditResult
from forecastlake.schemas import FORECAST_COLUMNS, FORECAST_KEY
from forecastlake.session import new_scratch_path
from forecastlake.sources.files import Folder

# SQLSTATE codes for a missing table or schema: ODBC and MySQL, SQL Server, PostgreSQL, Derby, Db2.
_NOT_FOUND_STATES = {"42S02", "S0002", "42P01", "3F000", "42X05", "42Y07", "42704"}


class TableNotFoundError(LookupError):
    """Raised when the warehouse reports that a table does not exist."""


class Warehouse(Protocol):
    """Warehouse client interface. Only native 'not found' errors may map to `TableNotFoundError`."""

    def has_namespace(self, namespace: str) -> bool:
        """Return whether the schema exists."""

    def quote(self, column: str) -> str:
        """Quote a column name for the warehouse's SQL dialect."""

    def run(self, statement: str) -> tuple | None:
        """Execute a statement and return its first row, if any."""

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table in an existing namespace, creating the table if needed."""


@dataclass(frozen=True)
class JdbcWarehouse:
    """Client for any JDBC database, configured by Spark's JDBC ``options``. Tasks write in parallel."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    def _connection(self) -> closing:
        jvm = self.spark._jvm
        if "driver" in self.options:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.options["driver"])
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return closing(
            jvm.java.sql.DriverManager.getConnection(self.options["url"], properties)
        )

    def has_namespace(self, namespace: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            supports_schemas = metadata.supportsSchemasInTableDefinitions()
            result_set = (
                metadata.getSchemas() if supports_schemas else metadata.getCatalogs()
            )
            names = (
                result_set.getString(1).lower() for _ in iter(result_set.next, False)
            )
            return namespace.lower() in names

    def quote(self, column: str) -> str:
        dialects = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.options["url"]).quoteIdentifier(column)

    def run(self, statement: str) -> tuple | None:
        with self._connection() as connection:
            jdbc_statement = connection.createStatement()
            try:
                has_result_set = jdbc_statement.execute(statement)
            except Py4JJavaError as exc:
                if self._says_not_found(exc.java_exception):
                    raise TableNotFoundError(statement) from exc
                raise
            if not (
                has_result_set and (result_set := jdbc_statement.getResultSet()).next()
            ):
                return None
            column_count = result_set.getMetaData().getColumnCount()
            return tuple(
                result_set.getObject(index) for index in range(1, column_count + 1)
            )

    def _says_not_found(self, error: JavaObject) -> bool:
        is_sql_error = is_instance_of(
            self.spark.sparkContext._gateway, error, "java.sql.SQLException"
        )
        return is_sql_error and error.getSQLState() in _NOT_FOUND_STATES

    def append(self, table: str, df: DataFrame) -> None:
        df.write.format("jdbc").options(**{**self.options, "dbtable": table}).save(
            mode="append"
        )


@dataclass(frozen=True)
class DuckDbWarehouse:
    """File-based DuckDB warehouse for local runs. Requires the duckdb package, but no server.

    Spark stages each batch as Parquet in the shared scratch folder, and DuckDB bulk loads it.
    """

    path: str

    def has_namespace(self, namespace: str) -> bool:
        statement = "SELECT 1 FROM information_schema.schemata WHERE lower(schema_name) = lower(?)"
        return self.run(statement, namespace) is not None

    def quote(self, column: str) -> str:
        return f'"{column}"'

    def run(self, statement: str, *parameters: str) -> tuple | None:
        import duckdb

        Path(self.path).parent.mkdir(parents=True, exist_ok=True)
        with duckdb.connect(self.path) as connection:
            try:
                return connection.execute(statement, parameters).fetchone()
            except duckdb.CatalogException as exc:
                if re.search("Table with name .* does not exist", str(exc)):
                    raise TableNotFoundError(statement) from exc
                raise

    def append(self, table: str, df: DataFrame) -> None:
        staging_path = new_scratch_path(df.sparkSession, "staged")
        file_glob = f"{Folder(df.sparkSession, staging_path).local_path}/*.parquet"
        df.write.parquet(staging_path)
        self.run(
            f"CREATE TABLE IF NOT EXISTS {table} AS FROM read_parquet(?) LIMIT 0",
            file_glob,
        )
        self.run(f"INSERT INTO {table} BY NAME FROM read_parquet(?)", file_glob)


@dataclass(frozen=True)
class WarehouseTable:
    """The warehouse table ``namespace.name``. Metrics come from single-row aggregate queries."""

    warehouse: Warehouse
    namespace: str
    name: str

    def __post_init__(self):
        if not (self.namespace.isidentifier() and self.name.isidentifier()):
            raise ValueError(f"expected a plain NAMESPACE.NAME, not {self.full_name!r}")

    @property
    def full_name(self) -> str:
        """The schema-qualified table name."""
        return f"{self.namespace}.{self.name}"

    def namespace_exists(self) -> bool:
        """Return whether the table's namespace exists in the warehouse."""
        return self.warehouse.has_namespace(self.namespace)

    def exists(self) -> bool:
        """Return whether the table exists. Errors other than 'not found' propagate."""
        if not self.namespace_exists():
            return False
        try:
            self.warehouse.run(f"SELECT 1 FROM {self.full_name} WHERE 1 = 0")
        except TableNotFoundError:
            return False
        return True

    def row_count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""
        return int(self._aggregate("COUNT(*)")[0]) if self.exists() else 0

    def append(self, df: DataFrame) -> None:
        """Append without deduplicating. Create a missing schema or table even if ``df`` is empty."""
        if not self.namespace_exists():
            self.warehouse.run(f"CREATE SCHEMA {self.namespace}")
        self.warehouse.append(self.full_name, df)

    def audit(self) -> AuditResult:
        """Return the row count, forecast time range and city count for the whole table."""
        city_col, time_col = map(self.warehouse.quote, FORECAST_KEY)
        row_count, earliest, latest, city_count = self._aggregate(
            "COUNT(*)",
            f"MIN({time_col})",
            f"MAX({time_col})",
            f"COUNT(DISTINCT {city_col})",
        )
        return AuditResult(int(row_count), earliest, latest, int(city_count))

    def null_counts(self) -> dict[str, int]:
        """Return the null count for each forecast column."""
        exprs = (
            f"COUNT(*) - COUNT({self.warehouse.quote(name)})"
            for name in FORECAST_COLUMNS
        )
        return dict(zip(FORECAST_COLUMNS, map(int, self._aggregate(*exprs))))

    def _aggregate(self, *exprs: str) -> tuple:
        return self.warehouse.run(f"SELECT {', '.join(exprs)} FROM {self.full_name}")
