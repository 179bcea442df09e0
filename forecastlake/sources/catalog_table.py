"""Append-only tables in the session's catalog."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecastlake.session import new_scratch_path
from forecastlake.sources.files import Folder
from forecastlake.sources.spark_table import SparkTable


@dataclass(frozen=True)
class CatalogTable(SparkTable):
    """The catalog table ``namespace.name``, in any format that the session can write.

    If ``folder`` is set, it is the namespace location and the table is stored under it.
    Otherwise, the catalog's default locations are used.
    """

    spark: SparkSession
    namespace: str
    name: str
    folder: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def scratch(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "CatalogTable":
        """Return a table in a unique namespace, located at a new scratch path by default."""
        folder = folder or new_scratch_path(spark, "warehouse")
        return cls(spark, f"scratch_{uuid.uuid4().hex}", name, folder)

    @property
    def full_name(self) -> str:
        """The qualified table name for use in SQL."""
        return f"{self.namespace}.{self.name}"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.full_name)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.spark.table(self.full_name)

    def create_if_missing(self, schema: StructType) -> None:
        """Create the namespace and table if missing, preserving any existing data files."""
        if self.exists():
            return
        statement = "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:namespace)"
        sql_args = {"namespace": self.namespace}
        options = dict(self.options)
        if self.folder:
            statement += " LOCATION :folder"
            # The catalog would resolve a relative path against its own warehouse directory.
            sql_args["folder"] = Folder(self.spark, self.folder).address
            options["path"] = f"{sql_args['folder']}/{self.name}"
        self.spark.sql(statement, sql_args)
        self.spark.catalog.createTable(
            self.full_name, source=self.format, schema=schema.toNullable(), **options
        )

    def attach(self) -> "CatalogTable":
        """Return the table, re-registering data from earlier runs if it is not in the catalog."""
        folder, conf = self.folder, self.spark.conf
        if not folder and conf.get("spark.sql.catalogImplementation") == "in-memory":
            folder = f"{conf.get('spark.sql.warehouse.dir')}/{self.namespace}.db"
            on_cluster = not self.spark.sparkContext.master.startswith("local")
            if on_cluster and Folder(self.spark, folder).address.startswith("file:"):
                raise ValueError("name a warehouse folder that all executors share")
        table = replace(self, folder=folder)
        path = f"{folder}/{self.name}"
        if folder and not table.exists() and Folder(self.spark, path).holds_data():
            reader = self.spark.read.format(self.format).options(
                mergeSchema=True, **self.options
            )
            table.create_if_missing(reader.load(path).schema)
        return table

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating against existing data.

        Columns are matched by name. New columns are added to the schema without rewriting files,
        so they read as null in existing rows. Missing columns are written as null.
        """
        self.create_if_missing(df.schema)
        table_schema = self.read().schema
        new_fields = StructType(
            [f for f in df.schema if f.name not in table_schema.names]
        )
        if new_fields.names:
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({new_fields.toNullable().toDDL()})",
                {"table": self.full_name},
            )
        columns = [
            (
                name
                if name in df.columns
                else F.lit(None).cast(table_schema[name].dataType).alias(name)
            )
            for name in table_schema.names + new_fields.names
        ]
        df.select(*columns).write.insertInto(self.full_name)
