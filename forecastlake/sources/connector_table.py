"""Append-only tables that Spark reads and writes through a connector.

For SQL databases, use `forecastlake.sources.warehouse`, which pushes counts down to the database.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from forecastlake.sources.spark_table import SparkTable

_NOT_FOUND_ERRORS = {"PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND", "SCHEMA_NOT_FOUND"}


@dataclass(frozen=True)
class ConnectorTable(SparkTable):
    """A table identified by a connector ``format`` and its ``options``."""

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(repr=False)

    def exists(self) -> bool:
        """Return whether the table exists. Errors other than not-found errors are re-raised."""
        try:
            return bool(self.read().columns)
        except AnalysisException as exc:
            if exc.getCondition() in _NOT_FOUND_ERRORS:
                return False
            raise

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.spark.read.format(self.format).options(**self.options).load()

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating. The connector creates the table if it is missing."""
        df.write.format(self.format).options(**self.options).mode("append").save()
