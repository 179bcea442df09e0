"""Base class for tables that Spark reads directly."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from forecastlake.operators import quality


class SparkTable(ABC):
    """A persisted table whose metrics are computed in Spark."""

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has been created."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the table."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""

    def row_count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""
        return self.read().count() if self.exists() else 0

    def audit(self) -> quality.AuditResult:
        """Return the row count, forecast time range and city count for the whole table."""
        return quality.AuditResult(*quality.audit(self.read()).first())

    def null_counts(self) -> dict[str, int]:
        """Return the null count for each forecast column."""
        return dict(quality.count_nulls(self.read()).drop("row_count").collect())
