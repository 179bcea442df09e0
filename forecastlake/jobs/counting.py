"""Row count reconciliation for table writes."""

from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from forecastlake.operators.evaluation import count_while_writing
from forecastlake.operators.quality import AuditResult


class StoredTable(Protocol):
    """Interface for load targets, implemented by `SparkTable` and `WarehouseTable`."""

    def exists(self) -> bool: ...

    def row_count(self) -> int: ...

    def append(self, df: DataFrame) -> None: ...

    def audit(self) -> AuditResult: ...

    def null_counts(self) -> dict[str, int]: ...


class CountMismatchError(RuntimeError):
    """Raised when source and target counts do not reconcile."""


class AppendCounts(NamedTuple):
    """Row counts for a single append, including the table's size before and after."""

    table_existed: bool
    rows_before: int
    rows_written: int
    rows_after: int


def require_equal(label: str, actual: int, expected: int) -> None:
    """Raise `CountMismatchError` if the actual and expected counts differ."""
    if actual != expected:
        raise CountMismatchError(f"{label}: found {actual}, expected {expected}")


def append_with_counts(table: StoredTable, df: DataFrame) -> AppendCounts:
    """Append rows, counting them during the write and counting the table before and after."""
    table_existed = table.exists()
    rows_before = table.row_count()
    rows_written = count_while_writing(df, table.append)
    return AppendCounts(table_existed, rows_before, rows_written, table.row_count())
