"""Load the lake's latest documents: flatten, profile, deduplicate, append and audit."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row

from forecastlake.jobs.counting import AppendCounts, StoredTable, require_equal
from forecastlake.jobs.newest import get_latest_envelopes
from forecastlake.operators import quality
from forecastlake.operators.entries import flatten
from forecastlake.operators.evaluation import count_while_writing
from forecastlake.operators.history import get_latest_forecasts
from forecastlake.operators.payloads import decode_documents
from forecastlake.operators.ranking import latest_snapshot
from forecastlake.schemas import FORECAST_COLUMNS
from forecastlake.session import materialize
from forecastlake.sources.document_lake import DocumentLake, EmptyLakeError, newest_name
from forecastlake.sources.envelope_lake import EnvelopeLake
from forecastlake.sources.warehouse import WarehouseTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Profile and results of a load. The preview and null counts are taken before deduplication.

    ``rows`` holds the rows to append. A dry run skips the write and has no ``counts`` or ``audit``.
    """

    preview: list[Row]
    row_count: int
    null_counts: dict[str, int]
    rows: DataFrame
    counts: AppendCounts | None = None
    audit: quality.AuditResult | None = None

    def appended_to(self, table: StoredTable) -> "LoadReport":
        """Append the prepared rows to ``table`` and return a report with the counts and audit."""
        counts, audit = append_and_audit(self.rows, table)
        return replace(self, counts=counts, audit=audit)

    def __str__(self) -> str:
        lines = [" | ".join(FORECAST_COLUMNS)]
        lines += [
            " | ".join(str(row[name]) for name in FORECAST_COLUMNS)
            for row in self.preview
        ]
        lines += [f"rows: {self.row_count}", f"nulls: {self.null_counts}"]
        if self.counts:
            lines += [
                f"table: {self.counts._asdict()}",
                f"audit: {self.audit._asdict()}",
            ]
        return "\n".join(lines)


def latest_objects_per_city(lake: DocumentLake) -> DataFrame:
    """Return each city's latest snapshot, selected by name and time before reading any content."""
    if lake.listing.isEmpty():
        raise EmptyLakeError
    return lake.open(
        latest_snapshot(lake.listing.filter("city_key IS NOT NULL"), per=["city_key"])
    )


def append_and_audit(
    df: DataFrame, table: StoredTable
) -> tuple[AppendCounts, quality.AuditResult]:
    """Append rows without deduplicating against the table, then audit the full table."""
    existed = table.exists()
    rows_before = table.row_count()
    rows_written = count_while_writing(df, table.append)
    audit = table.audit()
    counts = AppendCounts(
        existed, rows_before, rows_written, rows_after=audit.total_rows
    )
    log.info("appended: %s, %s", counts, audit)
    return counts, audit


def load_batch(batch: DataFrame, table: StoredTable | None) -> LoadReport:
    """Append the batch's latest row per city and time, or do a dry run if ``table`` is None.

    The batch is read three times, so materialize it first. Not idempotent: a rerun appends the
    same rows again.
    """
    report = LoadReport(
        *quality.profile(batch), get_latest_forecasts(batch).select(*FORECAST_COLUMNS)
    )
    log.info("batch prepared\n%s", report)
    return report.appended_to(table) if table else report


def load_into_warehouse(
    batch: DataFrame, table: WarehouseTable
) -> tuple[bool, AppendCounts, quality.AuditResult]:
    """Append the latest row per city and time to an external warehouse and reconcile row counts.

    Returns whether the namespace existed, the table's row counts and the audit result.
    """
    namespace_existed = table.namespace_exists()
    counts, audit = append_and_audit(
        get_latest_forecasts(batch).select(*FORECAST_COLUMNS), table
    )
    require_equal(
        "rows added", counts.rows_after - counts.rows_before, counts.rows_written
    )
    return namespace_existed, counts, audit


def load_latest(
    lake: DocumentLake, table: StoredTable | None, per_city: bool = True
) -> LoadReport:
    """Load the latest document per city, or the single latest document regardless of name.

    Raises if the lake is empty. A corrupt or empty document yields no rows, with no fallback to
    an older one.
    """
    if per_city:
        documents = latest_objects_per_city(lake)
    else:
        documents = lake.open_one(newest_name(lake.listing))
    return load_batch(materialize(flatten(decode_documents(documents))), table)


def load_latest_envelopes(
    lake: EnvelopeLake,
    table: StoredTable | None,
    per_city: bool = True,
    state: str | None = None,
) -> LoadReport:
    """Like `load_latest`, but for an envelope lake. A dry run does not update ``state``."""
    if lake.is_empty():
        raise EmptyLakeError
    latest = get_latest_envelopes(lake, state, save=table is not None)
    return load_batch(flatten(latest if per_city else latest_snapshot(latest)), table)
