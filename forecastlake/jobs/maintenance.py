"""Warehouse table maintenance: backfill, schema evolution, partition rebuilds and compaction."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.times import fetch_date, parse_forecast_time
from forecastlake.jobs.counting import (
    AppendCounts,
    StoredTable,
    append_with_counts,
    require_equal,
)
from forecastlake.operators.entries import flatten
from forecastlake.operators.evaluation import distinct_dates
from forecastlake.operators.history import split_off_reloads
from forecastlake.session import materialize
from forecastlake.sources.spark_table import SparkTable
from forecastlake.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)

UNUSED_MEASURES = ("humidity", "wind_deg", "rain_mm")


def with_partition_column(df: DataFrame, column: str | None) -> DataFrame:
    """Add the warehouse table's date partition column, if it has one."""
    if column == "fetch_date":
        return df.withColumn(column, fetch_date())
    if column == "forecast_date":
        return df.withColumn(column, parse_forecast_time().cast("date"))
    return df


def _append(table: StoredTable, df: DataFrame) -> AppendCounts:
    partition_column = table.partition_by if isinstance(table, VersionedTable) else None
    counts = append_with_counts(table, with_partition_column(df, partition_column))
    log.info("appended: %s", counts)
    return counts


def backfill(snapshots: DataFrame, table: SparkTable) -> tuple[DataFrame, AppendCounts]:
    """Load snapshots whose names are not yet in the table. Reruns are idempotent.

    Returns the appended rows and the table's row counts before and after.
    """
    if table.exists():
        loaded = table.read().select("snapshot_name").distinct()
        snapshots = snapshots.join(loaded, "snapshot_name", "left_anti")
    new_rows = materialize(flatten(snapshots, first_per_time=True))
    return new_rows, _append(table, new_rows)


def append_with_schema_evolution(
    snapshots: DataFrame,
    table: StoredTable,
    extra_fields: Sequence[str] = UNUSED_MEASURES,
) -> AppendCounts:
    """Append snapshots with extra entry fields as new columns. Existing rows are not rewritten."""
    return _append(
        table, flatten(snapshots, first_per_time=True, extra_fields=extra_fields)
    )


def new_column_coverage(df: DataFrame) -> DataFrame:
    """Count non-null values of each `UNUSED_MEASURES` column per fetch date."""
    return df.groupBy(fetch_date().alias("fetch_date")).agg(
        F.count("*").alias("row_count"),
        F.count("humidity").alias("humidity_rows"),
        F.count("wind_deg").alias("wind_deg_rows"),
        F.count("rain_mm").alias("rain_rows"),
        F.avg("humidity").alias("mean_humidity"),
    )


def rebuild_dates(snapshots: DataFrame, table: VersionedTable) -> DataFrame:
    """Rebuild every fetch date partition covered by the archived snapshots.

    The overwrite is atomic and leaves other partitions' files untouched. Returns each date's
    row counts before and after.
    """
    if table.partition_by != "fetch_date":
        raise ValueError("only a table divided by fetch_date can be rebuilt by date")
    before = table.read()
    rebuilt = with_partition_column(
        flatten(snapshots, first_per_time=True), "fetch_date"
    )
    table.replace_partitions(rebuilt, distinct_dates(snapshots, fetch_date()))

    archived = snapshots.select(
        fetch_date().alias("fetch_date"), F.lit(1).alias("archived")
    )
    old = before.groupBy("fetch_date").agg(F.count("*").alias("old_rows"))
    new = (
        table.read()
        .groupBy("fetch_date", "snapshot_name")
        .agg(F.count("*").alias("new_rows"))
    )
    return (
        archived.unionByName(old, allowMissingColumns=True)
        .unionByName(new, allowMissingColumns=True)
        .groupBy("fetch_date")
        .agg(
            F.expr("count(archived) > 0 AS rebuilt"),
            F.expr("coalesce(sum(old_rows), 0) AS rows_before"),
            F.expr("coalesce(sum(new_rows), 0) AS rows_after"),
            F.expr("count(new_rows) AS snapshots_after"),
        )
    )


def compact_history(history: DataFrame, table: VersionedTable) -> None:
    """Overwrite ``table`` with deduplicated ``history``, partitioned by ``forecast_date``.

    ``history`` is usually ``table.read()``. The ``copies`` column records how many times each row
    was loaded. The new files are committed only if its total matches the source.
    """
    copies = F.expr("coalesce(copies, 1)" if "copies" in history.columns else "1L")
    source = history.drop("fetch_date", "forecast_date").withColumn("copies", copies)

    def sum_copies(df: DataFrame) -> int:
        return df.agg(F.zeroifnull(F.sum("copies"))).first()[0]

    def validate_counts(written: DataFrame) -> None:
        require_equal("rows after compaction", sum_copies(written), sum_copies(source))

    unique, reloads = split_off_reloads(source)
    merged = reloads.groupBy(*reloads.drop("copies").columns).agg(
        F.sum("copies").alias("copies")
    )
    compacted = with_partition_column(unique.unionByName(merged), "forecast_date")
    rebalanced = compacted.hint("rebalance", "forecast_date")
    table.replace(rebalanced, partition_by="forecast_date", check=validate_counts)
