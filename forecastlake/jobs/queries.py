"""Batch job entry points that read a data directory and write to new lakes and tables.

All output goes to the shared scratch directory, so the data directory is never modified.
"""

import os
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from forecastlake.functions.naming import request_url
from forecastlake.functions.times import fetch_date
from forecastlake.jobs import (
    current,
    daily,
    extract,
    landing,
    load,
    maintenance,
    migration,
    quarantine,
    retirement,
)
from forecastlake.jobs.counting import append_with_counts
from forecastlake.operators.entries import flatten
from forecastlake.operators.history import get_latest_forecasts
from forecastlake.schemas import FORECAST_COLUMNS, HISTORY_COLUMNS
from forecastlake.session import create_local_df, materialize, new_scratch_path
from forecastlake.sources.catalog_table import CatalogTable
from forecastlake.sources.datasets import (
    read_history,
    read_locations,
    read_payloads,
    read_snapshots,
    read_table,
)
from forecastlake.sources.document_lake import TableLake, read_lake_table
from forecastlake.sources.envelope_lake import EnvelopeLake
from forecastlake.sources.files import Folder
from forecastlake.sources.service import (
    API_KEY_VARIABLE,
    EXAMPLE_ENDPOINT,
    HttpService,
    ReplayService,
)
from forecastlake.sources.versioned_table import VersionedTable
from forecastlake.sources.warehouse import DuckDbWarehouse, WarehouseTable

ENDPOINT_SETTING = "spark.forecastlake.endpoint"


def _create_table_from(df: DataFrame) -> CatalogTable:
    table = CatalogTable.scratch(df.sparkSession, "forecasts")
    table.append(df)
    return table


# Extract and land


def request_urls(
    spark: SparkSession, data_dir: str, endpoint: str = EXAMPLE_ENDPOINT
) -> DataFrame:
    """Return the request URL for each configured city, without the API key."""
    url = request_url(endpoint, "city_query").alias("url")
    return read_locations(spark, data_dir).select("location_id", "city_query", url)


def fetch_live_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call the configured endpoint for every city and record each response or error.

    If the environment has no API key, requests are sent without one and the errors are recorded.
    """
    service = HttpService(spark.conf.get(ENDPOINT_SETTING, EXAMPLE_ENDPOINT))
    api_key = os.environ.get(API_KEY_VARIABLE, "")
    return extract.fetch_payloads(read_locations(spark, data_dir), service, api_key)


def extract_and_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job into a new lake, replaying responses from the request log."""
    service = ReplayService(read_payloads(spark, data_dir))
    locations = read_locations(spark, data_dir)
    lake = EnvelopeLake.scratch(spark)
    return extract.extract(locations, lake, service, api_key="unused-in-a-replay")


def land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all usable responses from the request log in a new lake and return its snapshots."""
    lake = EnvelopeLake.scratch(spark)
    lake.land(read_payloads(spark, data_dir))
    return lake.snapshots()


def compact_lake_to_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake's small documents into line-delimited records and read them back."""
    lake = EnvelopeLake.scratch(spark)
    landing.compact_lake(
        read_lake_table(spark, data_dir), lake, new_scratch_path(spark, "left-out")
    )
    columns = ["snapshot_name", "city_query", "fetched_at", "fetch_date", "body"]
    return lake.envelopes().select(*columns)


# Load


def load_newest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lake's latest object into a copy of the warehouse table; return the new rows."""
    table = _create_table_from(read_history(spark, data_dir).select(*FORECAST_COLUMNS))
    return load.load_latest(
        TableLake(read_lake_table(spark, data_dir)), table, per_city=False
    ).rows


def load_newest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each city's latest snapshot into a copy of the warehouse table; return the new rows."""
    table = _create_table_from(read_history(spark, data_dir).select(*FORECAST_COLUMNS))
    return load.load_latest(TableLake(read_lake_table(spark, data_dir)), table).rows


def transform_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and null counts for the next load's batch without writing to any table."""
    report = load.load_latest(TableLake(read_lake_table(spark, data_dir)), table=None)
    rows = [
        (name, report.row_count, nulls) for name, nulls in report.null_counts.items()
    ]
    return create_local_df(
        spark, rows, "column_name STRING, row_count BIGINT, null_count BIGINT"
    )


def append_and_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, then the archive twice, into a new table; return row counts per load."""
    table = CatalogTable.scratch(spark, "forecasts")
    history = read_history(spark, data_dir).select(*FORECAST_COLUMNS)
    archived = get_latest_forecasts(flatten(read_snapshots(spark, data_dir)))
    archived = materialize(archived.select(*FORECAST_COLUMNS))
    load_stats = [
        (number, *append_with_counts(table, batch))
        for number, batch in enumerate([history, archived, archived], start=1)
    ]
    schema = """load_number INT, table_existed BOOLEAN,
        rows_before BIGINT, rows_written BIGINT, rows_after BIGINT"""
    return create_local_df(spark, load_stats, schema)


def daily_extract_then_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log day by day into an empty lake and table; return one row per run."""
    lake = EnvelopeLake.scratch(spark)
    table = CatalogTable.scratch(spark, "forecasts")
    state_path = new_scratch_path(spark, "newest")
    return daily.run_all_days(read_payloads(spark, data_dir), lake, table, state_path)


def load_outside_warehouse(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 18)
) -> DataFrame:
    """Load the history into a new SQL warehouse in two batches, split at ``cutoff``.

    Returns one row per load. A DuckDB file acts as the warehouse and runs the counts and audits.
    """
    warehouse_dir = Folder(spark, new_scratch_path(spark, "warehouse")).local_path
    table = WarehouseTable(
        DuckDbWarehouse(f"{warehouse_dir}/outside.duckdb"), "weather", "forecasts"
    )
    history = read_history(spark, data_dir)
    before_cutoff = fetch_date() < cutoff
    load_stats = []
    for number, batch in enumerate(
        [history.filter(before_cutoff), history.filter(~before_cutoff)], start=1
    ):
        namespace_existed, counts, audit = load.load_into_warehouse(batch, table)
        load_stats.append((number, namespace_existed, *counts[:3], *audit))
    schema = """load_number INT, namespace_existed BOOLEAN, table_existed BOOLEAN,
        rows_before BIGINT, rows_written BIGINT, total_rows BIGINT,
        earliest_forecast STRING, latest_forecast STRING, unique_cities BIGINT"""
    return create_local_df(spark, load_stats, schema)


# Quarantine


def validate_and_quarantine_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split logged responses into accepted and quarantined; return all validation results."""
    output_path = new_scratch_path(spark, "payloads")
    written = quarantine.quarantine_payloads(
        read_payloads(spark, data_dir), output_path
    )
    return written.select(
        "request_id", "city_query", "fetched_at", "verdict", "entries"
    )


def quarantine_implausible_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the warehouse table into clean and implausible rows; return the implausible ones."""
    output_path = new_scratch_path(spark, "forecasts")
    written = quarantine.quarantine_forecasts(
        read_history(spark, data_dir), output_path
    )
    columns = [
        "city_name",
        "forecast_time",
        "temperature_celsius",
        "pressure",
        "wind_speed",
    ]
    return written.filter("part = 'quarantined'").select(
        "snapshot_name", "pos", *columns, "reasons"
    )


# Warehouse maintenance


def backfill_unloaded_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the warehouse table from the archive; return the new rows."""
    table = _create_table_from(read_history(spark, data_dir))
    new_rows, _ = maintenance.backfill(read_snapshots(spark, data_dir), table)
    return new_rows


def append_with_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add columns to a copy of the warehouse table; return their non-null counts per fetch date."""
    table = _create_table_from(read_history(spark, data_dir))
    maintenance.append_with_schema_evolution(read_snapshots(spark, data_dir), table)
    return maintenance.new_column_coverage(table.read())


def rebuild_fetch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition a copy of the warehouse table by fetch date, then rebuild the archived dates."""
    table = VersionedTable.scratch(spark, partition_by="fetch_date")
    table.append(
        maintenance.with_partition_column(read_history(spark, data_dir), "fetch_date")
    )
    return maintenance.rebuild_dates(read_snapshots(spark, data_dir), table)


def compact_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the warehouse table without duplicates from repeated loads, and read it back."""
    table = VersionedTable.scratch(spark)
    maintenance.compact_history(read_history(spark, data_dir), table)
    return table.read().select(*HISTORY_COLUMNS, "forecast_date", "copies")


def upsert_current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of current forecasts from the history, then upsert the archived snapshots."""
    table = VersionedTable.scratch(spark, partition_by=current.WEEK_COLUMN)
    current.merge_forecasts(read_history(spark, data_dir), table)
    return current.merge_forecasts(flatten(read_snapshots(spark, data_dir)), table)


def forecast_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse's forecast versions as a table, and read it back."""
    table = VersionedTable.scratch(spark)
    table.replace(current.build_forecast_versions(read_history(spark, data_dir)))
    return table.read()


def migrate_history_to_city_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the warehouse table with city IDs and parsed timestamps, and read it back."""
    table = VersionedTable.scratch(spark)
    history = read_history(spark, data_dir)
    migration.migrate_to_city_ids(history, read_snapshots(spark, data_dir), table)
    return table.read()


def retire_delisted_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive delisted cities from copies of four tables; return live and cold row counts."""
    locations = read_locations(spark, data_dir)
    reports = []
    for table_name in retirement.REQUEST_COLUMNS:
        live = VersionedTable.scratch(spark)
        cold = VersionedTable.scratch(spark)
        live.append(read_table(spark, data_dir, table_name))
        reports.append(
            retirement.archive_delisted_cities(table_name, locations, live, cold)
        )
    return reduce(DataFrame.union, reports)
