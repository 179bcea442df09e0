"""CLI command handlers. Their docstrings are used as the help text."""

import os
from argparse import Namespace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from forecastlake.jobs import current, landing, maintenance, migration, retirement
from forecastlake.jobs import extract as extract_job
from forecastlake.jobs.counting import StoredTable
from forecastlake.jobs.daily import run_day
from forecastlake.jobs.inventory import summarize_files_by_day, write_listing
from forecastlake.jobs.load import load_latest, load_latest_envelopes
from forecastlake.jobs.quarantine import quarantine_forecasts, quarantine_payloads
from forecastlake.operators import quality
from forecastlake.operators.entries import flatten
from forecastlake.registry import get_all_queries
from forecastlake.schemas import WEEK_COLUMN
from forecastlake.session import create_local_df
from forecastlake.sources import document_lake
from forecastlake.sources.catalog_table import CatalogTable
from forecastlake.sources.connector_table import ConnectorTable
from forecastlake.sources.datasets import (
    read_history,
    read_locations,
    read_payloads,
    read_snapshots,
    read_rejected_objects,
)
from forecastlake.sources.envelope_lake import EnvelopeLake
from forecastlake.sources.folder_lake import FolderLake
from forecastlake.sources.service import API_KEY_VARIABLE, HttpService
from forecastlake.sources.versioned_table import VersionedTable
from forecastlake.sources.warehouse import (
    DuckDbWarehouse,
    JdbcWarehouse,
    WarehouseTable,
)
from forecastlake.streaming import archive as archiving
from forecastlake.streaming.loads import load_new_documents


def _attach_catalog_table(spark: SparkSession, options: Namespace) -> CatalogTable:
    namespace, _, name = options.table.rpartition(".")
    table = CatalogTable(
        spark,
        namespace or "default",
        name,
        options.warehouse,
        options.format,
        dict(options.option),
    )
    return table.attach()


def _open_external_table(
    spark: SparkSession, connector: str, settings: dict[str, str]
) -> StoredTable:
    namespace, _, name = settings.get("dbtable", "").rpartition(".")
    if connector == "jdbc":
        return WarehouseTable(JdbcWarehouse(spark, settings), namespace, name)
    if connector == "duckdb":
        return WarehouseTable(DuckDbWarehouse(settings["path"]), namespace, name)
    return ConnectorTable(spark, connector, settings)


def _resolve_target_table(
    spark: SparkSession, options: Namespace
) -> StoredTable | None:
    if options.connector:
        return _open_external_table(spark, options.connector, dict(options.option))
    return _attach_catalog_table(spark, options) if options.table else None


def _open_history_table(spark: SparkSession, options: Namespace) -> VersionedTable:
    return VersionedTable(spark, options.folder, partition_by="fetch_date")


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def extract(spark: SparkSession, options: Namespace) -> None:
    """Fetch each city's forecast and write the valid responses to the lake.

    The API key is read from the environment variable FORECAST_API_KEY.
    """
    if options.city:
        locations = create_local_df(
            spark, [(city,) for city in options.city], "city_query STRING"
        )
    else:
        locations = spark.read.parquet(options.locations)
    service = HttpService(
        options.endpoint,
        concurrency=options.concurrency,
        requests_per_minute=options.requests_per_minute,
        attempts=options.attempts,
    )
    lake = EnvelopeLake(spark, options.lake)
    api_key = os.environ.get(API_KEY_VARIABLE)
    if options.missing_only:
        locations = extract_job.find_pending_locations(
            locations, lake, datetime.now(timezone.utc).date()
        )
    requests = extract_job.extract(
        locations, lake, service, api_key, options.request_log
    )
    requests.groupBy("outcome", "status").count().orderBy("outcome", "status").show()
    if options.max_failed is not None:
        extract_job.check_failure_rate(requests, options.max_failed)


def load(spark: SparkSession, options: Namespace) -> None:
    """Flatten, profile, deduplicate and append each city's latest snapshot, then audit the table.

    Without --table or --connector, this is a dry run that only prints the report.
    """
    table = _resolve_target_table(spark, options)
    per_city = not options.newest_only
    if options.layout == "documents":
        print(load_latest(FolderLake.list(spark, options.lake), table, per_city))
    else:
        lake = EnvelopeLake(spark, options.lake)
        print(load_latest_envelopes(lake, table, per_city, options.state))


def daily(spark: SparkSession, options: Namespace) -> None:
    """Run extract, then load. Schedule this command once a day."""
    extract(spark, options)
    lake = EnvelopeLake(spark, options.lake)
    table = _resolve_target_table(spark, options)
    print(load_latest_envelopes(lake, table, state=options.state))


def replay(spark: SparkSession, options: Namespace) -> None:
    """Run the daily job for one day of the request log, without calling the service."""
    lake = EnvelopeLake(spark, options.lake)
    table = _resolve_target_table(spark, options)
    run = run_day(
        options.day, read_payloads(spark, options.data), lake, table, options.state
    )
    print(f"landed: {run.landed}\n{run.load}")


def follow(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load all unprocessed snapshots from the lake, then stop."""
    if options.layout == "documents":
        snapshot_stream = document_lake.stream_lake_folder(spark, options.lake)
    else:
        snapshot_stream = EnvelopeLake(spark, options.lake).stream_snapshots()
    loaded_df = load_new_documents(
        snapshot_stream, _attach_catalog_table(spark, options), options.checkpoint
    )
    quality.audit(loaded_df).show(truncate=False)


def archive(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a data directory's snapshots and forecast_history from the lake.

    Reports and models read these tables. Each response is either ingested exactly once or
    recorded with its rejection reason.
    """
    if options.layout == "documents":
        documents = document_lake.stream_lake_folder(spark, options.lake)
        responses = archiving.responses_from_documents(documents)
    else:
        responses = archiving.responses_from_envelopes(
            EnvelopeLake(spark, options.lake).stream()
        )
    archiving.archive_snapshots(
        responses, options.data, f"{options.checkpoint}/snapshots"
    )
    history = archiving.extend_history(
        spark, options.data, f"{options.checkpoint}/history"
    )
    quality.audit(history).show(truncate=False)
    read_rejected_objects(spark, options.data).groupBy("fault").count().show()


def quarantine(spark: SparkSession, options: Namespace) -> None:
    """Split an input table into accepted rows and quarantined rows with a rejection reason."""
    if options.name == "payloads":
        output_df = quarantine_payloads(
            read_payloads(spark, options.data), options.output
        )
    else:
        output_df = quarantine_forecasts(
            read_history(spark, options.data), options.output
        )
    output_df.groupBy("part").count().show()


def audit(spark: SparkSession, options: Namespace) -> None:
    """Show a table's row count, time range, distinct city count and null count per column."""
    table = _resolve_target_table(spark, options)
    if not table.exists():
        raise FileNotFoundError("the table does not exist")
    print(f"audit: {table.audit()._asdict()}\nnulls: {table.null_counts()}")


def inventory(spark: SparkSession, options: Namespace) -> None:
    """Write the file listing of a directory or bucket to a table and summarize it by day."""
    summary_df = summarize_files_by_day(
        write_listing(spark, options.lake, options.listing)
    )
    _write_or_show(summary_df.orderBy(summary_df.file_date.desc(), "kind"), options)


def schema(spark: SparkSession, options: Namespace) -> None:
    """Show the nested schema that Spark infers from a lake with one document per file."""
    document_lake.read_documents(spark, options.lake).printSchema()


def compact_lake(spark: SparkSession, options: Namespace) -> None:
    """Losslessly compact a document lake into a JSON Lines copy partitioned by fetch date."""
    documents = FolderLake.list(spark, options.documents).open_all()
    skipped_df = landing.compact_lake(
        documents, EnvelopeLake(spark, options.lake), options.left_out
    )
    skipped_df.groupBy("reason").count().show()


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill a history table with archived snapshots that were never loaded into it."""
    table = _open_history_table(spark, options)
    _, counts = maintenance.backfill(read_snapshots(spark, options.data), table)
    print(counts)


def rebuild(spark: SparkSession, options: Namespace) -> None:
    """Recompute and overwrite a history table's partitions for the archived fetch dates."""
    table = _open_history_table(spark, options)
    dates = maintenance.rebuild_dates(read_snapshots(spark, options.data), table)
    dates.filter("rebuilt").orderBy("fetch_date").show()


def upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert archived snapshots into a table with one current forecast per city and time."""
    table = VersionedTable(spark, options.folder, partition_by=WEEK_COLUMN)
    merged_df = current.merge_forecasts(
        flatten(read_snapshots(spark, options.data)), table
    )
    merged_df.groupBy("action").count().show()


def compact_table(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a history table by forecast date, removing duplicates from repeated loads."""
    table = _open_history_table(spark, options)
    maintenance.compact_history(table.read(), table)
    quality.audit(table.read()).show(truncate=False)


def compact_files(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files written to a table by streaming micro-batches."""
    VersionedTable(spark, options.folder).compact()


def migrate(spark: SparkSession, options: Namespace) -> None:
    """Migrate a data directory's history to a new table with city ids and typed timestamps."""
    table = VersionedTable(spark, options.folder)
    history = read_history(spark, options.data)
    migration.migrate_to_city_ids(history, read_snapshots(spark, options.data), table)
    table.read().groupBy("matched_by").count().show()


def retire(spark: SparkSession, options: Namespace) -> None:
    """Move rows for cities that are no longer in the locations table to cold storage."""
    live_table = VersionedTable(spark, options.folder)
    cold_table = VersionedTable(spark, options.cold)
    locations = read_locations(spark, options.data)
    retirement.archive_delisted_cities(
        options.name, locations, live_table, cold_table
    ).groupBy().sum().show()


def obsolete(spark: SparkSession, options: Namespace) -> None:
    """List directories referenced only by earlier table versions. Nothing is deleted."""
    for folder in VersionedTable(spark, options.folder).obsolete_folders():
        print(folder)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming query until all available files are processed, then stop."""
    _write_or_show(
        get_all_queries()[options.name](spark, options.data, options.folder), options
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query on a directory of tables. See `query --help` for the list."""
    _write_or_show(get_all_queries()[options.name](spark, options.data), options)


def backtest(spark: SparkSession, options: Namespace) -> None:
    """Train a model on data finalized before a cutoff date and apply it to fetches since then."""
    _write_or_show(
        get_all_queries()[options.name](spark, options.data, options.cutoff), options
    )
