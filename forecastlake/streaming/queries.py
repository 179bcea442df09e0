"""Streaming queries, each reading one table from a data directory.

Each query stores its checkpoint and output tables in ``folder``. Rerunning with the same folder
processes only new files. If omitted, the query starts over in a new path under the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from forecastlake.session import new_scratch_path
from forecastlake.sources.catalog_table import CatalogTable
from forecastlake.sources.datasets import stream_table
from forecastlake.sources.document_lake import lake_from_table
from forecastlake.streaming import archive, loads, monitors


def incremental_load(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Incrementally load data lake objects into a table with exactly-once semantics."""
    folder = folder or new_scratch_path(spark, "load")
    lake_df = lake_from_table(stream_table(spark, data_dir, "lake_files"))
    target_table = CatalogTable.scratch(spark, "forecasts", folder)
    return loads.load_new_documents(lake_df, target_table, f"{folder}/checkpoint")


def stream_archive_snapshots(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Stream data lake objects into an archive of parsed documents, including unused fields."""
    folder = folder or new_scratch_path(spark, "archive")
    lake_df = lake_from_table(stream_table(spark, data_dir, "lake_files"))
    responses_df = archive.responses_from_documents(lake_df)
    return archive.archive_snapshots(responses_df, folder, f"{folder}/checkpoint")


def stream_ingest_payloads(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Stream the request log directly into forecast rows, deduplicating requests."""
    payloads_df = stream_table(spark, data_dir, "payloads")
    forecasts_df, _ = loads.ingest_payloads(
        payloads_df, folder or new_scratch_path(spark, "ingest")
    )
    return forecasts_df


def stream_current_forecasts(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Stream archived snapshots into a table of current forecasts."""
    snapshots_df = stream_table(spark, data_dir, "snapshots")
    return loads.track_current_forecasts(
        snapshots_df, folder or new_scratch_path(spark, "current")
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Stream the request log and compute failure rates over six-hour sliding windows."""
    payloads_df = stream_table(spark, data_dir, "payloads")
    return monitors.track_fetch_health(
        payloads_df, folder or new_scratch_path(spark, "health")
    )


def stream_audit_by_city(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Stream the forecast history and maintain running audit metrics per city."""
    history_df = stream_table(spark, data_dir, "forecast_history")
    return monitors.track_city_audit(
        history_df, folder or new_scratch_path(spark, "audit")
    )


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Stream archived snapshots and alert on temperature revisions of five degrees or more."""
    snapshots_df = stream_table(spark, data_dir, "snapshots")
    return monitors.track_revision_alerts(
        snapshots_df, folder or new_scratch_path(spark, "alerts")
    )


def stream_failure_recovery(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Stream the request log and match each failed request to its successful retry, if any."""
    payloads_df = stream_table(spark, data_dir, "payloads")
    return monitors.track_failure_recovery(
        payloads_df, folder or new_scratch_path(spark, "recovery")
    )
