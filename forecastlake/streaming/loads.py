"""Streaming jobs that incrementally load forecasts from new documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.times import forecast_week
from forecastlake.operators.entries import flatten
from forecastlake.operators.evaluation import distinct_dates
from forecastlake.operators.history import keyed_forecasts
from forecastlake.operators.payloads import decode_documents, validate_payloads
from forecastlake.operators.ranking import recency
from forecastlake.schemas import (
    FORECAST_COLUMNS,
    FORECAST_KEY,
    FORECAST_VALUES,
    LINEAGE_COLUMNS,
    WEEK_COLUMN,
)
from forecastlake.session import materialize
from forecastlake.sources.catalog_table import CatalogTable
from forecastlake.sources.versioned_table import VersionedTable
from forecastlake.streaming.batches import (
    UntrackedTableError,
    has_started,
    run_batches,
    process_new_requests,
)


def load_new_documents(
    lake: DataFrame, table: CatalogTable, checkpoint: str
) -> DataFrame:
    """Append forecasts from lake objects not loaded by an earlier run, and return the table.

    The stream is stateless and shuffle-free. Spark's file sink records which files each batch
    wrote, so replays create no duplicates. Only this checkpoint's stream may write to the table.
    """
    forecasts = flatten(
        decode_documents(lake), origin=["snapshot_name"], first_per_time=True
    )
    forecasts = forecasts.select("snapshot_name", *FORECAST_COLUMNS)
    table.create_if_missing(forecasts.schema)
    if not has_started(table.spark, checkpoint) and not table.read().isEmpty():
        raise UntrackedTableError(table.full_name)
    writer = forecasts.writeStream.format(table.format).option(
        "checkpointLocation", checkpoint
    )
    writer.trigger(availableNow=True).toTable(table.full_name).awaitTermination()
    table.spark.catalog.refreshTable(table.full_name)
    return table.read()


def ingest_payloads(payloads: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Flatten valid streamed responses into forecasts and quarantine the rest with their verdict.

    Returns the ``forecasts`` and ``quarantine`` tables under ``folder``.
    """
    forecasts = VersionedTable(payloads.sparkSession, f"{folder}/forecasts")
    quarantine = VersionedTable(payloads.sparkSession, f"{folder}/quarantine")
    is_valid = F.expr("outcome IN ('ok', 'no_entries')")
    validated = validate_payloads(payloads).withColumnRenamed("verdict", "outcome")

    def write_batch(requests: DataFrame, batch_id: int | None) -> None:
        lineage_cols = ["request_id", "fetched_at"]
        flattened = flatten(
            requests.filter(is_valid), lineage_cols, first_per_time=True
        )
        forecasts.append(flattened.select(*lineage_cols, *FORECAST_COLUMNS), batch_id)
        rejected = requests.filter(~is_valid).selectExpr(
            *payloads.columns, "outcome AS verdict"
        )
        quarantine.append(rejected, batch_id)

    process_new_requests(
        validated.withColumn("body", F.when(~is_valid, F.col("body"))),
        folder,
        write_batch,
    )
    return forecasts.read(), quarantine.read()


def _get_latest_with_count(df: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*FORECAST_VALUES, *LINEAGE_COLUMNS), recency())
    return (
        df.groupBy(*FORECAST_KEY)
        .agg(latest.alias("newest"), F.sum("snapshots_seen").alias("snapshots_seen"))
        .select(
            *FORECAST_KEY,
            "newest.*",
            "snapshots_seen",
            forecast_week().alias(WEEK_COLUMN),
        )
    )


def track_current_forecasts(snapshots: DataFrame, folder: str) -> DataFrame:
    """Upsert the latest forecast and snapshot count per city and time, and return the table.

    The table is the only state: each batch is merged into the affected week partitions, so
    snapshots can arrive arbitrarily late.
    """
    table = VersionedTable(
        snapshots.sparkSession, f"{folder}/current", partition_by=WEEK_COLUMN
    )
    forecasts = keyed_forecasts(flatten(snapshots, first_per_time=True))

    def upsert_batch(batch: DataFrame, batch_id: int | None) -> None:
        updates = _get_latest_with_count(batch.withColumn("snapshots_seen", F.lit(1)))
        if table.exists():
            updates = materialize(updates)
            weeks = distinct_dates(updates, WEEK_COLUMN)
            merged = _get_latest_with_count(updates.unionByName(table.read(weeks)))
            table.replace_partitions(merged, weeks, batch_id)
        else:
            table.append(updates.hint("rebalance", WEEK_COLUMN), batch_id)

    run_batches(forecasts, folder, upsert_batch)
    return table.read().drop("pos", WEEK_COLUMN)
