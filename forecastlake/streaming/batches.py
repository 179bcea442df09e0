"""Helpers for running a stream in micro-batches, with its checkpoint stored next to its tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecastlake.functions.times import fetch_date
from forecastlake.operators.evaluation import distinct_dates
from forecastlake.operators.payloads import deduplicate_requests
from forecastlake.operators.skew import lookup_join
from forecastlake.session import create_empty_df, materialize
from forecastlake.sources.files import Folder
from forecastlake.sources.versioned_table import VersionedTable

BatchHandler = Callable[[DataFrame, int | None], None]


class UntrackedTableError(ValueError):
    """Raised when a stream's target table contains rows that its checkpoint does not track."""

    def __init__(self, table: str) -> None:
        super().__init__(
            f"{table} holds rows from another job, or its checkpoint was lost"
        )


def has_started(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether a stream has ever started a batch with this checkpoint.

    A new checkpoint requires an empty target table. Otherwise Spark's file sink would hide rows
    from other writers, and silently skip as many batches as an earlier checkpoint wrote.
    """
    return Folder(spark, f"{checkpoint}/offsets").holds_data()


def run_batches(
    stream: DataFrame, folder: str, handler: BatchHandler, output_mode: str = "append"
) -> None:
    """Call ``handler`` with each new micro-batch and its id, then stop.

    An interrupted batch is replayed with the same id and rows. If no data has ever arrived,
    ``handler`` is called with an empty DataFrame and no id, so that it still creates its tables.
    """
    checkpoint = f"{folder}/checkpoint"
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    writer.foreachBatch(handler).trigger(availableNow=True).start().awaitTermination()
    if not Folder(stream.sparkSession, f"{checkpoint}/commits").holds_data():
        handler(create_empty_df(stream.sparkSession, stream.schema), None)


def get_request_ledger(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of requests already processed by the stream in ``folder``."""
    return VersionedTable(spark, f"{folder}/requests", partition_by="fetch_date")


def process_new_requests(
    requests: DataFrame, folder: str, handler: BatchHandler
) -> None:
    """Like `run_batches`, but deduplicate by ``request_id``, however late a duplicate arrives.

    Spark's built-in deduplication needs either a watermark, which drops late rows, or unbounded
    state. Instead, ids are recorded with their ``outcome`` in a ledger partitioned by fetch date.
    Duplicates share a fetch date, so each batch reads only the partitions for its own dates.
    """
    ledger = get_request_ledger(requests.sparkSession, folder)

    def process_batch(batch: DataFrame, batch_id: int | None) -> None:
        if ledger.has_batch(batch_id):
            return
        new_requests = materialize(
            deduplicate_requests(batch).withColumn("fetch_date", fetch_date())
        )
        if ledger.exists():
            processed = ledger.read(distinct_dates(new_requests, "fetch_date"))
            duplicate_ids = new_requests.select("request_id").join(
                processed, "request_id", "left_semi"
            )
            new_requests = lookup_join(
                new_requests, duplicate_ids, ["request_id"], "left_anti"
            )
        handler(new_requests, batch_id)
        entries = new_requests.select(
            "request_id", "city_query", "fetched_at", "outcome", "fetch_date"
        )
        ledger.append(entries.hint("rebalance", "fetch_date"), batch_id)

    run_batches(requests, folder, process_batch)
