"""Streaming jobs that load the raw lake into the two tables used by reports and models.

Both jobs are stateless and shuffle-free, and process only the files added since their last run.
Both tables are partitioned by fetch date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastlake.functions.times import fetch_date
from forecastlake.operators.entries import flatten
from forecastlake.operators.payloads import decode_documents, classify_corrupt_body
from forecastlake.schemas import FULL_DOCUMENT_TYPE
from forecastlake.sources.datasets import read_table, stream_table, table_path
from forecastlake.sources.files import Folder
from forecastlake.streaming.batches import UntrackedTableError, has_started


def responses_from_documents(lake: DataFrame) -> DataFrame:
    """Prepare all lake objects for archiving. Unparseable names get an empty ``city_query``."""
    return lake.withColumn("city_query", F.coalesce("city_key", F.lit("")))


def responses_from_envelopes(envelopes: DataFrame) -> DataFrame:
    """Prepare envelopes for archiving.

    Requests in the same second can share a snapshot name, so append the request id to make it unique.
    """
    return envelopes.withColumn(
        "snapshot_name", F.concat_ws("#", "snapshot_name", "request_id")
    )


def _append_new(
    df: DataFrame, data_dir: str, table_name: str, checkpoint: str
) -> DataFrame:
    spark = df.sparkSession
    path = table_path(data_dir, table_name)
    if not has_started(spark, checkpoint) and Folder(spark, path).holds_data():
        raise UntrackedTableError(path)
    writer = df.withColumn("fetch_date", fetch_date()).writeStream.partitionBy(
        "fetch_date"
    )
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    writer.start(path, "parquet").awaitTermination()
    return read_table(spark, data_dir, table_name)


def archive_snapshots(
    responses: DataFrame, data_dir: str, checkpoint: str
) -> DataFrame:
    """Decode streamed responses with the full schema, append to ``snapshots`` and return the table.

    Corrupt documents are recorded in the same write, with a ``fault`` instead of their content, so
    every object appears in either ``read_snapshots`` or ``read_rejected_objects``.
    """
    fault = F.when(F.col("corrupt"), classify_corrupt_body()).alias("fault")
    decoded = decode_documents(responses, FULL_DOCUMENT_TYPE)
    snapshots = decoded.select(
        "snapshot_name", "city_query", "fetched_at", "city", "list", fault
    )
    return _append_new(snapshots, data_dir, "snapshots", checkpoint)


def extend_history(spark: SparkSession, data_dir: str, checkpoint: str) -> DataFrame:
    """Flatten new snapshots, append them to ``forecast_history`` and return the table."""
    forecasts = flatten(stream_table(spark, data_dir, "snapshots"), first_per_time=True)
    return _append_new(forecasts, data_dir, "forecast_history", checkpoint)
