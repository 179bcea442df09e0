"""Readers for the five input tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from forecastlake.schemas import TABLE_SCHEMAS
from forecastlake.sources.files import Folder

BATCH_BYTES_SETTING = "spark.forecastlake.bytesPerBatch"
FILE_AGE_SETTING = "spark.forecastlake.maxFileAge"
SINCE_SETTING = "spark.forecastlake.fetchedSince"
SPLIT_BYTES_SETTING = "spark.forecastlake.archiveSplitBytes"
UNTIL_SETTING = "spark.forecastlake.fetchedUntil"

_ARCHIVE_TABLES = ("snapshots", "forecast_history")

# Splitting a row group requires a shuffle, so row groups of up to this many splits are left intact.
_MAX_SPLITS_PER_TASK = 4
# Runs of consecutive rows are hash-partitioned, so each task needs many for a balanced load.
_RUNS_PER_TASK = 64


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path under ``data_dir`` of a table in `TABLE_SCHEMAS`."""
    return f"{data_dir}/{table_name}.parquet"


def _get_storage_schema(table_name: str) -> str:
    """Return the on-disk schema. ``snapshots`` has an extra ``fault`` column for decode errors."""
    return (
        f"{TABLE_SCHEMAS[table_name]}, fault STRING"
        if table_name == "snapshots"
        else TABLE_SCHEMAS[table_name]
    )


def _to_declared_schema(df: DataFrame, table_name: str) -> DataFrame:
    valid_df = df.filter("fault IS NULL") if table_name == "snapshots" else df
    return (
        valid_df.drop("fault", "fetch_date")
        if table_name in _ARCHIVE_TABLES
        else valid_df
    )


def _filter_fetch_period(df: DataFrame) -> DataFrame:
    """Filter to the configured fetch date range, pruning partitions of date-partitioned tables."""
    date_expr = "fetch_date" if "fetch_date" in df.columns else "date(fetched_at)"
    for setting, comparison in ((SINCE_SETTING, ">="), (UNTIL_SETTING, "<=")):
        if bound := df.sparkSession.conf.get(setting, None):
            df = df.filter(
                f"{date_expr} {comparison} DATE '{date.fromisoformat(bound)}'"
            )
    return df


def _repartition_large_row_groups(df: DataFrame, split_bytes: int) -> DataFrame:
    """Repartition large files to about ``split_bytes`` per task if any row group is oversized.

    A row group is always read by a single task and may contain tens of millions of rows. Runs of
    consecutive rows are hash-partitioned by file position, which preserves locality, avoids skew
    from hot keys or duplicate rows, and is deterministic across task retries.
    """
    max_task_bytes = _MAX_SPLITS_PER_TASK * split_bytes
    is_large = F.col("_metadata.file_size") > max_task_bytes
    large_files_df = df.filter(is_large)
    if large_files_df.isEmpty():
        return df
    largest_split_bytes, total_bytes, total_rows = (
        large_files_df.groupBy(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_block_start"
        )
        .count()
        .groupBy("file_path", "file_size")
        .agg(F.max("count").alias("most_rows"), F.sum("count").alias("rows"))
        .selectExpr("max(most_rows / rows * file_size)", "sum(file_size)", "sum(rows)")
        .first()
    )
    if largest_split_bytes <= max_task_bytes:
        return df
    num_partitions = total_bytes // split_bytes + 1
    run_index = F.expr(
        f"_metadata.row_index div {total_rows // (num_partitions * _RUNS_PER_TASK) + 1}"
    )
    keyed_df = large_files_df.withColumn(
        "_run", F.xxhash64("_metadata.file_path", run_index)
    )
    return df.filter(~is_large).union(
        keyed_df.repartition(num_partitions, "_run").drop("_run")
    )


def _read_in_small_splits(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Read the configured date range from Parquet, at about `SPLIT_BYTES_SETTING` bytes per task.

    Forecasts are roughly 40x larger in memory than on disk, and each task sorts its whole input to
    select the latest rows or write date partitions. Spark takes the split size from the session
    that opened the files, so a cloned session is used to leave the caller's config unchanged.
    """
    read_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    base_conf = spark._jsparkSession.sessionState().conf()
    base_split_bytes = base_conf.filesMaxPartitionBytes()
    split_bytes = min(
        base_split_bytes, int(spark.conf.get(SPLIT_BYTES_SETTING, str(4 * 2**20)))
    )
    # Scale the file open cost proportionally so that many small files still pack into one task.
    open_cost = base_conf.filesOpenCostInBytes() * split_bytes // base_split_bytes
    read_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    read_session.conf.set("spark.sql.files.openCostInBytes", open_cost)

    view_name = f"forecastlake_{uuid.uuid4().hex}"
    df = _filter_fetch_period(read_session.read.schema(schema).parquet(path))
    _repartition_large_row_groups(df, split_bytes).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _read_stored(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    schema = _get_storage_schema(table_name)
    path = table_path(data_dir, table_name)
    if table_name in _ARCHIVE_TABLES:
        return _read_in_small_splits(spark, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema from `TABLE_SCHEMAS`."""
    return _to_declared_schema(_read_stored(spark, data_dir, table_name), table_name)


def read_rejected_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake objects that could not be archived as snapshots, with the rejection reason."""
    rejected_df = _read_stored(spark, data_dir, "snapshots").filter("fault IS NOT NULL")
    return rejected_df.select("snapshot_name", "fetched_at", "fault")


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cities to request forecasts for."""
    return read_table(spark, data_dir, "locations")


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of requests and responses."""
    return read_table(spark, data_dir, "payloads")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of decoded documents."""
    return read_table(spark, data_dir, "snapshots")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the append-only warehouse table of flattened forecast rows."""
    return read_table(spark, data_dir, "forecast_history")


def create_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a stream reader that processes all new files in size-limited micro-batches.

    Spark ignores files more than `FILE_AGE_SETTING` older than the latest file, and tracks the
    names of all the rest. The default here is long enough that no files are ignored.
    """
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(256 * 2**30))
    reader = spark.readStream.schema(schema)
    max_file_age = spark.conf.get(FILE_AGE_SETTING, "36500d")
    return reader.options(maxFileAge=max_file_age, maxBytesPerTrigger=batch_bytes)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table in `TABLE_SCHEMAS` as a file stream. The table does not have to exist yet.

    Raises if ``data_dir`` is missing, so that a mistyped path is not mistaken for an idle source.
    """
    if not Folder(spark, data_dir).exists():
        raise FileNotFoundError(f"no data folder at {data_dir}")
    path = table_path(data_dir, table_name)
    if not Folder(spark, path).is_folder():
        # The file stream source only accepts a single file or a missing path as a glob pattern.
        path = f"{data_dir}/{{{table_name}.parquet}}"
    return _to_declared_schema(
        create_stream_reader(spark, _get_storage_schema(table_name)).parquet(path),
        table_name,
    )
