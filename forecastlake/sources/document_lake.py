"""Raw data lake with one JSON document per object, usually pretty-printed over multiple lines.

A lake is a DataFrame with one row per object: ``snapshot_name``, ``fetched_at`` (when the object
was stored), ``size_bytes``, ``city_key`` (parsed from the name; null for non-snapshot objects) and
``body``. It is read from a directory of files or a table of objects, in batch or streaming mode.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastlake.functions.naming import city_from_snapshot_name
from forecastlake.functions.times import micros_to_timestamp
from forecastlake.operators.ranking import latest_snapshot
from forecastlake.operators.skew import lookup_join
from forecastlake.sources.datasets import create_stream_reader, read_table

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"


class EmptyLakeError(FileNotFoundError):
    """Raised when a job requires input but the lake is empty."""

    def __init__(self) -> None:
        super().__init__("the lake holds no object")


class DocumentLake(Protocol):
    """Interface for reading objects selected from a ``listing``. See `TableLake`, `FolderLake`."""

    listing: DataFrame

    def open(self, selected_df: DataFrame) -> DataFrame:
        """Read the objects for the selected listing rows, including their ``body``."""

    def open_one(self, name: str) -> DataFrame:
        """Read a single object by name, including its ``body``."""


@dataclass(frozen=True)
class TableLake:
    """A `DocumentLake` backed by a table of object metadata and content."""

    objects: DataFrame

    @property
    def listing(self) -> DataFrame:
        return self.objects.drop("body")

    def open(self, selected_df: DataFrame) -> DataFrame:
        names_df = selected_df.select("snapshot_name")
        return lookup_join(self.objects, names_df, ["snapshot_name"], "left_semi")

    def open_one(self, name: str) -> DataFrame:
        return self.objects.filter(F.col("snapshot_name") == name)


def lake_from_table(lake_files_df: DataFrame) -> DataFrame:
    """Convert a table of ``object_name``, ``created_at`` and ``content`` to the lake schema."""
    return lake_files_df.selectExpr(
        "object_name AS snapshot_name",
        "created_at AS fetched_at",
        "bigint(octet_length(content)) AS size_bytes",
        "content AS body",
    ).withColumn("city_key", city_from_snapshot_name("snapshot_name"))


def read_lake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake from the ``lake_files`` table in ``data_dir``."""
    return lake_from_table(read_table(spark, data_dir, "lake_files"))


def stream_lake_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream lake objects from a directory or bucket as files arrive.

    Spark's file source skips empty files and those whose name starts with a dot or an underscore.
    """
    files_df = create_stream_reader(spark, _FILE_SCHEMA).format("binaryFile").load(path)
    return files_df.select(
        F.expr(_FILE_NAME).alias("snapshot_name"),
        micros_to_timestamp(F.unix_micros("modificationTime")).alias("fetched_at"),
        F.expr("length AS size_bytes"),
        F.expr("string(content) AS body"),
    ).withColumn("city_key", city_from_snapshot_name("snapshot_name"))


def read_documents(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read full JSON documents for ad hoc exploration, inferring the schema if none is given.

    Not used by load jobs: inferred schemas drift with the data, and corrupt files still yield rows.
    """
    documents_df = spark.read.json(path, schema=schema, multiLine=True)
    return documents_df.withColumn("snapshot_name", F.expr(_FILE_NAME))


def newest_name(lake_df: DataFrame) -> str:
    """Return the name of the most recently stored object of any kind, without reading content."""
    latest_rows = latest_snapshot(
        lake_df.select("snapshot_name", "fetched_at")
    ).collect()
    if not latest_rows:
        raise EmptyLakeError
    return latest_rows[0].snapshot_name
