"""Distributed directory listing for mounted file systems."""

import os
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecastlake.session import create_local_df, materialize

FILE_LISTING_SCHEMA = "name STRING, millis BIGINT, size BIGINT"


def _list_entries(folders_df: DataFrame, root: str, page_size: int) -> DataFrame:
    """List each directory's children as ``name`` (relative to ``root``) and ``is_folder``."""

    def scan_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (name for batch in batches for name in batch["name"].to_pylist()):
            with os.scandir(os.path.join(root, folder).encode()) as entries:
                while page_entries := [*islice(entries, page_size)]:
                    names = (
                        entry.name.decode(errors="replace") for entry in page_entries
                    )
                    paths = [os.path.join(folder, name) for name in names]
                    is_folder = [entry.is_dir() for entry in page_entries]
                    yield pa.record_batch(
                        [paths, is_folder], names=["name", "is_folder"]
                    )

    return materialize(
        folders_df.mapInArrow(scan_folders, "name STRING, is_folder BOOLEAN")
    )


def _add_file_stats(files_df: DataFrame, root: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(FILE_LISTING_SCHEMA))

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name in batch["name"].to_pylist():
                with suppress(FileNotFoundError):
                    file_stat = os.stat(os.path.join(root, name).encode())
                    mtime_millis = file_stat.st_mtime_ns // 10**6
                    rows.append(
                        {
                            "name": name,
                            "millis": mtime_millis,
                            "size": file_stat.st_size,
                        }
                    )
            yield pa.RecordBatch.from_pylist(rows, schema)

    return files_df.repartition("name").mapInArrow(stat_files, FILE_LISTING_SCHEMA)


def list_mounted_files(spark: SparkSession, root: str, page_size: int) -> DataFrame:
    """Return `Folder.files` as a DataFrame, for a directory mounted at ``root`` on the executors.

    A directory can only be listed sequentially, so one task reads it in pages of ``page_size``.
    Modification times and sizes need a stat call per file, so those calls are distributed across
    tasks. Symlinks are followed; broken links and files deleted during the listing are skipped.
    """
    entries_df = level_df = _list_entries(
        create_local_df(spark, [("",)], "name STRING"), root, page_size
    )
    while not (folders_df := level_df.where("is_folder")).isEmpty():
        level_df = _list_entries(
            folders_df.repartition(spark.sparkContext.defaultParallelism),
            root,
            page_size,
        )
        entries_df = entries_df.union(level_df)
    return _add_file_stats(entries_df.where("NOT is_folder").select("name"), root)
