"""Document lake backed by a directory or bucket, with a complete file listing.

Spark's built-in listing skips empty and hidden files and keeps all other entries in memory.
This module instead writes the file system listing to a table, page by page, and opens only the
files selected from that table.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastlake.functions.naming import city_from_snapshot_name
from forecastlake.functions.times import micros_to_timestamp
from forecastlake.session import create_local_df, materialize, new_scratch_path
from forecastlake.sources.files import Folder
from forecastlake.sources.mounted import FILE_LISTING_SCHEMA, list_mounted_files

FILES_PER_PAGE = 100_000
_BODIES_PER_PAGE = 1_000

_LISTING_SCHEMA = (
    "snapshot_name STRING, fetched_at TIMESTAMP_NTZ, size_bytes BIGINT, city_key STRING"
)
_OBJECT_SCHEMA = f"{_LISTING_SCHEMA}, body STRING"
# Paths that Spark skips or cannot open: hidden files, in-progress copies and names with a colon.
_SPARK_UNREADABLE_PATTERN = r"(\A|/)(\.|_[^/=]*(/|\z))|\._COPYING_(/|\z)|:"


def _paginate(items: Iterable, page_size: int) -> Iterator[list]:
    items = iter(items)
    return iter(lambda: list(islice(items, page_size)), [])


def _list_files(spark: SparkSession, folder: Folder, page: int) -> Iterator[DataFrame]:
    """Yield one or more listing batches. Buckets are listed on the driver; tasks have no client."""
    if folder.is_mounted and folder.is_folder():
        yield list_mounted_files(spark, folder.local_path, page)
        return
    pages = _paginate(folder.files(), page)
    for rows in chain([next(pages, [])], pages):
        yield create_local_df(spark, rows, FILE_LISTING_SCHEMA).coalesce(1)


def _is_spark_readable() -> Column:
    return ~F.col("snapshot_name").rlike(_SPARK_UNREADABLE_PATTERN) & (
        F.col("size_bytes") > 0
    )


def _select_file_metadata(
    files_df: DataFrame,
    name: Column,
    mtime_micros: Column,
    size_col: str,
    *extra_cols: Column,
) -> DataFrame:
    return files_df.select(
        name.alias("snapshot_name"),
        micros_to_timestamp(mtime_micros).alias("fetched_at"),
        F.col(size_col).alias("size_bytes"),
        city_from_snapshot_name(name).alias("city_key"),
        *extra_cols,
    )


@dataclass(frozen=True)
class FolderLake:
    """The files under ``address`` at listing time. Object names are paths relative to it."""

    address: str
    listing: DataFrame

    @classmethod
    def list(
        cls,
        spark: SparkSession,
        path: str,
        listing_path: str = "",
        page: int = FILES_PER_PAGE,
    ) -> "FolderLake":
        """Write the full listing to a new table at ``listing_path`` without opening any files."""
        folder = Folder(spark, path)
        listing_path = listing_path or new_scratch_path(spark, "listing")
        mode = "errorifexists"
        for files_df in _list_files(spark, folder, page):
            metadata_df = _select_file_metadata(
                files_df, F.col("name"), F.col("millis") * 1000, "size"
            )
            metadata_df.write.parquet(listing_path, mode=mode)
            mode = "append"
        return cls(
            folder.address, spark.read.schema(_LISTING_SCHEMA).parquet(listing_path)
        )

    def open(self, selected_df: DataFrame) -> DataFrame:
        """Add ``body`` to the selected listing rows, opening only those files."""
        spark = selected_df.sparkSession
        selected_df = materialize(selected_df)
        names = (
            selected_df.filter(_is_spark_readable())
            .select("snapshot_name")
            .toLocalIterator()
        )
        paths = (self._pattern(name) for (name,) in names)
        pages = (self._scan(page) for page in _paginate(paths, FILES_PER_PAGE))
        return _materialize_pages(spark, pages).union(self._others(selected_df))

    def open_one(self, name: str) -> DataFrame:
        """Read a single object by name, including its ``body``."""
        return self.open(self.listing.filter(F.col("snapshot_name") == name))

    def open_all(self) -> DataFrame:
        """Read all objects. Spark-readable files are opened only if the ``body`` column is used."""
        scanned_df = self._scan([self._pattern("")]).filter(_is_spark_readable())
        return scanned_df.union(self._others(self.listing))

    def _pattern(self, name: str) -> str:
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", f"{self.address}/{name}")

    def _scan(self, patterns: Iterable[str]) -> DataFrame:
        reader = self.listing.sparkSession.read.format("binaryFile")
        files_df = reader.load([*patterns], recursiveFileLookup=True)
        path = F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
        name = F.substr(path, F.lit(len(self.address.rstrip("/")) + 2))
        mtime_micros = F.unix_micros("modificationTime")
        body = F.expr("string(content) AS body")
        return _select_file_metadata(files_df, name, mtime_micros, "length", body)

    def _others(self, selected_df: DataFrame) -> DataFrame:
        """Read the few Spark-unreadable files on the driver. Empty files get an empty ``body``."""
        spark = selected_df.sparkSession
        unreadable_df = selected_df.filter(~_is_spark_readable())
        folder = Folder(spark, self.address)
        non_empty_df = unreadable_df.filter("size_bytes > 0")
        rows = (
            (*row, folder.read_text(row.snapshot_name))
            for row in non_empty_df.toLocalIterator()
        )
        pages = (
            create_local_df(spark, page, _OBJECT_SCHEMA)
            for page in _paginate(rows, _BODIES_PER_PAGE)
        )
        return _materialize_pages(spark, pages).union(
            unreadable_df.filter("size_bytes = 0").selectExpr("*", "''")
        )


def _materialize_pages(spark: SparkSession, pages: Iterable[DataFrame]) -> DataFrame:
    """Materialize pages of objects sequentially, so that only one page is planned at a time."""
    path = new_scratch_path(spark, "objects")
    for page in pages:
        page.write.parquet(path, mode="append")
    if not Folder(spark, path).exists():
        return create_local_df(spark, [], _OBJECT_SCHEMA)
    return spark.read.schema(_OBJECT_SCHEMA).parquet(path)
