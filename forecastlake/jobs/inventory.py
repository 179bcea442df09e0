"""Inventory a lake directory or bucket without reading file contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastlake.functions.times import fetch_date
from forecastlake.sources.document_lake import EmptyLakeError
from forecastlake.sources.folder_lake import FolderLake


def write_listing(spark: SparkSession, path: str, listing_path: str) -> DataFrame:
    """Write one row per file, including empty and hidden files. Raise if there are none."""
    listing = FolderLake.list(spark, path, listing_path).listing
    if listing.isEmpty():
        raise EmptyLakeError
    return listing


def summarize_files_by_day(listing: DataFrame) -> DataFrame:
    """Return file counts, total bytes and the latest file per UTC modification date and ``kind``.

    A file is 'hidden' if its name starts with an underscore or a dot, else a 'snapshot' or 'other'.
    """
    kind = F.expr("""CASE WHEN left(snapshot_name, 1) IN ('_', '.') THEN 'hidden'
        WHEN city_key IS NOT NULL THEN 'snapshot' ELSE 'other' END""")
    summary = listing.groupBy(fetch_date().alias("file_date"), kind.alias("kind")).agg(
        F.count("*").alias("files"),
        F.expr("count_if(size_bytes = 0) AS empty_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.expr("max(struct(fetched_at, snapshot_name)) AS newest"),
    )
    return summary.selectExpr(
        "* EXCEPT (newest)",
        "newest.snapshot_name AS newest_name",
        "newest.fetched_at AS newest_at",
    )
