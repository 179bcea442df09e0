"""Schemas and readers for corpus tables, stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastlake.sources.datasets import table_path

TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `TABLES` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def is_held_out(modulus: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string is divisible by ``modulus``.

    This gives a deterministic holdout split that other tools can reproduce.
    """
    return F.crc32(F.col("doc_id").cast("string")) % modulus == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classifier training labels, excluding the 20% held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out(5))
