"""Tests for versioned tables, catalog tables and the shared folder."""

import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forecastlake.session import (
    CHECKPOINT_SETTING,
    create_local_df,
    materialize,
    get_shared_folder,
)
from forecastlake.sources.catalog_table import CatalogTable
from forecastlake.sources.files import Folder
from forecastlake.sources.versioned_table import VersionedTable

MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)


def rows(spark, *values):
    return create_local_df(spark, values, "number INT, day DATE")


def numbers(df) -> list[int]:
    return sorted(row.number for row in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), partition_by="day")
    versioned_table.append(
        rows(spark, (1, MONDAY), (2, TUESDAY), (3, None)), batch_id=0
    )
    return versioned_table


def test_replace_partitions_does_not_affect_other_partitions_or_existing_readers(
    spark, table
):
    before_df = table.read()
    monday_files = table.read([MONDAY]).inputFiles()
    table.replace_partitions(rows(spark, (4, TUESDAY)), [TUESDAY, None])

    assert (numbers(table.read()), numbers(table.read_last_write())) == ([1, 4], [4])
    assert numbers(before_df) == [1, 2, 3]
    assert table.read([MONDAY]).inputFiles() == monday_files
    obsolete_partitions = [Path(folder).name for folder in table.obsolete_folders()]
    assert obsolete_partitions == ["day=2024-04-02", "day=__HIVE_DEFAULT_PARTITION__"]


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "number", F.expr("int(raise_error('stopped'))")
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(failing_df)
    assert numbers(table.read()) == [1, 2, 3]


def test_failed_check_leaves_table_unchanged(spark, table):
    def reject_write(written_df):
        raise ValueError(numbers(written_df))

    with pytest.raises(ValueError, match="9"):
        table.replace(rows(spark, (9, MONDAY)), check=reject_write)
    assert numbers(table.read()) == [1, 2, 3]


def test_replayed_batch_is_skipped(spark, table):
    for batch_id in (0, 1, 1):
        table.append(rows(spark, (10 + batch_id, MONDAY)), batch_id)
    assert numbers(VersionedTable(spark, table.path).read()) == [1, 2, 3, 11]


def test_compaction_merges_files_and_preserves_last_batch_id(spark, table):
    table.append(rows(spark, (4, MONDAY)), batch_id=1)
    table.compact()
    table.append(rows(spark, (4, MONDAY)), batch_id=1)
    assert (
        numbers(table.read()) == [1, 2, 3, 4]
        and len(table.read([MONDAY]).inputFiles()) == 1
    )


def test_stale_batch_id_after_checkpoint_loss_is_rejected(spark, table):
    table.append(rows(spark, (4, MONDAY)), batch_id=1)
    with pytest.raises(ValueError, match="checkpoint"):
        table.append(rows(spark, (5, MONDAY)), batch_id=0)


def test_relative_path_resolves_against_working_directory(spark, tmp_path):
    CatalogTable.scratch(spark, "numbers", os.path.relpath(tmp_path)).append(
        rows(spark, (1, None))
    )
    assert numbers(spark.read.parquet(str(tmp_path / "numbers"))) == [1]


def test_published_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("version", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("version", "second")
    assert folder.read_text("version") == "first"


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_catalog_table_evolves_schema_without_rewrite_and_reattaches(
    spark, tmp_path, file_format
):
    table = CatalogTable(
        spark, f"first_{file_format}", "numbers", str(tmp_path), file_format
    )
    assert (table.exists(), table.row_count()) == (False, 0)
    table.append(create_local_df(spark, [(1, "old")], "number INT, note STRING"))
    old_files = set(table.read().inputFiles())
    table.append(create_local_df(spark, [(0.5, 2)], "share DOUBLE, number INT"))

    assert old_files < set(table.read().inputFiles())
    reopened = CatalogTable(
        spark, f"next_{file_format}", "numbers", str(tmp_path), file_format
    )
    for catalog_table in (table, reopened.attach()):
        stored_rows = catalog_table.read().select("number", "note", "share").collect()
        assert sorted(stored_rows) == [(1, "old", None), (2, None, 0.5)]


def test_materialize_writes_to_configured_checkpoint_directory(spark):
    materialized_df = materialize(rows(spark, (1, MONDAY)))
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_shared_folder_has_no_local_fallback_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
