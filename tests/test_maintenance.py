"""Tests that table maintenance jobs are idempotent and safe to interrupt."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forecastlake.jobs import maintenance
from forecastlake.jobs.counting import CountMismatchError
from forecastlake.jobs.current import build_forecast_versions, merge_forecasts
from forecastlake.jobs.quarantine import quarantine_forecasts, quarantine_payloads
from forecastlake.operators.history import current_forecasts
from forecastlake.operators.versions import as_of
from forecastlake.schemas import FORECAST_COLUMNS, HISTORY_COLUMNS, WEEK_COLUMN
from forecastlake.sources.datasets import read_history, read_payloads
from forecastlake.sources.versioned_table import VersionedTable
from tests.helpers import (
    NOON,
    assert_same_rows,
    entry,
    make_forecast,
    make_df,
    read_rows,
    collect_rows,
    snapshot,
)

YESTERDAY = NOON - timedelta(1)
LATER = NOON + timedelta(hours=3)


@pytest.fixture
def table(spark):
    """A history table with yesterday's snapshot duplicated and today's first partially loaded."""
    rows = 2 * [make_forecast("old", 0, NOON, fetched_at=YESTERDAY)] + [
        make_forecast("partial", 0, NOON)
    ]
    history_table = VersionedTable.scratch(spark, partition_by="fetch_date")
    history_table.append(
        maintenance.with_partition_column(
            make_df(spark, "forecast_history", rows), "fetch_date"
        )
    )
    return history_table


@pytest.fixture
def archive(spark):
    entries = [entry(NOON), entry(NOON), entry(LATER, rain={"mm": 0.4})]
    return make_df(
        spark, "snapshots", [snapshot("partial", entries), snapshot("missed", entries)]
    )


def collect_row_keys(df) -> list[tuple]:
    return sorted((row.snapshot_name, row.pos) for row in df.collect())


def test_backfill_is_idempotent(archive, table):
    added_df, counts = maintenance.backfill(archive, table)
    assert (collect_row_keys(added_df), counts) == (
        [("missed", 0), ("missed", 2)],
        (True, 3, 2, 5),
    )
    assert maintenance.backfill(archive, table)[1] == (True, 5, 0, 5)


def test_schema_evolution_leaves_new_columns_null_for_existing_rows(archive, table):
    old_files = set(table.read().inputFiles())
    maintenance.append_with_schema_evolution(archive, table)
    assert old_files < set(table.read().inputFiles())
    coverage = (
        maintenance.new_column_coverage(table.read()).orderBy("fetch_date").collect()
    )
    assert coverage == [
        (YESTERDAY.date(), 2, 0, 0, 0, None),
        (NOON.date(), 5, 4, 4, 2, 50.0),
    ]


def test_rebuild_overwrites_only_affected_partitions_and_is_idempotent(archive, table):
    unaffected_files = table.read([YESTERDAY.date()]).inputFiles()
    rebuilt_keys = [(name, pos) for name in ("missed", "partial") for pos in (0, 2)]
    for _ in range(2):
        maintenance.rebuild_dates(archive, table)
        assert collect_row_keys(table.read()) == sorted(rebuilt_keys + 2 * [("old", 0)])
    assert table.read([YESTERDAY.date()]).inputFiles() == unaffected_files
    assert table.read().columns == [*HISTORY_COLUMNS, "fetch_date"]


def test_in_place_compaction_preserves_duplicate_counts_across_runs(archive, table):
    maintenance.compact_history(table.read(), table)
    maintenance.backfill(archive, table)
    maintenance.compact_history(table.read(), table)
    copies_by_key = {
        (row.snapshot_name, row.pos): row.copies for row in table.read().collect()
    }
    assert copies_by_key == {
        ("old", 0): 2,
        ("partial", 0): 1,
        ("missed", 0): 1,
        ("missed", 2): 1,
    }
    (compacted_file,) = table.read().inputFiles()
    assert "/forecast_date=2024-03-30/" in compacted_file


def test_compaction_that_loses_rows_is_not_published(table, monkeypatch):
    monkeypatch.setattr(maintenance, "split_off_reloads", lambda df: (df.limit(1),) * 2)
    with pytest.raises(CountMismatchError):
        maintenance.compact_history(table.read(), table)
    assert (table.row_count(), table.partition_by) == (3, "fetch_date")


def test_merge_is_atomic_and_idempotent(spark):
    def merge_and_collect_actions(df):
        merged = merge_forecasts(df, current_table).orderBy("forecast_time").collect()
        return [
            (row.snapshot_name, row.temperature_celsius, row.action) for row in merged
        ]

    current_table = VersionedTable.scratch(spark, partition_by=WEEK_COLUMN)
    two_weeks_ago = NOON - timedelta(14)
    existing_rows = [
        make_forecast("old", pos, time)
        for pos, time in enumerate([two_weeks_ago, YESTERDAY, NOON])
    ]
    updates = [
        make_forecast("stale", 0, YESTERDAY, 1.0, fetched_at=two_weeks_ago),
        make_forecast("new", 0, NOON, None, fetched_at=LATER),
        make_forecast("new", 1, LATER, 2.0, fetched_at=LATER),
    ]
    updates = make_df(spark, "forecast_history", updates)
    merge_forecasts(make_df(spark, "forecast_history", existing_rows), current_table)
    unaffected_files = current_table.read(["2024-03-11"]).inputFiles()

    with pytest.raises(PySparkException, match="stopped"):
        merge_and_collect_actions(
            updates.withColumn("pressure", F.expr("bigint(raise_error('stopped'))"))
        )
    assert collect_row_keys(current_table.read()) == [
        ("old", 0),
        ("old", 1),
        ("old", 2),
    ]

    unchanged = 2 * [("old", 7.0, "kept")]
    assert merge_and_collect_actions(updates) == [
        *unchanged,
        ("new", None, "updated"),
        ("new", 2.0, "inserted"),
    ]
    assert merge_and_collect_actions(updates) == [
        *unchanged,
        ("new", None, "kept"),
        ("new", 2.0, "kept"),
    ]
    assert (
        unaffected_files
        and current_table.read(["2024-03-11"]).inputFiles() == unaffected_files
    )


def test_as_of_returns_point_in_time_forecasts(spark, awkward_dir):
    history_df = read_history(spark, awkward_dir)
    as_of_time = datetime(2024, 3, 20)
    expected_df = current_forecasts(
        history_df.filter(f"fetched_at <= TIMESTAMP_NTZ '{as_of_time}'")
    )
    actual_df = as_of(build_forecast_versions(history_df), as_of_time)
    assert_same_rows(
        *(collect_rows(df.select(*FORECAST_COLUMNS)) for df in (actual_df, expected_df))
    )


def test_quarantine_writes_each_request_to_one_partition_with_body_unchanged(
    spark, awkward_dir, tmp_path
):
    quarantine_payloads(read_payloads(spark, awkward_dir), f"{tmp_path}/out")
    accepted = spark.read.parquet(f"{tmp_path}/out/part=accepted").collect()
    quarantined = spark.read.parquet(f"{tmp_path}/out/part=quarantined").collect()

    expected_bodies = {
        row["request_id"]: row["body"] for row in read_rows(awkward_dir, "payloads")
    }
    written_bodies = [(row.request_id, row.body) for row in accepted + quarantined]
    assert sorted(written_bodies) == sorted(expected_bodies.items())
    assert {row.verdict for row in accepted} == {"ok"} - {
        row.verdict for row in quarantined
    }


def test_every_distinct_row_is_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    history_df = read_history(spark, awkward_dir)
    written_df = quarantine_forecasts(history_df, f"{tmp_path}/out")
    assert collect_row_keys(written_df) == sorted(set(collect_row_keys(history_df)))
    partitions = (
        written_df.selectExpr("part", "array_size(reasons) > 0").distinct().collect()
    )
    assert sorted(partitions) == [("accepted", False), ("quarantined", True)]
