"""The amount of data each task reads stays bounded as the archive grows."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forecastlake.jobs.current import WEEK_COLUMN, merge_forecasts
from forecastlake.sources.datasets import read_table
from forecastlake.sources.versioned_table import VersionedTable
from tests.helpers import (
    NOON,
    add_parquet_file,
    make_arrow_table,
    entry,
    make_forecast,
    make_df,
    settings,
    snapshot,
)

SPLIT_BYTES_SETTING = "spark.forecastlake.archiveSplitBytes"
ROW_FACTORIES = {
    "forecast_history": lambda i: make_forecast(f"s{i}", 0, NOON + timedelta(hours=i)),
    "snapshots": lambda i: snapshot(f"s{i}", [entry(NOON + timedelta(hours=i))]),
}


@pytest.mark.parametrize("name", ROW_FACTORIES)
@pytest.mark.parametrize("size", [2_000, 10_000])
def test_rows_per_partition_are_bounded(spark, tmp_path, name, size):
    table = make_arrow_table(name, map(ROW_FACTORIES[name], range(size)))
    pq.write_table(table, tmp_path / f"{name}.parquet", row_group_size=200)
    with settings(spark, {SPLIT_BYTES_SETTING: 16_384}):
        conf_before = spark.conf.getAll
        df = read_table(spark, str(tmp_path), name)
        assert spark.conf.getAll == conf_before
    row_counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == size
    assert max(row_counts) <= 1_200
    assert spark.sql("SHOW VIEWS IN global_temp LIKE 'forecastlake*'").isEmpty()


def count_rows_per_partition(df) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def test_large_row_group_with_duplicates_is_partitioned_evenly(spark, tmp_path):
    row_ids = [*range(6_000), *[0] * 6_000]
    add_parquet_file(
        tmp_path, "forecast_history", map(ROW_FACTORIES["forecast_history"], row_ids)
    )
    with settings(spark, {SPLIT_BYTES_SETTING: 16_384}):
        row_counts = count_rows_per_partition(
            read_table(spark, str(tmp_path), "forecast_history")
        )
    assert sum(row_counts) == 12_000
    assert len(row_counts) >= 5 and max(row_counts) <= 1.5 * 12_000 / len(row_counts)


def test_large_file_with_small_row_groups_is_not_shuffled(spark, tmp_path, capsys):
    table = make_arrow_table(
        "forecast_history", map(ROW_FACTORIES["forecast_history"], range(10_000))
    )
    pq.write_table(table, tmp_path / "forecast_history.parquet", row_group_size=200)
    with settings(spark, {SPLIT_BYTES_SETTING: 16_384}):
        read_table(spark, str(tmp_path), "forecast_history").explain()
    assert "Exchange" not in capsys.readouterr().out


def test_small_files_are_packed_into_one_partition(spark, tmp_path):
    for i in range(20):
        add_parquet_file(
            tmp_path, "forecast_history", [ROW_FACTORIES["forecast_history"](i)]
        )
    with settings(spark, {"spark.sql.files.minPartitionNum": 1}):
        df = read_table(spark, str(tmp_path), "forecast_history")
        assert df.select(F.spark_partition_id()).distinct().count() == 1


def test_merge_does_not_sort_before_shuffle(spark, monkeypatch, capsys):
    df = make_df(
        spark, "forecast_history", map(ROW_FACTORIES["forecast_history"], range(3))
    )
    table = VersionedTable.scratch(spark, partition_by=WEEK_COLUMN)
    merge_forecasts(df, table)
    monkeypatch.setattr(
        table, "replace_partitions", lambda merged_df, weeks: merged_df.explain()
    )
    merge_forecasts(df, table)
    _, plan_before_shuffle = capsys.readouterr().out.split("Exchange")
    assert "Sort" not in plan_before_shuffle
