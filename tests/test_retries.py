"""Tests that retrying tasks that fail after emitting output causes no data loss or duplicates."""

import pytest
from pyspark import TaskContext

from forecastlake.jobs import current, maintenance
from forecastlake.jobs.counting import append_with_counts
from forecastlake.jobs.current_sql import FORECAST_VERSION_HISTORY_SQL
from forecastlake.jobs.landing_sql import LAND_SNAPSHOTS_SQL
from forecastlake.jobs.maintenance_sql import COMPACT_FORECAST_TABLE_SQL
from forecastlake.operators.skew import HOT_KEY_FILL_SETTING, HOT_KEY_ROWS_SETTING
from forecastlake.schemas import HISTORY_COLUMNS
from forecastlake.sources.catalog_table import CatalogTable
from forecastlake.sources.datasets import read_history, read_payloads
from forecastlake.sources.envelope_lake import EnvelopeLake
from forecastlake.sources.versioned_table import VersionedTable
from tests.helpers import assert_matches_sql, read_rows, settings


def fail_first_attempt(df):
    """Wrap ``df`` so that each task's first attempt fails after emitting all its rows unchanged."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.fixture
def history(spark, awkward_dir):
    return fail_first_attempt(read_history(spark, awkward_dir))


def test_append_writes_and_counts_each_row_exactly_once(spark, awkward_dir, history):
    row_count = len(read_rows(awkward_dir, "forecast_history"))
    assert append_with_counts(CatalogTable.scratch(spark, "rows"), history) == (
        False,
        0,
        row_count,
        row_count,
    )


def test_landing_tolerates_task_retries(spark, awkward_dir):
    lake = EnvelopeLake.scratch(spark)
    lake.land(fail_first_attempt(read_payloads(spark, awkward_dir)))
    assert assert_matches_sql(lake.snapshots(), LAND_SNAPSHOTS_SQL, awkward_dir)


def test_compaction_tolerates_task_retries(spark, awkward_dir, history):
    table = VersionedTable.scratch(spark)
    maintenance.compact_history(history, table)
    compacted_df = table.read().select(*HISTORY_COLUMNS, "forecast_date", "copies")
    assert assert_matches_sql(compacted_df, COMPACT_FORECAST_TABLE_SQL, awkward_dir)


def test_windows_over_sliced_hot_keys_tolerate_task_retries(
    spark, awkward_dir, history
):
    with settings(spark, {HOT_KEY_ROWS_SETTING: 40, HOT_KEY_FILL_SETTING: 0}):
        versions_df = current.build_forecast_versions(history)
    assert assert_matches_sql(versions_df, FORECAST_VERSION_HISTORY_SQL, awkward_dir)
