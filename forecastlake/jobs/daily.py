"""Daily job: land a day's API responses, then load each city's latest snapshot."""

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from forecastlake.functions.times import fetch_date
from forecastlake.jobs.counting import StoredTable
from forecastlake.jobs.load import LoadReport, load_batch
from forecastlake.jobs.newest import get_latest_envelopes
from forecastlake.operators.entries import flatten
from forecastlake.operators.evaluation import distinct_dates, map_with_prefetch
from forecastlake.session import create_local_df
from forecastlake.sources.envelope_lake import EnvelopeLake

_RUN_SCHEMA = """run_date DATE, landed BIGINT, appended BIGINT, total_rows BIGINT,
    earliest_forecast STRING, latest_forecast STRING, unique_cities BIGINT"""


class DailyRun(NamedTuple):
    """Result of a daily run: the number of responses landed and the load report."""

    run_date: date
    landed: int
    load: LoadReport


def run_days(
    days: Iterable[date],
    payloads: DataFrame,
    lake: EnvelopeLake,
    table: StoredTable,
    state_dir: str | None = None,
) -> list[DailyRun]:
    """Backfill several UTC days, with the same result as calling `run_day` for each in order.

    All days are landed in a single pass over the request log. Each load reads the lake as of its
    run date, and the next day's batch is prefetched while the current batch is appended.
    """
    landed_counts = lake.land_days(payloads, days)
    landing_numbers = [landing.number for landing in landed_counts]
    latest_by_day = map_with_prefetch(
        lake.spark,
        lambda end: get_latest_envelopes(lake, state_dir, through=end),
        landing_numbers,
    )
    dry_runs = map_with_prefetch(
        lake.spark,
        lambda snapshots: load_batch(flatten(snapshots), None),
        latest_by_day,
    )
    return [
        DailyRun(
            date.fromisoformat(landing.day),
            landed_counts[landing],
            dry_run.appended_to(table),
        )
        for dry_run, landing in zip(dry_runs, landed_counts)
    ]


def run_day(
    day: date,
    payloads: DataFrame,
    lake: EnvelopeLake,
    table: StoredTable,
    state_dir: str | None = None,
) -> DailyRun:
    """Land the responses fetched on one UTC day, then load the latest snapshots from the lake.

    The steps share data only through the lake, so if a city's request failed that day, its last
    valid snapshot is reloaded. See `get_latest_envelopes` for how ``state_dir`` is used.
    """
    return run_days([day], payloads, lake, table, state_dir)[0]


def run_all_days(
    payloads: DataFrame,
    lake: EnvelopeLake,
    table: StoredTable,
    state_dir: str | None = None,
) -> DataFrame:
    """Run the daily job for every day in a request log, in order, and return one row per run."""
    days = map(date.fromisoformat, distinct_dates(payloads, fetch_date()))
    runs = run_days(days, payloads, lake, table, state_dir)
    rows = [
        (day, landed, report.counts.rows_written, *report.audit)
        for day, landed, report in runs
    ]
    return create_local_df(payloads.sparkSession, rows, _RUN_SCHEMA)
