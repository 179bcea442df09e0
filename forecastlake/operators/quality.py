"""Data quality metrics and previews for batches and tables. None scans a column twice."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F

from forecastlake.operators.ranking import Columns
from forecastlake.schemas import FORECAST_COLUMNS, FORECAST_KEY

PREVIEW_ROWS = 20


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with ``row_count``."""
    return df.agg(F.count("*").alias("row_count"))


def _null_count_aggregates(columns: Sequence[str]) -> list[Column]:
    null_counts = [F.count_if(F.isnull(name)).alias(name) for name in columns]
    return [F.count("*").alias("row_count"), *null_counts]


def count_nulls(df: DataFrame, columns: Sequence[str] = FORECAST_COLUMNS) -> DataFrame:
    """Return ``row_count`` and ``null_count`` per ``column_name``. NaN and '' are not null."""
    counts = df.agg(*_null_count_aggregates(columns))
    unpivoted = counts.unpivot("row_count", list(columns), "column_name", "null_count")
    return unpivoted.select("column_name", "row_count", "null_count")


def filter_null_rows(
    df: DataFrame, columns: Sequence[str] = FORECAST_COLUMNS
) -> DataFrame:
    """Return each row once per null in ``columns``, naming the null column in ``column_name``."""
    rows_with_nulls = df.filter(" OR ".join(f"`{name}` IS NULL" for name in columns))
    null_columns = F.array(*(F.when(F.isnull(name), name) for name in columns))
    exploded = rows_with_nulls.select(F.explode(null_columns).alias("column_name"), "*")
    return exploded.filter("column_name IS NOT NULL")


def audit(forecasts: DataFrame) -> DataFrame:
    """Return one row with the row count, forecast time range (as strings) and distinct city count.

    Grouping sets aggregate by city and by time in a single scan. Combining a distinct count with a
    string minimum directly would make Spark sort the whole table.
    """
    groups = forecasts.groupingSets(
        [["city_name"], ["forecast_time"]], *FORECAST_KEY
    ).agg(F.when(F.grouping("city_name") == 0, F.count("*")).alias("city_rows"))
    return groups.agg(
        F.zeroifnull(F.sum("city_rows")).alias("total_rows"),
        F.min("forecast_time").alias("earliest_forecast"),
        F.max("forecast_time").alias("latest_forecast"),
        F.count("city_name").alias("unique_cities"),
    )


def _city_and_lineage_order() -> Columns:
    return [F.asc_nulls_last("city_name"), "fetched_at", "snapshot_name", "pos"]


def preview(
    df: DataFrame, count: int = PREVIEW_ROWS, order_by: Columns | None = None
) -> DataFrame:
    """Return the first ``count`` rows, numbered in ``place``. Defaults to city and lineage order."""
    order_by = order_by or _city_and_lineage_order()
    top_rows = df.orderBy(*order_by).limit(count)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


class AuditResult(NamedTuple):
    """The summary row returned by `audit`."""

    total_rows: int
    earliest_forecast: str | None
    latest_forecast: str | None
    unique_cities: int


class BatchProfile(NamedTuple):
    """A batch's preview rows, row count and null count per forecast column."""

    preview: list[Row]
    row_count: int
    null_counts: dict[str, int]


def profile(batch: DataFrame) -> BatchProfile:
    """Collect a batch's first rows (ordered as in `preview`) and its counts in a single pass.

    Spark scans a batch twice if it knows the batch fits within the preview limit. That doubles the
    observed metrics, so counts small enough to be affected are recomputed.
    """
    observation = Observation()
    metrics = _null_count_aggregates(FORECAST_COLUMNS)
    observed = batch.observe(observation, *metrics)
    preview_rows = (
        observed.orderBy(*_city_and_lineage_order()).limit(PREVIEW_ROWS).collect()
    )
    is_large = observation.get.get("row_count", 0) > 2 * PREVIEW_ROWS
    row_count, *null_counts = (
        observation.get.values() if is_large else batch.agg(*metrics).first()
    )
    return BatchProfile(
        preview_rows, row_count, dict(zip(FORECAST_COLUMNS, null_counts))
    )
