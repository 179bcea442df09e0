"""Current forecasts and their version history (SCD Type 2), keyed by city and forecast time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.times import forecast_week
from forecastlake.operators.evaluation import distinct_dates
from forecastlake.operators.history import (
    apply_fetch_timeline,
    keyed_forecasts,
    get_latest_forecasts,
    timed_forecasts,
)
from forecastlake.operators.ranking import recency
from forecastlake.operators.versions import keep_changes
from forecastlake.schemas import (
    FORECAST_COLUMNS,
    FORECAST_KEY,
    FORECAST_VALUES,
    HISTORY_COLUMNS,
    LINEAGE_COLUMNS,
    VERSION_COLUMNS,
    WEEK_COLUMN,
)
from forecastlake.session import materialize
from forecastlake.sources.versioned_table import VersionedTable


def _resolve_upsert_rows(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Keep the latest row per key, preferring the target on ties and preserving ``inserted_in``."""
    combined_df = source_df.selectExpr("*", "false AS is_stored").unionByName(
        target_df.selectExpr("*", "true AS is_stored")
    )
    row = F.struct(*FORECAST_VALUES, *LINEAGE_COLUMNS, "updated_in")
    # Keys are unique on each side, so sorting whole files for map-side aggregation gains nothing.
    return (
        combined_df.repartition(*FORECAST_KEY)
        .groupBy(*FORECAST_KEY, WEEK_COLUMN)
        .agg(
            F.max_by(row, F.struct(recency(), "is_stored")).alias("winner"),
            F.max_by("inserted_in", "is_stored").alias("inserted_in"),
        )
        .select(*FORECAST_KEY, "winner.*", "inserted_in", WEEK_COLUMN)
    )


def merge_forecasts(forecasts: DataFrame, table: VersionedTable) -> DataFrame:
    """Upsert forecasts into a table keyed by city and time and partitioned by `WEEK_COLUMN`.

    A strictly newer row replaces the entire existing row. Only affected partitions are read and
    rewritten, and an interrupted merge leaves the table unchanged. Returns the updated table with
    each row's merge outcome in ``action``: 'inserted', 'updated' or 'kept'.
    """
    new_version = F.lit(table.version + 1)
    source_df = get_latest_forecasts(
        keyed_forecasts(forecasts).select(*HISTORY_COLUMNS)
    ).withColumns(
        {
            "updated_in": new_version,
            "inserted_in": new_version,
            WEEK_COLUMN: forecast_week(),
        }
    )
    if table.exists():
        source_df = materialize(source_df)
        weeks = distinct_dates(source_df, WEEK_COLUMN)
        table.replace_partitions(
            _resolve_upsert_rows(source_df, table.read(weeks)), weeks
        )
    else:
        table.append(source_df.hint("rebalance", WEEK_COLUMN))

    action = (
        F.when(F.col("inserted_in") == new_version, "inserted")
        .when(F.col("updated_in") == new_version, "updated")
        .otherwise("kept")
    )
    return table.read().select(*HISTORY_COLUMNS, action.alias("action"))


def build_forecast_versions(history: DataFrame) -> DataFrame:
    """Return one row per forecast change for each city and time, with its validity interval.

    Use `versions.as_of` for point-in-time lookups.
    """
    changes = apply_fetch_timeline(history, keep_changes(FORECAST_VALUES))
    return timed_forecasts(changes).select(*FORECAST_COLUMNS, *VERSION_COLUMNS)
