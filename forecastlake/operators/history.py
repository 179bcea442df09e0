"""Views of the append-only warehouse table, which holds many forecasts for each city and time.

Rows with the same ``snapshot_name`` and ``pos`` are duplicates from repeated loads.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.times import epoch_seconds, parse_forecast_time
from forecastlake.operators.evaluation import with_column_once
from forecastlake.operators.ranking import Columns, first_per_group, newest_row_first
from forecastlake.operators.skew import Lookup
from forecastlake.operators.timeline import Timeline, TimelineSteps
from forecastlake.schemas import FORECAST_KEY


def get_latest_forecasts(
    rows: DataFrame, keys: Sequence[str] = FORECAST_KEY, order_by: Columns | None = None
) -> DataFrame:
    """Return one full row per key, by default the latest. Key comparison is exact and null-safe."""
    return first_per_group(rows, keys, order_by or newest_row_first())


def count_distinct_rows(
    history: DataFrame, key: str, filters: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count ``table_rows`` (including duplicates) and ``distinct_rows`` for each value of ``key``.

    Each entry in ``filters`` adds a column counting the distinct rows that match it. Each row sets
    the bit for its position in a bitmap and duplicates set the same bit, so only one 64-bit word is
    shuffled per 64 rows of a snapshot.
    """
    filters = {"distinct_rows": F.lit(True), **(filters or {})}
    bit = F.expr("shiftleft(1L, pos & 63)")
    bitmaps = history.groupBy(
        key, F.col("snapshot_name").alias("_name"), F.shiftright("pos", 6)
    ).agg(
        F.count("*").alias("table_rows"),
        *(
            F.bit_or(F.when(cond, bit).otherwise(0)).alias(name)
            for name, cond in filters.items()
        ),
    )
    return bitmaps.groupBy(key).agg(
        F.sum("table_rows").alias("table_rows"),
        *(F.sum(F.bit_count(name)).alias(name) for name in filters),
    )


def split_off_reloads(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``history`` into rows known to be unique and rows that may contain duplicates.

    Few snapshots are ever loaded twice, so most rows can skip the deduplication shuffle. If there
    are too many reloaded snapshot names to broadcast, all rows are treated as possible duplicates.
    """
    counts = count_distinct_rows(history, "snapshot_name")
    reloaded = Lookup.measure(
        counts.filter("table_rows > distinct_rows").select("snapshot_name")
    )
    if not reloaded.is_small:
        return history.limit(0), history
    unique_df = reloaded.join(history, ["snapshot_name"], "left_anti")
    reloaded_df = reloaded.join(history, ["snapshot_name"], "left_semi")
    return unique_df.select(*history.columns), reloaded_df.select(*history.columns)


def distinct_rows(history: DataFrame) -> DataFrame:
    """Deduplicate rows from snapshots that were loaded more than once."""
    unique_df, reloaded_df = split_off_reloads(history)
    return unique_df.unionByName(reloaded_df.distinct())


def keyed_forecasts(history: DataFrame) -> DataFrame:
    """Return the rows with a non-null city and forecast time. The time is not validated."""
    return history.filter("city_name IS NOT NULL AND forecast_time IS NOT NULL")


def timed_forecasts(rows: DataFrame) -> DataFrame:
    """Return the rows with a city and a valid time, adding the time as ``dt`` in epoch seconds.

    Each time has only one valid string representation, so callers can group by the string first
    and parse the much smaller result afterwards.
    """
    dt = epoch_seconds(parse_forecast_time())
    return with_column_once(keyed_forecasts(rows), "dt", dt).filter("dt IS NOT NULL")


def current_forecasts(history: DataFrame) -> DataFrame:
    """Return the latest row for each city and valid time, with ``dt``.

    Each city has one row per forecast time, regardless of how often it was polled.
    """
    return timed_forecasts(get_latest_forecasts(history))


def apply_fetch_timeline(history: DataFrame, steps: TimelineSteps) -> DataFrame:
    """Apply ``steps`` to the forecasts for each city and time, from oldest to latest fetch.

    Rows are partitioned by city and day, so per-city sums benefit from partial aggregation before
    the next shuffle.
    """
    df = keyed_forecasts(history).selectExpr(
        "*",
        "xxhash64(city_name, left(forecast_time, 10)) AS _city_day",
        "-bigint(pos) AS _earliness",
    )
    timeline = Timeline(
        keys=["_city_day", "forecast_time", "city_name"],
        order=["fetched_at", "snapshot_name", "_earliness"],
    )
    return timeline.run(df, steps, shuffle_by=["_city_day"]).drop(
        "_city_day", "_earliness"
    )
