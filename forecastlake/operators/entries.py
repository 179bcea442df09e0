"""Flatten nested snapshots into rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.times import epoch_to_text
from forecastlake.functions.weather import first_description, kelvin_to_celsius
from forecastlake.operators.ranking import first_per_group, newest_row_first

# Maps flat column names to their nested field paths in a snapshot.
ENTRY_FIELDS = {
    "dt": "list.dt",
    "kelvin": "list.main.temp",
    "pressure": "list.main.pressure",
    "humidity": "list.main.humidity",
    "wind_speed": "list.wind.speed",
    "wind_deg": "list.wind.deg",
    "weather": "list.weather",
    "pop": "list.pop",
    "rain_mm": "list.rain.mm",
}
ORIGIN = ("snapshot_name", "fetched_at")
HAS_FORECAST_TIME = "array_max(list.dt) IS NOT NULL"
HAS_DUPLICATE_TIMES = "array_size(array_distinct(list.dt)) < array_size(list.dt)"


def _with_duplicate_positions(arrays_df: DataFrame) -> DataFrame:
    """Add ``_repeats``: positions that duplicate an earlier ``dt``, or null if there are none."""
    has_duplicates = "array_size(array_distinct(dt)) < array_size(dt)"
    by_time = "sort_array(transform(dt, (time, pos) -> struct(time AS dt, pos)))"
    positions = "filter(_by_time, (entry, i) -> i > 0 AND entry.dt <=> get(_by_time, i - 1).dt).pos"
    sorted_arrays = arrays_df.selectExpr(
        "*", f"IF({has_duplicates}, {by_time}, NULL) AS _by_time"
    )
    return sorted_arrays.selectExpr("* EXCEPT (_by_time)", f"{positions} AS _repeats")


def explode_entries(
    snapshots: DataFrame,
    fields: Sequence[str],
    parent_exprs: Sequence[str] = ORIGIN,
    first_per_time: bool = False,
) -> DataFrame:
    """Return one row per list entry, including nulls, with ``pos``, ``dt`` and ``fields``.

    ``fields`` are keys of `ENTRY_FIELDS`. ``parent_exprs`` are snapshot-level SQL expressions
    repeated on each row. With ``first_per_time``, only the first entry for each ``dt`` is kept,
    treating nulls as equal; deduplication happens within the array, without a shuffle. Fields are
    projected before the explode so that the Parquet scan prunes all other nested columns.
    """
    fields = ["dt", *fields]
    field_exprs = [f"{ENTRY_FIELDS[field]} AS {field}" for field in fields]
    df = snapshots.selectExpr(*parent_exprs, *field_exprs)
    if first_per_time:
        df = _with_duplicate_positions(df)
    parent_cols = [name for name in df.columns if name not in fields]
    entries = df.select(
        *parent_cols, F.posexplode(F.arrays_zip(*fields)).alias("pos", "entry")
    )
    entries = entries.select(*parent_cols, "pos", "entry.*")
    if first_per_time:
        return entries.filter("array_contains(_repeats, pos) IS NOT TRUE").drop(
            "_repeats"
        )
    return entries


def project_forecasts(entries: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Project exploded entries to the six forecast columns, followed by ``extra_cols``."""
    return entries.select(
        "city_name",
        epoch_to_text("dt").alias("forecast_time"),
        kelvin_to_celsius("kelvin").alias("temperature_celsius"),
        "pressure",
        "wind_speed",
        first_description("weather").alias("description"),
        *extra_cols,
    )


def flatten(
    snapshots: DataFrame,
    origin: Sequence[str] = ORIGIN,
    first_per_time: bool = False,
    extra_fields: Sequence[str] = (),
) -> DataFrame:
    """Flatten snapshots to forecast rows with ``origin`` columns, ``pos`` and ``extra_fields``."""
    fields = ["kelvin", "pressure", "wind_speed", "weather", *extra_fields]
    parent_exprs = ["city.name AS city_name", *origin]
    entries = explode_entries(snapshots, fields, parent_exprs, first_per_time)
    return project_forecasts(entries, [*origin, "pos", *extra_fields])


def keyed_entries(
    snapshots: DataFrame,
    fields: Sequence[str],
    parent_exprs: Sequence[str] = (),
    first_per_time: bool = False,
) -> DataFrame:
    """Return the entries with a non-null ``city_id`` and ``dt``."""
    keyed_df = snapshots.filter("city.id IS NOT NULL")
    parent_exprs = ["city.id AS city_id", *ORIGIN, *parent_exprs]
    return explode_entries(keyed_df, fields, parent_exprs, first_per_time).filter(
        "dt IS NOT NULL"
    )


def current_entries(
    snapshots: DataFrame, fields: Sequence[str], parent_exprs: Sequence[str] = ()
) -> DataFrame:
    """Return the latest entry for each ``city_id`` and ``dt``."""
    entries = keyed_entries(snapshots, fields, parent_exprs)
    return first_per_group(entries, ["city_id", "dt"], newest_row_first())
