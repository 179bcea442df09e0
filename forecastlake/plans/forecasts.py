"""Forecast views: all entries, the latest per city, and a stratified sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.columns import matching_condition_names
from forecastlake.functions.times import epoch_to_date
from forecastlake.functions.weather import (
    PLAUSIBLE_RANGES,
    finite_or_null,
    first_description,
    kelvin_to_celsius,
)
from forecastlake.operators.entries import (
    ENTRY_FIELDS,
    HAS_FORECAST_TIME,
    ORIGIN,
    explode_entries,
    flatten,
    keyed_entries,
    project_forecasts,
)
from forecastlake.operators.history import count_distinct_rows, distinct_rows
from forecastlake.operators.quality import PREVIEW_ROWS
from forecastlake.operators.ranking import get_latest_documents, top_per_group
from forecastlake.schemas import FORECAST_COLUMNS, HISTORY_COLUMNS, LINEAGE_COLUMNS


def explode_forecasts(snapshots: DataFrame) -> DataFrame:
    """Return one row per forecast entry, with all fields in the API's original units."""
    fields = [field for field in ENTRY_FIELDS if field != "dt"]
    passthrough_columns = [
        "snapshot_name",
        "fetched_at",
        "city.id AS city_id",
        "city.name AS city_name",
    ]
    entries = explode_entries(snapshots, fields, passthrough_columns)
    return entries.withColumn("description", first_description("weather")).drop(
        "weather"
    )


def flatten_with_repaired_units(snapshots: DataFrame) -> DataFrame:
    """Flatten forecasts and correct their units, listing the corrections in ``repairs``.

    A document is treated as Celsius if most of its temperatures are plausible Celsius values.
    Zero does not count as evidence because it is also a placeholder for missing values.
    Pressures in pascals are detected per row.
    """
    min_celsius, max_celsius = PLAUSIBLE_RANGES["temperature_celsius"]
    plausible_celsius_values = f"filter(list.main.temp, t -> t != 0 AND t >= {min_celsius} AND t <= {max_celsius})"
    is_celsius_document = f"2 * array_size({plausible_celsius_values}) > array_size(array_compact(list.main.temp))"
    passthrough_columns = [
        "city.name AS city_name",
        *ORIGIN,
        f"{is_celsius_document} AS in_celsius",
    ]
    entries = explode_entries(
        snapshots, ["kelvin", "pressure", "wind_speed", "weather"], passthrough_columns
    )

    is_celsius = F.col("in_celsius") & F.isnotnull("kelvin")
    is_pascals = (F.col("pressure") / 100).between(*PLAUSIBLE_RANGES["pressure"])
    source_celsius = F.when(is_celsius, F.round("kelvin", 2))
    repaired_columns = {
        "temperature_celsius": F.coalesce(source_celsius, "temperature_celsius"),
        "pressure": F.coalesce(
            F.when(is_pascals, F.expr("(pressure + 50) div 100")), "pressure"
        ),
        "repairs": matching_condition_names(
            {"celsius": is_celsius, "pascals": is_pascals}
        ),
    }
    forecasts = project_forecasts(entries, [*LINEAGE_COLUMNS, "kelvin", "in_celsius"])
    return forecasts.withColumns(repaired_columns).select(*HISTORY_COLUMNS, "repairs")


def latest_forecast_per_city(snapshots: DataFrame) -> DataFrame:
    """Explode only each city's latest snapshot into one row per forecast time, in Celsius."""
    latest_snapshots = get_latest_documents(snapshots, per=["city.name"])
    return flatten(latest_snapshots, first_per_time=True).select(*FORECAST_COLUMNS)


def sample_rows_per_city(history: DataFrame, size: int = PREVIEW_ROWS) -> DataFrame:
    """Sample up to ``size`` distinct rows per city, regardless of the city's total row count.

    Rows are ordered by a hash of their key, so the sample is pseudorandom but deterministic.
    """
    hash_order = [F.xxhash64("snapshot_name", "pos"), "snapshot_name", "pos"]
    sampled_rows = top_per_group(
        distinct_rows(history), ["city_name"], hash_order, size, "draw"
    )
    row_counts = count_distinct_rows(history, "city_name").selectExpr(
        "city_name AS counted_city", "distinct_rows AS city_rows"
    )
    return sampled_rows.join(row_counts, F.expr("city_name <=> counted_city")).drop(
        "counted_city"
    )


def local_day_outlook(snapshots: DataFrame) -> DataFrame:
    """Aggregate each city's latest forecast by local date: low, high, rain and chance of rain."""
    latest_snapshots = get_latest_documents(
        snapshots.filter(HAS_FORECAST_TIME), per=["city.id"]
    )
    passthrough_columns = [
        "city.name AS city_name",
        "coalesce(city.timezone, 0) AS utc_offset",
    ]
    entries = keyed_entries(
        latest_snapshots,
        ["kelvin", "pop", "rain_mm"],
        passthrough_columns,
        first_per_time=True,
    )
    local_date = epoch_to_date(F.try_add("dt", "utc_offset")).alias("local_date")
    return entries.groupBy("city_id", local_date, "city_name").agg(
        F.count("*").alias("points"),
        kelvin_to_celsius(F.min(finite_or_null("kelvin"))).alias("low_celsius"),
        kelvin_to_celsius(F.max(finite_or_null("kelvin"))).alias("high_celsius"),
        F.max(finite_or_null("pop")).alias("max_pop"),
        F.zeroifnull(F.sum(finite_or_null("rain_mm"))).alias("rain_mm"),
    )
