"""Aggregations of current forecasts by city, country, day and month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecastlake.functions.times import epoch_to_date
from forecastlake.functions.weather import (
    ZERO_CELSIUS_IN_KELVIN,
    condition,
    finite_or_null,
    is_plausible,
    plausible_or_null,
)
from forecastlake.operators.entries import current_entries
from forecastlake.operators.history import current_forecasts, distinct_rows
from forecastlake.operators.ranking import top_per_group

DEGREE_DAY_BASE_CELSIUS = 18
CALM_WIND_THRESHOLD = 0.5
COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def _current_forecasts_with_date(history: DataFrame) -> DataFrame:
    return current_forecasts(history).withColumn("forecast_date", epoch_to_date("dt"))


def daily_city_summary(history: DataFrame) -> DataFrame:
    """Summarize temperature, pressure, wind and the most frequent condition by city and UTC day."""
    group_keys = ["city_name", "forecast_date"]
    # Repartition first: each group's few rows are spread across tasks, so the raw rows are
    # smaller to shuffle than their partial aggregates.
    by_day = (
        _current_forecasts_with_date(history)
        .repartition(*group_keys)
        .groupBy(*group_keys)
    )
    celsius = finite_or_null("temperature_celsius")
    return by_day.agg(
        F.count("*").alias("points"),
        F.min(celsius).alias("min_celsius"),
        F.max(celsius).alias("max_celsius"),
        F.avg(celsius).alias("mean_celsius"),
        F.avg("pressure").alias("mean_pressure"),
        F.max(finite_or_null("wind_speed")).alias("max_wind"),
        F.mode(condition(), deterministic=True).alias("main_description"),
    )


def monthly_degree_days(history: DataFrame) -> DataFrame:
    """Compute heating and cooling degree days per city and month, with a base of 18 Celsius."""
    midrange = "(min(temperature_celsius) + max(temperature_celsius)) / 2"
    cumulative_window = Window.partitionBy("city_name").orderBy("month_start")
    return (
        _current_forecasts_with_date(history)
        .filter(is_plausible("temperature_celsius"))
        .groupBy("city_name", "forecast_date")
        .agg(F.expr(f"{midrange} - {DEGREE_DAY_BASE_CELSIUS} AS excess"))
        .groupBy("city_name", F.trunc("forecast_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("day_count"),
            F.expr("sum(greatest(-excess, 0D)) AS heating_degree_days"),
            F.expr("sum(greatest(excess, 0D)) AS cooling_degree_days"),
        )
        .withColumn(
            "heating_to_date", F.sum("heating_degree_days").over(cumulative_window)
        )
    )


def daily_extreme_cities(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's ``top_n`` hottest, coldest and windiest cities by plausible values only."""
    celsius = plausible_or_null("temperature_celsius")
    extremes = (
        _current_forecasts_with_date(history)
        .groupBy("forecast_date", "city_name")
        .agg(
            F.max(celsius).alias("hottest"),
            F.min(celsius).alias("coldest"),
            F.max(plausible_or_null("wind_speed")).alias("windiest"),
        )
        .unpivot(["forecast_date", "city_name"], None, "category", "extreme")
        .filter("extreme IS NOT NULL")
    )
    order_by = [F.expr("IF(category = 'coldest', extreme, -extreme)"), "city_name"]
    ranked = top_per_group(extremes, ["forecast_date", "category"], order_by, top_n)
    return ranked.select("forecast_date", "category", "place", "city_name", "extreme")


def country_rollup(snapshots: DataFrame) -> DataFrame:
    """Aggregate the archive's current forecasts by country and day, by country, and overall.

    Entries are pre-aggregated per city and day to reduce the rows processed at each grain.
    """
    entries = current_entries(
        snapshots, ["kelvin", "wind_speed", "rain_mm"], ["city.country"]
    )
    forecast_date = epoch_to_date("dt").alias("forecast_date")
    city_days = entries.groupBy("country", forecast_date, "city_id").agg(
        F.count("*").alias("entries"),
        F.count(finite_or_null("kelvin")).alias("temperatures"),
        F.sum(finite_or_null("kelvin") - ZERO_CELSIUS_IN_KELVIN).alias("celsius_sum"),
        F.max(finite_or_null("wind_speed")).alias("wind"),
        F.count_if(finite_or_null("rain_mm") > 0).alias("rainy"),
    )
    metrics = [
        F.count_distinct("city_id").alias("cities"),
        F.zeroifnull(F.sum("entries")).alias("points"),
        F.expr("try_divide(sum(celsius_sum), sum(temperatures)) AS mean_celsius"),
        F.max("wind").alias("max_wind"),
        F.expr("sum(rainy) / sum(entries) AS rain_share"),
    ]
    group_keys = ["country", "forecast_date"]
    by_country = city_days.groupingSets([group_keys, ["country"]], *group_keys).agg(
        F.expr("IF(grouping(forecast_date) = 0, 'country_day', 'country') AS grain"),
        *metrics,
    )
    # Unlike a rollup, a global aggregate returns the grand total row even for empty input.
    grand_total = city_days.agg(F.lit("all").alias("grain"), *metrics)
    rollup = by_country.unionByName(grand_total, allowMissingColumns=True)
    return rollup.selectExpr("grain", "* EXCEPT (grain)")


def wind_rose(snapshots: DataFrame) -> DataFrame:
    """Compute forecast wind frequency and speed per city and compass direction."""
    entries = current_entries(snapshots, ["wind_speed", "wind_deg"])
    compass_point = F.get(
        F.lit(list(COMPASS_POINTS)), F.expr("int(wind_deg / 45 + 0.5D) % 8")
    )
    sector = F.when(F.col("wind_speed") < CALM_WIND_THRESHOLD, "calm").otherwise(
        compass_point
    )
    return (
        entries.filter(is_plausible("wind_speed") & is_plausible("wind_deg"))
        .groupBy("city_id", sector.alias("sector"))
        .agg(
            F.count("*").alias("points"),
            F.expr("count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share"),
            F.avg("wind_speed").alias("mean_speed"),
            F.max("wind_speed").alias("max_speed"),
        )
    )


def approx_city_quantiles(history: DataFrame) -> DataFrame:
    """Estimate p5, p50 and p95 temperature and p95 wind speed per city using quantile sketches."""
    measures = history.filter("city_name IS NOT NULL").select(
        "snapshot_name",
        "pos",
        "city_name",
        finite_or_null("temperature_celsius").alias("celsius"),
        finite_or_null("wind_speed").alias("wind"),
    )
    quantiles = F.percentile_approx("celsius", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
    by_city = distinct_rows(measures).groupBy("city_name")
    return by_city.agg(
        F.count("celsius").alias("temperature_count"),
        F.count("wind").alias("wind_count"),
        quantiles[0].alias("celsius_p05"),
        quantiles[1].alias("celsius_p50"),
        quantiles[2].alias("celsius_p95"),
        F.percentile_approx("wind", 0.95, _QUANTILE_ACCURACY).alias("wind_p95"),
    )
