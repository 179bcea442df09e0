"""Entry points that train and apply each model on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecastlake.models import climate, conditions, oddness, outlook, temperature
from forecastlake.sources.datasets import read_history, read_snapshots

# Models train on outcomes known before this date and are applied to rows fetched on or after it.
CUTOFF = date(2024, 3, 18)


def temperature_correction_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Bias-correct early temperature forecasts, using the final forecast as the target."""
    return temperature.corrected_cases(read_history(spark, data_dir), cutoff).select(
        "snapshot_name",
        "pos",
        "city_name",
        "temperature_celsius",
        "outcome",
        "corrected_celsius",
    )


def temperature_intervals(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute an 80% prediction interval for each early temperature forecast."""
    return temperature.bounded_cases(read_history(spark, data_dir), cutoff).select(
        "snapshot_name", "pos", "outcome", "low_celsius", "high_celsius"
    )


def rain_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability of rain or snow for early forecasts, which do not include one."""
    return conditions.rain_chances(read_history(spark, data_dir), cutoff)


def impute_descriptions(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Impute the warehouse's missing weather descriptions."""
    return conditions.imputed_descriptions(read_history(spark, data_dir), cutoff)


BACKTESTS = (
    temperature_correction_model,
    temperature_intervals,
    rain_classifier,
    impute_descriptions,
)


def calibrated_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each city's latest forecast and add an 80% interval and a rain probability."""
    snapshots = read_snapshots(spark, data_dir)
    return outlook.calibrated_outlook(snapshots, read_history(spark, data_dir))


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the cities into six climate clusters."""
    return climate.climate_clusters(read_history(spark, data_dir))


def diurnal_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the mean level, amplitude and peak hour of each city's daily temperature cycle."""
    return climate.diurnal_cycle_fit(read_history(spark, data_dir))


def regional_temperature_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leading patterns of temperature covariation across cities."""
    return climate.regional_temperature_patterns(read_history(spark, data_dir))


def odd_snapshot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the archive's odd snapshots: wrong units, stale lists or another city's weather."""
    return oddness.score_snapshots(read_snapshots(spark, data_dir))
