"""Report entry points that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecastlake.operators import entries, history, payloads, quality, ranking
from forecastlake.plans import (
    cities,
    documents,
    fetches,
    forecasts,
    geography,
    revisions,
    summaries,
    verification,
)
from forecastlake.sources.datasets import (
    read_history,
    read_locations,
    read_payloads,
    read_snapshots,
)
from forecastlake.sources.document_lake import read_lake_table
from forecastlake.sources.versioned_table import VersionedTable

# Raw documents


def list_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every object in the lake and flag the latest, overall and per city."""
    return documents.list_snapshots(read_lake_table(spark, data_dir))


def scan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all lake documents with the declared schema and flag corrupt ones."""
    return documents.scan_snapshots(read_lake_table(spark, data_dir))


def superseded_lake_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List snapshots eligible for expiry when retaining one valid snapshot per city and day."""
    return documents.superseded_lake_objects(read_lake_table(spark, data_dir))


def filter_valid_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the request log to rows with a usable response."""
    return payloads.filter_usable_payloads(read_payloads(spark, data_dir))


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each response into a typed snapshot, or flag it as corrupt."""
    return documents.parse_payloads(read_payloads(spark, data_dir))


def serialize_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each archived snapshot as indented JSON, preserving null fields."""
    return documents.serialize_snapshots(read_snapshots(spark, data_dir))


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one type for each JSON path in the lake's documents, including unused fields."""
    return documents.infer_document_schema(read_lake_table(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added fields, removed fields and type changes in API responses."""
    return documents.payload_schema_drift(read_payloads(spark, data_dir))


# Request log


def location_fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days without a usable fetch and the age of the latest one for each listed city."""
    locations = read_locations(spark, data_dir)
    return fetches.location_fetch_coverage(locations, read_payloads(spark, data_dir))


def request_rate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the request count, peak minute and throttled request count per day."""
    return fetches.request_rate_peaks(read_payloads(spark, data_dir))


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which most cities received no usable response."""
    return fetches.service_outages(read_payloads(spark, data_dir))


def fetch_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed requests per city."""
    return fetches.fetch_failure_streaks(read_payloads(spark, data_dir))


def unchanged_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetches whose payload duplicates the city's previous response."""
    return fetches.unchanged_payloads(read_payloads(spark, data_dir))


# Forecast rows


def explode_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode archived snapshots into one row per entry, with all fields in the API's units."""
    return forecasts.explode_forecasts(read_snapshots(spark, data_dir))


def flatten_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten archived snapshots into forecast rows in Celsius, with lineage columns."""
    return entries.flatten(read_snapshots(spark, data_dir))


def repair_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived forecasts received in Celsius or pascals, with their units corrected."""
    flattened = forecasts.flatten_with_repaired_units(read_snapshots(spark, data_dir))
    return flattened.filter("array_size(repairs) > 0")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest archived snapshot per city name, with all its fields."""
    return ranking.get_latest_documents(
        read_snapshots(spark, data_dir), per=["city.name"]
    )


def latest_forecast_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest forecast in Celsius, one row per forecast time."""
    return forecasts.latest_forecast_per_city(read_snapshots(spark, data_dir))


def local_day_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each city's latest forecast by local calendar day."""
    return forecasts.local_day_outlook(read_snapshots(spark, data_dir))


def dedup_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the warehouse table, keeping the latest row per city and forecast time."""
    return history.get_latest_forecasts(read_history(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the warehouse table in a deterministic order."""
    return quality.preview(read_history(spark, data_dir))


def sample_rows_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 warehouse rows per city."""
    return forecasts.sample_rows_per_city(read_history(spark, data_dir))


# Audits


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the warehouse table, including duplicates."""
    return quality.count_rows(read_history(spark, data_dir))


def audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the warehouse table's row count, time range and city count."""
    return quality.audit(read_history(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the warehouse table's row count and the null count of each forecast column."""
    return quality.count_nulls(read_history(spark, data_dir))


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse rows that contribute to each column's null count."""
    return quality.filter_null_rows(read_history(spark, data_dir))


# Cities and geography


def ambiguous_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple cities."""
    return cities.ambiguous_city_names(read_snapshots(spark, data_dir))


def city_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group location queries that resolve to the same cities."""
    return cities.city_alias_groups(read_snapshots(spark, data_dir))


def city_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each city's name, country, coordinates and time zone with their validity periods."""
    return cities.city_attribute_history(read_snapshots(spark, data_dir))


def nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's five nearest neighbours."""
    return geography.nearest_cities(read_snapshots(spark, data_dir))


def representative_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a subset of cities to fetch so that every city is within 50 km of a selected one."""
    return geography.representative_cities(read_snapshots(spark, data_dir))


def stand_in_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest available forecast for each city with none on the latest fetch date."""
    return geography.stand_in_forecasts(read_snapshots(spark, data_dir))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each temperature with the median of nearby cities at the same forecast time."""
    return geography.neighbour_temperature_check(read_snapshots(spark, data_dir))


def temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate current temperature forecasts onto a one-degree grid."""
    return geography.temperature_grid(read_snapshots(spark, data_dir))


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of forecast rain across space and time."""
    return geography.rain_systems(read_snapshots(spark, data_dir))


# Summaries of the current forecasts


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperature, pressure, wind and the most frequent condition per city and day."""
    return summaries.daily_city_summary(read_history(spark, data_dir))


def monthly_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days per city and month."""
    return summaries.monthly_degree_days(read_history(spark, data_dir))


def daily_extreme_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten hottest, coldest and windiest cities of each day."""
    return summaries.daily_extreme_cities(read_history(spark, data_dir))


def country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current forecasts by country and day, by country, and overall."""
    return summaries.country_rollup(read_snapshots(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each city's forecast wind by compass direction."""
    return summaries.wind_rose(read_snapshots(spark, data_dir))


def approx_city_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p5, p50 and p95 forecast temperature and p95 wind speed per city."""
    return summaries.approx_city_quantiles(read_history(spark, data_dir))


# Time series


# Revisions and verification


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each temperature forecast changed between consecutive fetches."""
    return revisions.forecast_revisions(read_history(spark, data_dir))


def day_ahead_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecasts as of one, two and three days before each forecast time."""
    return revisions.day_ahead_forecasts(read_history(spark, data_dir))


def lagged_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-lagged ensemble temperature and spread per city and forecast time."""
    return revisions.lagged_ensemble(read_history(spark, data_dir))


def error_by_lead_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for early temperature forecasts per city and lead day."""
    return verification.error_by_lead_day(read_history(spark, data_dir))


def skill_over_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast skill against a persistence baseline per lead day."""
    return verification.skill_over_persistence(read_history(spark, data_dir))


def lead_bias_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of temperature error on lead time for each city."""
    return verification.lead_bias_regression(read_history(spark, data_dir))


def running_bias_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's daily temperature bias with an exponential moving average."""
    return verification.running_bias_estimate(read_history(spark, data_dir))


def hazard_warning_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, misses and false alarms of early frost, heat and wind warnings per lead day."""
    return verification.hazard_warning_scores(read_history(spark, data_dir))


def rain_probability_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare early precipitation probabilities with the rain or snow rate in final forecasts."""
    return verification.rain_probability_reliability(read_snapshots(spark, data_dir))
