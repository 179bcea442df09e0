"""Reports on how the forecast for a city and forecast time changes between fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.times import days_between, parse_forecast_time
from forecastlake.operators.history import apply_fetch_timeline, timed_forecasts
from forecastlake.operators.outcomes import filter_plausible_temperatures
from forecastlake.operators.ranking import recency
from forecastlake.operators.timeline import Timeline
from forecastlake.schemas import FORECAST_KEY


def _filter_valid_times(aggregated: DataFrame) -> DataFrame:
    metric_columns = [name for name in aggregated.columns if name not in FORECAST_KEY]
    return timed_forecasts(aggregated).select(*FORECAST_KEY, *metric_columns)


def forecast_revisions(history: DataFrame) -> DataFrame:
    """Measure each temperature forecast's revisions between fetches and count their reversals."""

    def summarize_revisions(df: DataFrame, timeline: Timeline) -> DataFrame:
        return (
            df.transform(timeline.once_per, ["fetched_at"])
            .transform(timeline.previous, "before", "temperature_celsius")
            .selectExpr("*", "coalesce(temperature_celsius - before, 0D) AS revision")
            .transform(
                timeline.previous, "last_move", "IF(revision = 0, NULL, revision)"
            )
            .groupBy(*timeline.keys)
            .agg(
                F.count("*").alias("issues"),
                F.min_by("temperature_celsius", "fetched_at").alias("first_celsius"),
                F.max_by("temperature_celsius", "fetched_at").alias("last_celsius"),
                F.expr("max(abs(revision)) AS largest_revision"),
                F.expr("sum(abs(revision)) AS total_movement"),
                F.expr("count_if(sign(revision) = -sign(last_move)) AS reversals"),
            )
        )

    return _filter_valid_times(
        apply_fetch_timeline(
            filter_plausible_temperatures(history), summarize_revisions
        )
    )


def day_ahead_forecasts(history: DataFrame) -> DataFrame:
    """Return the forecasts as of one, two and three days before each forecast time, as columns."""
    lead_days = days_between("fetched_at", parse_forecast_time())
    with_lead = history.withColumns({"lead": lead_days, "recency": recency()})
    as_of_forecasts = with_lead.groupBy(*FORECAST_KEY).agg(
        F.expr("""max_by(struct(temperature_celsius, description, fetched_at),
            IF(lead >= 1, recency, NULL)) AS day_ahead"""),
        F.expr(
            "max_by(temperature_celsius, IF(lead >= 2, recency, NULL)) AS celsius_2d"
        ),
        F.expr(
            "max_by(temperature_celsius, IF(lead >= 3, recency, NULL)) AS celsius_3d"
        ),
    )
    return _filter_valid_times(as_of_forecasts).selectExpr(
        *FORECAST_KEY,
        "day_ahead.temperature_celsius AS celsius_1d",
        "celsius_2d",
        "celsius_3d",
        "day_ahead.description AS description_1d",
        "day_ahead.fetched_at AS fetched_at_1d",
    )


def lagged_ensemble(history: DataFrame) -> DataFrame:
    """Compute a time-lagged ensemble per city and time, weighted with a one-day half-life.

    The exact median stores a count per distinct value. Its memory use is bounded because loaded
    temperatures can take only 15,001 distinct values in the plausible range.
    """

    def aggregate_ensemble(df: DataFrame, timeline: Timeline) -> DataFrame:
        return (
            df.transform(timeline.last, "newest", "fetched_at")
            .transform(timeline.once_per, ["fetched_at"])
            .withColumn("weight", F.pow(0.5, days_between("fetched_at", "newest")))
            .groupBy(*timeline.keys)
            .agg(
                F.count("*").alias("members"),
                F.expr(
                    "sum(weight * temperature_celsius) / sum(weight) AS blend_celsius"
                ),
                F.median("temperature_celsius").alias("median_celsius"),
                F.stddev_samp("temperature_celsius").alias("spread"),
            )
        )

    return _filter_valid_times(
        apply_fetch_timeline(filter_plausible_temperatures(history), aggregate_ensemble)
    )
