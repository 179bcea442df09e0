"""Model inference on the latest forecasts, whose outcomes are not yet known."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.times import days_between, parse_forecast_time
from forecastlake.functions.weather import is_plausible
from forecastlake.models.conditions import RainModel, rain_cases
from forecastlake.models.temperature import with_prediction_intervals
from forecastlake.operators.entries import flatten
from forecastlake.operators.outcomes import IS_EARLY
from forecastlake.operators.ranking import get_latest_documents
from forecastlake.schemas import FORECAST_KEY
from forecastlake.session import materialize


def calibrated_outlook(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Calibrate each named city's latest forecasts using the warehouse history.

    Rows with a lead time of at least one day are marked ``calibrated``. They get a corrected
    temperature and an 80% prediction interval if their temperature is plausible, and a probability
    of rain or snow if they have a description. Cities without history fall back to the global
    estimates. Shorter-lead forecasts are the models' target, so they keep their temperature and get
    no interval or probability.
    """
    latest = get_latest_documents(
        snapshots.filter("city.name IS NOT NULL"), per=["city.name"]
    )
    lead = days_between("fetched_at", parse_forecast_time())
    forecasts = materialize(
        flatten(latest, first_per_time=True).withColumn("lead", lead)
    )
    early_df = with_prediction_intervals(forecasts.filter(IS_EARLY), history)
    predictions = RainModel.fit(rain_cases(history)).apply(early_df)
    short_lead_df = forecasts.filter(
        f"forecast_time IS NOT NULL AND ({IS_EARLY}) IS NOT TRUE"
    )
    short_lead_df = short_lead_df.withColumn(
        "corrected_celsius", F.col("temperature_celsius")
    )
    temperature_cols = [
        F.when(is_plausible("temperature_celsius"), F.col(name)).alias(name)
        for name in ("corrected_celsius", "low_celsius", "high_celsius")
    ]
    return predictions.unionByName(short_lead_df, allowMissingColumns=True).select(
        *FORECAST_KEY,
        "fetched_at",
        "temperature_celsius",
        *temperature_cols,
        "description",
        F.when(F.isnotnull("description"), F.col("probability")).alias(
            "rain_probability"
        ),
        F.expr(f"({IS_EARLY}) IS TRUE AS calibrated"),
    )
