"""Verification of early forecasts against the latest short-range forecast for the same time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecastlake.functions.times import DAY, days_between, epoch_to_timestamp
from forecastlake.functions.weather import HAZARDS, first_description, is_plausible, wet
from forecastlake.operators.entries import keyed_entries
from forecastlake.operators.evaluation import with_column_once
from forecastlake.operators.history import timed_forecasts
from forecastlake.operators.outcomes import (
    IS_EARLY,
    IS_SHORT_RANGE,
    filter_plausible_temperatures,
    build_temperature_cases,
    with_outcomes,
)
from forecastlake.operators.ranking import latest_snapshot
from forecastlake.schemas import FORECAST_KEY, LINEAGE_COLUMNS
from forecastlake.session import materialize

SMOOTHING_FACTOR = 0.1

# A day's weight decays by 46 orders of magnitude over this many rows, which makes it negligible
# at double precision while staying well clear of underflow and overflow.
_DECAY_ROWS = 1_000


def error_by_lead_day(history: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and root mean squared error per city and lead day."""
    by_lead = build_temperature_cases(history).groupBy(
        "city_name", F.expr("int(lead) AS lead_day")
    )
    return by_lead.agg(
        F.count("*").alias("case_count"),
        F.avg("error").alias("bias"),
        F.expr("avg(abs(error)) AS mae"),
        F.expr("sqrt(avg(error * error)) AS rmse"),
    )


def skill_over_persistence(history: DataFrame) -> DataFrame:
    """Compute forecast skill against a persistence baseline per lead day.

    The baseline is the latest outcome for the same time of day that was final before the fetch.
    Every case with a baseline is included. ``skill`` is 1 for a perfect forecast and 0 or less
    for one that does not outperform the baseline.
    """
    outcome_columns = {"outcome": "temperature_celsius"}
    row_filter = "lead >= 0 AND outcome IS NOT NULL"
    scores = materialize(
        with_outcomes(
            filter_plausible_temperatures(history), outcome_columns, row_filter
        )
        .groupBy(*FORECAST_KEY, "outcome", F.expr("int(lead) AS lead_day"))
        .agg(
            F.count("*").alias("cases"),
            F.expr("sum(abs(temperature_celsius - outcome)) AS misses"),
        )
        .transform(timed_forecasts)
        .drop("forecast_time")
    )
    short_range = scores.filter("lead_day = 0")
    baselines = short_range.selectExpr("city_name", "dt AS settled", "outcome AS guess")
    return (
        scores.filter("lead_day > 0")
        .withColumn("settled", F.expr(f"dt - (lead_day + 1L) * {DAY}"))
        .join(baselines, ["city_name", "settled"])
        .groupBy("lead_day")
        .agg(
            F.sum("cases").alias("case_count"),
            F.expr("sum(misses) / sum(cases) AS forecast_mae"),
            F.expr("sum(cases * abs(guess - outcome)) / sum(cases) AS persistence_mae"),
        )
        .withColumn("skill", 1 - F.try_divide("forecast_mae", "persistence_mae"))
    )


def lead_bias_regression(history: DataFrame) -> DataFrame:
    """Fit a least-squares regression of temperature error on lead time in days for each city."""
    lead_varies = "min(lead) < max(lead)"
    residual_variance = (
        "var_pop(error) - covar_pop(error, lead) * regr_slope(error, lead)"
    )
    by_city = build_temperature_cases(history).groupBy("city_name")
    return by_city.agg(
        F.count("*").alias("case_count"),
        F.expr(f"IF({lead_varies}, regr_slope(error, lead), NULL) AS slope"),
        F.expr(f"IF({lead_varies}, regr_intercept(error, lead), NULL) AS intercept"),
        F.expr(
            f"IF({lead_varies}, sqrt(greatest({residual_variance}, 0D)), NULL) AS residual_rmse"
        ),
    )


def running_bias_estimate(history: DataFrame) -> DataFrame:
    """Estimate each city's temperature bias as an exponential moving average of daily mean error.

    The recurrence is unrolled into a cumulative sum with growing weights. To avoid overflow, the
    sum is computed in chunks of `_DECAY_ROWS` days, each carrying its last value into the next.
    """
    daily_errors = (
        build_temperature_cases(history)
        .groupBy(
            "city_name", F.col("forecast_time").cast("date").alias("forecast_date")
        )
        .agg(F.avg("error").alias("day_error"))
    )
    city_window = Window.partitionBy("city_name").orderBy("forecast_date")
    chunk_window = Window.partitionBy(
        "city_name", F.expr(f"day div {_DECAY_ROWS}")
    ).orderBy("day")
    chunk_position = F.col("day") % _DECAY_ROWS + 1
    decay = F.pow(1 - SMOOTHING_FACTOR, chunk_position)
    weighted_error = F.col("day_error") * F.when(F.col("day") == 0, 1).otherwise(
        SMOOTHING_FACTOR
    )
    prev_chunk_bias = F.expr(
        f"lag(IF((day + 1) % {_DECAY_ROWS} = 0, in_span, NULL)) IGNORE NULLS"
    )
    return (
        daily_errors.withColumn("day", F.row_number().over(city_window) - 1)
        .withColumn("in_span", F.sum(weighted_error / decay).over(chunk_window) * decay)
        .withColumn(
            "bias",
            F.col("in_span") + F.zeroifnull(prev_chunk_bias.over(city_window)) * decay,
        )
        .select(*daily_errors.columns, "bias")
    )


def hazard_warning_scores(history: DataFrame) -> DataFrame:
    """Count hits, misses and false alarms of early frost, heat and wind warnings per lead day.

    Each hazard's cases and outcomes use only rows where that hazard's measure is plausible.
    """
    warning_flags = [
        F.when(is_plausible(measure), F.expr(f"int({measure} {comparison})")).alias(
            hazard
        )
        for hazard, (measure, comparison) in HAZARDS.items()
    ]
    outcome_columns = {f"{hazard}_came": hazard for hazard in HAZARDS}
    stack_args = ", ".join(
        f"'{hazard}', {hazard}, {outcome}"
        for outcome, hazard in outcome_columns.items()
    )
    flagged = history.select(*FORECAST_KEY, *warning_flags, *LINEAGE_COLUMNS)
    return (
        with_outcomes(flagged, outcome_columns, IS_EARLY)
        .groupBy(F.expr("int(lead) AS lead_day"), *HAZARDS, *outcome_columns)
        .count()
        .selectExpr(
            "lead_day",
            "count",
            f"stack({len(HAZARDS)}, {stack_args}) AS (hazard, warned, came)",
        )
        .filter("warned IS NOT NULL AND came IS NOT NULL")
        .groupBy("hazard", "lead_day")
        .agg(
            F.sum("count").alias("case_count"),
            F.expr("sum(count * warned * came) AS hits"),
            F.expr("sum(count * (1 - warned) * came) AS misses"),
            F.expr("sum(count * warned * (1 - came)) AS false_alarms"),
        )
        .selectExpr(
            "*",
            "try_divide(hits, hits + misses) AS hit_rate",
            "try_divide(false_alarms, hits + false_alarms) AS false_alarm_ratio",
        )
    )


def _entries_with_lead(snapshots: DataFrame, field: str) -> DataFrame:
    entries = keyed_entries(snapshots, [field], first_per_time=True)
    return with_column_once(
        entries, "lead", days_between("fetched_at", epoch_to_timestamp("dt"))
    )


def rain_probability_reliability(snapshots: DataFrame) -> DataFrame:
    """Compare early precipitation probabilities with the rain or snow rate in final forecasts.

    Probabilities are pre-aggregated per bin, with squared errors for both possible outcomes,
    before the join to outcomes. Each city and time therefore contributes only a few rows to the
    join, regardless of how often it was fetched.
    """
    join_keys = ["city_id", "dt"]
    short_range = (
        _entries_with_lead(snapshots, "weather")
        .withColumn("description", first_description("weather"))
        .filter(f"{IS_SHORT_RANGE} AND description IS NOT NULL")
    )
    outcomes = latest_snapshot(short_range, per=join_keys).select(
        *join_keys, wet().alias("outcome")
    )
    binned_probabilities = (
        _entries_with_lead(snapshots, "pop")
        .filter(F.expr(IS_EARLY) & is_plausible("pop"))
        .selectExpr(
            *join_keys,
            "pop",
            "int(lead) AS lead_day",
            "least(int(10 * pop), 9) AS pop_bin",
        )
        .groupBy(*join_keys, "lead_day", "pop_bin")
        .agg(
            F.count("*").alias("cases"),
            F.sum("pop").alias("pops"),
            F.expr("sum(pop * pop) AS error_if_dry"),
            F.expr("sum((1 - pop) * (1 - pop)) AS error_if_wet"),
        )
    )
    return (
        binned_probabilities.join(outcomes, join_keys)
        .groupBy("lead_day", "pop_bin")
        .agg(
            F.sum("cases").alias("case_count"),
            F.expr("sum(pops) / sum(cases) AS mean_pop"),
            F.expr("sum(outcome * cases) / sum(cases) AS wet_share"),
            F.expr(
                "sum(IF(outcome = 1, error_if_wet, error_if_dry)) / sum(cases) AS brier"
            ),
        )
    )
