"""Pair early forecasts with the latest short-range forecast for verification.

The tables contain no observations, so the latest forecast made less than a day ahead is used as a
proxy for ground truth (the outcome). A verification case is a forecast made at least a day ahead
that has such an outcome.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from forecastlake.functions.times import days_between, parse_forecast_time
from forecastlake.functions.weather import is_plausible
from forecastlake.operators.history import apply_fetch_timeline
from forecastlake.operators.timeline import Timeline
from forecastlake.schemas import FORECAST_KEY, LINEAGE_COLUMNS

IS_SHORT_RANGE = "lead >= 0 AND lead < 1"
IS_EARLY = "lead >= 1"


def with_outcomes(
    history: DataFrame, outcomes: Mapping[str, str], condition: str
) -> DataFrame:
    """Add ``lead`` in days and outcomes to warehouse rows, deduplicate, and filter on ``condition``.

    ``outcomes`` maps each new column to a SQL expression, whose value is taken from the latest
    short-range row where it is not null. A row with an invalid time has a null lead, and so is
    never short-range.
    """

    def add_outcomes(df: DataFrame, timeline: Timeline) -> DataFrame:
        df = df.withColumn("lead", days_between("fetched_at", parse_forecast_time()))
        for name, value_expr in outcomes.items():
            df = timeline.last(df, name, f"IF({IS_SHORT_RANGE}, {value_expr}, NULL)")
        return timeline.once_per(df, timeline.order).filter(condition)

    return apply_fetch_timeline(history, add_outcomes)


def build_verification_cases(history: DataFrame, value_expr: str) -> DataFrame:
    """Return distinct verification cases, with ``lead`` and the ``outcome`` of ``value_expr``."""
    return with_outcomes(
        history, {"outcome": value_expr}, f"{IS_EARLY} AND outcome IS NOT NULL"
    )


def filter_plausible_temperatures(history: DataFrame) -> DataFrame:
    """Return the key, temperature and lineage columns of rows with a plausible temperature."""
    plausible = history.filter(is_plausible("temperature_celsius"))
    return plausible.select(*FORECAST_KEY, "temperature_celsius", *LINEAGE_COLUMNS)


def build_temperature_cases(history: DataFrame) -> DataFrame:
    """Build cases from plausible temperatures, with ``lead``, ``outcome`` and ``error``."""
    cases = build_verification_cases(
        filter_plausible_temperatures(history), "temperature_celsius"
    )
    return cases.selectExpr("*", "temperature_celsius - outcome AS error")
