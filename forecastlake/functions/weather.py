"""Unit conversions, range checks and weather description helpers."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecastlake.functions.columns import as_column

ZERO_CELSIUS_IN_KELVIN = 273.15

# Inclusive bounds for physically plausible surface weather, by column.
PLAUSIBLE_RANGES = {
    "temperature_celsius": (-90, 60),
    "kelvin": (183.15, 333.15),
    "pressure": (850, 1100),
    "wind_speed": (0, 120),
    "wind_deg": (0, 360),
    "pop": (0, 1),
}

# Maps each hazard to its measurement column and SQL threshold condition.
HAZARDS = {
    "frost": ("temperature_celsius", "< 0"),
    "heat": ("temperature_celsius", ">= 35"),
    "wind": ("wind_speed", ">= 14"),
}


def kelvin_to_celsius(kelvin: Column | str) -> Column:
    """Convert to Celsius in double precision, rounding to two decimals with ties away from zero.

    Spark's ``round`` converts via a decimal string, which would be a third of the flattening cost.
    It is only needed near ties; elsewhere ``rint`` on hundredths gives the same result.
    """
    celsius = as_column(kelvin) - ZERO_CELSIUS_IN_KELVIN
    hundredths = F.rint(celsius * 100)
    use_fast_path = (F.abs(celsius * 100 - hundredths) < 0.49) & (F.abs(celsius) < 1e9)
    without_negative_zero = hundredths / 100 + 0.0
    return F.when(use_fast_path, without_negative_zero).otherwise(F.round(celsius, 2))


def first_description(weather: Column | str) -> Column:
    """Return the first weather condition's description, or null if the array is null or empty."""
    return F.get(weather, 0).getField("description")


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither NaN nor infinite."""
    return F.abs(value) <= sys.float_info.max


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def is_plausible(col_name: str) -> Column:
    """Check that a column's value is within its `PLAUSIBLE_RANGES` bounds. False for NaN."""
    low, high = PLAUSIBLE_RANGES[col_name]
    return F.expr(f"{col_name} >= {low} AND {col_name} <= {high}")


def plausible_or_null(col_name: str) -> Column:
    """Replace values outside the column's plausible range with null."""
    return F.when(is_plausible(col_name), F.col(col_name))


def condition(description: Column | str = "description") -> Column:
    """Trim and lowercase a description, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(description)), F.lit(""))


def wet(description: Column | str = "description") -> Column:
    """Return 1 if the description contains "rain" or "snow", 0 if not, and null for null input."""
    text = F.lower(description)
    return (text.contains("rain") | text.contains("snow")).cast("int")
