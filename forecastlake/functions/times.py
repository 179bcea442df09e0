"""UTC time arithmetic.

All calculations use TIMESTAMP_NTZ values and intervals. The time-zone-aware built-ins would shift
times that fall in a DST gap of the session time zone, and conflate those in a DST overlap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecastlake.functions.columns import as_column

HOUR = 3_600
DAY = 24 * HOUR
FORECAST_STEP = 3 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_FORECAST_TIME_PATTERN = r"\A\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"


def micros_to_timestamp(micros: Column | str) -> Column:
    """Convert epoch microseconds to TIMESTAMP_NTZ."""
    return F.expr(_EPOCH) + F.try_multiply(F.expr(_MICROSECOND), micros)


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Convert epoch seconds to TIMESTAMP_NTZ, returning null on overflow."""
    return F.expr(_EPOCH) + F.try_multiply(F.expr("INTERVAL '1' SECOND"), seconds)


def epoch_to_text(seconds: Column | str) -> Column:
    """Format epoch seconds as a UTC ``yyyy-MM-dd HH:mm:ss`` string."""
    return epoch_to_timestamp(seconds).cast("string")


def epoch_to_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return epoch_to_timestamp(seconds).cast("date")


def _micros_between(start: Column | str, end: Column | str) -> Column:
    return F.call_function("div", F.try_subtract(end, start), F.expr(_MICROSECOND))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours between two TIMESTAMP_NTZ values."""
    return _micros_between(start, end) / (HOUR * 1e6)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional days between two TIMESTAMP_NTZ values."""
    return _micros_between(start, end) / (DAY * 1e6)


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ value to whole epoch seconds."""
    return (as_column(timestamp) - F.expr(_EPOCH)).cast("bigint")


def parse_forecast_time(text: Column | str = "forecast_time") -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp. Invalid times and other formats return null."""
    text = as_column(text)
    return F.when(text.rlike(_FORECAST_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def fetch_date(fetched_at: Column | str = "fetched_at") -> Column:
    """Return the UTC date of a fetch."""
    return as_column(fetched_at).cast("date")


def forecast_week(text: Column | str = "forecast_time") -> Column:
    """Truncate a forecast time to its week's Monday. Five-day forecasts span at most two weeks."""
    return F.trunc(F.substring(text, 1, 10).try_cast("date"), "week")
