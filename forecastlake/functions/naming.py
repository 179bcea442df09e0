"""Raw snapshot file names and request URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecastlake.functions.columns import as_column

# A raw snapshot is named raw_weather_<lower-case city>_<yyyy-MM-dd_HHmmss>.json.
_SNAPSHOT_NAME_PATTERN = r"(?s)\Araw_weather_(.*)_\d{4}-\d\d-\d\d_\d{6}\.json\z"


def snapshot_name(city: Column | str, fetched_at: Column | str) -> Column:
    """Build the file name for a city's response, truncating the fetch time to seconds."""
    truncated_time = F.substring(as_column(fetched_at).cast("string"), 1, 19)
    suffix = F.translate(truncated_time, " :", "_")
    return F.concat(
        F.lit("raw_weather_"), F.lower(city), F.lit("_"), suffix, F.lit(".json")
    )


def city_from_snapshot_name(name: Column | str) -> Column:
    """Extract the city from a snapshot name, or null if the name doesn't match the pattern."""
    return F.get(F.regexp_extract_all(name, F.lit(_SNAPSHOT_NAME_PATTERN), 1), 0)


def request_url(endpoint: str, city: Column | str) -> Column:
    """Build the forecast URL for a city. The API key is added only when the request is sent."""
    return F.concat(F.lit(f"{endpoint}?q="), F.url_encode(city))
