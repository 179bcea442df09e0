"""Quarantine invalid responses and forecast rows with their rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.columns import matching_condition_names
from forecastlake.functions.times import parse_forecast_time
from forecastlake.functions.weather import is_plausible
from forecastlake.operators.evaluation import with_column_once
from forecastlake.operators.history import distinct_rows
from forecastlake.operators.payloads import deduplicate_payloads, validate_payloads


def _write_quarantine_split(df: DataFrame, valid_expr: str, path: str) -> DataFrame:
    """Write ``<path>/part=accepted`` and ``<path>/part=quarantined``, and read both back.

    Writing both in a single pass guarantees that each row ends up in exactly one partition.
    """
    labeled = df.withColumn(
        "part", F.expr(f"IF({valid_expr}, 'accepted', 'quarantined')")
    )
    labeled.write.partitionBy("part").parquet(path)
    return df.sparkSession.read.schema(labeled.schema).parquet(path)


def quarantine_payloads(payloads: DataFrame, path: str) -> DataFrame:
    """Write deduplicated requests with their validation result and raw body to a new ``path``."""
    validated = validate_payloads(deduplicate_payloads(payloads)).selectExpr(
        *payloads.columns,
        "verdict",
        "IF(verdict = 'ok', array_size(list), NULL) AS entries",
    )
    return _write_quarantine_split(validated, "verdict = 'ok'", path)


def quarantine_forecasts(history: DataFrame, path: str) -> DataFrame:
    """Write deduplicated forecast rows with their rule violations to a new ``path``.

    Null measures pass validation, but NaN values fail.
    """
    violations = {
        "no_city": F.expr("coalesce(trim(city_name), '') = ''"),
        "no_time": F.isnull(parse_forecast_time()),
        "temperature": ~is_plausible("temperature_celsius"),
        "pressure": ~is_plausible("pressure"),
        "wind": ~is_plausible("wind_speed"),
    }
    validated = with_column_once(
        distinct_rows(history), "reasons", matching_condition_names(violations)
    )
    return _write_quarantine_split(validated, "array_size(reasons) = 0", path)
