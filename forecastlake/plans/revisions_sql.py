"""DuckDB SQL for the forecast revision reports."""

from forecastlake.sql_fragments import TIMED_FORECASTS, first_per_group

_FORECAST_ISSUES = first_per_group(
    f"{TIMED_FORECASTS} WHERE temperature_celsius BETWEEN -90 AND 60",
    "city_name, ts, fetched_at",
)

FORECAST_REVISIONS_SQL = f"""
WITH lists AS (
    SELECT city_name, forecast_time, list(temperature_celsius ORDER BY fetched_at) AS said
    FROM {_FORECAST_ISSUES} GROUP BY ALL),
moved AS (
    SELECT *,
        [said[i + 1] - said[i] FOR i IN range(1, len(said)) IF said[i + 1] != said[i]] AS moves
    FROM lists)
SELECT city_name, forecast_time, len(said) AS issues,
    said[1] AS first_celsius, said[-1] AS last_celsius,
    coalesce(list_max([abs(move) FOR move IN moves]), 0) AS largest_revision,
    coalesce(list_sum([abs(move) FOR move IN moves]), 0) AS total_movement,
    len([i FOR i IN range(1, len(moves)) IF moves[i] * moves[i + 1] < 0]) AS reversals
FROM moved"""


def _as_of(lead_days: int) -> str:
    return first_per_group(
        f"timed WHERE fetched_at <= ts - INTERVAL {lead_days} DAY", "city_name, ts"
    )


DAY_AHEAD_FORECASTS_SQL = f"""
WITH timed AS MATERIALIZED {TIMED_FORECASTS}
SELECT city_name, forecast_time, one.temperature_celsius AS celsius_1d,
    two.temperature_celsius AS celsius_2d, three.temperature_celsius AS celsius_3d,
    one.description AS description_1d, one.fetched_at AS fetched_at_1d
FROM (SELECT DISTINCT city_name, forecast_time FROM timed)
LEFT JOIN {_as_of(1)} AS one USING (city_name, forecast_time)
LEFT JOIN {_as_of(2)} AS two USING (city_name, forecast_time)
LEFT JOIN {_as_of(3)} AS three USING (city_name, forecast_time)"""

LAGGED_ENSEMBLE_SQL = f"""
SELECT city_name, forecast_time, count(*) AS members,
    sum(pow(0.5, age) * temperature_celsius) / sum(pow(0.5, age)) AS blend_celsius,
    median(temperature_celsius) AS median_celsius, stddev_samp(temperature_celsius) AS spread
FROM (
    SELECT *, lead_days - min(lead_days) OVER (PARTITION BY city_name, ts) AS age FROM {_FORECAST_ISSUES})
GROUP BY ALL"""
