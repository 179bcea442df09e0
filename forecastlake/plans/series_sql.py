"""DuckDB SQL for the time-series reports."""

from forecastlake.sql_fragments import CONDITION, CURRENT_FORECASTS, finite_or_null

ROLLING_DAY_STATISTICS_SQL = f"""
WITH series AS MATERIALIZED (SELECT *, {finite_or_null("temperature_celsius")} AS celsius FROM {CURRENT_FORECASTS})
SELECT here.city_name, here.forecast_time, count(past.celsius) AS points,
    avg(past.celsius) AS mean_celsius, min(past.celsius) AS min_celsius,
    max(past.celsius) AS max_celsius, here.pressure - yesterday.pressure AS pressure_change
FROM series AS here
JOIN series AS past ON past.city_name = here.city_name
    AND past.ts <= here.ts AND past.ts > here.ts - INTERVAL 24 HOUR
LEFT JOIN series AS yesterday ON yesterday.city_name = here.city_name
    AND yesterday.ts = here.ts - INTERVAL 24 HOUR
GROUP BY ALL"""

TEMPERATURE_ANOMALIES_SQL = f"""
WITH normals AS (
    SELECT *, median(temperature_celsius) OVER (PARTITION BY city_name, hour(ts)) AS normal_celsius
    FROM {CURRENT_FORECASTS} WHERE isfinite(temperature_celsius)),
spreads AS (
    SELECT *, count(*) OVER same_hour AS members,
        median(abs(temperature_celsius - normal_celsius)) OVER same_hour AS spread
    FROM normals WINDOW same_hour AS (PARTITION BY city_name, hour(ts)))
SELECT city_name, forecast_time, temperature_celsius, normal_celsius,
    (temperature_celsius - normal_celsius) / (1.4826 * spread) AS score
FROM spreads WHERE members >= 10 AND spread > 0 AND abs(score) > 3.5"""

HAZARD_EPISODES_SQL = f"""
WITH judged AS (
    SELECT *, if(hazard = 'wind', wind_speed, temperature_celsius) AS reading,
        coalesce(isfinite(reading) AND CASE hazard WHEN 'frost' THEN reading < 0
            WHEN 'heat' THEN reading >= 35 ELSE reading >= 14 END, false) AS met
    FROM (SELECT *, unnest(['frost', 'heat', 'wind']) AS hazard FROM {CURRENT_FORECASTS})),
linked AS (
    SELECT *, lag(met) OVER in_order AND ts <= lag(ts) OVER in_order + INTERVAL 3 HOUR AS goes_on
    FROM judged WINDOW in_order AS (PARTITION BY city_name, hazard ORDER BY ts)),
numbered AS (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY city_name, hazard ORDER BY ts) AS episode
    FROM linked WHERE met)
SELECT city_name, hazard, min(forecast_time) AS start_time, max(forecast_time) AS end_time,
    count(*) AS points, if(hazard = 'frost', min(reading), max(reading)) AS peak
FROM numbered GROUP BY city_name, hazard, episode"""

HOURLY_INTERPOLATION_SQL = f"""
WITH known AS MATERIALIZED (
    SELECT city_name, ts, temperature_celsius, lead(ts) OVER in_order AS next_ts,
        lead(temperature_celsius) OVER in_order AS next_celsius
    FROM {CURRENT_FORECASTS} WHERE isfinite(temperature_celsius)
    WINDOW in_order AS (PARTITION BY city_name ORDER BY ts))
SELECT city_name, ts AS hour_start, temperature_celsius, false AS interpolated
FROM known WHERE ts = date_trunc('hour', ts)
UNION ALL
SELECT city_name, hour_start, temperature_celsius + (next_celsius - temperature_celsius)
    * epoch(hour_start - ts) / epoch(next_ts - ts), true
FROM (SELECT *, date_trunc('hour', ts) + to_hours(unnest(range(1, 8))) AS hour_start FROM known)
WHERE next_ts <= ts + INTERVAL 6 HOUR AND hour_start < next_ts"""

CONDITION_TRANSITIONS_SQL = f"""
WITH described AS MATERIALIZED (
    SELECT city_name, ts, {CONDITION} AS weather FROM {CURRENT_FORECASTS} WHERE weather IS NOT NULL)
SELECT earlier.weather AS from_condition, later.weather AS to_condition, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.weather) AS probability
FROM described AS earlier JOIN described AS later
    ON later.city_name = earlier.city_name AND later.ts = earlier.ts + INTERVAL 3 HOUR
GROUP BY earlier.weather, later.weather"""

_SQUARED_DISTANCE = " + ".join(
    f"pow(target.profile[{step}] - analog.profile[{step}], 2)" for step in range(1, 9)
)

ANALOG_DAYS_SQL = f"""
WITH profiles AS MATERIALIZED (
    SELECT city_name, ts::DATE AS day, list(temperature_celsius ORDER BY ts) AS profile
    FROM {CURRENT_FORECASTS} WHERE isfinite(temperature_celsius) AND epoch(ts) % 10800 = 0
    GROUP BY ALL HAVING count(*) = 8),
pairs AS (
    SELECT target.city_name, target.day AS target_date, analog.city_name AS analog_city,
        analog.day AS analog_date, sqrt({_SQUARED_DISTANCE}) AS distance
    FROM (FROM profiles QUALIFY day = max(day) OVER (PARTITION BY city_name)) AS target
    JOIN profiles AS analog ON analog.day < target.day)
SELECT city_name,
    (row_number() OVER (
        PARTITION BY city_name ORDER BY distance, analog_date, analog_city))::INTEGER AS place,
    target_date, analog_city, analog_date, distance
FROM pairs QUALIFY place <= 5"""
