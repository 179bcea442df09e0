"""DuckDB SQL for the summaries of current forecasts."""

from forecastlake.sql_fragments import (
    CONDITION,
    CURRENT_FORECASTS,
    CURRENT_ENTRIES,
    ZERO_CELSIUS,
    finite_or_null,
)

DAILY_CITY_SUMMARY_SQL = f"""
SELECT city_name, ts::DATE AS forecast_date, count(*) AS points,
    min(celsius) AS min_celsius, max(celsius) AS max_celsius, avg(celsius) AS mean_celsius,
    avg(pressure) AS mean_pressure, max({finite_or_null("wind_speed")}) AS max_wind,
    first(weather ORDER BY frequency DESC, weather) AS main_description
FROM (
    SELECT *, {finite_or_null("temperature_celsius")} AS celsius, {CONDITION} AS weather,
        count(weather) OVER (PARTITION BY city_name, ts::DATE, weather) AS frequency
    FROM {CURRENT_FORECASTS})
GROUP BY ALL"""

MONTHLY_DEGREE_DAYS_SQL = f"""
WITH days AS (
    SELECT city_name, ts::DATE AS day,
        (min(temperature_celsius) + max(temperature_celsius)) / 2 AS celsius
    FROM {CURRENT_FORECASTS} WHERE temperature_celsius BETWEEN -90 AND 60 GROUP BY ALL),
months AS (
    SELECT city_name, date_trunc('month', day)::DATE AS month_start, count(*) AS day_count,
        sum(greatest(18 - celsius, 0)) AS heating_degree_days,
        sum(greatest(celsius - 18, 0)) AS cooling_degree_days
    FROM days GROUP BY ALL)
SELECT *,
    sum(heating_degree_days) OVER (PARTITION BY city_name ORDER BY month_start) AS heating_to_date
FROM months"""

DAILY_EXTREME_CITIES_SQL = f"""
WITH days AS MATERIALIZED (SELECT *, ts::DATE AS forecast_date FROM {CURRENT_FORECASTS}),
extremes AS (
    SELECT forecast_date, city_name, 'hottest' AS category, max(temperature_celsius) AS extreme
    FROM days WHERE temperature_celsius BETWEEN -90 AND 60 GROUP BY ALL
    UNION ALL SELECT forecast_date, city_name, 'coldest', min(temperature_celsius)
    FROM days WHERE temperature_celsius BETWEEN -90 AND 60 GROUP BY ALL
    UNION ALL SELECT forecast_date, city_name, 'windiest', max(wind_speed)
    FROM days WHERE wind_speed BETWEEN 0 AND 120 GROUP BY ALL)
SELECT forecast_date, category,
    (row_number() OVER (
        PARTITION BY forecast_date, category
        ORDER BY if(category = 'coldest', 1, -1) * extreme, city_name))::INTEGER AS place,
    city_name, extreme
FROM extremes QUALIFY place <= 10"""

COUNTRY_ROLLUP_SQL = f"""
SELECT CASE grouping(country, forecast_date)
        WHEN 0 THEN 'country_day' WHEN 1 THEN 'country' ELSE 'all' END AS grain,
    country, forecast_date, count(DISTINCT city_id) AS cities, count(*) AS points,
    avg({finite_or_null("entry.main.temp")} - {ZERO_CELSIUS}) AS mean_celsius,
    max({finite_or_null("wind_speed")}) AS max_wind,
    avg(coalesce({finite_or_null("entry.rain.mm")} > 0, false)::INTEGER) AS rain_share
FROM (
    SELECT *, city.country AS country, make_timestamp(dt * 1000000)::DATE AS forecast_date
    FROM {CURRENT_ENTRIES})
GROUP BY ROLLUP (country, forecast_date)"""

WIND_ROSE_SQL = f"""
SELECT city_id,
    CASE WHEN wind_speed < 0.5 THEN 'calm' ELSE
        ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][round(entry.wind.deg / 45)::INTEGER + 1]
    END AS sector,
    count(*) AS points, count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share,
    avg(wind_speed) AS mean_speed, max(wind_speed) AS max_speed
FROM {CURRENT_ENTRIES} WHERE wind_speed BETWEEN 0 AND 120 AND entry.wind.deg BETWEEN 0 AND 360
GROUP BY city_id, sector"""
