"""DuckDB SQL equivalent of the daily job's report over a full request log."""

from forecastlake.sql_fragments import IS_USABLE, DISTINCT_REQUESTS, decoded, entries

DAILY_EXTRACT_THEN_LOAD_SQL = f"""
WITH runs AS (SELECT DISTINCT fetched_at::DATE AS run_date FROM payloads),
lake AS MATERIALIZED (FROM {DISTINCT_REQUESTS} WHERE {IS_USABLE}),
chosen AS (
    FROM runs JOIN lake ON fetched_at::DATE <= run_date
    QUALIFY row_number() OVER (
        PARTITION BY run_date, lower(city_query) ORDER BY fetched_at DESC, request_id DESC) = 1),
loaded AS MATERIALIZED (
    SELECT DISTINCT run_date AS loaded_on, city_name, forecast_time
    FROM {entries(decoded("chosen"))})
SELECT run_date,
    (SELECT count(*) FROM lake WHERE fetched_at::DATE = run_date) AS landed,
    count(*) FILTER (loaded_on = run_date) AS appended, count(loaded_on) AS total_rows,
    min(forecast_time) AS earliest_forecast, max(forecast_time) AS latest_forecast,
    count(DISTINCT city_name) AS unique_cities
FROM runs LEFT JOIN loaded ON loaded_on <= run_date GROUP BY run_date"""
