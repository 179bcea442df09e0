"""DuckDB SQL for the request log reports."""

from forecastlake.sql_fragments import IS_USABLE, DISTINCT_REQUESTS

_REQUEST_WINDOW = "(PARTITION BY city_query ORDER BY fetched_at, request_id)"

LOCATION_FETCH_COVERAGE_SQL = f"""
WITH successes AS MATERIALIZED (SELECT city_query, fetched_at FROM payloads WHERE {IS_USABLE}),
days AS (
    SELECT unnest(generate_series(
        min(fetched_at)::DATE, max(fetched_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM payloads),
cities AS (
    SELECT city_query, min(added_at)::DATE AS listed_on, max(fetched_at) AS last_success,
        list(fetched_at::DATE) AS served
    FROM locations LEFT JOIN successes USING (city_query) WHERE city_query IS NOT NULL GROUP BY ALL)
SELECT city_query, count(day)::INTEGER AS due_days,
    coalesce(list(day ORDER BY day) FILTER (NOT list_contains(served, day)), []) AS missed_dates,
    last_success,
    (epoch_us((SELECT max(fetched_at) FROM payloads)) - epoch_us(last_success)) / 3600e6
        AS hours_stale
FROM cities LEFT JOIN days ON day >= coalesce(listed_on, DATE '0001-01-01')
GROUP BY city_query, last_success"""

REQUEST_RATE_PEAKS_SQL = f"""
SELECT fetched_at::DATE AS fetch_date, count(*) AS requests,
    count(*) FILTER (status = 429) AS throttled,
    first(started ORDER BY sent DESC, started) AS busiest_minute, max(sent) AS peak_requests
FROM (
    SELECT *, date_trunc('minute', fetched_at) AS started,
        count(*) OVER (PARTITION BY date_trunc('minute', fetched_at)) AS sent
    FROM {DISTINCT_REQUESTS})
GROUP BY ALL"""

FETCH_FAILURE_STREAKS_SQL = f"""
WITH numbered AS (
    SELECT *, sum(success::INTEGER) OVER {_REQUEST_WINDOW} AS successes,
        CASE WHEN lead(success) OVER {_REQUEST_WINDOW} THEN lead(fetched_at) OVER {_REQUEST_WINDOW} END AS ends
    FROM (SELECT *, {IS_USABLE} AS success FROM {DISTINCT_REQUESTS}))
SELECT city_query, first(request_id ORDER BY fetched_at, request_id) AS first_request_id,
    min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at, count(*) AS failures,
    max(ends) AS recovered_at
FROM numbered WHERE NOT success GROUP BY city_query, successes"""

UNCHANGED_PAYLOADS_SQL = f"""
WITH compared AS (
    SELECT *, body IS DISTINCT FROM lag(body) OVER {_REQUEST_WINDOW} AS changed
    FROM {DISTINCT_REQUESTS} WHERE {IS_USABLE}),
runs AS (SELECT *, sum(changed::INTEGER) OVER {_REQUEST_WINDOW} AS run FROM compared)
SELECT request_id, city_query, fetched_at, first(request_id) OVER one_run AS first_request_id,
    first(fetched_at) OVER one_run AS unchanged_since
FROM runs WINDOW one_run AS (PARTITION BY city_query, run ORDER BY fetched_at, request_id)
QUALIFY NOT changed"""

SERVICE_OUTAGES_SQL = f"""
WITH bad_hours AS (
    SELECT date_trunc('hour', fetched_at) AS started, count(DISTINCT city_query) AS asked,
        asked - count(DISTINCT city_query) FILTER (success) AS cities,
        count(*) FILTER (NOT success) AS failed, count(*) FILTER (status // 100 = 4) AS refused
    FROM (SELECT *, {IS_USABLE} AS success FROM {DISTINCT_REQUESTS})
    GROUP BY ALL HAVING cities > asked / 2),
runs AS (SELECT *, epoch(started) / 3600 - rank() OVER (ORDER BY started) AS run FROM bad_hours)
SELECT min(started) AS started_at, max(started) + INTERVAL 1 HOUR AS ended_at,
    max(cities) AS peak_cities, first(asked ORDER BY cities DESC, asked DESC) AS asked,
    sum(failed)::BIGINT AS failed_requests, sum(refused)::BIGINT AS client_errors
FROM runs GROUP BY run"""
