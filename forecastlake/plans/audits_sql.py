"""DuckDB SQL for the warehouse table audits."""

from forecastlake.sql_fragments import (
    ARCHIVED_ENTRIES,
    DEDUPLICATED_ENTRIES,
    FORECAST_SELECT_LIST,
    TIMED_FORECASTS,
    finite_or_null,
    null_counts,
)

COUNT_ROWS_SQL = "SELECT count(*) AS row_count FROM forecast_history"

AUDIT_TABLE_SQL = """
SELECT count(*) AS total_rows, min(forecast_time) AS earliest_forecast,
    max(forecast_time) AS latest_forecast, count(DISTINCT city_name) AS unique_cities
FROM forecast_history"""

NULL_PROFILE_SQL = null_counts("forecast_history")

ROWS_WITH_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, * FROM forecast_history WHERE {name} IS NULL"
    for name in FORECAST_SELECT_LIST.split(", ")
)

NULL_RATE_DRIFT_SQL = f"""
WITH once AS MATERIALIZED (SELECT DISTINCT *, fetched_at::DATE AS fetch_date FROM forecast_history),
counts AS ({null_counts("once", per="fetch_date,")})
SELECT *, coalesce(null_rate - baseline_rate > 0.05, false) AS alert
FROM (
    SELECT *, null_count / row_count AS null_rate, (
        SELECT sum(null_count) / sum(row_count) FROM counts
        WHERE column_name = today.column_name AND today.fetch_date - fetch_date BETWEEN 1 AND 7
    ) AS baseline_rate
    FROM counts AS today)"""

RECONCILE_SNAPSHOTS_WITH_TABLE_SQL = f"""
WITH expected AS (
    SELECT snapshot_name, count(pos) AS expected_rows
    FROM snapshots LEFT JOIN {DEDUPLICATED_ENTRIES} USING (snapshot_name) GROUP BY ALL),
loaded AS (
    SELECT snapshot_name, count(*) AS with_repeats, count(DISTINCT pos) AS without_repeats
    FROM forecast_history GROUP BY ALL)
SELECT snapshot_name, expected_rows,
    coalesce(with_repeats, 0) AS table_rows, coalesce(without_repeats, 0) AS distinct_rows,
    CASE WHEN expected_rows IS NULL THEN 'not_archived'
        WHEN table_rows = 0 THEN if(expected_rows = 0, 'nothing_to_load', 'not_loaded')
        WHEN distinct_rows != expected_rows THEN 'mismatch'
        WHEN table_rows > distinct_rows THEN 'reloaded' ELSE 'ok' END AS state
FROM expected FULL JOIN loaded USING (snapshot_name)"""

CONFLICTING_ENTRIES_SQL = f"""
SELECT snapshot_name, dt, count(*) AS entries, min(pos) AS first_pos,
    count(DISTINCT (entry.main.temp, pressure, wind_speed, description)) AS variants,
    max({finite_or_null("entry.main.temp")}) - min({finite_or_null("entry.main.temp")}) AS temp_spread
FROM {ARCHIVED_ENTRIES} WHERE dt IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

FORECAST_COVERAGE_GAPS_SQL = f"""
SELECT city_name, forecast_time AS gap_after, lead(forecast_time) OVER in_order AS gap_before,
    (epoch(lead(ts) OVER in_order) - epoch(ts)) / 3600 AS gap_hours
FROM (SELECT DISTINCT city_name, forecast_time, ts FROM {TIMED_FORECASTS})
WINDOW in_order AS (PARTITION BY city_name ORDER BY ts) QUALIFY gap_hours > 3"""

_DIFFERENCES = ", ".join(
    f"CASE WHEN fresh.{name} IS DISTINCT FROM kept.{name} THEN '{name}' END"
    for name in [*FORECAST_SELECT_LIST.split(", "), "fetched_at"]
)

RECONCILE_LOADED_VALUES_SQL = f"""
WITH pairs AS (
    SELECT snapshot_name, fresh.pos AS fresh_pos, kept.pos AS kept_pos,
        CASE WHEN fresh.pos = kept.pos THEN list_distinct([{_DIFFERENCES}]) END AS differences
    FROM {DEDUPLICATED_ENTRIES} AS fresh
    FULL JOIN (SELECT DISTINCT * FROM forecast_history) AS kept USING (snapshot_name, pos))
SELECT snapshot_name, count(*) FILTER (len(differences) = 0) AS matching_rows,
    count(*) FILTER (len(differences) > 0) AS changed_rows,
    count(*) - count(kept_pos) AS missing_rows, count(*) - count(fresh_pos) AS unexpected_rows,
    list_sort(list_distinct(flatten(list(differences)))) AS changed_columns
FROM pairs
SEMI JOIN snapshots USING (snapshot_name) SEMI JOIN forecast_history USING (snapshot_name)
GROUP BY snapshot_name"""
