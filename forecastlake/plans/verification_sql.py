"""DuckDB SQL for the forecast verification reports."""

from forecastlake.sql_fragments import (
    DEDUPLICATED_ENTRIES,
    TIMED_FORECASTS,
    first_per_group,
)

_PLAUSIBLE = f"{TIMED_FORECASTS} WHERE temperature_celsius BETWEEN -90 AND 60"
_OUTCOMES = first_per_group(
    f"{_PLAUSIBLE} AND lead_days >= 0 AND lead_days < 1", "city_name, ts"
)
_CASES = f"""(
    SELECT early.*, late.temperature_celsius AS outcome, early.temperature_celsius - outcome AS miss
    FROM (FROM {_PLAUSIBLE} AND lead_days >= 1) AS early
    JOIN {_OUTCOMES} AS late USING (city_name, ts))"""

ERROR_BY_LEAD_DAY_SQL = f"""
SELECT city_name, floor(lead_days)::INTEGER AS lead_day, count(*) AS case_count,
    avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM {_CASES} GROUP BY ALL"""

SKILL_OVER_PERSISTENCE_SQL = f"""
WITH cases AS MATERIALIZED {_CASES}
SELECT floor(lead_days)::INTEGER AS lead_day, count(*) AS case_count,
    avg(abs(miss)) AS forecast_mae, avg(abs(earlier.outcome - cases.outcome)) AS persistence_mae,
    1 - forecast_mae / nullif(persistence_mae, 0) AS skill
FROM cases JOIN (SELECT city_name, ts, temperature_celsius AS outcome FROM {_OUTCOMES}) AS earlier
    ON earlier.city_name = cases.city_name
    AND earlier.ts = cases.ts - to_days(floor(lead_days)::INTEGER + 1)
GROUP BY lead_day"""

LEAD_BIAS_REGRESSION_SQL = f"""
WITH cases AS MATERIALIZED {_CASES},
lines AS (
    SELECT city_name, regr_slope(miss, lead_days) AS slope,
        regr_intercept(miss, lead_days) AS intercept
    FROM cases GROUP BY ALL HAVING count(DISTINCT lead_days) > 1)
SELECT city_name, count(*) AS case_count, slope, intercept,
    sqrt(avg(pow(miss - intercept - slope * lead_days, 2))) AS residual_rmse
FROM cases LEFT JOIN lines USING (city_name) GROUP BY ALL"""

RUNNING_BIAS_ESTIMATE_SQL = f"""
SELECT *, list_reduce(
    list(day_error) OVER (PARTITION BY city_name ORDER BY forecast_date),
    lambda so_far, today: 0.9 * so_far + 0.1 * today) AS bias
FROM (
    SELECT city_name, ts::DATE AS forecast_date, avg(miss) AS day_error
    FROM {_CASES} GROUP BY ALL)"""

HAZARD_WARNING_SCORES_SQL = f"""
WITH judged AS MATERIALIZED (
    SELECT *, 'frost' AS hazard, temperature_celsius < 0 AS met FROM {_PLAUSIBLE}
    UNION ALL SELECT *, 'heat', temperature_celsius >= 35 FROM {_PLAUSIBLE}
    UNION ALL SELECT *, 'wind', wind_speed >= 14 FROM {TIMED_FORECASTS} WHERE wind_speed BETWEEN 0 AND 120)
SELECT hazard, floor(early.lead_days)::INTEGER AS lead_day, count(*) AS case_count,
    count(*) FILTER (early.met AND late.met) AS hits,
    count(*) FILTER (late.met AND NOT early.met) AS misses,
    count(*) FILTER (early.met AND NOT late.met) AS false_alarms,
    avg(early.met::INTEGER) FILTER (late.met) AS hit_rate,
    avg((NOT late.met)::INTEGER) FILTER (early.met) AS false_alarm_ratio
FROM judged AS early
JOIN {first_per_group("judged WHERE lead_days >= 0 AND lead_days < 1", "hazard, city_name, ts")} AS late
    USING (hazard, city_name, ts)
WHERE early.lead_days >= 1 GROUP BY ALL"""

_SHORT_RANGE = (
    "timed WHERE lead_days >= 0 AND lead_days < 1 AND description IS NOT NULL"
)

RAIN_PROBABILITY_RELIABILITY_SQL = f"""
WITH timed AS MATERIALIZED (
    SELECT *, city.id AS city_id, entry.pop AS pop,
        (dt * 1000000 - epoch_us(fetched_at)) / 86400e6 AS lead_days
    FROM {DEDUPLICATED_ENTRIES}),
outcomes AS (
    SELECT city_id, dt, (description ILIKE '%rain%' OR description ILIKE '%snow%')::INTEGER AS wet
    FROM {first_per_group(_SHORT_RANGE, "city_id, dt")})
SELECT floor(lead_days)::INTEGER AS lead_day, least(floor(10 * pop), 9)::INTEGER AS pop_bin,
    count(*) AS case_count, avg(pop) AS mean_pop, avg(wet) AS wet_share,
    avg(pow(pop - wet, 2)) AS brier
FROM timed JOIN outcomes USING (city_id, dt) WHERE lead_days >= 1 AND pop BETWEEN 0 AND 1
GROUP BY ALL"""
