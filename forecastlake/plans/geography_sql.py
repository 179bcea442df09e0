"""DuckDB SQL for the geospatial reports, using brute-force pairwise comparisons."""

from forecastlake.sql_fragments import (
    DEDUPLICATED_ENTRIES,
    CURRENT_ENTRIES,
    ZERO_CELSIUS,
)

_HAS_VALID_COORDINATES = (
    "city.coord.lat BETWEEN -90 AND 90 AND city.coord.lon BETWEEN -180 AND 180"
)
_CITIES = f"""(
    SELECT city.id AS city_id, city.coord.lat AS lat,
        if(abs(lat) = 90, 0, if(city.coord.lon = 180, -180, city.coord.lon)) AS lon
    FROM snapshots WHERE city.id IS NOT NULL AND {_HAS_VALID_COORDINATES}
    QUALIFY row_number() OVER (
        PARTITION BY city.id ORDER BY fetched_at DESC, snapshot_name DESC) = 1)"""
_HAVERSINE_KM = """2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))"""

NEAREST_CITIES_SQL = f"""
SELECT a.city_id,
    (row_number() OVER (PARTITION BY a.city_id ORDER BY {_HAVERSINE_KM}, b.city_id))::INTEGER AS place,
    b.city_id AS neighbour_id, {_HAVERSINE_KM} AS distance_km
FROM {_CITIES} AS a JOIN {_CITIES} AS b ON a.city_id != b.city_id QUALIFY place <= 5"""

STAND_IN_FORECASTS_SQL = f"""
WITH fresh AS MATERIALIZED (
    SELECT *, city.id AS neighbour_id FROM {DEDUPLICATED_ENTRIES}
    WHERE city.id IS NOT NULL AND dt IS NOT NULL
        AND fetched_at::DATE = (SELECT max(fetched_at)::DATE FROM snapshots)),
nearest AS (
    SELECT a.city_id, b.city_id AS neighbour_id, {_HAVERSINE_KM} AS distance_km
    FROM {_CITIES} AS a, {_CITIES} AS b
    WHERE a.city_id NOT IN (SELECT neighbour_id FROM fresh)
        AND b.city_id IN (SELECT neighbour_id FROM fresh)
    QUALIFY row_number() OVER (PARTITION BY a.city_id ORDER BY {_HAVERSINE_KM}, b.city_id) = 1)
SELECT city_id, neighbour_id, distance_km, forecast_time,
    temperature_celsius, pressure, wind_speed, description
FROM nearest JOIN fresh USING (neighbour_id)
QUALIFY rank() OVER (PARTITION BY city_id ORDER BY fetched_at DESC, snapshot_name DESC) = 1"""

NEIGHBOUR_TEMPERATURE_CHECK_SQL = f"""
WITH readings AS MATERIALIZED (
    SELECT city_id, dt, entry.main.temp AS kelvin FROM {CURRENT_ENTRIES} WHERE isfinite(kelvin))
SELECT own.city_id, own.dt, own.kelvin AS temp_kelvin, count(*)::INTEGER AS neighbours,
    median(other.kelvin) AS median_kelvin, round(temp_kelvin - median_kelvin, 3) AS deviation,
    abs(deviation) > 8 AS suspect
FROM readings AS own
JOIN ({NEAREST_CITIES_SQL}) AS near ON near.city_id = own.city_id AND distance_km <= 500
JOIN readings AS other ON other.city_id = neighbour_id AND other.dt = own.dt
GROUP BY own.city_id, own.dt, own.kelvin HAVING count(*) >= 3"""

TEMPERATURE_GRID_SQL = f"""
WITH grid AS (FROM range(-89, 90) AS parallels(lat), range(-180, 180) AS meridians(lon)),
near AS (
    SELECT city_id, b.lat::INTEGER AS grid_lat, b.lon::INTEGER AS grid_lon,
        1 / pow(greatest({_HAVERSINE_KM}, 1), 2) AS weight
    FROM {_CITIES} AS a JOIN grid AS b ON b.lat BETWEEN a.lat - 1 AND a.lat + 1 AND {_HAVERSINE_KM} <= 100)
SELECT grid_lat, grid_lon, dt, count(*) AS cities,
    sum(weight * entry.main.temp) / sum(weight) - {ZERO_CELSIUS} AS temperature_celsius
FROM {CURRENT_ENTRIES} JOIN near USING (city_id)
WHERE entry.main.temp BETWEEN 183.15 AND 333.15 GROUP BY ALL"""

RAIN_SYSTEMS_SQL = f"""
WITH RECURSIVE rain AS MATERIALIZED (
    SELECT city_id, entry.rain.mm AS mm, floor(dt / 10800)::BIGINT AS step,
        floor(city.coord.lat)::INTEGER AS lat,
        if(city.coord.lon = 180, -180, floor(city.coord.lon))::INTEGER AS lon
    FROM {CURRENT_ENTRIES} WHERE isfinite(mm) AND mm > 0 AND {_HAS_VALID_COORDINATES}),
cells AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY step, lat, lon) AS cell
    FROM (SELECT DISTINCT step, lat, lon FROM rain)),
touching AS MATERIALIZED (
    SELECT a.cell, b.cell AS other FROM cells AS a JOIN cells AS b
        ON b.step BETWEEN a.step - 1 AND a.step + 1 AND abs(a.lat - b.lat) <= 1
        AND abs(a.lon - b.lon) IN (0, 1, 359)),
reached AS (
    SELECT cell, cell AS origin FROM touching GROUP BY cell HAVING min(other) = cell
    UNION SELECT other, origin FROM reached JOIN touching USING (cell))
SELECT min(step) AS first_step, arg_min(lat, cell) AS first_lat, arg_min(lon, cell) AS first_lon,
    max(step) AS last_step, count(DISTINCT cell) AS cells, count(DISTINCT city_id) AS cities,
    sum(mm) AS rain_mm
FROM rain JOIN cells USING (step, lat, lon)
JOIN (SELECT cell, min(origin) AS least_cell FROM reached GROUP BY cell) USING (cell)
GROUP BY least_cell"""
