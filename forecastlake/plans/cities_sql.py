"""DuckDB SQL for the city entity resolution reports."""

from forecastlake.sql_fragments import ARCHIVED_ENTRIES, first_per_group

AMBIGUOUS_CITY_NAMES_SQL = f"""
WITH collisions AS (
    SELECT city_name, dt FROM {ARCHIVED_ENTRIES} WHERE dt IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT city.id) > 1),
names AS (
    SELECT city.name AS city_name, list_sort(list_distinct(list(city.id))) AS city_ids,
        list_sort(list_distinct(list(city.country))) AS countries,
        list_sort(list_distinct(list(city_query))) AS city_queries
    FROM snapshots WHERE city.id IS NOT NULL AND city.name IS NOT NULL GROUP BY ALL)
SELECT *, (SELECT count(*) FROM collisions WHERE city_name = names.city_name) AS colliding_times
FROM names WHERE len(city_ids) > 1"""

CITY_ALIAS_GROUPS_SQL = """
WITH RECURSIVE links AS (SELECT DISTINCT city_query AS spelling, city.id AS id FROM snapshots),
reached AS (
    SELECT spelling AS city_query, spelling FROM links
    UNION
    SELECT city_query, other.spelling
    FROM reached JOIN links USING (spelling) JOIN links AS other USING (id))
SELECT city_query, min(spelling) AS group_query, count(DISTINCT spelling) AS group_queries,
    count(DISTINCT id) AS group_cities
FROM reached JOIN links USING (spelling) GROUP BY city_query"""

CITY_ATTRIBUTE_HISTORY_SQL = f"""
WITH changes AS (
    SELECT city.id AS city_id, city.name AS city_name, city.country AS country,
        city.coord.lat AS lat, city.coord.lon AS lon, city.timezone AS utc_offset, fetched_at,
        (city_name, country, lat, lon, utc_offset) AS said
    FROM {first_per_group("snapshots", "city.id, fetched_at", "snapshot_name DESC")}
    WHERE city.id IS NOT NULL
    QUALIFY said IS DISTINCT FROM lag(said) OVER (PARTITION BY city_id ORDER BY fetched_at))
SELECT * EXCLUDE (fetched_at, said), (row_number() OVER in_order)::INTEGER AS version,
    fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY city_id ORDER BY fetched_at)"""
