"""Entity resolution for city names, query strings and IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.operators.components import connected_components
from forecastlake.operators.skew import lookup_join
from forecastlake.operators.timeline import Timeline
from forecastlake.operators.versions import keep_changes
from forecastlake.schemas import VERSION_COLUMNS
from forecastlake.session import checkpoint

# City attributes returned by the API, mapped to their field paths in a snapshot.
CITY_ATTRIBUTES = {
    "city_name": "city.name",
    "country": "city.country",
    "lat": "city.coord.lat",
    "lon": "city.coord.lon",
    "utc_offset": "city.timezone",
}


def ambiguous_city_names(snapshots: DataFrame) -> DataFrame:
    """Find names shared by multiple cities, whose rows collide in the name-keyed warehouse table.

    Forecast arrays are exploded only for these names, to count the colliding forecast times.
    """
    # snapshot_name makes each row unique, so salting can spread the rows of a skewed city name.
    named_snapshots = snapshots.filter(
        "city.id IS NOT NULL AND city.name IS NOT NULL"
    ).selectExpr(
        "city.name AS city_name",
        "city.id",
        "city.country",
        "city_query",
        "snapshot_name",
        "list.dt",
    )
    has_multiple_ids = F.expr("min(id) < max(id) AS shared")
    shared_names = (
        named_snapshots.groupBy("city_name")
        .agg(has_multiple_ids)
        .filter("shared")
        .select("city_name")
    )
    ambiguous_snapshots = lookup_join(
        named_snapshots, shared_names, ["city_name"], "left_semi"
    )
    collisions = (
        ambiguous_snapshots.selectExpr("city_name", "id", "explode_outer(dt) AS dt")
        .groupBy("city_name", "dt")
        .agg(has_multiple_ids)
        .groupBy("city_name")
        .agg(F.expr("count_if(shared AND dt IS NOT NULL) AS colliding_times"))
    )
    city_identifiers = ambiguous_snapshots.groupBy("city_name").agg(
        F.expr("sort_array(collect_set(id)) AS city_ids"),
        F.expr("sort_array(collect_set(country)) AS countries"),
        F.expr("sort_array(collect_set(city_query)) AS city_queries"),
    )
    return city_identifiers.join(collisions, "city_name")


def city_alias_groups(snapshots: DataFrame) -> DataFrame:
    """Group query strings that resolve to the same cities, directly or transitively.

    Queries and city IDs are nodes of one graph, prefixed with ``q`` and ``c`` respectively. A
    query that never resolved to an ID gets a self-loop.
    """
    edges = snapshots.selectExpr(
        "'q' || city_query AS a",
        "coalesce('c' || string(city.id), 'q' || city_query) AS b",
    )
    nodes = checkpoint(
        connected_components(edges.distinct()).selectExpr(
            "component",
            "IF(startswith(node, 'q'), substr(node, 2), NULL) AS city_query",
        )
    )
    groups = nodes.groupBy("component").agg(
        F.min("city_query").alias("group_query"),
        F.count("city_query").alias("group_queries"),
        F.expr("count_if(city_query IS NULL) AS group_cities"),
    )
    queries = nodes.filter("city_query IS NOT NULL")
    return lookup_join(queries, groups, ["component"]).drop("component")


def city_attribute_history(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 city dimension, tracking name, country, coordinates and UTC offset.

    The warehouse table identifies cities only by name. This dimension shows which ID a name
    referred to at fetch time, and when a rename split a city's forecasts across two names.
    """
    attributes = [F.col(path).alias(name) for name, path in CITY_ATTRIBUTES.items()]
    city_records = snapshots.filter("city.id IS NOT NULL").select(
        F.col("city.id").alias("city_id"), *attributes, "fetched_at", "snapshot_name"
    )
    timeline = Timeline(["city_id"], ["fetched_at", "snapshot_name"])
    changes = timeline.run(city_records, keep_changes(list(CITY_ATTRIBUTES)))
    return changes.select("city_id", *CITY_ATTRIBUTES, *VERSION_COLUMNS)
