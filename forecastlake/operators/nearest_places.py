"""Exact k-nearest-neighbour search on the globe, without a cross join.

Places are mapped to the unit sphere, so the poles and the antimeridian need no special handling.
They are indexed in a grid of cubes whose side halves at each level. The smallest cube containing a
place and enough neighbours bounds its search radius, and only cubes within that radius are
searched. Dense regions thus use small cubes and sparse ones large, in a fixed number of steps.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecastlake.functions.geo import great_circle_km, to_unit_vector
from forecastlake.operators.ranking import top_per_group
from forecastlake.operators.skew import salted_join
from forecastlake.session import checkpoint

# Level 0 is one cube around the whole sphere. A cube of the finest level is 38 cm wide.
_MAX_LEVEL = 26
_LEVELS = list(range(_MAX_LEVEL + 1))
_CUBE_SIZE_EXPR = "(4 / pow(2, level))"
_AXES = ("x", "y", "z")
_CUBE_KEY = ("level", "cube_x", "cube_y", "cube_z")


def _add_cartesian_coordinates(places: DataFrame) -> DataFrame:
    """Add Cartesian coordinates shifted to the range [0, 2] and checkpoint the result."""
    shifted_coords = [
        (1 + value).alias(axis)
        for axis, value in zip(_AXES, to_unit_vector("lat", "lon"))
    ]
    return checkpoint(places.select("id", "lat", "lon", *shifted_coords))


def _assign_cubes(points: DataFrame, levels: list[int]) -> DataFrame:
    """Return one row per point and level, with the key of the cube containing the point."""
    exploded = points.withColumn("level", F.explode(F.lit(levels).cast("array<int>")))
    return exploded.selectExpr(
        "*", *(f"floor({axis} / {_CUBE_SIZE_EXPR}) AS cube_{axis}" for axis in _AXES)
    )


def _add_finest_level(points: DataFrame, count: int) -> DataFrame:
    """Add the finest ``level`` at which a point's cube contains at least ``count`` other points."""
    members = top_per_group(
        _assign_cubes(points, _LEVELS), _CUBE_KEY, ["id"], count + 1
    )
    with_counts = members.withColumn(
        "members", F.count("*").over(Window.partitionBy(*_CUBE_KEY))
    )
    sparse_levels = with_counts.filter(f"members <= {count}").select(
        *points.columns, "level"
    )
    return (
        sparse_levels.unionByName(points.withColumn("level", F.lit(_MAX_LEVEL + 1)))
        .groupBy(*points.columns)
        .agg(F.expr("min(level) - 1 AS level"))
    )


def _add_search_radius(points: DataFrame) -> DataFrame:
    """Add the search radius ``reach`` covering a point's cube, and move up to the parent level."""
    radius_squared = " + ".join(
        f"pow(greatest({axis} % {_CUBE_SIZE_EXPR}, {_CUBE_SIZE_EXPR} - {axis} % {_CUBE_SIZE_EXPR}), 2)"
        for axis in _AXES
    )
    return points.selectExpr(
        "* EXCEPT (level)",
        f"sqrt({radius_squared}) + 1e-12 AS reach",
        "greatest(level - 1, 0) AS level",
    )


def _explode_search_cubes(queries: DataFrame) -> DataFrame:
    """Explode each query point into one row per cube to search (at most 27)."""
    for axis in _AXES:
        min_cube = f"floor(greatest({axis} - reach, 0) / {_CUBE_SIZE_EXPR})"
        max_cube = f"floor(least({axis} + reach, 2) / {_CUBE_SIZE_EXPR})"
        queries = queries.selectExpr(
            "*", f"explode(sequence({min_cube}, {max_cube})) AS cube_{axis}"
        )
    return queries


def _search_nearest_points(
    queries_with_level: DataFrame, points: DataFrame, count: int
) -> DataFrame:
    """Return the ``count`` nearest ``points`` to each query point.

    Each query's cube at its ``level`` must contain at least ``count`` neighbours.
    """
    queries = checkpoint(_add_search_radius(queries_with_level))
    levels = [level for (level,) in queries.select("level").distinct().collect()]

    # Ties are broken by id, so only the lowest ids at identical coordinates can be selected.
    eligible = top_per_group(points, ["lat", "lon"], ["id"], count + 1)
    candidates = _assign_cubes(eligible, levels).selectExpr(
        *_CUBE_KEY, *(f"{name} AS neighbour_{name}" for name in points.columns)
    )
    chord_squared = " + ".join(f"pow({axis} - neighbour_{axis}, 2)" for axis in _AXES)
    distance = great_circle_km("lat", "lon", "neighbour_lat", "neighbour_lon")
    pairs = (
        salted_join(candidates, _explode_search_cubes(queries), _CUBE_KEY)
        .filter(f"id != neighbour_id AND {chord_squared} <= reach * reach")
        .select("id", "neighbour_id", distance.alias("distance_km"))
    )
    nearest = top_per_group(pairs, ["id"], ["distance_km", "neighbour_id"], count)
    return nearest.select("id", "place", "neighbour_id", "distance_km")


def find_nearest_places(places: DataFrame, count: int) -> DataFrame:
    """Find the ``count`` nearest neighbours of each place.

    Expects a unique ``id``, ``lat`` and ``lon``. Returns ``id``, ``place`` (the 1-based rank),
    ``neighbour_id`` and ``distance_km``. Ties are broken by lowest id.
    """
    points = _add_cartesian_coordinates(places)
    return _search_nearest_points(_add_finest_level(points, count), points, count)


def find_nearest_among(places: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find each place's nearest neighbour in ``candidates``, with no distance limit.

    Uses the same schemas as `find_nearest_places`. The two inputs must not share any id.
    """
    queries = _add_cartesian_coordinates(places)
    points = _add_cartesian_coordinates(candidates)
    occupied_cubes = _assign_cubes(points, _LEVELS).select(*_CUBE_KEY).distinct()
    matched = salted_join(_assign_cubes(queries, _LEVELS), occupied_cubes, _CUBE_KEY)
    queries_with_level = matched.groupBy(*queries.columns).agg(
        F.max("level").alias("level")
    )
    return _search_nearest_points(queries_with_level, points, 1)
