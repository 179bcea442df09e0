"""Spatial thinning: select well-separated places that cover all others within a given radius.

Space is divided into cubes as wide as the radius, so all neighbours of a place lie in the 27 cubes
around it. Each cube contributes one candidate per iteration and contains only a few selected
places, so the number of comparisons per place is bounded regardless of density.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.geo import EARTH_RADIUS_KM, great_circle_km, to_unit_vector
from forecastlake.operators.ranking import first_per_group
from forecastlake.operators.skew import Salting
from forecastlake.session import checkpoint

_CUBE_KEY = ["cube_x", "cube_y", "cube_z"]


def _explode_neighbour_cubes(places: DataFrame) -> DataFrame:
    """Replicate each place, as the struct ``other``, to its own cube and all adjacent cubes."""
    exploded = places.select(
        *_CUBE_KEY, F.struct("lot", "id", "lat", "lon").alias("other")
    )
    for axis in _CUBE_KEY:
        exploded = exploded.withColumn(
            axis, F.expr(f"explode(sequence({axis} - 1, {axis} + 1))")
        )
    return exploded


def _filter_within_distance(pairs: DataFrame, radius_km: float) -> DataFrame:
    distance = great_circle_km("lat", "lon", "other.lat", "other.lon")
    return pairs.withColumn("distance_km", distance).filter(
        F.col("distance_km") <= radius_km
    )


def thin_by_distance(places: DataFrame, radius_km: float) -> DataFrame:
    """Select places more than ``radius_km`` apart, so that every place has one within that radius.

    Expects a unique ``id``, ``lat`` and ``lon``. Returns ``id``, ``chosen``, and the nearest
    selected place ``served_by`` with its ``distance_km``.

    Uses Luby's maximal independent set algorithm: each iteration selects the candidates with the
    lowest ``lot`` (a hash of the id) within the radius, then removes all places they cover.
    """
    cube_cols = [
        F.floor(coordinate * EARTH_RADIUS_KM / (radius_km * 1.001)).alias(name)
        for name, coordinate in zip(_CUBE_KEY, to_unit_vector("lat", "lon"))
    ]
    places = checkpoint(
        places.select("id", "lat", "lon", F.xxhash64("id").alias("lot"), *cube_cols)
    )
    salting = Salting.of(places, _CUBE_KEY)
    remaining, selected = places, places.limit(0)
    while not remaining.isEmpty():
        candidates = first_per_group(remaining, _CUBE_KEY, ["lot", "id"])
        candidate_pairs = _filter_within_distance(
            candidates.join(_explode_neighbour_cubes(candidates), _CUBE_KEY), radius_km
        )
        min_neighbours = candidate_pairs.groupBy(*places.columns).agg(
            F.min("other")["id"].alias("lowest")
        )
        newly_selected = checkpoint(min_neighbours.filter("lowest = id").drop("lowest"))
        covered_ids = _filter_within_distance(
            salting.join(remaining, _explode_neighbour_cubes(newly_selected)), radius_km
        ).select("id")
        remaining = checkpoint(remaining.join(covered_ids, "id", "left_anti"))
        selected = selected.union(newly_selected)

    coverage_pairs = _filter_within_distance(
        salting.join(places, _explode_neighbour_cubes(selected)), radius_km
    )
    nearest = first_per_group(coverage_pairs, ["id"], ["distance_km", "other.id"])
    return nearest.selectExpr(
        "id", "id = other.id AS chosen", "other.id AS served_by", "distance_km"
    )
