"""Geospatial forecast reports: nearest neighbours, grid interpolation and rain systems."""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    is_valid_coordinate,
)
from forecastlake.functions.times import FORECAST_STEP, fetch_date
from forecastlake.functions.weather import (
    ZERO_CELSIUS_IN_KELVIN,
    finite_or_null,
    is_finite,
    is_plausible,
)
from forecastlake.operators.components import connected_components
from forecastlake.operators.entries import HAS_FORECAST_TIME, current_entries, flatten
from forecastlake.operators.nearest_places import (
    find_nearest_among,
    find_nearest_places,
)
from forecastlake.operators.ranking import latest_snapshot
from forecastlake.operators.skew import lookup_join, salted_join, get_shuffle_partitions
from forecastlake.operators.thinning import thin_by_distance
from forecastlake.schemas import FORECAST_VALUES
from forecastlake.session import checkpoint, materialize

NEIGHBOUR_COUNT = 5
NEIGHBOURHOOD_KM = 500
MIN_NEIGHBOURS = 3
OUTLIER_THRESHOLD_KELVIN = 8
GRID_RADIUS_KM = 100
COVERAGE_RADIUS_KM = 50

# Adjacency is symmetric, so only half of the 26 neighbouring cell offsets are needed.
_ADJACENT_CELL_OFFSETS = [
    offset for offset in itertools.product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def get_city_positions(snapshots: DataFrame) -> DataFrame:
    """Return each city's latest valid coordinates as ``city_id``, ``lat`` and ``lon``."""
    valid_positions = snapshots.selectExpr(
        "city.id AS city_id", "city.coord.*", "fetched_at", "snapshot_name"
    ).filter(F.isnotnull("city_id") & is_valid_coordinate("lat", "lon"))
    return latest_snapshot(valid_positions, per=["city_id"]).select(
        "city_id", "lat", "lon"
    )


def nearest_cities(snapshots: DataFrame) -> DataFrame:
    """Find each city's five nearest neighbours, usable as fallbacks if its forecast is missing."""
    cities = get_city_positions(snapshots)
    neighbours = find_nearest_places(
        cities.withColumnRenamed("city_id", "id"), NEIGHBOUR_COUNT
    )
    return neighbours.withColumnRenamed("id", "city_id")


def representative_cities(
    snapshots: DataFrame, radius_km: float = COVERAGE_RADIUS_KM
) -> DataFrame:
    """Select cities to fetch, over ``radius_km`` apart, and map every city to the nearest one."""
    cities = get_city_positions(snapshots).withColumnRenamed("city_id", "id")
    return thin_by_distance(cities, radius_km).withColumnRenamed("id", "city_id")


def stand_in_forecasts(snapshots: DataFrame) -> DataFrame:
    """Return a fallback forecast for each city that has none on the archive's last fetch date.

    The fallback is that day's latest forecast from the nearest city that has one, with no
    distance limit. Both cities must have valid coordinates.
    """
    last_date = snapshots.select(F.max(fetch_date())).scalar()
    last_day_snapshots = snapshots.filter(
        (fetch_date() == last_date) & F.expr(HAS_FORECAST_TIME)
    )
    last_day_snapshots = last_day_snapshots.selectExpr(
        "city.id", "fetched_at", "snapshot_name"
    )
    latest_per_city = latest_snapshot(last_day_snapshots, ["id"]).drop("fetched_at")
    cities = get_city_positions(snapshots).withColumnRenamed("city_id", "id")
    cities = checkpoint(cities.join(latest_per_city, "id", "left"))
    source_cities = cities.filter("snapshot_name IS NOT NULL")
    nearest_sources = find_nearest_among(
        cities.filter("snapshot_name IS NULL"), source_cities
    )

    target_cities = checkpoint(nearest_sources.withColumnRenamed("id", "city_id"))
    snapshot_names = source_cities.selectExpr("id AS neighbour_id", "snapshot_name")
    snapshot_names = snapshot_names.join(
        target_cities.select("neighbour_id").distinct(), "neighbour_id"
    )
    source_forecasts = flatten(
        lookup_join(snapshots, snapshot_names, ["snapshot_name"]),
        ["neighbour_id"],
        True,
    )
    fallbacks = salted_join(
        target_cities,
        source_forecasts.filter("forecast_time IS NOT NULL"),
        ["neighbour_id"],
    )
    return fallbacks.select(
        "city_id", "neighbour_id", "distance_km", "forecast_time", *FORECAST_VALUES
    )


def _build_neighbourhoods(snapshots: DataFrame) -> DataFrame:
    """Return ``(city_id, neighbour_id)`` pairs ranked by ``place``, with the city itself at 0."""
    neighbours = nearest_cities(snapshots).filter(f"distance_km <= {NEIGHBOURHOOD_KM}")
    pairs = neighbours.selectExpr(
        "city_id",
        "neighbour_id",
        "explode(IF(place = 1, array(0, 1), array(place))) AS place",
    ).withColumn("neighbour_id", F.expr("IF(place = 0, city_id, neighbour_id)"))
    # Each pair fans out to a full time series when joined, so repartition even a small input.
    return checkpoint(pairs.repartition(get_shuffle_partitions(pairs), "city_id"))


def neighbour_temperature_check(snapshots: DataFrame) -> DataFrame:
    """Compare each temperature with the median of nearby cities at the same time."""
    entries = current_entries(snapshots, ["kelvin"]).filter(is_finite("kelvin"))
    temperatures = entries.selectExpr("city_id AS neighbour_id", "dt", "kelvin")
    city_temp, *neighbour_temps = (
        f"max(IF(place = {rank}, kelvin, NULL))" for rank in range(NEIGHBOUR_COUNT + 1)
    )
    median_kelvin = (
        "(around[int((neighbours - 1) / 2)] + around[int(neighbours / 2)]) / 2"
    )
    return (
        salted_join(_build_neighbourhoods(snapshots), temperatures, ["neighbour_id"])
        .groupBy("city_id", "dt")
        .agg(
            F.expr(f"{city_temp} AS temp_kelvin"),
            F.expr("int(count_if(place > 0)) AS neighbours"),
            F.expr(f"sort_array(array({', '.join(neighbour_temps)}), false) AS around"),
        )
        .filter(f"temp_kelvin IS NOT NULL AND neighbours >= {MIN_NEIGHBOURS}")
        .selectExpr("* EXCEPT (around)", f"{median_kelvin} AS median_kelvin")
        .selectExpr("*", "round(temp_kelvin - median_kelvin, 3) AS deviation")
        .selectExpr("*", f"abs(deviation) > {OUTLIER_THRESHOLD_KELVIN} AS suspect")
    )


def _compute_grid_weights(cities: DataFrame) -> DataFrame:
    """Compute each city's interpolation weight at every grid point within ``GRID_RADIUS_KM``."""
    radius_deg = math.degrees(GRID_RADIUS_KM / EARTH_RADIUS_KM) * 1.001
    # Meridians converge, so the longitude range widens with latitude, up to 360 degrees at a pole.
    lon_radius_deg = f"""IF(abs(lat) + {radius_deg} >= 90, 180D,
        degrees(asin(sin(radians({radius_deg})) / cos(radians(lat)))))"""
    latitudes = (
        f"sequence(int(ceil(lat - {radius_deg})), int(floor(lat + {radius_deg})))"
    )
    longitudes = "sequence(west, least(int(floor(lon + lon_reach)), west + 359))"
    return (
        cities.selectExpr("*", f"{lon_radius_deg} AS lon_reach")
        .selectExpr(
            "*",
            "int(ceil(lon - lon_reach)) AS west",
            f"explode({latitudes}) AS grid_lat",
        )
        .selectExpr("*", f"explode({longitudes}) AS meridian")
        .withColumn("km", great_circle_km("lat", "lon", "grid_lat", "meridian"))
        .filter(f"abs(grid_lat) < 90 AND km <= {GRID_RADIUS_KM}")
        .selectExpr(
            "city_id",
            "grid_lat",
            "pmod(meridian + 180, 360) - 180 AS grid_lon",
            "1 / pow(greatest(km, 1D), 2) AS weight",
        )
    )


def temperature_grid(snapshots: DataFrame) -> DataFrame:
    """Interpolate current temperatures onto a one-degree grid by inverse squared distance."""
    mean_kelvin = "sum(weight * kelvin) / sum(weight)"
    return (
        current_entries(snapshots, ["kelvin"])
        .filter(is_plausible("kelvin"))
        .join(_compute_grid_weights(get_city_positions(snapshots)), "city_id")
        .groupBy("grid_lat", "grid_lon", "dt")
        .agg(
            F.count("*").alias("cities"),
            F.expr(f"{mean_kelvin} - {ZERO_CELSIUS_IN_KELVIN} AS temperature_celsius"),
        )
    )


def _cell_id(step: str, lat: str, lon: str) -> str:
    """Return SQL for a numeric cell ID that sorts by time, then position, and wraps at longitude 180.

    Time steps also wrap, after 24 billion years, so extreme timestamps cannot overflow the ID.
    """
    return (
        f"(({step}) % {2**46} * 200 + ({lat}) + 100) * 360 + pmod(({lon}) + 180, 360)"
    )


def rain_systems(snapshots: DataFrame) -> DataFrame:
    """Find connected areas of forecast rain on a grid of one-degree, three-hour cells."""
    rain_entries = materialize(
        current_entries(snapshots, ["rain_mm"], ["city.coord.lat", "city.coord.lon"])
        .filter((finite_or_null("rain_mm") > 0) & is_valid_coordinate("lat", "lon"))
        .selectExpr(
            "city_id",
            "rain_mm",
            f"floor(dt / {FORECAST_STEP}) AS step",
            "int(floor(lat)) AS lat",
            "pmod(int(floor(lon)) + 180, 360) - 180 AS lon",
        )
        .selectExpr("*", f"{_cell_id('step', 'lat', 'lon')} AS node")
    )
    cells = rain_entries.select("node", "step", "lat", "lon").distinct()
    adjacent_ids = [
        _cell_id(f"step + {t}", f"lat + {y}", f"lon + {x}")
        for t, y, x in _ADJACENT_CELL_OFFSETS
    ]
    candidate_edges = cells.selectExpr(
        "node AS a", f"explode(array({', '.join(adjacent_ids)})) AS b"
    )
    edges = candidate_edges.join(cells.selectExpr("node AS b"), "b", "left_semi")
    return (
        rain_entries.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("system"))
        .agg(
            F.min("step").alias("first_step"),
            F.min_by("lat", "node").alias("first_lat"),
            F.min_by("lon", "node").alias("first_lon"),
            F.max("step").alias("last_step"),
            F.count_distinct("node").alias("cells"),
            F.count_distinct("city_id").alias("cities"),
            F.sum("rain_mm").alias("rain_mm"),
        )
        .drop("system")
    )
