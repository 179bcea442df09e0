"""Coordinates and distances on a spherical Earth. Arguments are names of columns in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def is_valid_coordinate(lat: str, lon: str) -> Column:
    """Check that the latitude is in [-90, 90] and the longitude is in [-180, 180]."""
    return F.expr(f"abs({lat}) <= 90 AND abs({lon}) <= 180")


def to_unit_vector(lat: str, lon: str) -> list[Column]:
    """Return the x, y and z coordinates on the unit sphere, each in [-1, 1]."""
    return [
        F.expr(f"cos(radians({lat})) * cos(radians({lon}))"),
        F.expr(f"cos(radians({lat})) * sin(radians({lon}))"),
        F.expr(f"sin(radians({lat}))"),
    ]


def _normalize_longitude(lat: str, lon: str) -> str:
    """Normalize longitude at the poles and antimeridian so equal points are exactly 0 km apart."""
    return f"CASE WHEN abs({lat}) = 90 THEN 0 WHEN {lon} = 180 THEN -180 ELSE {lon} END"


def great_circle_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Return the distance in km using the haversine formula, which is stable for nearby points."""
    haversine = f"""
        pow(sin(radians({other_lat} - {lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({other_lat}))
          * pow(sin(radians({_normalize_longitude(other_lat, other_lon)} - {_normalize_longitude(lat, lon)}) / 2), 2)"""
    return F.expr(f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1D)))")
