"""Distances on a spherical Earth. A position is a struct of latitude and longitude."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_METRES = 6_371_000


def haversine_metres(position_a: Column, position_b: Column) -> Column:
    """Return the haversine great-circle distance in metres, or null if either position is null."""
    (lat_a, lon_a), (lat_b, lon_b) = _to_radians(position_a), _to_radians(position_b)
    lon_term = cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    haversine = sin((lat_b - lat_a) / 2) ** 2 + lon_term
    # Clamp to 1, since rounding can push the value just above it for antipodal points.
    central_angle = 2 * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    return EARTH_RADIUS_METRES * central_angle


def to_cartesian(position: Column) -> list[Column]:
    """Convert to Earth-centred x, y, z in metres, avoiding antimeridian and pole edge cases."""
    lat, lon = _to_radians(position)
    unit_vector = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    return [EARTH_RADIUS_METRES * coordinate for coordinate in unit_vector]


def _to_radians(position: Column) -> tuple[Column, Column]:
    return radians(position["latitude"]), radians(position["longitude"])
