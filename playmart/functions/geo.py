"""Geospatial expressions for a spherical Earth. Latitudes and longitudes are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, floor, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000


def distance_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle (haversine) distance, rounded to the nearest meter."""

    def haversine(start_col: str, end_col: str) -> Column:
        return F.pow(sin(radians(col(end_col) - col(start_col)) / 2), 2)

    cos_lat_product = cos(radians(lat1)) * cos(radians(lat2))
    hav_central_angle = haversine(lat1, lat2) + cos_lat_product * haversine(lon1, lon2)
    return floor(
        2 * EARTH_RADIUS_M * asin(sqrt(least(hav_central_angle, lit(1.0)))) + 0.5
    )


def cartesian_m(lat: str, lon: str) -> dict[str, Column]:
    """Return Earth-centered `x`, `y` and `z` in meters, which avoid special cases at the poles and antimeridian."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    unit_vector = {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }
    return {axis: value * EARTH_RADIUS_M for axis, value in unit_vector.items()}
