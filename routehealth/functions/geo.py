"""Coordinate parsing and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from routehealth.functions.text import as_number, trimmed

EARTH_RADIUS_KM = 6371.0


def parse_coordinates(
    longitude: str = "longitude", latitude: str = "latitude"
) -> Column:
    """Parse two string columns into a point struct; null unless both are numbers within range."""
    lon = as_number(trimmed(longitude))
    lat = as_number(trimmed(latitude))
    return F.when(
        (F.abs(lon) <= 180) & (F.abs(lat) <= 90),
        F.struct(lon.alias("longitude"), lat.alias("latitude")),
    )


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two points, or null if either is null."""

    def haversine(axis: str) -> Column:
        return F.pow(F.sin(F.radians(end[axis] - start[axis]) / 2), 2)

    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    half_chord = F.sqrt(
        haversine("latitude") + cos_lat_product * haversine("longitude")
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
