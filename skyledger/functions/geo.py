"""Geospatial functions for coordinates in degrees, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def quadrant(latitude: Column, longitude: Column) -> Column:
    """Return ``NE``, ``NW``, ``SE`` or ``SW``. Zero maps to north/east and null to south/west."""
    return F.concat(
        F.when(latitude >= 0, "N").otherwise("S"),
        F.when(longitude >= 0, "E").otherwise("W"),
    )


def is_latitude(degrees: Column) -> Column:
    return degrees.between(-90, 90)


def is_longitude(degrees: Column) -> Column:
    return degrees.between(-180, 180)


def unit_vector(point: Column) -> tuple[Column, Column, Column]:
    """Convert a struct with ``latitude`` and ``longitude`` to a Cartesian unit vector."""
    lat_rad = F.radians(point["latitude"])
    lon_rad = F.radians(point["longitude"])
    return (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two structs with ``latitude`` and ``longitude``."""
    hav_dlat, hav_dlon = (
        F.pow(F.sin(F.radians(end[axis] - start[axis]) / 2), 2)
        for axis in ("latitude", "longitude")
    )
    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    haversine = hav_dlat + cos_lat_product * hav_dlon
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )
