"""Derive approach sizes, distances and hazard flags, and format them for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LUNAR_DISTANCE_KM = 384400

# Report labels for hazardous and non-hazardous approaches, in that order.
HAZARD_LABELS = ("SIM", "NÃO")


def mean_diameter(min_diameter: Column, max_diameter: Column) -> Column:
    """Average the two estimates, or return null if either is zero (the feed's missing value)."""
    return F.when(
        (min_diameter != 0) & (max_diameter != 0), (min_diameter + max_diameter) / 2
    )


def hazard_flag(text: Column) -> Column:
    """Return true only for the string ``true``, ignoring case and surrounding spaces."""
    return F.lower(F.trim(text)).eqNullSafe("true")


def is_flagged(stored_flag: Column) -> Column:
    """Check whether a stored 0/1 flag is set. Never returns null."""
    return stored_flag.eqNullSafe(1)


def hazard_label(
    stored_flag: Column, labels: tuple[str, str] = HAZARD_LABELS
) -> Column:
    hazardous, non_hazardous = labels
    return F.when(is_flagged(stored_flag), hazardous).otherwise(non_hazardous)


# Casts between decimal types use HALF_UP rounding (ties round away from zero).


def to_whole_km(distance_km: Column) -> Column:
    return distance_km.cast("decimal(18,0)")


def to_lunar_distances(distance_km: Column) -> Column:
    return (distance_km / LUNAR_DISTANCE_KM).cast("decimal(16,4)")


def to_metres(diameter_km: Column) -> Column:
    return (diameter_km * 1000).cast("decimal(11,1)")


def reported_velocity(velocity_kms: Column) -> Column:
    return velocity_kms.cast("decimal(10,3)")


def reported_magnitude(magnitude: Column) -> Column:
    return magnitude.cast("decimal(8,2)")


def reported_degrees(degrees: Column) -> Column:
    return degrees.cast("decimal(9,4)")
