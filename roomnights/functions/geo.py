"""Distances on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_371_000.0


def haversine_m(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Return the great-circle distance in metres between two points in degrees, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(other_latitude - latitude) / 2)
    sin_half_dlon = sin(radians(other_longitude - longitude) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(latitude))
        * cos(radians(other_latitude))
        * sin_half_dlon
        * sin_half_dlon
    )
    clamped = when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_M * asin(sqrt(clamped))


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres.

    A grid in these coordinates has no discontinuity at the antimeridian and no singularity at the poles.
    """
    xy_radius = EARTH_RADIUS_M * cos(radians(latitude))
    return {
        "x": xy_radius * cos(radians(longitude)),
        "y": xy_radius * sin(radians(longitude)),
        "z": EARTH_RADIUS_M * sin(radians(latitude)),
    }


def chord_length_m(distance_m: float) -> float:
    """Convert a great-circle distance to its straight-line chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(distance_m / EARTH_RADIUS_M, math.pi) / 2)


def max_latitude_delta(distance_m: float) -> float:
    """Return the maximum latitude difference in degrees between two points ``distance_m`` apart."""
    return math.degrees(distance_m / EARTH_RADIUS_M)
