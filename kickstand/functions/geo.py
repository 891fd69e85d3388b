"""Geospatial helpers using a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def to_ecef(lat: str, lon: str) -> tuple[Column, Column, Column]:
    """Convert latitude and longitude to Earth-centered, Earth-fixed (ECEF) x, y and z in meters.

    Euclidean distances between these points have the same ordering as great-circle distances and
    need no special handling at the poles or the antimeridian.
    """
    axis_distance_m = F.cos(F.radians(lat)) * EARTH_RADIUS_M
    return (
        axis_distance_m * F.cos(F.radians(lon)),
        axis_distance_m * F.sin(F.radians(lon)),
        F.sin(F.radians(lat)) * EARTH_RADIUS_M,
    )


def chord_length_m(great_circle_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord length, in meters."""
    return 2 * EARTH_RADIUS_M * math.sin(great_circle_m / (2 * EARTH_RADIUS_M))
