"""Positions and distances on a spherical Earth. Arguments are names of coordinate columns in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def is_valid_position(lon: str, lat: str) -> Column:
    """Check that coordinates are in range and not (0, 0), the usual placeholder for unknown. Never returns null."""
    return expr(
        f"(abs({lat}) <= 90 AND abs({lon}) <= 180 AND ({lat} != 0 OR {lon} != 0)) IS TRUE"
    )


def distance_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Build SQL for the great-circle distance in metres. The haversine formula stays accurate at short range."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    central_angle = f"2 * asin(sqrt(least({haversine}, 1)))"
    return f"if({lon1} + {lat1} + {lon2} + {lat2} IS NULL, NULL, {EARTH_RADIUS_M} * {central_angle})"


def distance_m(lon1: str, lat1: str, lon2: str, lat2: str) -> Column:
    """Compute the great-circle distance in metres; null if any coordinate is null."""
    return expr(distance_sql(lon1, lat1, lon2, lat2))


def to_ecef(lon: str, lat: str) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` in metres, avoiding antimeridian and polar discontinuities."""
    return {
        "x": expr(f"{EARTH_RADIUS_M} * cos(radians({lat})) * cos(radians({lon}))"),
        "y": expr(f"{EARTH_RADIUS_M} * cos(radians({lat})) * sin(radians({lon}))"),
        "z": expr(f"{EARTH_RADIUS_M} * sin(radians({lat}))"),
    }
