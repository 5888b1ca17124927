"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.columns import ColumnLike

# The earth's radius in miles, and the conversion factor from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def haversine_distance(
    lat1: ColumnLike,
    lon1: ColumnLike,
    lat2: ColumnLike,
    lon2: ColumnLike,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance between two points given in degrees."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unknown unit {unit!r}; use one of {list(UNITS_PER_MILE)}")
    lat1, lon1, lat2, lon2 = map(F.radians, (lat1, lon1, lat2, lon2))
    cos_lat_product = F.cos(lat1) * F.cos(lat2)
    half_delta_lon = (lon2 - lon1) / 2
    # The haversines of the angles to the second point and to its antipode sum to 1. Computing
    # both keeps full precision for antipodal points, where asin(sqrt(h)) loses half the digits.
    hav_point = (
        F.sin((lat2 - lat1) / 2) ** 2 + cos_lat_product * F.sin(half_delta_lon) ** 2
    )
    hav_antipode = (
        F.sin((lat2 + lat1) / 2) ** 2 + cos_lat_product * F.cos(half_delta_lon) ** 2
    )
    central_angle = 2 * F.atan2(F.sqrt(hav_point), F.sqrt(hav_antipode))
    return central_angle * EARTH_RADIUS_MILES * UNITS_PER_MILE[unit]
