"""Geospatial expressions for coordinates and distances. Angles are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_MILES = 3958.8


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check that latitude and longitude are in range. Never true for null or NaN."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def great_circle_miles(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the great-circle distance in miles using the haversine formula."""
    lat_term = F.pow(sin(radians(other_lat - lat) / 2), 2)
    lon_term = F.pow(sin(radians(other_lon - lon) / 2), 2)
    haversine = lat_term + cos(radians(lat)) * cos(radians(other_lat)) * lon_term
    # Floating-point error can push the sum slightly above 1 for antipodal points.
    return 2 * EARTH_RADIUS_MILES * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def max_latitude_delta(radius_miles: Column) -> Column:
    """Return the maximum latitude offset from the centre of a circle with the given radius."""
    return degrees(radius_miles / EARTH_RADIUS_MILES)


def max_longitude_delta(lat: Column, radius_miles: Column) -> Column:
    """Return the maximum longitude offset from a circle's centre, or 180 if it contains a pole."""
    contains_pole = F.abs(lat) + max_latitude_delta(radius_miles) >= 90
    sine = sin(radius_miles / EARTH_RADIUS_MILES) / cos(radians(lat))
    return when(contains_pole, 180.0).otherwise(degrees(asin(least(sine, lit(1.0)))))
