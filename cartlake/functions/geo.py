"""Geospatial expressions for latitude and longitude in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371


def is_valid_coordinate(lat: str, lng: str) -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180]."""
    return expr(f"abs({lat}) <= 90 AND abs({lng}) <= 180")


def haversine_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Compute the haversine distance between two points in km, or null if any coordinate is null."""
    sin_half_dlat = f"sin((radians({lat_b}) - radians({lat_a})) / 2)"
    sin_half_dlng = f"sin((radians({lng_b}) - radians({lng_a})) / 2)"
    half_chord = f"sqrt(pow({sin_half_dlat}, 2) + cos(radians({lat_a})) * cos(radians({lat_b})) * pow({sin_half_dlng}, 2))"
    return expr(f"2 * {EARTH_RADIUS_KM} * asin(IF({half_chord} > 1, 1, {half_chord}))")
