"""Distances on the globe, and a grid for finding near places by an equality join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8


def great_circle_m(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Metres between two places given in degrees, along the surface of a sphere."""
    across = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    along = F.pow(F.sin(F.radians(lng_b - lng_a) / 2), 2)
    part = across + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * along
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def globe_metres(lat: Column, lng: Column) -> list[Column]:
    """A place as three coordinates in metres from the globe's centre.

    Each coordinate of two places differs by at most their distance, at the
    poles and the date line too.
    """
    flat = EARTH_RADIUS_M * F.cos(F.radians(lat))
    return [flat * F.cos(F.radians(lng)), flat * F.sin(F.radians(lng)), EARTH_RADIUS_M * F.sin(F.radians(lat))]
