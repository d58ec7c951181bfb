"""Geometry on coordinates: great-circle distance and grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # Clamp rounding overshoot; a null input must stay null (least() would skip it).
    clamped = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(clamped))


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def valid_position(lat: Column, lon: Column) -> Column:
    """Non-null, finite latitude in [-90, 90] and longitude in [-180, 180]."""
    return (is_finite(lat) & is_finite(lon) & lat.between(-90.0, 90.0)
            & lon.between(-180.0, 180.0))


def centi_degree_cell(x: Column) -> Column:
    """floor(100 * x) taken on the shortest decimal text of the double x.

    When some two-decimal number k/100 reads back as x, that is the text and
    the cell is k. Otherwise no multiple of 0.01 lies between x and any text
    reading back as x, so the floor of the exact decimal value of x is used.
    """
    k = F.round(x * 100).try_cast("bigint")
    exact_two_places = (k.cast("double") / 100.0) == x
    exact = F.floor(x.try_cast("decimal(38,20)") * 100).try_cast("bigint")
    return F.when(is_finite(x), F.when(exact_two_places, k).otherwise(exact))
