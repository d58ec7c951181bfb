"""Vehicles that were on the road together.

Points meet through cells of space and time. A point lies in one cell; it is also
copied to each cell that begins within reach of it, which for most points is none.
Any two points within reach then share exactly one cell in which the first of them
lies, so pairs are found by an equality join and counted once. Places are taken as
points in space, so the 180th meridian and the poles are like any other place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import EARTH_RADIUS_KM, haversine_km

MEETING_KM = 1.0
MEETING_SECONDS = 600
_CELL_REACHES = 8


def _axes(km: float, seconds: int) -> list[tuple[Column, float]]:
    """Three places in kilometres from the Earth's centre and the time in seconds, each with its reach."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    # The straight line between two points is shorter than the way over ground; the margin is for rounding.
    reach = km * (1 + 1e-6) + 1e-6
    return [(EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon), reach), (EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon), reach),
            (EARTH_RADIUS_KM * F.sin(lat), reach),
            (F.unix_micros("event_timestamp") / 1e6, seconds + 1e-3)]


def daily_encounters(points: DataFrame, km: float = MEETING_KM, seconds: int = MEETING_SECONDS) -> DataFrame:
    """One row per pair of vehicles and UTC day on which points of both were at most ``km`` and ``seconds`` apart.

    ``meetings`` counts the pairs of points; times and day are those of the vehicle
    whose vin comes first.
    """
    cells, near = [], []
    for value, reach in _axes(km, seconds):
        size = reach * _CELL_REACHES
        cells.append(F.floor(value / size))
        near.append(F.sequence(F.floor((value - reach) / size), F.floor((value + reach) / size)))
    names = ["x", "y", "z", "t"]
    place = ["vin", "event_timestamp", "latitude", "longitude"]
    first = points.select(*[F.col(c).alias(f"{c}_a") for c in place], *[c.alias(n) for c, n in zip(cells, names)])
    second = points.select(*[F.col(c).alias(f"{c}_b") for c in place], *[c.alias(n) for c, n in zip(near, names)])
    for name in names:
        second = second.withColumn(name, F.explode(name))
    apart = haversine_km(F.col("latitude_a"), F.col("longitude_a"), F.col("latitude_b"), F.col("longitude_b"))
    gap = F.abs(F.unix_micros("event_timestamp_a") - F.unix_micros("event_timestamp_b"))
    return (first.join(second, names).where((F.col("vin_a") < F.col("vin_b")) & (gap <= seconds * 1_000_000))
            .withColumn("km", apart).where(F.col("km") <= km)
            .groupBy("vin_a", "vin_b", F.to_date("event_timestamp_a").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("meetings"), F.min("event_timestamp_a").alias("first_at"),
                 F.max("event_timestamp_a").alias("last_at"), F.min("km").alias("min_distance_km")))
