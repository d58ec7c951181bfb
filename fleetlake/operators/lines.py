"""Tracks thinned to lines for maps.

A line keeps the first and last point of a trip and so many between them that every
point left out stays near the line. Points are taken as places on a sphere, so the 180th
meridian and the poles are like any other place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import EARTH_RADIUS_KM
from fleetlake.operators.sequence import with_running_sum
from fleetlake.operators.tracks import TRACK_ORDER, TRIP_GAP_SECONDS, track_runs
from fleetlake.session import materialize

LINE_KM = 0.1
_BLOCK = 1 << 16


def _apart_km(places: np.ndarray, others: np.ndarray) -> np.ndarray:
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(np.linalg.norm(places - others, axis=-1) / 2, 1.0))


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)


def farthest(places: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of positions, the point between them that is farthest from their
    great-circle segment: its distance in km and its position. Each pair has a point between."""
    a, b = places[i], places[j]
    normal = np.cross(a, b)
    length = np.linalg.norm(normal, axis=1)
    normal /= np.maximum(length, 1e-12)[:, None]
    after_a, before_b = np.cross(normal, a), np.cross(b, normal)
    sizes = j - i - 1
    first = np.cumsum(sizes) - sizes
    pair = np.repeat(np.arange(len(i)), sizes)
    at = np.arange(len(pair)) + (i + 1 - first)[pair]
    away = np.empty(len(at))
    for start in range(0, len(at), _BLOCK):
        k, p = pair[start:start + _BLOCK], places[at[start:start + _BLOCK]]
        beside = (length[k] >= 1e-12) & (_dot(p, after_a[k]) >= 0) & (_dot(p, before_b[k]) >= 0)
        away[start:start + _BLOCK] = np.where(
            beside, EARTH_RADIUS_KM * np.arcsin(np.minimum(np.abs(_dot(p, normal[k])), 1.0)),
            np.minimum(_apart_km(p, a[k]), _apart_km(p, b[k])))
    most = np.maximum.reduceat(away, first)
    found = np.flatnonzero(away == most[pair])
    return most, at[found[np.searchsorted(pair[found], np.arange(len(i)))]]


def line_points(latitude: np.ndarray, longitude: np.ndarray, km: float = LINE_KM,
                starts: np.ndarray | None = None) -> np.ndarray:
    """Positions of the points to keep, of one track or of several that begin at ``starts``.

    The segment between two kept points is split at the point farthest from it until all
    lie within ``km``. Kept points that later splits made needless are then taken out.
    All segments are measured together, so the time follows the number of points.
    """
    lat, lon = np.radians(latitude), np.radians(longitude)
    places = np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
    i = np.zeros(1, dtype=np.int64) if starts is None else starts
    j = np.append(i, len(places))[1:] - 1
    is_end = np.zeros(len(places), dtype=bool)
    is_end[i] = is_end[j] = True
    kept = is_end.copy()
    while (wide := j - i > 1).any():
        i, j = i[wide], j[wide]
        away, split = farthest(places, i, j)
        i, j, split = (x[away > km] for x in (i, j, split))
        kept[split] = True
        i, j = np.concatenate([i, split]), np.concatenate([split, j])

    # The neighbours between which a kept point was last found to be needed.
    before, after = np.full((2, len(places)), -1)
    while True:
        line = np.flatnonzero(kept)
        k = np.flatnonzero(~is_end[line])
        k = k[(before[line[k]] != line[k - 1]) | (after[line[k]] != line[k + 1])]
        if not len(k):
            return line
        before[line[k]], after[line[k]] = line[k - 1], line[k + 1]
        done = 0
        for n in k[farthest(places, line[k - 1], line[k + 1])[0] <= km]:
            if n < done:
                continue
            last, needless = line[n - 1], True
            while needless:
                kept[line[n]] = False
                n += 1
                needless = not is_end[line[n]] and farthest(places, last[None], line[n + 1][None])[0][0] <= km
            done = n + 1


def trip_lines(points: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS, km: float = LINE_KM) -> DataFrame:
    """The points that draw each trip, numbered by their place in it.

    Trips are those of :func:`fleetlake.operators.tracks.trips`. A vehicle with over a million
    points is cut into slices of time; the line then also keeps both ends of a slice.
    """
    runs = materialize(track_runs(points, gap_seconds).select("vin", "run", "slice", *TRACK_ORDER), "trip-points")
    trips = (runs.groupBy("vin", "run").agg(F.min("event_timestamp").alias("trip_start"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    numbered = with_running_sum(runs, ["vin", "run"], TRACK_ORDER, {"point_no": F.lit(1)}, F.col("slice"))
    point = F.struct("point_no", "event_timestamp", "latitude", "longitude")
    tracks = (numbered.join(trips, ["vin", "run"]).groupBy("vin", "run", "trip_start", "slice")
              .agg(F.array_sort(F.collect_list(point)).alias("track")))

    @F.arrow_udf("array<int>")
    def kept(latitudes: pa.Array, longitudes: pa.Array) -> pa.Array:
        starts = latitudes.offsets.to_numpy()[:-1] - latitudes.offsets[0].as_py()
        line = line_points(latitudes.flatten().to_numpy(), longitudes.flatten().to_numpy(), km, starts)
        ends = np.append(np.searchsorted(line, starts), len(line))
        places = line - np.repeat(starts, np.diff(ends))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(places, pa.int32()))

    return (tracks.withColumn("place", F.explode(kept("track.latitude", "track.longitude")))
            .withColumn("point", F.get("track", "place")).select("vin", "trip_start", "point.*"))
