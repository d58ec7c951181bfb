"""Vehicle tracks built from decoded GPS pings.

Track points are pings with a vehicle, an event time and a valid position;
repeats of the same (vin, time, position, speed) count once. A vehicle's
points are ordered by time, then latitude, longitude and speed. Every
per-vehicle sequence step (previous point, run numbering) goes through the
bucketed helpers of :mod:`fleetlake.operators.sequence`. A vehicle's time is cut
into slices of about a million points, so one that sends a third of all pings is
spread over many tasks and an ordinary one stays in one piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.flags import count_true, is_overspeeding, non_nan
from fleetlake.functions.geo import haversine_km, valid_position
from fleetlake.operators.sequence import with_neighbor, with_running_sum
from fleetlake.session import materialize

TRACK_ORDER = ["event_timestamp", "latitude", "longitude", "_speed_null", "speed_kmph"]
SLICE_POINTS = 1_000_000
EPISODE_GAP_SECONDS = 600
DWELL_GAP_SECONDS = 1800
IDLE_GAP_SECONDS = 6 * 3600
TRIP_GAP_SECONDS = 1800
WEEK_SECONDS = 7 * 86400


def _week(ts: str) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(WEEK_SECONDS * 1_000_000))


def track_points(pings: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct (vin, event_timestamp, latitude, longitude, speed_kmph) of
    pings with a vin, a time and a valid position, plus any ``extra`` columns
    that are functions of those (for example zone tags)."""
    cols = ["vin", "event_timestamp", "latitude", "longitude", "speed_kmph"] + list(extra or [])
    return (pings.where(F.col("vin").isNotNull() & F.col("event_timestamp").isNotNull()
                        & valid_position(F.col("latitude"), F.col("longitude")))
            .select(*cols).dropDuplicates(cols[:5])
            .withColumn("_speed_null", F.col("speed_kmph").isNull()))


def in_slices(points: DataFrame, size: int) -> DataFrame:
    """Add ``slice``, the number of the point's part of its vehicle's time; each
    vehicle has as many equal parts as it has ``size`` points."""
    time = F.unix_micros("event_timestamp")
    busy = (points.groupBy("vin")
            .agg(F.count(F.lit(1)).alias("n"), F.min(time).alias("since"), F.max(time).alias("until"))
            .where(F.col("n") > size)
            .select("vin", "since", ((F.col("until") - F.col("since") + 1) * (F.lit(float(size)) / F.col("n")))
                    .alias("width")))
    # At most one row for every ``size`` points: small enough to send to all executors.
    return (points.join(F.broadcast(busy), "vin", "left")
            .select(*points.columns,
                    F.coalesce(F.floor((time - F.col("since")) / F.col("width")), F.lit(0)).alias("slice")))


def with_previous_point(points: DataFrame, carry: list[str]) -> DataFrame:
    """Add ``slice`` and, as ``prev_`` columns, the ``carry`` values of the vehicle's point before."""
    return with_neighbor(in_slices(points, SLICE_POINTS), ["vin"], TRACK_ORDER, carry, F.col("slice"))


def _step_km() -> Column:
    return haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))


def with_step_km(points: DataFrame) -> DataFrame:
    """Add ``km``, the length of the step that ends at the point; null for a vehicle's first point."""
    return with_previous_point(points, ["latitude", "longitude"]).withColumn("km", _step_km())


def daily_distance(points: DataFrame) -> DataFrame:
    """Points and haversine km per (vin, UTC date); a step belongs to the date
    of its later point."""
    prev = with_previous_point(points, ["latitude", "longitude"])
    return (prev.groupBy("vin", F.to_date("event_timestamp").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("points"),
                 F.coalesce(F.sum(_step_km()), F.lit(0.0)).alias("distance_km")))


def distance_in_periods(points: DataFrame, periods: DataFrame) -> DataFrame:
    """Points and km of each period that holds any.

    ``periods`` has period_id, vin, period_start and period_end; a point belongs
    to it when period_start < event_timestamp <= period_end, and brings the step
    that ends at it. Points meet periods by vehicle and week, so a vehicle's
    track is not gathered in one task.
    """
    steps = with_previous_point(points, ["latitude", "longitude"]).select(
        "vin", "event_timestamp", _step_km().alias("km"), _week("event_timestamp").alias("week"))
    weeks = F.sequence(_week("period_start"), _week("period_end"))
    return (steps.join(periods.withColumn("week", F.explode(weeks)), ["vin", "week"])
            .where((F.col("event_timestamp") > F.col("period_start"))
                   & (F.col("event_timestamp") <= F.col("period_end")))
            .groupBy("period_id").agg(F.count(F.lit(1)).alias("points"), F.sum("km").alias("distance_km")))


def running_odometer(daily: DataFrame) -> DataFrame:
    """Cumulative GPS km per vin up to and including each date; the calendar
    bounds a vehicle's dates."""
    so_far = Window.partitionBy("vin").orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("vin", "event_date", F.col("distance_km").alias("day_km"),
                        F.sum("distance_km").over(so_far).alias("cumulative_km"))


def idle_gaps(points: DataFrame, min_gap_seconds: int = IDLE_GAP_SECONDS) -> DataFrame:
    """Consecutive points of a vin more than ``min_gap_seconds`` apart."""
    prev = with_previous_point(points, ["event_timestamp"])
    gap = (F.unix_micros("event_timestamp") - F.unix_micros("prev_event_timestamp")) / F.lit(1e6)
    return (prev.withColumn("_gap", gap).where(F.col("_gap") > min_gap_seconds)
            .select("vin", F.col("prev_event_timestamp").alias("gap_start"),
                    F.col("event_timestamp").alias("gap_end"),
                    (F.col("_gap") / 3600.0).alias("gap_hours")))


def _runs(points: DataFrame, member: Column, same_run: Column, carry: list[str]) -> DataFrame:
    """Number maximal runs of consecutive member points per vin.

    ``same_run`` decides, given ``prev_*`` columns, whether a member point
    continues the run of the point before it. Returns member points with a
    ``run`` number that is unique per vin.
    """
    prev = with_previous_point(points.withColumn("_member", member), ["event_timestamp", "_member"] + carry)
    start = F.col("_member") & ~F.coalesce(F.col("prev__member") & same_run, F.lit(False))
    # The running sum reads its input twice; materialize the flagged points once.
    flagged = materialize(prev.withColumn("_start", F.when(start, 1).otherwise(0)))
    numbered = with_running_sum(flagged, ["vin"], TRACK_ORDER, {"run": F.col("_start")}, bucket=F.col("slice"))
    return numbered.where(F.col("_member"))


def _seconds_between(a: str, b: str) -> Column:
    return (F.unix_micros(b) - F.unix_micros(a)) / F.lit(1e6)


def speeding_episodes(points: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """Maximal runs of consecutive over-limit points (NaN counts as over),
    each at most ``gap_seconds`` after the previous one."""
    over = F.coalesce(is_overspeeding(F.col("speed_kmph")), F.lit(False))
    near = _seconds_between("prev_event_timestamp", "event_timestamp") <= gap_seconds
    runs = _runs(points, over, near, [])
    return (runs.groupBy("vin", "run")
            .agg(F.min("event_timestamp").alias("episode_start"), F.max("event_timestamp").alias("episode_end"),
                 F.count(F.lit(1)).alias("points"), F.max(non_nan(F.col("speed_kmph"))).alias("max_speed_kmph"))
            .drop("run"))


def zone_visits(tagged_points: DataFrame, gap_seconds: int = DWELL_GAP_SECONDS) -> DataFrame:
    """Maximal runs of consecutive points in the same zone, each at most
    ``gap_seconds`` after the previous one, with their dwell time."""
    inside = F.col("zone_ord").isNotNull()
    same = ((F.col("prev_zone_ord") == F.col("zone_ord"))
            & (_seconds_between("prev_event_timestamp", "event_timestamp") <= gap_seconds))
    runs = _runs(tagged_points, inside, same, ["zone_ord"])
    visits = (runs.groupBy("vin", "run")
              .agg(F.first("zone_ord").alias("zone_ord"), F.first("zone_name").alias("zone_name"),
                   F.min("event_timestamp").alias("entered_at"), F.max("event_timestamp").alias("left_at"),
                   F.count(F.lit(1)).alias("points")))
    return visits.select("vin", "zone_ord", "zone_name", "entered_at", "left_at", "points",
                         _seconds_between("entered_at", "left_at").alias("dwell_seconds"))


def track_runs(points: DataFrame, gap_seconds: float) -> DataFrame:
    """All points, numbered by ``run``: maximal series of a vehicle, each point at most
    ``gap_seconds`` after the one before."""
    near = _seconds_between("prev_event_timestamp", "event_timestamp") <= gap_seconds
    return _runs(points, F.lit(True), near, ["latitude", "longitude"])


def trip_totals(runs: DataFrame, **more: Column) -> DataFrame:
    """One row per (vin, run) of :func:`track_runs` with its times, places, distance and top speed."""
    place, moment = F.struct("latitude", "longitude"), F.struct(*TRACK_ORDER)
    return (runs.groupBy("vin", "run")
            .agg(F.min("event_timestamp").alias("trip_start"), F.max("event_timestamp").alias("trip_end"),
                 F.min_by(place, moment).alias("first"), F.max_by(place, moment).alias("last"),
                 F.count(F.lit(1)).alias("points"),
                 F.sum(F.when(F.col("_start") == 0, _step_km())).alias("distance_km"),
                 F.max(non_nan(F.col("speed_kmph"))).alias("max_speed_kmph"),
                 *[value.alias(name) for name, value in more.items()])
            .select("vin", "run", "trip_start", "trip_end",
                    F.col("first.latitude").alias("start_latitude"), F.col("first.longitude").alias("start_longitude"),
                    F.col("last.latitude").alias("end_latitude"), F.col("last.longitude").alias("end_longitude"),
                    "points", "distance_km", "max_speed_kmph", *more))


def trips(tagged_points: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Maximal runs of at least two consecutive points, each at most
    ``gap_seconds`` after the previous one."""
    over = F.coalesce(is_overspeeding(F.col("speed_kmph")), F.lit(False))
    return trip_totals(track_runs(tagged_points, gap_seconds), overspeed_points=count_true(over),
                       zone_points=count_true(F.col("zone_ord").isNotNull())).where("points > 1").drop("run")


def zone_entries(tagged_points: DataFrame, among: Column | None = None) -> DataFrame:
    """Points in a zone whose previous point was in no zone, another zone,
    or absent; with ``among``, only points for which it holds are reported."""
    prev = with_previous_point(tagged_points, ["event_timestamp", "zone_ord"])
    entered = F.col("zone_ord").isNotNull() & (
        F.col("prev_event_timestamp").isNull() | F.col("prev_zone_ord").isNull()
        | (F.col("prev_zone_ord") != F.col("zone_ord")))
    if among is not None:
        entered = entered & among
    return prev.where(entered).select("vin", F.col("event_timestamp").alias("entered_at"), "zone_ord",
                                      "zone_name", F.col("prev_zone_ord").alias("previous_zone_ord"))
