"""Jobs over vehicle tracks: distance, odometer, gaps, episodes and zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.flags import count_true, is_overspeeding, non_nan
from fleetlake.functions.geo import centi_degree_cell
from fleetlake.operators import lines
from fleetlake.operators import tracks as tr
from fleetlake.operators.encounters import daily_encounters
from fleetlake.operators.fleet_report import monthly_report
from fleetlake.operators.fuel import odometer_steps
from fleetlake.operators.history import versions_on
from fleetlake.operators.hotspots import hotspots
from fleetlake.operators.routes import frequent_routes, visit_sequences
from fleetlake.plans.common import fills, gps, snapshot, tagged_gps, zones
from fleetlake.plans.history import merged_history, rebuilt_history
from fleetlake.session import materialize
from fleetlake.sources.tables import read_table


def points(spark: SparkSession, root: str) -> DataFrame:
    """Track points, materialized: every track job reads them several times."""
    return materialize(tr.track_points(gps(spark, root)))


def tagged_points(spark: SparkSession, root: str) -> DataFrame:
    return materialize(tr.track_points(tagged_gps(spark, root), extra=["zone_ord", "zone_name"]))


def gps_daily_distance(spark: SparkSession, root: str) -> DataFrame:
    """Points and great-circle km per vehicle and UTC day."""
    return tr.daily_distance(points(spark, root))


def running_odometer(spark: SparkSession, root: str) -> DataFrame:
    """Running GPS km per vehicle, day by day."""
    return tr.running_odometer(gps_daily_distance(spark, root))


def vehicle_idle_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Silences longer than six hours between a vehicle's usable positions."""
    return tr.idle_gaps(points(spark, root))


def speeding_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive over-limit points with duration and top speed."""
    return tr.speeding_episodes(points(spark, root))


def zone_dwell_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits to restricted zones with their dwell time."""
    return tr.zone_visits(tagged_points(spark, root))


def frequent_zone_routes(spark: SparkSession, root: str) -> DataFrame:
    """Orders of restricted zones that many vehicles follow within a month."""
    sequences = materialize(visit_sequences(zone_dwell_sessions(spark, root)), "zone-sequences")
    routes = frequent_routes(sequences).withColumn("route", F.monotonically_increasing_id())
    routes = materialize(routes, "zone-routes")
    names = (routes.select("route", F.posexplode("zones").alias("at", "zone_ord"))
             .join(zones(spark, root).select("zone_ord", "zone_name"), "zone_ord", "left")
             .groupBy("route").agg(F.array_sort(F.collect_list(F.struct("at", "zone_name")))["zone_name"].alias("zone_names")))
    return routes.join(names, "route").select("zones", "zone_names", "sequences", "share", "follow_share")


def geofence_entries(spark: SparkSession, root: str) -> DataFrame:
    """An event each time a vehicle's track moves into a restricted zone."""
    return tr.zone_entries(tagged_points(spark, root))


def vehicle_encounters_daily(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of moving vehicles that came within a kilometre and ten minutes of each other, per day."""
    return daily_encounters(materialize(tr.track_points(gps(spark, root)).where("speed_kmph > 0")))


def trip_logbook(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with its places, distance, speeds and the driver assigned on its first day."""
    trips = materialize(tr.trips(tagged_points(spark, root)).withColumn("day", F.to_date("trip_start")), "trips")
    assigned = versions_on(rebuilt_history(spark, root), trips)
    return trips.join(assigned, ["vin", "day"], "left").select(
        "vin", "trip_start", "trip_end", F.col("version.driver_id").alias("assigned_driver_id"),
        *trips.drop("vin", "trip_start", "trip_end", "day").columns)


def trip_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each trip's track thinned to a line that stays within 100 metres of all its points."""
    return lines.trip_lines(points(spark, root))


def fleet_report_monthly(spark: SparkSession, root: str) -> DataFrame:
    """What the fleet drove and burnt per month, by region and model, with totals."""
    return monthly_report(points(spark, root), fills(spark, root), merged_history(spark, root), snapshot(spark, root))


def odometer_gps_check(spark: SparkSession, root: str) -> DataFrame:
    """Distance between a vehicle's fills by odometer and by GPS."""
    periods = materialize(odometer_steps(fills(spark, root)).where(F.col("prev_fueled_at").isNotNull()).select(
        F.col("transaction_id").alias("period_id"), "vin", F.col("prev_fueled_at").alias("period_start"),
        F.col("fueled_at").alias("period_end"), F.col("delta_km").alias("odometer_delta_km")), "periods")
    driven = tr.distance_in_periods(points(spark, root), periods.drop("odometer_delta_km"))
    km = F.coalesce("distance_km", F.lit(0.0))
    return periods.join(driven, "period_id", "left").select(
        F.col("period_id").alias("transaction_id"), "vin", "period_start", "period_end", "odometer_delta_km",
        F.coalesce("points", F.lit(0)).cast("bigint").alias("gps_points"), km.alias("gps_km"),
        F.when(F.col("odometer_delta_km") > 0, km / F.col("odometer_delta_km")).alias("gps_share"))


def speeding_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Areas outside restricted zones where speeding concentrates."""
    tagged = tr.track_points(tagged_gps(spark, root), extra=["zone_ord"])
    return hotspots(tagged.where(is_overspeeding(F.col("speed_kmph")) & F.col("zone_ord").isNull()).select(
        "vin", centi_degree_cell(F.col("latitude")).alias("lat_cell"),
        centi_degree_cell(F.col("longitude")).alias("long_cell")))


def vehicle_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """One activity line per vehicle and UTC day of its track."""
    tp = tagged_points(spark, root)
    daily = tr.daily_distance(tp.drop("zone_ord", "zone_name"))
    over = F.coalesce(is_overspeeding(F.col("speed_kmph")), F.lit(False))
    day_stats = (tp.groupBy("vin", F.to_date("event_timestamp").alias("event_date"))
                 .agg(F.min("event_timestamp").alias("first_seen"), F.max("event_timestamp").alias("last_seen"),
                      F.max(non_nan(F.col("speed_kmph"))).alias("max_speed_kmph"),
                      count_true(over).alias("overspeed_points"),
                      count_true(F.col("zone_ord").isNotNull()).alias("zone_points")))
    fuel = (fills(spark, root).where(F.col("fueled_at").isNotNull())
            .groupBy("vin", F.to_date("fueled_at").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("fills"), F.sum("fuel_liters").alias("fuel_litres")))
    return (daily.join(day_stats, ["vin", "event_date"], "left").join(fuel, ["vin", "event_date"], "left")
            .select("vin", "event_date", "points", "distance_km", "first_seen", "last_seen", "max_speed_kmph",
                    "overspeed_points", "zone_points", F.coalesce("fills", F.lit(0)).alias("fills"),
                    F.coalesce("fuel_litres", F.lit(0.0)).alias("fuel_litres")))


def fleet_utilization_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, how many registered vehicles sent at least one usable
    position, out of all registered vehicles, and the share."""
    active = (points(spark, root).select("vin", F.to_date("event_timestamp").alias("event_date")).distinct())
    registered = read_table(spark, root, "vehicle_registry").select("vin").distinct()
    fleet_size = registered.count()
    used = active.join(registered, "vin", "left_semi")
    return (used.groupBy("event_date").agg(F.count(F.lit(1)).alias("active_vehicles"))
            .withColumn("registered_vehicles", F.lit(fleet_size).cast("bigint"))
            .withColumn("utilization", F.col("active_vehicles") / F.col("registered_vehicles")))


def zone_entries_daily(spark: SparkSession, root: str) -> DataFrame:
    """Zone entries per restricted zone and UTC day, with distinct vehicles."""
    entries = tr.zone_entries(tagged_points(spark, root))
    return (entries.groupBy("zone_ord", F.to_date("entered_at").alias("event_date"))
            .agg(F.first("zone_name").alias("zone_name"), F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("vin").alias("vehicles")))
