"""Safety-violation jobs and the reports built on the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.flags import SPEED_LIMIT_KMPH, count_true, is_overspeeding, non_nan
from fleetlake.operators.decode import unify_pings
from fleetlake.operators.history import asset_history, parse_assignments, versions_on
from fleetlake.operators.registry import vehicle_limits
from fleetlake.operators.violations import FACT_COLUMNS, flag_violations, safety_violations
from fleetlake.operators.zone_summaries import summarise_days, vehicles_in_periods
from fleetlake.plans.common import gps, snapshot, tagged_gps, zones
from fleetlake.session import materialize, run_folder, use_utc
from fleetlake.sources.tables import read_table
from fleetlake.streaming.sinks import append_once, read_appended

TOP_DRIVERS = 10


def violations(spark: SparkSession, root: str) -> DataFrame:
    """Violation facts of every GPS message (the zone list is read once)."""
    return safety_violations(gps(spark, root), zones(spark, root))


def safety_violations_batch(spark: SparkSession, root: str) -> DataFrame:
    """All GPS messages -> violation facts, appended to a violations table."""
    table = run_folder(spark, "violations")
    append_once(violations(spark, root), table, "gps")
    return read_appended(spark, table, FACT_COLUMNS)


def telemetry_violations_batch(spark: SparkSession, root: str) -> DataFrame:
    """The same violation rules over telemetry-format pings, appended to a
    violations table."""
    use_utc(spark)
    pings = unify_pings(None, read_table(spark, root, "telemetry_messages"))
    facts = safety_violations(pings, zones(spark, root))
    table = run_folder(spark, "telemetry_violations")
    append_once(facts, table, "telemetry")
    return read_appended(spark, table, FACT_COLUMNS)


def model_limit_violations(spark: SparkSession, root: str) -> DataFrame:
    """Violation facts that hold each vehicle to its model's speed limit, or to the general one without such a limit."""
    limits = vehicle_limits(snapshot(spark, root), read_table(spark, root, "model_speed_limits"))
    pings = gps(spark, root).join(limits, "vin", "left").withColumn(
        "speed_limit_kmph", F.coalesce("speed_limit_kmph", F.lit(SPEED_LIMIT_KMPH)))
    return flag_violations(pings, zones(spark, root), F.col("speed_limit_kmph")).where("is_violation").select(
        "vin", "driver_id", "speed_kmph", "speed_limit_kmph", "latitude", "longitude", "event_timestamp",
        "is_overspeeding", "is_restricted_zone", "zone_name", "is_violation")


def zone_vehicles_periods(spark: SparkSession, root: str) -> DataFrame:
    """Different vehicles per zone and month, quarter and year, totalled from stored daily summaries."""
    table = run_folder(spark, "zone_days")
    summarise_days(tagged_gps(spark, root), table)
    return vehicles_in_periods(spark, table)


def violations_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Violations per vin and UTC day, split by speed and zone, with top speed."""
    v = violations(spark, root).where(F.col("vin").isNotNull() & F.col("event_timestamp").isNotNull())
    over, zone = F.col("is_overspeeding"), F.col("is_restricted_zone")
    return (v.groupBy("vin", F.to_date("event_timestamp").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("violations"), count_true(over).alias("overspeed_count"),
                 count_true(zone).alias("zone_count"), count_true(over & zone).alias("both_count"),
                 F.max(non_nan(F.col("speed_kmph"))).alias("max_speed_kmph")))


def zone_violation_daily(spark: SparkSession, root: str) -> DataFrame:
    """In-zone pings per zone and UTC day, with distinct vehicles and speeding."""
    t = tagged_gps(spark, root).where(F.col("is_restricted_zone") & F.col("event_timestamp").isNotNull())
    over = F.coalesce(is_overspeeding(F.col("speed_kmph")), F.lit(False))
    return (t.groupBy("zone_ord", F.to_date("event_timestamp").alias("event_date"))
            .agg(F.first("zone_name").alias("zone_name"), F.count(F.lit(1)).alias("pings"),
                 F.count_distinct("vin").alias("distinct_vehicles"), count_true(over).alias("overspeed_pings")))


def distinct_vehicles_zone_day(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles per zone and UTC day. The count is exact (distinct vins are
    counted after a grouped de-duplication), which meets any estimate bound."""
    t = tagged_gps(spark, root).where(F.col("is_restricted_zone") & F.col("event_timestamp").isNotNull())
    return (t.groupBy("zone_ord", F.to_date("event_timestamp").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("pings"), F.count_distinct("vin").alias("vehicles_estimate")))


def top_violating_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The ten drivers with the most violation facts."""
    counts = (violations(spark, root).where(F.col("driver_id").isNotNull())
              .groupBy("driver_id").agg(F.count(F.lit(1)).alias("violations")))
    order = [F.col("violations").desc(), F.col("driver_id").asc()]
    top = counts.orderBy(*order).limit(TOP_DRIVERS)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "driver_id", "violations")


def violation_driver_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each violation with the driver and rate of the assignment version in
    force on its UTC day.

    The version is looked up once per vehicle and day with violations, among
    the vehicle's version starts; the violations then join on vehicle and day.
    """
    v = materialize(violations(spark, root).where(F.col("vin").isNotNull() & F.col("event_timestamp").isNotNull())
                    .withColumn("day", F.to_date("event_timestamp")))
    assigned = versions_on(asset_history(parse_assignments(read_table(spark, root, "daily_assignments"))), v)
    return (v.withColumnRenamed("driver_id", "reported_driver_id").join(assigned, ["vin", "day"], "left")
            .select("vin", "event_timestamp", "speed_kmph", "is_overspeeding", "zone_name", "reported_driver_id",
                    F.col("version.driver_id").alias("assigned_driver_id"),
                    F.col("version.daily_rate").alias("daily_rate")))
