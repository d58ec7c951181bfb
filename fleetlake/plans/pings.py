"""Jobs over the raw GPS and telemetry message tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.flags import count_true, is_overspeeding
from fleetlake.functions.geo import centi_degree_cell, is_finite
from fleetlake.operators.decode import (GPS_DECODE_COLUMNS, TELEMETRY_DECODE_COLUMNS,
                                        UNIFIED_COLUMNS, decode_telemetry, encode_telemetry,
                                        ping_quarantine, unify_pings)
from fleetlake.operators.quantiles import exact_median
from fleetlake.operators.zones import invalid_zones, zone_overlaps
from fleetlake.plans.common import gps, spread, tagged_gps, zones
from fleetlake.session import materialize, run_folder, use_utc
from fleetlake.sources.broker import publish
from fleetlake.sources.tables import read_table

LATE_SECONDS = 3600
TOP_VEHICLES = 20


def gps_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every GPS message decoded into typed ping columns."""
    return gps(spark, root).select(*GPS_DECODE_COLUMNS)


def telemetry_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every telemetry message decoded into its six columns (time as text)."""
    use_utc(spark)
    return decode_telemetry(spread(spark, read_table(spark, root, "telemetry_messages"))).select(
        *TELEMETRY_DECODE_COLUMNS)


def ping_unified(spark: SparkSession, root: str) -> DataFrame:
    """Pings of both producer formats in one canonical table."""
    use_utc(spark)
    return unify_pings(spread(spark, read_table(spark, root, "gps_messages")),
                       spread(spark, read_table(spark, root, "telemetry_messages"))).select(*UNIFIED_COLUMNS)


def zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded GPS ping with its first containing restricted zone."""
    return tagged_gps(spark, root).select("partition", "offset", "vin", "latitude", "longitude",
                                          "is_restricted_zone", "zone_ord", "zone_name")


def ping_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """GPS messages that cannot be used, written to a quarantine table."""
    use_utc(spark)
    bad = ping_quarantine(read_table(spark, root, "gps_messages"))
    target = run_folder(spark, "ping_quarantine")
    bad.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def duplicate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Message values delivered more than once, with copies and broker span."""
    raw = read_table(spark, root, "gps_messages")
    return (raw.where(F.col("value").isNotNull() & (F.length("value") > 0))
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_broker_time"),
                 F.max("timestamp").alias("last_broker_time"))
            .where(F.col("copies") > 1)
            .select(F.col("value").cast("string").alias("raw_value"), "copies", "first_broker_time",
                    "last_broker_time"))


def ingest_lag_daily(spark: SparkSession, root: str) -> DataFrame:
    """Broker lag per UTC event day: count, late (> 1 h), max and exact median."""
    p = gps(spark, root).where(F.col("event_timestamp").isNotNull())
    lag_us = F.unix_micros("broker_time") - F.unix_micros("event_timestamp")
    p = materialize(p.select(F.to_date("event_timestamp").alias("event_date"), lag_us.alias("lag_us")))
    stats = p.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("lag_us") > LATE_SECONDS * 1_000_000, 1)).alias("late_messages"),
        (F.max("lag_us") / 1e6).alias("max_lag_seconds"))
    med = exact_median(p, ["event_date"], F.col("lag_us"))
    return (stats.join(med, "event_date", "left")
            .select("event_date", "messages", "late_messages", "max_lag_seconds",
                    (F.col("median") / 1e6).alias("median_lag_seconds")))


def speed_histogram_daily(spark: SparkSession, root: str) -> DataFrame:
    """Pings per UTC day and 10 km/h speed band."""
    p = gps(spark, root).where(F.col("event_timestamp").isNotNull() & F.col("speed_kmph").isNotNull()
                               & ~F.isnan("speed_kmph"))
    band = (F.floor(F.col("speed_kmph") / 10) * 10).cast("int")
    return (p.groupBy(F.to_date("event_timestamp").alias("event_date"), band.alias("band"))
            .agg(F.count(F.lit(1)).alias("pings")))


def position_heatmap_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Pings and distinct vehicles per UTC hour and 0.01-degree cell."""
    p = gps(spark, root).where(F.col("event_timestamp").isNotNull() & is_finite(F.col("latitude"))
                               & is_finite(F.col("longitude")))
    keyed = p.select(F.date_trunc("hour", "event_timestamp").alias("hour"),
                     centi_degree_cell(F.col("latitude")).alias("lat_cell"),
                     centi_degree_cell(F.col("longitude")).alias("long_cell"), "vin")
    return (keyed.groupBy("hour", "lat_cell", "long_cell")
            .agg(F.count(F.lit(1)).alias("pings"), F.count_distinct("vin").alias("vehicles")))


def speed_percentiles_driver_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile speed per driver and month
    (each a speed that occurs in the group)."""
    p = gps(spark, root).where(F.col("driver_id").isNotNull() & F.col("event_timestamp").isNotNull()
                               & F.col("speed_kmph").isNotNull() & ~F.isnan("speed_kmph"))
    q = F.percentile_approx("speed_kmph", [0.5, 0.95, 0.99], 10000)
    return (p.groupBy("driver_id", F.trunc(F.to_date("event_timestamp"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("pings"), q.alias("q"))
            .select("driver_id", "month", "pings", F.col("q")[0].alias("p50_speed"),
                    F.col("q")[1].alias("p95_speed"), F.col("q")[2].alias("p99_speed")))


def busiest_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """The twenty vins with the most decoded GPS messages.

    Counts are exact (a map-side combined count per vin, one pass over the
    messages), which is within any approximation bound; the top twenty are
    taken with a distributed top-k.
    """
    counts = (gps(spark, root).where(F.col("vin").isNotNull()).groupBy("vin")
              .agg(F.count(F.lit(1)).alias("messages_estimate")))
    top = counts.orderBy(F.col("messages_estimate").desc(), F.col("vin").asc()).limit(TOP_VEHICLES)
    rank = F.row_number().over(Window.orderBy(F.col("messages_estimate").desc(), F.col("vin").asc()))
    return top.select(rank.cast("int").alias("rank"), "vin", "messages_estimate")


def zone_overlaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of usable restricted zones that share at least one point."""
    return zone_overlaps(zones(spark, root))


def invalid_zones_job(spark: SparkSession, root: str) -> DataFrame:
    """Zones that can never match or whose name is missing or ambiguous."""
    return invalid_zones(zones(spark, root))


def ping_encode(spark: SparkSession, root: str) -> DataFrame:
    """Decoded GPS pings as keyed telemetry-format messages, published to a
    message folder standing in for the telemetry topic."""
    messages = encode_telemetry(gps(spark, root))
    target = run_folder(spark, "telemetry_topic")
    publish(messages, None, "vehicle-telemetry", path=target)
    return messages


def latest_position(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's most recent position over both producer formats."""
    p = ping_unified(spark, root).where(
        F.col("vin").isNotNull() & F.col("event_timestamp").isNotNull()
        & is_finite(F.col("latitude")) & is_finite(F.col("longitude")))
    order = F.struct("event_timestamp", (F.col("source") == "gps").alias("g"),
                     (-F.col("partition")).alias("p"), (-F.col("offset")).alias("o"))
    best = F.max_by(F.struct("event_timestamp", "latitude", "longitude", "speed_kmph", "driver_id", "source"),
                    order)
    return (p.groupBy("vin").agg(best.alias("r"))
            .select("vin", "r.event_timestamp", "r.latitude", "r.longitude", "r.speed_kmph", "r.driver_id",
                    "r.source"))


def driver_safety_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per driver and UTC month: pings, speeding, zone pings and violation share."""
    t = tagged_gps(spark, root).where(F.col("driver_id").isNotNull() & F.col("event_timestamp").isNotNull())
    over = F.coalesce(is_overspeeding(F.col("speed_kmph")), F.lit(False))
    agg = (t.groupBy("driver_id", F.trunc(F.to_date("event_timestamp"), "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("pings"), count_true(over).alias("overspeed_pings"),
                count_true(F.col("is_restricted_zone")).alias("zone_pings"),
                count_true(over | F.col("is_restricted_zone")).alias("violations")))
    return agg.withColumn("violation_rate", F.col("violations") / F.col("pings"))


# DuckDB statements of what the jobs above return, over the tables as views.

INVALID_ZONES_SQL = r"""
WITH f AS (SELECT *, CASE WHEN zone_name IS NOT NULL THEN lower(upper(regexp_replace(zone_name, '^\s+|\s+$', '', 'g'))) END AS k
           FROM restricted_zones),
d AS (SELECT k FROM f WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1),
p AS (SELECT f.zone_ord, f.zone_name, unnest([
  CASE WHEN min_lat IS NULL OR max_lat IS NULL OR min_long IS NULL OR max_long IS NULL THEN 'null_bound' END,
  CASE WHEN min_lat > max_lat THEN 'lat_inverted' END,
  CASE WHEN min_long > max_long THEN 'long_inverted' END,
  CASE WHEN zone_name IS NULL OR regexp_replace(zone_name, '\s', '', 'g') = '' THEN 'no_name' END,
  CASE WHEN f.k IN (SELECT k FROM d) THEN 'duplicate_name' END]) AS problem FROM f)
SELECT zone_ord, problem, zone_name FROM p WHERE problem IS NOT NULL
"""

ZONE_OVERLAPS_SQL = """
WITH u AS (SELECT * FROM restricted_zones WHERE min_lat IS NOT NULL AND max_lat IS NOT NULL AND min_long IS NOT NULL
           AND max_long IS NOT NULL AND min_lat <= max_lat AND min_long <= max_long)
SELECT a.zone_ord AS zone_ord_a, b.zone_ord AS zone_ord_b, a.zone_name AS zone_name_a, b.zone_name AS zone_name_b,
       greatest(a.min_lat, b.min_lat) AS min_lat, least(a.max_lat, b.max_lat) AS max_lat,
       greatest(a.min_long, b.min_long) AS min_long, least(a.max_long, b.max_long) AS max_long
FROM u a JOIN u b ON a.zone_ord < b.zone_ord
WHERE a.min_lat <= b.max_lat AND b.min_lat <= a.max_lat AND a.min_long <= b.max_long AND b.min_long <= a.max_long
"""

DUPLICATE_MESSAGES_SQL = """
SELECT decode(value) AS raw_value, count(*) AS copies, min("timestamp") AS first_broker_time,
       max("timestamp") AS last_broker_time
FROM gps_messages WHERE value IS NOT NULL AND octet_length(value) > 0 GROUP BY value HAVING count(*) > 1
"""
