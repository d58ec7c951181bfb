"""Streaming jobs run over the message tables until every record is processed.

Each function starts its streaming query on the message table (read as a
file stream with the declared message schema), waits until all available
records have been processed, and returns the sink table as a batch
DataFrame. On a cluster the same jobs read Kafka through
:func:`fleetlake.sources.broker.read_topic` and run without the
``available_now`` trigger.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.decode import TELEMETRY_DECODE_COLUMNS, decode_gps, unify_pings
from fleetlake.operators.history import IN_TRANSIT
from fleetlake.operators.tracks import track_points
from fleetlake.operators.violations import FACT_COLUMNS, safety_violations
from fleetlake.operators.zones import tag_zones
from fleetlake.plans.common import snapshot
from fleetlake.plans.history import merged_history
from fleetlake.session import materialize, run_folder, use_utc
from fleetlake.sources.broker import read_message_files
from fleetlake.sources.tables import read_table, table_path
from fleetlake.streaming import jobs, matches, runs
from fleetlake.streaming.sinks import append_once, read_appended, read_merged, read_upserted


CUT_OVER = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
LOG = logging.getLogger("fleetlake.streams")


def _run(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def _log_batch(batch_id: int, rows: int) -> None:
    LOG.info("violations micro-batch %d: %d rows written", batch_id, rows)


def safety_violations_stream(spark: SparkSession, root: str) -> DataFrame:
    """The violation job as a stream, appending facts to the violations table."""
    use_utc(spark)
    folder = run_folder(spark, "violations_stream")
    messages = read_message_files(spark, table_path(root, "gps_messages"))
    _run(jobs.violations_stream(messages, read_table(spark, root, "restricted_zones"), f"{folder}/table",
                                f"{folder}/checkpoint", report=_log_batch, available_now=True))
    return read_appended(spark, f"{folder}/table", FACT_COLUMNS)


def telemetry_violations_stream(spark: SparkSession, root: str) -> DataFrame:
    """The violation job as a stream over telemetry-format messages."""
    use_utc(spark)
    folder = run_folder(spark, "telemetry_violations_stream")
    messages = read_message_files(spark, table_path(root, "telemetry_messages"))
    _run(jobs.telemetry_violations_stream(messages, read_table(spark, root, "restricted_zones"), f"{folder}/table",
                                          f"{folder}/checkpoint", report=_log_batch, available_now=True))
    return read_appended(spark, f"{folder}/table", FACT_COLUMNS)


def violations_warehouse_load(spark: SparkSession, root: str, cut_over: dt.datetime = CUT_OVER,
                              fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """One violations table of both producer formats: messages that the broker
    received before ``cut_over`` are loaded in batch, later ones by the streams.

    ``fmt`` and ``options`` are the table's file format and write options.
    """
    use_utc(spark)
    folder = run_folder(spark, "violations_warehouse")
    table, zones = f"{folder}/table", read_table(spark, root, "restricted_zones")
    is_past = F.col("timestamp") < F.lit(cut_over)
    gps, telemetry = [read_table(spark, root, t).where(is_past) for t in ("gps_messages", "telemetry_messages")]
    append_once(safety_violations(decode_gps(gps), zones), table, "past-gps", fmt, options)
    append_once(safety_violations(unify_pings(None, telemetry), zones), table, "past-telemetry", fmt, options)
    _run([start(read_message_files(spark, table_path(root, name)).where(~is_past), zones, table,
                f"{folder}/checkpoint/{name}", report=_log_batch, available_now=True, fmt=fmt, options=options)
          for name, start in (("gps_messages", jobs.violations_stream),
                              ("telemetry_messages", jobs.telemetry_violations_stream))])
    return read_appended(spark, table, FACT_COLUMNS, fmt)


def telemetry_monitor_stream(spark: SparkSession, root: str) -> DataFrame:
    """Decoded telemetry shown per micro-batch and kept in a file sink."""
    use_utc(spark)
    folder = run_folder(spark, "telemetry_monitor")
    messages = read_message_files(spark, table_path(root, "telemetry_messages"))
    _run(jobs.telemetry_monitor(messages, f"{folder}/checkpoint", f"{folder}/table", available_now=True))
    return spark.read.parquet(f"{folder}/table").select(*TELEMETRY_DECODE_COLUMNS)


def ping_dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct GPS message once, repeats within four days dropped."""
    use_utc(spark)
    folder = run_folder(spark, "ping_dedup")
    messages = read_message_files(spark, table_path(root, "gps_messages"))
    _run(jobs.distinct_messages(messages, f"{folder}/table", f"{folder}/checkpoint", available_now=True))
    return spark.read.parquet(f"{folder}/table").select("raw_value", "vin", "speed_kmph", "event_timestamp")


def last_position_stream(spark: SparkSession, root: str) -> DataFrame:
    """Continuously upserted latest position per vehicle."""
    use_utc(spark)
    folder = run_folder(spark, "last_position")
    messages = read_message_files(spark, table_path(root, "gps_messages"))
    _run(jobs.last_positions(messages, f"{folder}/table", f"{folder}/checkpoint", available_now=True))
    return read_merged(spark, f"{folder}/table", jobs.POSITION_SCHEMA).select(*jobs.POSITION_COLUMNS)


def fleet_board_stream(spark: SparkSession, root: str) -> DataFrame:
    """A board of the fleet: each registered vehicle's place, driver, and whether it is in a restricted zone."""
    use_utc(spark)
    folder = run_folder(spark, "fleet_board")
    gps, telemetry = (read_message_files(spark, table_path(root, t)) for t in ("gps_messages", "telemetry_messages"))
    _run(jobs.last_positions(gps, f"{folder}/positions", f"{folder}/checkpoint", telemetry, available_now=True))
    return fleet_board(read_merged(spark, f"{folder}/positions", jobs.POSITION_SCHEMA),
                       read_table(spark, root, "restricted_zones"), snapshot(spark, root), merged_history(spark, root))


def fleet_board(positions: DataFrame, zones: DataFrame, registry: DataFrame, history: DataFrame) -> DataFrame:
    """One row per vehicle of ``registry`` with its latest position, that position's zone and its current driver."""
    placed = tag_zones(positions, zones).drop("driver_id", "partition", "offset", "zone_ord")
    current = history.where(F.col("status") == IN_TRANSIT).select(
        "vin", F.col("driver_id").alias("assigned_driver_id"), "region")
    return registry.select("vin", "model").join(placed, "vin", "left").join(current, "vin", "left").select(
        "vin", "model", "event_timestamp", "latitude", "longitude", "speed_kmph", "source",
        F.coalesce("is_restricted_zone", F.lit(False)).alias("is_restricted_zone"), "zone_name",
        "assigned_driver_id", "region")


def violation_counts_window_stream(spark: SparkSession, root: str) -> DataFrame:
    """Violations per 15-minute event-time window as the stream arrives."""
    use_utc(spark)
    folder = run_folder(spark, "violation_windows")
    messages = read_message_files(spark, table_path(root, "gps_messages"))
    _run(jobs.violation_window_counts(messages, read_table(spark, root, "restricted_zones"),
                                      f"{folder}/table", f"{folder}/checkpoint", available_now=True))
    return jobs.read_window_counts(spark, f"{folder}/table").select(
        "window_start", "window_end", "violations", "overspeed", "in_zone")


def speeding_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for three or more over-limit points of a vehicle in 10 minutes."""
    use_utc(spark)
    folder = run_folder(spark, "speeding_alerts")
    messages = read_message_files(spark, table_path(root, "gps_messages"))
    _run(jobs.speeding_alerts(messages, f"{folder}/alerts", f"{folder}/table", f"{folder}/checkpoint",
                              available_now=True))
    return read_upserted(spark, f"{folder}/table", ["vin", "window_start"],
                         ["vin", "window_start", "over_points", "max_speed_kmph"])


def geofence_entry_stream(spark: SparkSession, root: str) -> DataFrame:
    """Zone entries emitted live per vehicle from the GPS stream, then corrected for points that came late."""
    use_utc(spark)
    folder, zones = run_folder(spark, "geofence_entries"), read_table(spark, root, "restricted_zones")
    _run(jobs.geofence_entry_stream(read_message_files(spark, table_path(root, "gps_messages")), zones,
                                    f"{folder}/table", f"{folder}/late", f"{folder}/checkpoint", available_now=True))
    return settled_entries(spark, f"{folder}/table", f"{folder}/late", read_table(spark, root, "gps_messages"), zones)


def settled_entries(spark: SparkSession, table: str, late: str, messages: DataFrame, zones: DataFrame) -> DataFrame:
    """The entries of a live table, those of vehicles with late points worked out anew from ``messages``."""
    entries = read_appended(spark, table, jobs.ENTRY_COLUMNS)
    behind = read_appended(spark, late, ["vin", "event_timestamp"])
    if behind.isEmpty():
        return entries
    concerned = decode_gps(messages).join(behind.select("vin").distinct(), "vin", "left_semi")
    points = materialize(track_points(tag_zones(concerned, zones), extra=["zone_ord", "zone_name"]))
    return jobs.settle_entries(entries, behind, points)


def trip_close_stream(spark: SparkSession, root: str) -> DataFrame:
    """Trips reported live and corrected by late points."""
    use_utc(spark)
    folder = run_folder(spark, "trips_live")
    _run(runs.trip_stream(read_message_files(spark, table_path(root, "gps_messages")), f"{folder}/table",
                          f"{folder}/checkpoint", available_now=True))
    return runs.read_reports(spark, f"{folder}/table")


def violation_notice_stream(spark: SparkSession, root: str) -> DataFrame:
    """One notice per vehicle and hour of violations, sent with the first one."""
    use_utc(spark)
    folder = run_folder(spark, "violation_notices")
    _run(runs.violation_notices(read_message_files(spark, table_path(root, "gps_messages")),
                                read_table(spark, root, "restricted_zones"), f"{folder}/table",
                                f"{folder}/checkpoint", available_now=True))
    return runs.read_reports(spark, f"{folder}/table")


def producer_match_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each telemetry point with the GPS point of its vehicle nearest in time, and how far apart they are."""
    use_utc(spark)
    folder = run_folder(spark, "producer_matches")
    gps, telemetry = (read_message_files(spark, table_path(root, t)) for t in ("gps_messages", "telemetry_messages"))
    _run(matches.match_producers(gps, telemetry, f"{folder}/table", f"{folder}/checkpoint", available_now=True))
    return matches.read_matches(spark, f"{folder}/table")
