"""Streaming jobs. Each takes a streaming DataFrame of broker messages
(Kafka or a message folder, see :mod:`fleetlake.sources.broker`) and starts
a query with a checkpoint, so a restart resumes from the saved offsets and
state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.flags import is_overspeeding, non_nan
from fleetlake.functions.geo import is_finite, valid_position
from fleetlake.operators.decode import TELEMETRY_DECODE_COLUMNS, decode_gps, decode_telemetry, unify_pings
from fleetlake.operators.tracks import TRACK_ORDER, track_points, zone_entries
from fleetlake.operators.violations import flag_violations, safety_violations
from fleetlake.operators.zones import tag_zones
from fleetlake.streaming.sinks import (append_each_batch, append_once, merge_each_batch, read_upserted,
                                        start_appending, upsert_each_batch)

LATENESS = "4 days"
CLOCK_LEAD = "1 hour"
POSITION_COLUMNS = ["vin", "event_timestamp", "latitude", "longitude", "speed_kmph", "driver_id"]
POSITION_SCHEMA = ("vin string, event_timestamp timestamp, latitude double, longitude double, speed_kmph double, "
                   "driver_id string, source string, partition int, offset bigint")


def violations_stream(messages: DataFrame, zones: DataFrame, table: str, checkpoint: str,
                      report: Callable[[int, int], None] | None = None, available_now: bool = False,
                      fmt: str = "parquet", options: dict[str, str] | None = None) -> StreamingQuery:
    """Decode, flag and append violation facts per micro-batch.

    Stateless: late, repeated and out-of-order messages pass through. The
    ingestion time is the micro-batch time.
    """
    facts = safety_violations(decode_gps(messages), zones)
    return append_each_batch(facts, table, checkpoint, report, available_now, fmt=fmt, options=options)


def telemetry_violations_stream(messages: DataFrame, zones: DataFrame, table: str, checkpoint: str,
                                report: Callable[[int, int], None] | None = None, available_now: bool = False,
                                fmt: str = "parquet", options: dict[str, str] | None = None) -> StreamingQuery:
    """The violation stream for messages of the telemetry format."""
    facts = safety_violations(unify_pings(None, messages), zones)
    return append_each_batch(facts, table, checkpoint, report, available_now, fmt=fmt, options=options)


def telemetry_monitor(messages: DataFrame, checkpoint: str, table: str, rows: int = 20,
                      available_now: bool = False) -> list[StreamingQuery]:
    """Decode telemetry and show each micro-batch (up to ``rows`` untruncated
    rows on the console) while also writing every row to a file sink.

    Only the rows shown reach the driver; Spark's console sink would gather the whole batch there."""
    decoded = decode_telemetry(messages).select(*TELEMETRY_DECODE_COLUMNS)

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(rows, truncate=False)

    console = decoded.writeStream.foreachBatch(show).option("checkpointLocation", f"{checkpoint}/console")
    files = (decoded.writeStream.format("parquet").outputMode("append").option("path", table)
             .option("checkpointLocation", f"{checkpoint}/files"))
    if available_now:
        console = console.trigger(availableNow=True)
        files = files.trigger(availableNow=True)
    return [console.start(), files.start()]


def distinct_messages(messages: DataFrame, table: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Drop repeated sends (equal value bytes) within four days of broker time;
    null and empty values are dropped. The state holds a digest per message, not
    its text. Writes through the exactly-once file sink."""
    d = decode_gps(messages.where(F.col("value").isNotNull() & (F.length("value") > 0)))
    deduped = (d.select("broker_time", "raw_value", "vin", "speed_kmph", "event_timestamp",
                        F.unhex(F.sha2("raw_value", 256)).alias("digest"))
               .withWatermark("broker_time", LATENESS)
               .dropDuplicatesWithinWatermark(["digest"])
               .select("raw_value", "vin", "speed_kmph", "event_timestamp"))
    writer = (deduped.writeStream.format("parquet").outputMode("append").option("path", table)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def last_positions(messages: DataFrame, table: str, checkpoint: str, telemetry: DataFrame | None = None,
                   available_now: bool = False) -> StreamingQuery:
    """Keep a table of each vehicle's latest position (see ``POSITION_SCHEMA``).

    The greatest event time wins, ties go to the GPS format, then the lowest partition
    and offset; a late message never replaces a newer position. ``telemetry`` adds
    messages of the second format. Read the table with :func:`read_merged`.
    """
    pings = unify_pings(messages, telemetry).where(
        F.col("vin").isNotNull() & F.col("event_timestamp").isNotNull()
        & is_finite(F.col("latitude")) & is_finite(F.col("longitude")))
    order = F.struct("event_timestamp", F.col("source") == "gps", -F.col("partition"), -F.col("offset"))
    return merge_each_batch(pings.select(*[f.split()[0] for f in POSITION_SCHEMA.split(", ")]), table, checkpoint,
                            ["vin"], order, available_now)


def _clock(lead: str = CLOCK_LEAD) -> Column:
    """Event time for watermarks, held to the broker's time plus ``lead``.

    A vehicle whose clock is years ahead would otherwise move the watermark there and
    make the messages of all others late.
    """
    return F.least("event_timestamp", F.col("broker_time") + F.expr(f"INTERVAL {lead}"))


def _window_start(minutes: int) -> Column:
    """Start of the event-time window of a row, aligned to the epoch; Spark's own windows allow only one per query."""
    size = minutes * 60_000_000
    return F.timestamp_micros(F.floor(F.unix_micros("event_timestamp") / size) * size).alias("window_start")


def violation_window_counts(messages: DataFrame, zones: DataFrame, table: str, checkpoint: str,
                            minutes: int = 15, available_now: bool = False) -> StreamingQuery:
    """Violations per event-time window, accepting messages four days late.
    State is dropped a day after the lateness bound.

    Counts are kept per window and ``received`` day (see :func:`_clock`), which differ
    only for vehicles whose clock is ahead; :func:`read_window_counts` adds them up."""
    facts = (flag_violations(decode_gps(messages), zones).where("is_violation and event_timestamp is not null")
             .withColumn("clock", _clock()).withWatermark("clock", LATENESS))
    counts = (facts.groupBy(_window_start(minutes), F.window("clock", "1 day").alias("received"))
              .agg(F.count(F.lit(1)).alias("violations"),
                   F.count(F.when(F.col("is_overspeeding"), 1)).alias("overspeed"),
                   F.count(F.when(F.col("is_restricted_zone"), 1)).alias("in_zone"))
              .select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end"),
                      F.col("received.start").alias("received"), "violations", "overspeed", "in_zone"))
    return upsert_each_batch(counts, table, checkpoint, "update", available_now)


def read_window_counts(spark: SparkSession, table: str) -> DataFrame:
    """One row per window from the table that :func:`violation_window_counts` fills."""
    counts = ["violations", "overspeed", "in_zone"]
    rows = read_upserted(spark, table, ["window_start", "received"], ["window_start", "received", "window_end", *counts])
    return rows.groupBy("window_start", "window_end").agg(*[F.sum(c).alias(c) for c in counts])


def speeding_alerts(messages: DataFrame, alerts: str, table: str, checkpoint: str, minutes: int = 10,
                    min_points: int = 3, available_now: bool = False) -> StreamingQuery:
    """Raise an alert when a vehicle has ``min_points`` distinct over-limit track
    points in an event-time window.

    Each (vin, window) is appended to ``alerts`` once, as soon as it has enough
    points. ``table`` keeps its totals, updated as further points arrive, and
    its state is dropped a day after four days of lateness. Points of a vehicle
    whose clock is ahead count together if they were received on one day.

    Repeats are removed by keeping the window's points as a set, so the state
    of one (vehicle, window) is bounded by what one vehicle can send in
    ``minutes``, not by the size of the stream."""
    d = decode_gps(messages)
    pts = d.where(F.col("vin").isNotNull() & F.col("event_timestamp").isNotNull()
                  & valid_position(F.col("latitude"), F.col("longitude"))
                  & F.coalesce(is_overspeeding(F.col("speed_kmph")), F.lit(False)))
    point = F.struct("event_timestamp", "latitude", "longitude", "speed_kmph")
    agg = (pts.withColumn("clock", _clock()).withWatermark("clock", LATENESS)
           .groupBy("vin", _window_start(minutes), F.window("clock", "1 day"))
           .agg(F.collect_set(point).alias("pts")))
    speeds = F.transform("pts", lambda p: non_nan(p["speed_kmph"]))
    totals = (agg.where(F.size("pts") >= min_points)
              .select("vin", "window_start",
                      F.size("pts").cast("bigint").alias("over_points"),
                      F.array_max(F.filter(speeds, lambda s: s.isNotNull())).alias("max_speed_kmph")))
    return upsert_each_batch(totals, table, checkpoint, "update", available_now, ["vin", "window_start"], alerts)


ENTRY_COLUMNS = ["vin", "entered_at", "zone_ord", "zone_name", "previous_zone_ord"]
ENTRY_SCHEMA = "vin string, entered_at timestamp, zone_ord int, zone_name string, previous_zone_ord int"


def geofence_entry_stream(messages: DataFrame, zones: DataFrame, table: str, late: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Zone entries per vehicle as positions arrive.

    The points of a micro-batch follow each vehicle's last point of the batches
    before; a point that moves into a zone from no zone or another one is an
    entry. A point older than that last point comes too late to be placed live.
    It goes to the append table ``late``, and :func:`settle_entries` corrects the
    entries after it.

    The last points, one row per vehicle, lie in the checkpoint folder in two
    tables that batches write in turn. A batch that runs again therefore still
    finds the points from before it.
    """
    tagged = tag_zones(decode_gps(messages), zones).select(
        "vin", "event_timestamp", "latitude", "longitude", "speed_kmph", "zone_ord", "zone_name")

    # So that it can be read before the first batch.
    append_once(messages.sparkSession.createDataFrame([], "vin string, event_timestamp timestamp"), late, "none")

    def last_points(batch_id: int) -> str:
        return f"{checkpoint.rstrip('/')}/last_points/{batch_id % 2}"

    def write(batch: DataFrame, batch_id: int, folder: str) -> None:
        spark = batch.sparkSession
        arrived = track_points(batch, extra=["zone_ord", "zone_name"])
        reader = spark.read.schema(arrived.schema)
        known = reader.parquet(last_points(batch_id - 1)) if batch_id else spark.createDataFrame([], arrived.schema)
        moment = F.struct(*TRACK_ORDER)
        placed = arrived.join(known.select("vin", moment.alias("last")), "vin", "left").persist()
        later = placed.where(F.col("last").isNull() | (moment > F.col("last"))).drop("last")
        track = (later.withColumn("is_new", F.lit(True))
                 .unionByName(known.withColumn("is_new", F.lit(False))).persist())
        try:
            (placed.where(moment < F.col("last")).select("vin", "event_timestamp").write.mode("overwrite")
             .parquet(f"{late.rstrip('/')}{folder.removeprefix(table.rstrip('/'))}"))
            (track.groupBy("vin").agg(F.max_by(F.struct(*arrived.columns), moment).alias("point"))
             .select("point.*").write.mode("overwrite").parquet(last_points(batch_id)))
            zone_entries(track, among=F.col("is_new")).write.mode("overwrite").parquet(folder)
        finally:
            track.unpersist()
            placed.unpersist()

    return start_appending(tagged, table, checkpoint, ENTRY_SCHEMA, write, available_now)


def settle_entries(entries: DataFrame, late: DataFrame, points: DataFrame) -> DataFrame:
    """The zone entries as they would be had no point come late.

    ``late`` holds the late points and ``points`` at least all tagged track points of
    their vehicles. A late point can change only what its vehicle did from then on,
    so earlier entries and those of other vehicles stay as they were reported.
    """
    since = late.groupBy("vin").agg(F.min("event_timestamp").alias("since"))
    kept = entries.join(since, "vin", "left").where("since is null or entered_at < since")
    anew = zone_entries(points).join(since, "vin").where("entered_at >= since")
    return kept.unionByName(anew).select(*ENTRY_COLUMNS)
