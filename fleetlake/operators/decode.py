"""Decoding of raw broker messages into typed pings, and the reverse.

Two producer formats exist. The GPS format carries ``vehicle_id``, double
speed and an ISO time; the telemetry format carries ``vin``, an integer speed
and its time as plain text. Both are decoded with ``from_json`` against a
declared schema: malformed JSON nulls every field, a mistyped field nulls only
itself, unknown keys are ignored and key names are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.parsing import json_number, parse_event_time, parse_json_object

GPS_SCHEMA = ("event_type string, vehicle_id string, driver_id string, latitude double, "
              "longitude double, speed_kmph double, timestamp string")
TELEMETRY_SCHEMA = ("vin string, driver_id string, speed int, lat double, long double, "
                    "event_timestamp string")

PING_COLUMNS = ["vin", "driver_id", "speed_kmph", "latitude", "longitude", "event_timestamp"]


def _parsed(raw: DataFrame, schema: str) -> DataFrame:
    """Parse each value once.

    The struct comes out of a one-element ``explode`` rather than a
    projection: a filter on decoded fields then stays above the parse, where
    it would otherwise be pushed below the projection with ``from_json``
    inlined once per referenced field.
    """
    text = F.col("value").cast("string")
    with_text = raw.select("*", text.alias("raw_value"))
    parsed = parse_json_object(F.col("raw_value"), schema)
    return with_text.select("*", F.explode(F.array(parsed)).alias("_msg"))


def decode_gps(raw: DataFrame) -> DataFrame:
    """GPS-format messages -> typed pings.

    Keeps the broker columns ``partition``, ``offset`` and ``timestamp`` (as
    ``broker_time``) and the value text (``raw_value``) next to the decoded
    ``event_type, vin, driver_id, latitude, longitude, speed_kmph,
    event_timestamp``. One row per message; repeated sends stay rows.
    """
    m = _parsed(raw, GPS_SCHEMA)
    msg = F.col("_msg")
    return m.select(
        "partition", "offset", F.col("timestamp").alias("broker_time"), "raw_value",
        msg["event_type"].alias("event_type"),
        msg["vehicle_id"].alias("vin"),
        msg["driver_id"].alias("driver_id"),
        json_number(msg["latitude"], F.col("raw_value"), "latitude").alias("latitude"),
        json_number(msg["longitude"], F.col("raw_value"), "longitude").alias("longitude"),
        json_number(msg["speed_kmph"], F.col("raw_value"), "speed_kmph").alias("speed_kmph"),
        parse_event_time(msg["timestamp"]).alias("event_timestamp"),
        msg.isNotNull().alias("well_formed"),
    )


def decode_telemetry(raw: DataFrame) -> DataFrame:
    """Telemetry-format messages -> ``vin, driver_id, speed int, lat, long,
    event_timestamp`` (time kept as text), with the broker columns."""
    m = _parsed(raw, TELEMETRY_SCHEMA)
    msg = F.col("_msg")
    return m.select(
        "partition", "offset", F.col("timestamp").alias("broker_time"), "raw_value",
        msg["vin"].alias("vin"),
        msg["driver_id"].alias("driver_id"),
        msg["speed"].alias("speed"),
        json_number(msg["lat"], F.col("raw_value"), "lat").alias("lat"),
        json_number(msg["long"], F.col("raw_value"), "long").alias("long"),
        msg["event_timestamp"].alias("event_timestamp"),
    )


GPS_DECODE_COLUMNS = ["partition", "offset", "event_type", "vin", "driver_id", "latitude",
                      "longitude", "speed_kmph", "event_timestamp"]
TELEMETRY_DECODE_COLUMNS = ["partition", "offset", "vin", "driver_id", "speed", "lat", "long",
                            "event_timestamp"]
UNIFIED_COLUMNS = ["source", "partition", "offset", "vin", "driver_id", "speed_kmph", "latitude",
                   "longitude", "event_timestamp"]


def unify_pings(gps: DataFrame | None, telemetry: DataFrame | None) -> DataFrame:
    """Both formats in one canonical ping table with a ``source`` column.

    Telemetry speed widens to double and its time text is parsed by the same
    rule as GPS times.
    """
    parts = []
    if gps is not None:
        parts.append(decode_gps(gps).select(
            F.lit("gps").alias("source"), "partition", "offset", "broker_time", "vin", "driver_id",
            "speed_kmph", "latitude", "longitude", "event_timestamp"))
    if telemetry is not None:
        parts.append(decode_telemetry(telemetry).select(
            F.lit("telemetry").alias("source"), "partition", "offset", "broker_time", "vin", "driver_id",
            F.col("speed").cast("double").alias("speed_kmph"),
            F.col("lat").alias("latitude"), F.col("long").alias("longitude"),
            parse_event_time(F.col("event_timestamp")).alias("event_timestamp")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_reason(decoded: DataFrame) -> Column:
    """First failed check of a decoded GPS message, null when it is usable."""
    return (F.when(~F.col("well_formed"), F.lit("malformed"))
            .when(F.col("vin").isNull(), F.lit("no_vin"))
            .when(F.col("event_timestamp").isNull(), F.lit("no_time")))


def ping_quarantine(raw: DataFrame) -> DataFrame:
    """Messages that cannot be used, with the first failing check as reason."""
    d = decode_gps(raw)
    return (d.withColumn("reason", quarantine_reason(d))
            .where(F.col("reason").isNotNull())
            .select("partition", "offset", F.col("broker_time"), "reason", "raw_value"))


INT_MIN, INT_MAX = -2147483648, 2147483647


def encode_telemetry(pings: DataFrame) -> DataFrame:
    """Decoded GPS pings -> keyed telemetry-format messages (``key``, ``value``).

    speed is rounded half away from zero to an integer (null for null, NaN or
    out of 32-bit range); coordinates are rounded to 6 places; the time is
    written with six fractional digits and ``+00:00``. Null fields are written
    as JSON null so every message has the same keys.
    """
    speed = F.round(F.col("speed_kmph"), 0)
    speed_int = F.when(~F.isnan(speed) & speed.between(INT_MIN, INT_MAX), speed.cast("int"))

    def coord(c: str) -> Column:
        return F.when(~F.isnan(F.col(c)), F.round(F.col(c), 6))

    ts_text = F.date_format(F.col("event_timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    body = F.struct(F.col("vin").alias("vin"), F.col("driver_id").alias("driver_id"),
                    speed_int.alias("speed"), coord("latitude").alias("lat"),
                    coord("longitude").alias("long"), ts_text.alias("event_timestamp"))
    return (pings.where(F.col("vin").isNotNull())
            .select(F.col("vin").alias("key"),
                    F.to_json(body, {"ignoreNullFields": "false"}).alias("value")))
