"""Final results of the streaming jobs against batch computations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.functions.geo import valid_position
from fleetlake.operators.decode import TELEMETRY_DECODE_COLUMNS, decode_gps, decode_telemetry
from fleetlake.plans import streams, violations
from fleetlake.sources.broker import read_message_files
from fleetlake.sources.tables import MESSAGE_SCHEMA
from fleetlake.streaming.jobs import speeding_alerts, telemetry_monitor
from fleetlake.streaming.sinks import read_upserted


def test_window_counts_equal_batch(spark, data_dir):
    got = streams.violation_counts_window_stream(spark, data_dir)
    facts = violations.violations(spark, data_dir).where(F.col("event_timestamp").isNotNull())
    want = (facts.groupBy(F.window("event_timestamp", "15 minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("violations"),
                 F.count(F.when(F.col("is_overspeeding"), 1)).alias("overspeed"),
                 F.count(F.when(F.col("is_restricted_zone"), 1)).alias("in_zone"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "violations", "overspeed", "in_zone"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dedup_stream_keeps_each_value_once(spark, data_dir):
    got = streams.ping_dedup_stream(spark, data_dir)
    raw = spark.read.parquet(f"{data_dir}/gps_messages.parquet").where(
        F.col("value").isNotNull() & (F.length("value") > 0))
    assert got.count() == raw.select("value").distinct().count()
    assert got.select("raw_value").distinct().count() == got.count()


def test_telemetry_monitor_equals_decode(spark, data_dir):
    got = streams.telemetry_monitor_stream(spark, data_dir)
    want = decode_telemetry(spark.read.parquet(f"{data_dir}/telemetry_messages.parquet")).select(
        *TELEMETRY_DECODE_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_speeding_alerts_on_made_up_pings(spark, tmp_path):
    # Made-up messages: V1 has four over-limit points in one 10-minute window
    # (one sent twice), V2 only two.
    base = dt.datetime(2026, 5, 1, 8, 0, tzinfo=dt.timezone.utc)
    pings = [("V1", 0, 120.0), ("V1", 60, 130.0), ("V1", 60, 130.0), ("V1", 120, float("nan")),
             ("V1", 180, 115.0), ("V1", 240, 90.0), ("V2", 0, 150.0), ("V2", 30, 150.0)]
    rows = []
    for i, (vin, sec, speed) in enumerate(pings):
        ts = (base + dt.timedelta(seconds=sec)).isoformat()
        sp = "NaN" if speed != speed else repr(speed)
        value = f'{{"vehicle_id": "{vin}", "latitude": 40.0, "longitude": -100.0, "speed_kmph": {sp}, "timestamp": "{ts}"}}'
        rows.append((None, value.encode(), "t", 0, i, base, 0))
    src, alerts, table, ckpt = (f"{tmp_path}/{f}" for f in ("messages", "alerts", "totals", "checkpoint"))
    # The third delivery completes V1's alert and the last one only raises its total.
    for part in (rows[:2], rows[2:3], rows[3:4], rows[4:]):
        spark.createDataFrame(part, MESSAGE_SCHEMA).write.mode("append").parquet(src)
        speeding_alerts(read_message_files(spark, src), alerts, table, ckpt, available_now=True).awaitTermination()
    columns = ["vin", "window_start", "over_points", "max_speed_kmph"]
    totals = read_upserted(spark, table, ["vin", "window_start"], columns).collect()
    assert [(r.vin, r.over_points, r.max_speed_kmph) for r in totals] == [("V1", 4, 130.0)]
    assert [(r.vin, r.over_points) for r in spark.read.parquet(alerts).collect()] == [("V1", 3)]
    decoded = decode_gps(spark.read.parquet(src))
    assert decoded.where(valid_position(F.col("latitude"), F.col("longitude"))).count() == len(pings)


def test_the_monitor_shows_a_few_rows_of_each_batch_and_keeps_all(spark, tmp_path, capsys):
    # Made-up messages in two deliveries.
    now = dt.datetime(2026, 5, 1, 8, 0, tzinfo=dt.timezone.utc)
    src, table, ckpt = (f"{tmp_path}/{f}" for f in ("messages", "table", "checkpoint"))
    for first in (0, 50):
        rows = [(None, f'{{"vin": "MADE-UP-VEHICLE-{i}", "speed": {i}}}'.encode(), "t", 0, i, now, 0)
                for i in range(first, first + 50)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(src)
        for query in telemetry_monitor(read_message_files(spark, src), ckpt, table, rows=7, available_now=True):
            query.awaitTermination()
        assert capsys.readouterr().out.count("MADE-UP-VEHICLE-") == 7
    assert spark.read.parquet(table).select("vin").distinct().count() == spark.read.parquet(table).count() == 100
