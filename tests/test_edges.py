"""Hand-built rows for the rules that are easy to get wrong.

All identifiers, coordinates and message texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from fleetlake.operators.decode import decode_gps, decode_telemetry, encode_telemetry
from fleetlake.operators.fuel import fuel_efficiency
from fleetlake.operators.history import (apply_changes, asset_history, changes_as_rows, merge_versions,
                                         parse_assignments)
from fleetlake.operators.violations import safety_violations
from fleetlake.operators.zones import tag_zones

UTC = dt.timezone.utc


def messages(spark, values):
    rows = [(None, None if v is None else v.encode(), "t", 0, i, dt.datetime(2026, 1, 1, tzinfo=UTC), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int")


def zones_df(spark):
    return spark.createDataFrame(
        [(0, "depot", 10.0, 10.5, 20.0, 20.5), (1, "bridge", 10.4, 11.0, 20.4, 21.0),
         (2, "inverted", 11.0, 10.0, 20.0, 21.0), (3, "open", None, 1.0, 2.0, 3.0)],
        "zone_ord int, zone_name string, min_lat double, max_lat double, min_long double, max_long double")


def test_decode_rules(spark):
    vals = ['{"vehicle_id": "V1", "latitude": 3, "speed_kmph": NaN, "driver_id": 7, "extra": 1,'
            ' "timestamp": "2026-01-02T03:04:05.123456+00:00"}',
            '{"vehicle_id": "V2", "latitude": "3.5", "speed_kmph": "NaN", "timestamp": "2026-01-02T03:04:05+05:30"}',
            '[{"vehicle_id": "V3"}]', '{"vehicle_id": "V4"', '', None,
            '{"vehicle_id": "V5", "timestamp": "1767323045"}', '{"vehicle_id": "V6", "timestamp": "x"}',
            '{"vehicle_id": "V7", "timestamp": "2026-02-30 01:00:00"}', '{"Vehicle_id": "V8"}']
    got = {r["offset"]: r for r in decode_gps(messages(spark, vals)).collect()}
    assert got[0]["vin"] == "V1" and got[0]["latitude"] == 3.0 and math.isnan(got[0]["speed_kmph"])
    assert got[0]["driver_id"] == "7"
    assert got[0]["event_timestamp"] == dt.datetime(2026, 1, 2, 3, 4, 5, 123456)
    assert got[1]["latitude"] is None and got[1]["speed_kmph"] is None and got[1]["vin"] == "V2"
    assert got[1]["event_timestamp"] == dt.datetime(2026, 1, 1, 21, 34, 5)
    for i in (2, 3, 4, 5):
        assert got[i]["vin"] is None and got[i]["event_timestamp"] is None and not got[i]["well_formed"]
    for i in (6, 7, 8):
        assert got[i]["vin"] is not None and got[i]["event_timestamp"] is None
    assert got[9]["vin"] is None and got[9]["well_formed"]


def test_telemetry_speed_is_strict_integer(spark):
    vals = ['{"vin": "V1", "speed": 72, "lat": 1, "long": 2, "event_timestamp": "t"}',
            '{"vin": "V2", "speed": 72.5}', '{"vin": "V3", "speed": "72"}', '{"vin": "V4", "speed": 3000000000}']
    got = {r["offset"]: r for r in decode_telemetry(messages(spark, vals)).collect()}
    assert got[0]["speed"] == 72 and got[0]["lat"] == 1.0 and got[0]["event_timestamp"] == "t"
    assert [got[i]["speed"] for i in (1, 2, 3)] == [None, None, None]
    assert got[1]["vin"] == "V2"


def test_violation_rules(spark):
    cases = [  # speed, lat, long, over, zone, kept
        (110.0, 0.0, 0.0, False, None, False), (110.1, 0.0, 0.0, True, None, True),
        (50.0, 10.0, 20.5, False, "depot", True), (50.0, 10.45, 20.45, False, "depot", True),
        (120.0, 10.8, 20.8, True, "bridge", True), (None, 10.2, 20.2, None, "depot", True),
        (None, 0.0, 0.0, None, None, False), (120.0, None, 20.2, True, None, True),
        (50.0, 10.2, 25.0, False, None, False), (float("nan"), 0.0, 0.0, True, None, True),
        (50.0, float("nan"), 20.2, False, None, False)]
    pings = spark.createDataFrame(
        [(f"V{i}", "D", s, la, lo, dt.datetime(2026, 1, 1)) for i, (s, la, lo, *_rest) in enumerate(cases)],
        "vin string, driver_id string, speed_kmph double, latitude double, longitude double, "
        "event_timestamp timestamp")
    facts = {r["vin"]: r for r in safety_violations(pings, zones_df(spark)).collect()}
    for i, (_s, _la, _lo, over, zone, kept) in enumerate(cases):
        assert (f"V{i}" in facts) == kept, i
        if kept:
            assert facts[f"V{i}"]["is_overspeeding"] == over and facts[f"V{i}"]["zone_name"] == zone
    assert len(facts) == sum(c[-1] for c in cases)


def test_zone_lookup_matches_brute_force(spark, data_dir):
    pts = decode_gps(spark.read.parquet(f"{data_dir}/gps_messages.parquet")).select(
        "partition", "offset", "latitude", "longitude")
    zones = spark.read.parquet(f"{data_dir}/restricted_zones.parquet")
    fast = tag_zones(pts, zones).select("partition", "offset", "zone_ord")
    # Brute force over every (ping, zone) pair, acceptable for a test-sized table.
    hits = (pts.crossJoin(zones).where(
        zones.min_lat.isNotNull() & zones.max_lat.isNotNull() & zones.min_long.isNotNull()
        & zones.max_long.isNotNull() & (zones.min_lat <= pts.latitude) & (pts.latitude <= zones.max_lat)
        & (zones.min_long <= pts.longitude) & (pts.longitude <= zones.max_long))
        .groupBy("partition", "offset").agg(F.min("zone_ord").alias("zone_ord")))
    slow = pts.join(hits, ["partition", "offset"], "left").select("partition", "offset", "zone_ord")
    assert fast.count() == pts.count()
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def test_history_rules(spark):
    rows = [("A", "DR1", 500.0, "2026-03-01"), ("A", "DR2", 550.0, "2026-03-01"), ("A", "DR2", 550.0, "2026-3-2"),
            ("A", "DR3", 480.0, " 2026-03-10 "), ("B", "DR5", 400.0, "2026-03-01"), ("B", "DR4", 400.0, "2026-03-01"),
            ("B", "DR6", None, "2026-03-01"), ("C", "DR7", 450.0, "2026-02-30"), ("C", "DR8", 460.0, "2026-03-05")]
    raw = spark.createDataFrame(rows, "vin string, driver_id string, daily_rate double, assignment_date string")
    got = {(r.vin, r.start_date): r for r in asset_history(parse_assignments(raw)).collect()}

    def d(n: int) -> dt.date:
        return dt.date(2026, 3, n)

    assert got[("A", d(1))].driver_id == "DR2" and got[("A", d(1))].end_date == d(2)
    assert got[("A", d(2))].end_date == d(10) and got[("A", d(10))].status == "IN-TRANSIT"
    assert got[("B", d(1))].driver_id == "DR4" and got[("B", d(1))].status == "IN-TRANSIT"
    assert got[("C", None)].end_date == d(5) and got[("C", None)].status == "ARCHIVED"
    assert len(got) == 6


def test_change_feed_merge_and_idempotence(spark):
    schema = "vin string, driver_id string, start_timestamp bigint, end_timestamp bigint, daily_rate double, region string"
    hist = spark.createDataFrame([("A", "DR1", 100, None, 500.0, "r"), ("B", "DR4", 200, None, 600.0, "r")], schema)
    feed = spark.createDataFrame([("A", "DR1", 100, 200, 500.0, "r"), ("A", "DR2", 200, None, 520.0, "r"),
                                  ("A", "DR3", 200, None, 470.0, "r"), ("B", "DR4", 200, 200, 600.0, "r"),
                                  ("B", "DR5", 200, None, 410.0, "r")], schema)
    h0 = merge_versions(changes_as_rows(hist))
    h1 = apply_changes(h0, changes_as_rows(feed))
    expect = {("A", "DR1", 100, 200), ("A", "DR2", 200, None), ("B", "DR5", 200, None)}

    def key(df):
        return {(r.vin, r.driver_id, r.s, r.e) for r in df.select(
            "vin", "driver_id", F.unix_seconds("start_timestamp").alias("s"),
            F.unix_seconds("end_timestamp").alias("e")).collect()}

    assert key(h1) == expect
    assert key(apply_changes(h1, changes_as_rows(feed))) == expect


def test_fuel_efficiency_flags(spark):
    fills = spark.createDataFrame(
        [(f"T{i}", "V", dt.datetime(2026, 1, i + 1), lit, 1.0, odo, dt.date(2026, 1, i + 1))
         for i, (odo, lit) in enumerate([(1000.0, 40.0), (1264.0, 60.0), (1527.9, 60.0), (1827.9, 0.0),
                                         (1800.0, 30.0)])],
        "transaction_id string, vin string, fueled_at timestamp, fuel_liters double, fuel_cost double, "
        "odometer_km double, dt date")
    snap = spark.createDataFrame([("V", 5.0)], "vin string, baseline_kmpl double")
    got = {r.transaction_id: r for r in fuel_efficiency(fills, snap).collect()}
    assert [got[f"T{i}"].is_flagged for i in range(5)] == [None, False, True, None, None]
    assert got["T1"].distance_km == 264.0 and got["T4"].distance_km == -27.9


def test_encode_decodes_back(spark, small_dir):
    pings = decode_gps(spark.read.parquet(f"{small_dir}/gps_messages.parquet"))
    enc = encode_telemetry(pings)
    back = decode_telemetry(enc.select(F.lit(None).cast("binary").alias("key"),
                                       F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"),
                                       F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
                                       F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")))
    assert back.where(F.col("vin").isNull()).count() == 0
    assert back.count() == pings.where(F.col("vin").isNotNull()).count()
    sample = pd.DataFrame([r.asDict() for r in back.limit(5).collect()])
    assert set(sample.columns) >= {"vin", "speed", "lat", "long", "event_timestamp"}
