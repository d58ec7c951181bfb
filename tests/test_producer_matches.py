"""Matches of both message formats against a search through all points, whatever order they arrive in."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.geo import valid_position
from fleetlake.operators.decode import unify_pings
from fleetlake.operators.matching import nearest_in_time
from fleetlake.plans import streams
from fleetlake.sources.broker import read_message_files
from fleetlake.streaming import matches
from fleetlake.streaming.runs import is_timely
from tests.test_tracks_brute_force import hav


def plain_matches(points, others, seconds=300):
    by_vin = {}
    for vin, *place in others:
        by_vin.setdefault(vin, []).append(tuple(place))
    found = {}
    for vin, at, *place in points:
        near = [(abs(o[0] - at), *o) for o in by_vin.get(vin, []) if abs(o[0] - at) <= dt.timedelta(seconds=seconds)]
        found[(vin, at, *place)] = min(near)[1:] if near else None
    return found


def expected(spark, gps, telemetry):
    timely = unify_pings(gps, telemetry).where(is_timely() & F.col("vin").isNotNull()
                                               & valid_position(F.col("latitude"), F.col("longitude")))
    rows = {source: [tuple(r) for r in timely.where(F.col("source") == source).select(*matches.POINT).distinct().collect()]
            for source in ("gps", "telemetry")}
    return plain_matches(rows["telemetry"], rows["gps"])


def check(got, want):
    rows = got.collect()
    assert {tuple(r[:4]): tuple(r[4:7]) if r.gps_timestamp else None for r in rows} == want and len(rows) == len(want)
    for r in rows:
        assert r.distance_km == (pytest.approx(hav(*r[2:4], *r[5:7]), abs=1e-9) if r.gps_timestamp else None)


def test_ties_and_reach(spark):
    # Made up for the test: points on both sides, at equal distances, at one instant and just out of reach.
    start = dt.datetime(2026, 1, 1, 0, 59, 50)
    at = lambda seconds: start + dt.timedelta(seconds=seconds)
    others = [("A", at(s), lat, lon) for s in (-300, 0, 7, 20, 3600 - 10) for lat, lon in ((2.0, 1.0), (1.0, 5.0), (1.0, 4.0))]
    points = [(vin, at(s), 0.0, 0.0) for vin in "AB" for s in (-600.000001, -600, -150, 0, 10, 13.5, 320, 320.000001, 3290, 3900)]
    schema = "vin string, event_timestamp timestamp, latitude double, longitude double"
    got = nearest_in_time(spark.createDataFrame(points, schema), spark.createDataFrame(others, schema), 300).collect()
    assert {tuple(r[:4]): r.match and tuple(r.match.place) for r in got} == plain_matches(points, others)
    assert len(got) == len(points)


def test_both_producers(spark, small_dir):
    gps, telemetry = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("gps_messages", "telemetry_messages"))
    check(streams.producer_match_stream(spark, small_dir), expected(spark, gps, telemetry))


def test_deliveries_out_of_order(spark, small_dir, tmp_path):
    """GPS messages also go out as telemetry, a little later and elsewhere, so that most points have a match."""
    gps = spark.read.parquet(f"{small_dir}/gps_messages.parquet").limit(600)
    pings = unify_pings(gps, None).where("vin is not null and event_timestamp is not null")
    value = F.to_json(F.struct("vin", "driver_id", F.lit(50).alias("speed"), (F.col("latitude") + 0.001).alias("lat"),
                               F.col("longitude").alias("long"), F.date_format(F.col("event_timestamp") + F.expr(
                                   "make_interval(0, 0, 0, 0, 0, 0, offset % 400)"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
                               .alias("event_timestamp"))).cast("binary")
    telemetry = gps.drop("value").join(pings.select("partition", "offset", value.alias("value")), ["partition", "offset"]).select(*gps.columns)
    gps, telemetry = gps.cache(), telemetry.cache()
    for i in range(3):
        for name, rows, n in (("gps", gps, i), ("telemetry", telemetry, 2 - i)):
            rows.where(F.pmod(F.hash("offset"), F.lit(3)) == n).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        matches.match_producers(*(read_message_files(spark, f"{tmp_path}/{name}") for name in ("gps", "telemetry")),
                                f"{tmp_path}/table", f"{tmp_path}/checkpoint", available_now=True).awaitTermination()
    want = expected(spark, gps, telemetry)
    check(matches.read_matches(spark, f"{tmp_path}/table"), want)
    assert sum(m is not None for m in want.values()) > 100
    late = unify_pings(gps, telemetry).where(~is_timely()).count()
    assert spark.read.parquet(f"{tmp_path}/table/set_aside").count() == late
