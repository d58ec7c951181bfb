"""Trips and violation notices of a stream against plain computations over all its records."""

from __future__ import annotations

import datetime as dt
import math
import random
import time
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.decode import decode_gps
from fleetlake.operators.tracks import track_points, trips
from fleetlake.operators.violations import safety_violations
from fleetlake.sources.broker import read_message_files
from fleetlake.sources.tables import MESSAGE_SCHEMA
from fleetlake.streaming import runs


@pytest.fixture(scope="module")
def deliveries(spark, small_dir, tmp_path_factory):
    """All messages in three deliveries out of time order, some sent again, and a made-up one whose clock is ahead."""
    messages = spark.read.parquet(f"{small_dir}/gps_messages.parquet").withColumn("n", F.pmod(F.hash("offset"), F.lit(3)))
    ahead = dt.datetime(2099, 1, 1)
    wrong = messages.limit(1).withColumn("value", F.lit(
        f'{{"vehicle_id": "V", "latitude": 1, "longitude": 1, "speed_kmph": 190, "timestamp": "{ahead.isoformat()}Z"}}').cast("binary"))
    return [messages.where(F.col("n") == i).unionByName(wrong if i == 0 else messages.where("n = 0").limit(200)).drop("n").cache()
            for i in range(3)]


def run_all(spark, deliveries, folder, start):
    for part in deliveries:
        part.coalesce(1).write.mode("append").parquet(f"{folder}/messages")
        start(read_message_files(spark, f"{folder}/messages")).awaitTermination()
    assert spark.read.parquet(f"{folder}/table/set_aside").where("year(event_timestamp) = 2099").count() == 1
    timely = decode_gps(spark.read.parquet(f"{folder}/messages")).where(runs.is_timely())
    return timely, runs.read_reports(spark, f"{folder}/table")


def test_trips_equal_the_batch_operator(spark, deliveries, tmp_path):
    timely, got = run_all(spark, deliveries, tmp_path, lambda m: runs.trip_stream(
        m, f"{tmp_path}/table", f"{tmp_path}/checkpoint", available_now=True))
    none = F.lit(None).cast("int")
    want = trips(track_points(timely).withColumn("zone_ord", none)).select(*got.columns)
    rounded = lambda df: sorted(tuple(round(x, 6) if isinstance(x, float) else str(x) for x in r) for r in df.collect())
    assert rounded(got) == rounded(want) and not want.isEmpty()


def test_notices_equal_a_walk_through_all_violations(spark, small_dir, deliveries, tmp_path):
    zones = spark.read.parquet(f"{small_dir}/restricted_zones.parquet")
    timely, got = run_all(spark, deliveries, tmp_path, lambda m: runs.violation_notices(
        m, zones, f"{tmp_path}/table", f"{tmp_path}/checkpoint", available_now=True))
    facts = safety_violations(timely, zones).where("vin is not null and event_timestamp is not null").dropDuplicates(runs.POINT)
    want = []
    for vin, rows in groupby(sorted(facts.collect(), key=lambda r: (r.vin, r.event_timestamp)), key=lambda r: r.vin):
        for r in rows:
            if not want or want[-1][0] != vin or r.event_timestamp - want[-1][1] >= dt.timedelta(hours=1):
                want.append([vin, r.event_timestamp, r.event_timestamp, 0, 0, 0, None])
            notice = want[-1]
            notice[2], notice[3] = r.event_timestamp, notice[3] + 1
            notice[4] += bool(r.is_overspeeding)
            notice[5] += r.is_restricted_zone
            if r.speed_kmph is not None and not math.isnan(r.speed_kmph):
                notice[6] = max(notice[6] or r.speed_kmph, r.speed_kmph)
    assert sorted(list(r) for r in got.select("vin", "notice_at", "last_at", "violations", "overspeed", "in_zone",
                                              "max_speed_kmph").collect()) == want and len(want) > 10


def test_texts_of_timely_records_are_not_kept_in_memory(spark, tmp_path):
    # Made-up messages with a long field that no report needs; the last one comes too late.
    rng, now = random.Random(4), dt.datetime(2026, 5, 1, 8, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):
        at = now + dt.timedelta(minutes=i) - dt.timedelta(days=9 * (i == 399))
        value = (f'{{"vehicle_id": "V", "latitude": 1, "longitude": 1, "speed_kmph": {i}, "timestamp": "{at.isoformat()}", '
                 f'"note": "{rng.randbytes(10_000).hex()}"}}')
        rows.append((None, value.encode(), "t", 0, i, now + dt.timedelta(minutes=i), 0))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/messages")
    held = lambda: sum(x.memSize() + x.diskSize() for x in spark.sparkContext._jsc.sc().getRDDStorageInfo())
    sizes = [held()]

    def report(points):
        sizes.append(held())
        return points.groupBy("vin", "run").agg(F.count("*").alias("points"))

    points = decode_gps(read_message_files(spark, f"{tmp_path}/messages"))
    runs.report_runs(points, f"{tmp_path}/table", f"{tmp_path}/checkpoint", 1800, report, available_now=True).awaitTermination()
    assert sizes[1] - sizes[0] < 1_000_000
    assert [r.points for r in runs.read_reports(spark, f"{tmp_path}/table").collect()] == [399]
    assert [len(r.raw_value) > 20_000 for r in spark.read.parquet(f"{tmp_path}/table/set_aside").collect()] == [True]


def test_notices_of_a_long_run_take_seconds(spark):
    # A made-up vehicle that speeds every half hour for years.
    at = F.timestamp_seconds(F.col("id") * 1800)
    found = spark.range(60_000).select(
        F.lit("V").alias("vin"), F.lit(1).alias("run"), at.alias("event_timestamp"), F.lit(True).alias("is_overspeeding"),
        F.lit(False).alias("is_restricted_zone"), F.lit(120.0).alias("speed_kmph"))
    began = time.monotonic()
    rows = runs.notices(found).groupBy("violations").count().collect()
    assert [tuple(r) for r in rows] == [(2, 30_000)] and time.monotonic() - began < 30
