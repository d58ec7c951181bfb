"""Streams over messages that arrive in four deliveries, restarted for each, against batch results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import functions as F

from fleetlake.operators.decode import decode_gps
from fleetlake.plans import tracks
from fleetlake.plans.streams import settled_entries
from fleetlake.sources.broker import read_message_files
from fleetlake.streaming import jobs
from fleetlake.streaming.sinks import read_appended


def _in_deliveries(spark, messages, time, folder, start):
    """Append a quarter of ``messages`` (by the column ``time``) at a time and run the stream after each."""
    edges = messages.agg(F.percentile_approx(time, [0.25, 0.5, 0.75])).first()[0]
    part = reduce(lambda a, b: a + b, [(F.coalesce(F.col(time), F.lit(edges[0])) > e).cast("int") for e in edges])
    columns = [c for c in messages.columns if c != "event_time"]
    for i in range(4):
        messages.where(part == i).select(*columns).write.mode("append").parquet(f"{folder}/messages")
        start(read_message_files(spark, f"{folder}/messages")).awaitTermination()


def test_zone_entries_equal_the_batch_job(spark, small_dir, tmp_path):
    messages = spark.read.parquet(f"{small_dir}/gps_messages.parquet")
    times = decode_gps(messages).select("partition", "offset", F.col("event_timestamp").alias("event_time"))
    zones = spark.read.parquet(f"{small_dir}/restricted_zones.parquet")
    _in_deliveries(spark, messages.join(times, ["partition", "offset"]), "event_time", tmp_path,
                   lambda m: jobs.geofence_entry_stream(m, zones, f"{tmp_path}/entries", f"{tmp_path}/late",
                                                        f"{tmp_path}/checkpoint", available_now=True))
    got = read_appended(spark, f"{tmp_path}/entries", jobs.ENTRY_COLUMNS)
    want = tracks.geofence_entries(spark, small_dir)
    assert want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_late_points_correct_the_zone_entries(spark, small_dir, tmp_path):
    messages = spark.read.parquet(f"{small_dir}/gps_messages.parquet")
    zones = spark.read.parquet(f"{small_dir}/restricted_zones.parquet")
    _in_deliveries(spark, messages.withColumn("event_time", F.hash("offset", "partition")), "event_time", tmp_path,
                   lambda m: jobs.geofence_entry_stream(m, zones, f"{tmp_path}/entries", f"{tmp_path}/late",
                                                        f"{tmp_path}/checkpoint", available_now=True))
    live = read_appended(spark, f"{tmp_path}/entries", jobs.ENTRY_COLUMNS)
    got = settled_entries(spark, f"{tmp_path}/entries", f"{tmp_path}/late", messages, zones)
    want = tracks.geofence_entries(spark, small_dir)
    assert want.exceptAll(live).count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_each_distinct_message_once(spark, small_dir, tmp_path):
    messages = spark.read.parquet(f"{small_dir}/gps_messages.parquet")
    _in_deliveries(spark, messages, "timestamp", tmp_path,
                   lambda m: jobs.distinct_messages(m, f"{tmp_path}/distinct", f"{tmp_path}/checkpoint",
                                                    available_now=True))
    got = spark.read.parquet(f"{tmp_path}/distinct").select("raw_value")
    want = messages.where(F.length("value") > 0).select(F.col("value").cast("string").alias("raw_value")).distinct()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
