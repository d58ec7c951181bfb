"""Streaming jobs against their batch counterparts, across a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlake.operators.decode import decode_gps
from fleetlake.operators.violations import FACT_COLUMNS, safety_violations
from fleetlake.sources.broker import read_message_files
from fleetlake.streaming.jobs import POSITION_SCHEMA, last_positions, violations_stream
from fleetlake.streaming.sinks import read_appended, read_merged

VALUE_COLUMNS = [c for c in FACT_COLUMNS if c != "ingestion_time"]


def test_violation_stream_survives_restart(spark, small_dir, tmp_path):
    messages = spark.read.parquet(f"{small_dir}/gps_messages.parquet")
    zones = spark.read.parquet(f"{small_dir}/restricted_zones.parquet")
    drops, table, ckpt = str(tmp_path / "drops"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    first = messages.where(F.col("offset") % 2 == 0)
    second = messages.where(F.col("offset") % 2 == 1)
    written = []
    first.write.parquet(drops)
    violations_stream(read_message_files(spark, drops), zones, table, ckpt,
                      report=lambda b, n: written.append(n), available_now=True).awaitTermination()
    second.write.mode("append").parquet(drops)
    violations_stream(read_message_files(spark, drops), zones, table, ckpt,
                      report=lambda b, n: written.append(n), available_now=True).awaitTermination()
    got = read_appended(spark, table, FACT_COLUMNS).select(*VALUE_COLUMNS)
    want = safety_violations(decode_gps(messages), zones).select(*VALUE_COLUMNS)
    assert got.count() == want.count() == sum(written)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_last_position_stream_equals_batch(spark, small_dir, tmp_path):
    path = f"{small_dir}/gps_messages.parquet"
    table, ckpt = str(tmp_path / "pos"), str(tmp_path / "ckpt")
    last_positions(read_message_files(spark, path), table, ckpt, available_now=True).awaitTermination()
    got = read_merged(spark, table, POSITION_SCHEMA)
    d = decode_gps(spark.read.parquet(path)).where(
        F.col("vin").isNotNull() & F.col("event_timestamp").isNotNull() & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull() & ~F.isnan("latitude") & ~F.isnan("longitude"))
    want = d.groupBy("vin").agg(F.max("event_timestamp").alias("event_timestamp"))
    assert got.count() == want.count()
    assert got.select("vin", "event_timestamp").exceptAll(want).count() == 0


def test_streams_with_their_own_checkpoints_share_a_table(spark, small_dir, tmp_path):
    messages = spark.read.parquet(f"{small_dir}/gps_messages.parquet")
    zones = spark.read.parquet(f"{small_dir}/restricted_zones.parquet")
    table, counts = str(tmp_path / "table"), []
    for part in range(3):
        drops = str(tmp_path / f"drops{part}")
        # The first delivery holds no usable message, so it adds no fact.
        wanted = F.lit(False) if part == 0 else F.col("offset") % 2 == part - 1
        messages.withColumn("value", F.when(wanted, F.col("value"))).write.parquet(drops)
        violations_stream(read_message_files(spark, drops), zones, table, str(tmp_path / f"ckpt{part}"),
                          available_now=True).awaitTermination()
        counts.append(read_appended(spark, table, FACT_COLUMNS).count())
    assert counts[0] == 0 < counts[1] < counts[2]
    assert counts[2] == safety_violations(decode_gps(messages), zones).count()
