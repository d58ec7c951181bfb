"""Tables that streams keep up to date: restarts with a new checkpoint, wrong clocks, and one read of the zone list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.operators.decode import decode_gps
from fleetlake.operators.violations import safety_violations
from fleetlake.plans import pings, streams
from fleetlake.sources.broker import read_message_files
from fleetlake.sources.tables import MESSAGE_SCHEMA
from fleetlake.streaming import jobs
from fleetlake.streaming.sinks import read_merged

START = dt.datetime(2026, 5, 1, 8, 0, tzinfo=dt.timezone.utc)
WRONG_CLOCK = "2099-01-01T00:00:00+00:00"


def message(offset: int, minutes: int, vin: str = "V1", clock: str | None = None):
    """A made-up message of a speeding vehicle, received when it was sent."""
    at = START + dt.timedelta(minutes=minutes)
    value = (f'{{"vehicle_id": "{vin}", "latitude": {minutes}.5, "longitude": 1.0, "speed_kmph": 120.0, '
             f'"timestamp": "{clock or at.isoformat()}"}}')
    return None, value.encode(), "t", 0, offset, at, 0


def deliver(spark, folder, *rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return read_message_files(spark, folder)


def test_positions_stay_right_after_a_start_with_a_new_checkpoint(spark, tmp_path):
    source, table = f"{tmp_path}/messages", f"{tmp_path}/positions"
    position = lambda: [r.latitude for r in read_merged(spark, table, jobs.POSITION_SCHEMA).collect()]
    assert position() == []
    for offset, (minutes, latest) in enumerate([(1, 1.5), (3, 3.5), (2, 3.5), (4, 4.5), (5, 5.5)]):
        jobs.last_positions(deliver(spark, source, message(offset, minutes)), table, f"{tmp_path}/first",
                            available_now=True).awaitTermination()
        assert position() == [latest]
    jobs.last_positions(deliver(spark, f"{tmp_path}/more", message(9, 6), message(10, 1)), table, f"{tmp_path}/second",
                        available_now=True).awaitTermination()
    assert position() == [6.5]
    # Versions take turns in a fixed number of folders.
    assert len(list((tmp_path / "positions").iterdir())) == 4


def test_one_wrong_clock_makes_no_other_message_late(spark, tmp_path):
    source, table = f"{tmp_path}/messages", f"{tmp_path}/counts"
    zones = spark.createDataFrame([], "zone_ord int, zone_name string, min_lat double, max_lat double, "
                                      "min_long double, max_long double")
    for rows in ([message(0, 1), message(1, 2, "V2", WRONG_CLOCK)], [message(2, 3)], [message(3, 20)]):
        jobs.violation_window_counts(deliver(spark, source, *rows), zones, table, f"{tmp_path}/checkpoint",
                                     available_now=True).awaitTermination()
    found = {r.window_start.year * 100 + r.window_start.minute: r.violations
             for r in jobs.read_window_counts(spark, table).collect()}
    assert found == {202600: 2, 202615: 1, 209900: 1}


def test_the_zone_list_is_read_once(spark, small_dir):
    zones = spark.read.parquet(f"{small_dir}/restricted_zones.parquet")
    reads = spark.sparkContext.accumulator(0)

    def seen(zone_ord: int) -> int:
        reads.add(1)
        return zone_ord

    counted = zones.withColumn("zone_ord", F.udf(seen, "int").asNondeterministic()("zone_ord"))
    messages = spark.read.parquet(f"{small_dir}/gps_messages.parquet")
    assert safety_violations(decode_gps(messages), counted).count() > 0
    assert reads.value == zones.count()


def test_board_equals_the_batch_reports(spark, small_dir):
    board = streams.fleet_board_stream(spark, small_dir).cache()
    registered = spark.read.parquet(f"{small_dir}/vehicle_registry.parquet").select("vin").distinct()
    assert board.count() == registered.count()
    columns = ["vin", "event_timestamp", "latitude", "longitude", "source"]
    want = pings.latest_position(spark, small_dir).join(registered, "vin", "left_semi").select(*columns)
    got = board.where("event_timestamp is not null").select(*columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not want.isEmpty()
