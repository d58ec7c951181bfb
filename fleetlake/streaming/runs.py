"""Reports on series of points (trips, violation notices), sent live and corrected by late points.

A run is a series of a vehicle's points without a gap longer than a limit. Points
that arrive can start a run, lengthen one, fill it or join two. Each micro-batch
therefore takes the runs within the gap of an arrived point, puts their points and
the new ones together, and reports the result anew. Other runs are not touched, so
the work follows what arrives and not what is stored, and the final reports are the
same in whatever order and batches the points come.

The table has four folders, each with one folder per micro-batch:

* ``points``: the points of the runs that the batch reported, with their run;
* ``reports``: what the batch said of its runs;
* ``spans``: first and last time of each run, and the earlier runs it takes the place
  of. It is written last, and a report counts once its run is listed here;
* ``set_aside``: records that came too late or from a clock that is ahead.

A batch reads what earlier batches wrote and replaces what a failed attempt of its own
left. The table belongs to its checkpoint: start both afresh together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.flags import count_true, non_nan
from fleetlake.functions.geo import valid_position
from fleetlake.operators.decode import decode_gps
from fleetlake.operators.tracks import TRIP_GAP_SECONDS, track_runs, trip_totals
from fleetlake.operators.violations import flag_violations
from fleetlake.streaming.sinks import start_writing

LATENESS = "4 days"
CLOCK_LEAD = "1 hour"
NOTICE_MINUTES = 60
POINT = ["vin", "event_timestamp", "latitude", "longitude", "speed_kmph"]
SPANS = "vin string, run bigint, since timestamp, until timestamp, replaces array<struct<batch:int,run:bigint>>, batch int"


def is_timely(event: str = "event_timestamp", received: str = "broker_time") -> Column:
    """Whether an event time agrees with the time at which the broker got the record."""
    return F.col(event).between(F.col(received) - F.expr(f"INTERVAL {LATENESS}"),
                                F.col(received) + F.expr(f"INTERVAL {CLOCK_LEAD}"))


def _spans(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The runs that no later one replaced, as of the batches before ``before``."""
    if before == 0:
        return spark.createDataFrame([], SPANS)
    spans = spark.read.schema(SPANS).parquet(f"{table}/spans")
    if before is not None:
        spans = spans.where(F.col("batch") < before)
    gone = spans.select("vin", F.explode("replaces").alias("old")).select("vin", "old.batch", "old.run")
    return spans.join(gone, ["vin", "batch", "run"], "left_anti")


def _met(runs: DataFrame, arrived: DataFrame, gap: Column) -> DataFrame:
    """The runs within the gap of an arrived point; they meet by vehicle and day."""
    since, until = F.col("since") - gap, F.col("until") + gap
    days = runs.withColumn("day", F.explode(F.sequence(F.to_date(since), F.to_date(until))))
    times = arrived.select("vin", "event_timestamp", F.to_date("event_timestamp").alias("day")).distinct()
    return days.join(times, ["vin", "day"]).where(F.col("event_timestamp").between(since, until)).select(
        "vin", "batch", "run", "since").distinct()


def report_runs(points: DataFrame, table: str, checkpoint: str, gap_seconds: float,
                report: Callable[[DataFrame], DataFrame], extra: Sequence[str] = (),
                available_now: bool = False) -> StreamingQuery:
    """Report on the runs of a stream of points (see the module's description).

    ``points`` has the ``POINT`` columns, ``broker_time`` and ``extra`` columns that
    follow from them. ``report`` gets the points of complete runs, numbered by vin and
    ``run``, and returns rows with these two columns and its own.
    """
    columns, gap = [*POINT, *extra], F.make_dt_interval(secs=F.lit(gap_seconds))

    def write(batch: DataFrame, batch_id: int, stream_id: str) -> None:
        spark, save = batch.sparkSession, lambda rows, name: rows.write.mode("overwrite").parquet(
            f"{table}/{name}/batch={batch_id}")
        # Of the timely records only the point is kept; they are nearly all.
        batch = batch.select(*[F.col(c) if c in (*columns, "broker_time") else F.when(~is_timely(), F.col(c)).alias(c)
                               for c in batch.columns]).persist()
        save(batch.where(~is_timely()), "set_aside")
        arrived = batch.where(is_timely()).select(*columns, F.lit(None).cast("struct<batch:int,run:bigint>").alias("was"))
        # Old files hold only runs that ended before anything that arrived; their statistics let the scan skip them.
        first = arrived.agg(F.min("event_timestamp") - gap).first()[0]
        met = _met(_spans(spark, table, batch_id).where(F.col("until") >= F.lit(first)), arrived, gap).persist()
        if batch_id and (oldest := met.agg(F.min("since")).first()[0]):
            kept = (spark.read.parquet(f"{table}/points").where(F.col("event_timestamp") >= F.lit(oldest))
                    .join(met, ["vin", "batch", "run"], "left_semi"))
            arrived = arrived.unionByName(kept.select(*columns, F.struct("batch", "run").alias("was")))
        together = arrived.groupBy(*POINT).agg(*[F.first(c).alias(c) for c in extra], F.max("was").alias("was"))
        runs = track_runs(together.withColumn("_speed_null", F.col("speed_kmph").isNull()), gap_seconds).persist()
        save(runs.select(*columns, "run"), "points")
        save(report(runs), "reports")
        save(runs.groupBy("vin", "run").agg(F.min("event_timestamp").alias("since"), F.max("event_timestamp").alias("until"),
                                            F.collect_set("was").alias("replaces")), "spans")
        for frame in (batch, met, runs):
            frame.unpersist()

    return start_writing(points, checkpoint, "append", available_now, write)


def read_reports(spark: SparkSession, table: str) -> DataFrame:
    """The reports on the runs as they now stand."""
    return spark.read.parquet(f"{table}/reports").join(_spans(spark, table), ["vin", "batch", "run"], "left_semi").drop(
        "batch", "run")


def trip_stream(messages: DataFrame, table: str, checkpoint: str, gap_seconds: int = TRIP_GAP_SECONDS,
                available_now: bool = False) -> StreamingQuery:
    """Trips of at least two points, as the logbook lists them.

    A trip is reported with its first batch and corrected until its vehicle has been
    silent for ``gap_seconds``, or later if points come late.
    """
    points = decode_gps(messages).where(F.col("vin").isNotNull() & F.col("event_timestamp").isNotNull()
                                        & valid_position(F.col("latitude"), F.col("longitude")))
    return report_runs(points, table, checkpoint, gap_seconds, lambda runs: trip_totals(runs).where("points > 1"),
                       available_now=available_now)


def notices(runs: DataFrame, minutes: int = NOTICE_MINUTES) -> DataFrame:
    """Notices of the violations in each run: one opens a notice, and those less than
    ``minutes`` after the opening only add to it."""
    length = minutes * 60_000_000
    at = F.unix_micros("event_timestamp")

    @F.arrow_udf("array<bigint>")
    def openings(times: pa.Array) -> pa.Array:
        found = []
        for run in times:
            t, k, opened = run.values.to_numpy(), 0, []
            while k < len(t):
                opened.append(t[k])
                k = int(np.searchsorted(t, t[k] + length))
            found.append(opened)
        return pa.array(found, pa.list_(pa.int64()))

    # A notice lies in one or two spans of its length, where its violations find it.
    span = lambda t: F.floor(t / length)
    opening = F.col("notice_at")
    starts = (runs.groupBy("vin", "run").agg(F.array_sort(F.collect_set(at)).alias("times"))
              .select("vin", "run", F.explode(openings("times")).alias("notice_at"))
              .withColumn("span", F.explode(F.sequence(span(opening), span(opening + length)))))
    return (runs.withColumn("span", span(at)).join(starts, ["vin", "run", "span"])
            .where((at >= opening) & (at - opening < length))
            .groupBy("vin", "run", F.timestamp_micros(opening).alias("notice_at"))
            .agg(F.max("event_timestamp").alias("last_at"), F.count(F.lit(1)).alias("violations"),
                 count_true(F.col("is_overspeeding")).alias("overspeed"),
                 count_true(F.col("is_restricted_zone")).alias("in_zone"),
                 F.max(non_nan(F.col("speed_kmph"))).alias("max_speed_kmph")))


def violation_notices(messages: DataFrame, zones: DataFrame, table: str, checkpoint: str,
                      minutes: int = NOTICE_MINUTES, available_now: bool = False) -> StreamingQuery:
    """Notify of a vehicle's first violation and let those of the next ``minutes`` only add to the notice.

    Violations with a silence of ``minutes`` between them cannot share a notice, so late
    ones change the notices of their own run alone.
    """
    found = flag_violations(decode_gps(messages), zones).where(
        "is_violation and vin is not null and event_timestamp is not null")
    return report_runs(found, table, checkpoint, minutes * 60 - 1e-6, lambda runs: notices(runs, minutes),
                       ["is_overspeeding", "is_restricted_zone"], available_now)
