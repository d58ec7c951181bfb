"""Live comparison of two producers: where each says a vehicle was.

A point's match is the best of all candidates, so each micro-batch only adds the best
candidate among the points that it brings together: what arrived with everything known,
and what was known with what arrived. Readers take the best per point. The result is
therefore the same in whatever order and batches the points come.

The table has three folders, each with one folder per micro-batch: ``points`` (all timely
points), ``matches`` (each point with its best candidate so far) and ``set_aside`` (records
that came too late or from a clock that is ahead). A batch that runs again replaces its own
folders and reads only those of earlier batches. The table belongs to its checkpoint: start
both afresh together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.geo import haversine_km, valid_position
from fleetlake.operators.decode import unify_pings
from fleetlake.operators.matching import nearest_in_time
from fleetlake.streaming.runs import is_timely
from fleetlake.streaming.sinks import start_writing

MATCH_SECONDS = 300
POINT = ["vin", "event_timestamp", "latitude", "longitude"]


def match_producers(gps: DataFrame, telemetry: DataFrame, table: str, checkpoint: str, seconds: int = MATCH_SECONDS,
                    available_now: bool = False) -> StreamingQuery:
    """Match each telemetry point with the GPS point of its vehicle that is nearest in time."""
    def write(batch: DataFrame, batch_id: int, stream_id: str) -> None:
        spark, save = batch.sparkSession, lambda rows, name: rows.write.mode("overwrite").parquet(
            f"{table}/{name}/batch={batch_id}")
        batch = batch.persist()
        save(batch.where(~is_timely()), "set_aside")
        usable = F.col("vin").isNotNull() & valid_position(F.col("latitude"), F.col("longitude"))
        save(batch.where(is_timely() & usable).select("source", *POINT).distinct(), "points")
        batch.unpersist()
        arrived = spark.read.parquet(f"{table}/points/batch={batch_id}")
        new = {source: arrived.where(F.col("source") == source).select(*POINT) for source in ("gps", "telemetry")}
        first, last = arrived.agg(F.min("event_timestamp"), F.max("event_timestamp")).first()
        if batch_id == 0 or first is None:
            save(nearest_in_time(new["telemetry"], new["gps"], seconds), "matches")
            return
        # Files whose times are all out of reach are skipped by their statistics.
        gap = F.make_dt_interval(secs=F.lit(seconds))
        near = (spark.read.parquet(f"{table}/points").where(F.col("batch") < batch_id)
                .where(F.col("event_timestamp").between(F.lit(first) - gap, F.lit(last) + gap)))
        old = {source: near.where(F.col("source") == source).select(*POINT) for source in new}
        again = nearest_in_time(old["telemetry"], new["gps"], seconds).where("match is not null")
        save(nearest_in_time(new["telemetry"], new["gps"].unionByName(old["gps"]), seconds).unionByName(again), "matches")

    columns = ["source", "broker_time", *POINT, "partition", "offset"]
    return start_writing(unify_pings(gps, telemetry).select(*columns), checkpoint, "append", available_now, write)


def read_matches(spark: SparkSession, table: str) -> DataFrame:
    """Each telemetry point once, with its match and the distance between the two."""
    best = spark.read.parquet(f"{table}/matches").groupBy(*POINT).agg(F.min("match").alias("m"))
    place = F.col("m.place")
    return best.select(*POINT, place["event_timestamp"].alias("gps_timestamp"), place["latitude"].alias("gps_latitude"),
                       place["longitude"].alias("gps_longitude"),
                       haversine_km(F.col("latitude"), F.col("longitude"), place["latitude"], place["longitude"])
                       .alias("distance_km"))
