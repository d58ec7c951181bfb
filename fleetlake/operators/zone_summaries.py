"""Daily summaries of the vehicles in each zone, from which any period is totalled.

A summary holds a sketch of the day's vehicles. Sketches of several days merge into
that of all of them, in which a vehicle counts once, so a year needs one small row per
zone and day and no ping. Small counts are exact, large ones within about one percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCH_BITS = 14
PERIODS = ["month", "quarter", "year"]


def summarise_days(tagged_pings: DataFrame, table: str) -> None:
    """Write one summary per zone and UTC day; the days among ``tagged_pings`` replace those that the table holds."""
    days = (tagged_pings.where(F.col("zone_ord").isNotNull() & F.col("event_timestamp").isNotNull())
            .groupBy("zone_ord", F.to_date("event_timestamp").alias("event_date"))
            .agg(F.hll_sketch_agg("vin", SKETCH_BITS).alias("vehicles")))
    # Few rows a day: one file each.
    (days.repartition("event_date").write.partitionBy("event_date").option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").parquet(table))


def vehicles_in_periods(spark: SparkSession, table: str) -> DataFrame:
    """Days with a vehicle and distinct vehicles per zone and calendar month, quarter and year."""
    days = spark.read.schema("zone_ord int, vehicles binary, event_date date").parquet(table)
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("event_date", p).alias("period_start"))
                                  for p in PERIODS]))
    return (days.select("zone_ord", "event_date", "vehicles", periods.alias("p"))
            .groupBy("zone_ord", "p.period", "p.period_start")
            .agg(F.count_distinct("event_date").alias("days"),
                 F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles_estimate")))
