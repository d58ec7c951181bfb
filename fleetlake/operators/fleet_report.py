"""What the fleet drove and burnt per month, with totals per region and for the whole fleet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.flags import is_overspeeding
from fleetlake.operators.history import with_version_at
from fleetlake.operators.tracks import with_step_km

MEASURES = ["distance_km", "overspeed_points", "litres", "fuel_cost"]


def _plain(name: str) -> Column:
    """Names that differ only in case or surrounding spaces count as one."""
    return F.lower(F.trim(name))


def monthly_report(points: DataFrame, fills: DataFrame, history: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per month, region and model, per month and region, and per month (``level``).

    A track point brings the step that ends at it, a fill its litres and cost. Each
    counts for the region of the vehicle's assignment at that time. Facts are summed per
    vehicle first; all levels come from those sums.
    """
    over = F.coalesce(is_overspeeding(F.col("speed_kmph")), F.lit(False)).cast("bigint")
    driven = with_step_km(points).select("vin", F.col("event_timestamp").alias("at"), F.col("km").alias("distance_km"),
                                         over.alias("overspeed_points"))
    burnt = fills.where("fueled_at is not null").select("vin", F.col("fueled_at").alias("at"),
                                                        F.col("fuel_liters").alias("litres"), "fuel_cost")
    facts = with_version_at(history, driven.unionByName(burnt, allowMissingColumns=True), "at")
    per_vehicle = (facts.withColumn("region", _plain("version.region"))
                   .groupBy(F.trunc("at", "month").alias("month"), "region", "vin")
                   .agg(*[F.sum(m).alias(m) for m in MEASURES])
                   .join(registry.select("vin", _plain("model").alias("model")), "vin", "left"))
    level = F.when(F.grouping("region") == 1, "fleet").when(F.grouping("model") == 1, "region").otherwise("model")
    return (per_vehicle.groupingSets([["month", "region", "model"], ["month", "region"], ["month"]],
                                     "month", "region", "model")
            .agg(level.alias("level"), F.count_distinct("vin").alias("vehicles"),
                 *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES])
            .select("month", "level", "region", "model", "vehicles", *MEASURES))
