"""Maintenance schedules: the yearly calendar and workshop load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.fuel import km_between


def maintenance_calendar(services: DataFrame, year: int) -> DataFrame:
    """At most one service per vehicle and day within ``year``.

    Types are trimmed (empty text counts as null); a clash keeps the smallest
    non-null type in code-point order. Rows of every landing count.
    """
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    trimmed = F.regexp_replace(F.col("service_type"), r"^\s+|\s+$", "")
    return (services.where(F.col("service_date").between(F.lit(first), F.lit(last)))
            .select("vin", "service_date", F.when(trimmed != "", trimmed).alias("service_type"))
            .groupBy("vin", "service_date").agg(F.min("service_type").alias("service_type")))


def daily_load(calendar: DataFrame) -> DataFrame:
    """Services per (day, type); a null type is its own group."""
    return calendar.groupBy("service_date", "service_type").agg(F.count(F.lit(1)).alias("vehicles"))


def unscheduled_vehicles(snapshot: DataFrame, calendar: DataFrame) -> DataFrame:
    """Registered vehicles with no calendar row."""
    return (snapshot.join(calendar.select("vin").distinct(), "vin", "left_anti")
            .select("vin", "model", "mfg_year"))


def service_intervals(calendar: DataFrame, fills: DataFrame) -> DataFrame:
    """Each service with the odometer at the start of its day and the km since
    the vehicle's service before.

    The reading is that of the last fill before that moment. One window per
    vehicle puts services among fills; the calendar bounds both.
    """
    services = calendar.withColumn("at", F.col("service_date").cast("timestamp"))
    readings = (fills.where(F.col("fueled_at").isNotNull() & F.col("odometer_km").isNotNull())
                .select("vin", F.col("fueled_at").alias("at"), "transaction_id",
                        F.struct("odometer_km", "fueled_at").alias("reading")))
    # A fill at midnight sorts after the service of that day.
    so_far = (Window.partitionBy("vin").orderBy("at", F.col("service_date").isNull(), "transaction_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    read = (services.unionByName(readings, allowMissingColumns=True)
            .withColumn("reading", F.last("reading", ignorenulls=True).over(so_far))
            .where(F.col("service_date").isNotNull())
            .select("vin", "service_date", "service_type", "reading.odometer_km",
                    F.col("reading.fueled_at").alias("read_at")))
    in_order = Window.partitionBy("vin").orderBy("service_date")
    return (read.withColumn("previous_service_date", F.lag("service_date").over(in_order))
            .withColumn("previous_km", F.lag("odometer_km").over(in_order))
            .withColumn("km_since_previous", km_between("previous_km", "odometer_km")).drop("previous_km"))
