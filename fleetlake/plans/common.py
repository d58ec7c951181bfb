"""Shared inputs of the jobs: decoded pings, zones and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators.decode import decode_gps
from fleetlake.operators.fuel import dedup_fills
from fleetlake.operators.registry import registry_snapshot
from fleetlake.operators.zones import tag_zones
from fleetlake.session import use_utc
from fleetlake.sources.tables import read_table


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Give CPU-heavy decoding at least one task per core.

    A large table already scans as many splits as the cluster has cores and
    is returned as is; a table stored as a few unsplittable files (one row
    group each) is spread round-robin first, a small shuffle of raw bytes.
    """
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def gps(spark: SparkSession, root: str) -> DataFrame:
    """Decoded GPS pings (one row per message)."""
    use_utc(spark)
    return decode_gps(spread(spark, read_table(spark, root, "gps_messages")))


def zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "restricted_zones")


def tagged_gps(spark: SparkSession, root: str) -> DataFrame:
    """Decoded GPS pings with their first containing zone."""
    return tag_zones(gps(spark, root), zones(spark, root))


def fills(spark: SparkSession, root: str) -> DataFrame:
    """Fuel transactions, one row per transaction id."""
    use_utc(spark)
    return dedup_fills(read_table(spark, root, "fuel_fills"))


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return registry_snapshot(read_table(spark, root, "vehicle_registry"),
                             read_table(spark, root, "vehicle_models"))
