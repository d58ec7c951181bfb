"""The restricted zone list as one ordered JSON array.

The array order is the zones' priority: reading it back numbers the
elements from 0 as ``zone_ord``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ZONE_FIELDS = ["zone_name", "min_lat", "max_lat", "min_long", "max_long"]
ZONE_ARRAY_SCHEMA = ("array<struct<zone_name: string, min_lat: double, max_lat: double, "
                     "min_long: double, max_long: double>>")


def zones_json(zones: DataFrame, pretty: bool = False) -> DataFrame:
    """One row, ``zones_json``: the zones in ascending zone_ord, null values
    written as JSON null. The zone list is a small dimension, gathered into a
    single value on purpose."""
    item = F.struct(F.col("zone_ord"), F.struct(*ZONE_FIELDS).alias("z"))
    ordered = F.transform(F.array_sort(F.collect_list(item)), lambda x: x["z"])
    opts = {"ignoreNullFields": "false", "pretty": "true" if pretty else "false"}
    return zones.agg(F.to_json(ordered, opts).alias("zones_json"))


def write_zones(zones: DataFrame, path: str, pretty: bool = True) -> None:
    """Publish the array as one undated text file (one part file)."""
    zones_json(zones, pretty).coalesce(1).write.mode("overwrite").text(path)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read a (possibly multi-line) JSON array of zones; list position becomes
    ``zone_ord``."""
    text = spark.read.text(path, wholetext=True)
    arr = F.from_json(F.col("value"), ZONE_ARRAY_SCHEMA)
    return (text.select(F.posexplode(arr).alias("zone_ord", "z"))
            .select(F.col("zone_ord").cast("int").alias("zone_ord"),
                    *[F.col(f"z.{f}").alias(f) for f in ZONE_FIELDS]))
