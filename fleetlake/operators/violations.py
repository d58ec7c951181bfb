"""Safety violations: pings over the speed limit or inside a restricted zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.flags import SPEED_LIMIT_KMPH, is_overspeeding
from fleetlake.operators.zones import tag_zones

FACT_COLUMNS = ["vin", "driver_id", "speed_kmph", "latitude", "longitude", "event_timestamp",
                "is_overspeeding", "is_restricted_zone", "zone_name", "is_violation",
                "ingestion_time"]


def flag_violations(pings: DataFrame, zones: DataFrame,
                    limit: float | Column = SPEED_LIMIT_KMPH) -> DataFrame:
    """Add the speed and zone flags and their three-valued OR. ``limit`` may be a column of the pings.

    ``is_restricted_zone`` is never null; ``is_overspeeding`` is null for a
    null speed, so ``is_violation`` is null when the speed is unknown outside
    every zone.
    """
    tagged = tag_zones(pings, zones)
    over = is_overspeeding(F.col("speed_kmph"), limit)
    return (tagged.withColumn("is_overspeeding", over)
            .withColumn("is_violation", F.col("is_overspeeding") | F.col("is_restricted_zone")))


def violation_facts(flagged: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Keep true violations (one row per ping) in fact-table column order.

    ``ingestion_time`` is the processing time (the micro-batch time in a
    stream) unless a fixed instant is injected.
    """
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    return (flagged.where(F.col("is_violation"))
            .withColumn("ingestion_time", stamp)
            .select(*FACT_COLUMNS))


def safety_violations(pings: DataFrame, zones: DataFrame, limit: float = SPEED_LIMIT_KMPH,
                      ingested_at: Column | None = None) -> DataFrame:
    """Decoded pings -> violation facts (batch or stream)."""
    return violation_facts(flag_violations(pings, zones, limit), ingested_at)
