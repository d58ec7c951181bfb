"""Frequent routes: orders of restricted zones that many vehicles follow.

A vehicle's visits of one month form a sequence. A route is frequent if its zones
occur in that order, with or without others between, in a given share of all
sequences. Routes grow zone by zone from frequent shorter ones (PrefixSpan), so the
work follows what is frequent and not what is possible.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SHARE = 0.001
MIN_SEQUENCES = 3
MAX_ZONES = 4


def visit_sequences(visits: DataFrame) -> DataFrame:
    """(vin, month, zones): the zones a vehicle visited in a month, in order.

    Visits that follow each other in one zone count once. The month bounds what a
    busy vehicle adds to one row.
    """
    ordered = F.array_sort(F.collect_list(F.struct("entered_at", "left_at", "zone_ord")))["zone_ord"]
    changed = lambda zone, i: (i == 0) | (zone != F.get("all", i - 1))
    return (visits.groupBy("vin", F.trunc(F.to_date("entered_at"), "month").alias("month")).agg(ordered.alias("all"))
            .select("vin", "month", F.filter("all", changed).alias("zones")))


def frequent_routes(sequences: DataFrame, min_share: float = MIN_SHARE, min_sequences: int = MIN_SEQUENCES,
                    max_zones: int = MAX_ZONES) -> DataFrame:
    """Routes of two zones and more found in ``min_share`` of the sequences and in at least ``min_sequences``.

    ``share`` is the route's share of all sequences, ``follow_share`` that of the
    sequences with the zones before the last one in which the last one follows.
    """
    total = sequences.count()
    # Half a sequence less, so that rounding cannot ask for one more than meant.
    least = max(min_share, (min_sequences - 0.5) / max(total, 1))
    if least > 1:
        return sequences.sparkSession.createDataFrame(
            [], "zones array<int>, sequences bigint, share double, follow_share double")
    found = PrefixSpan(minSupport=least, maxPatternLength=max_zones).findFrequentSequentialPatterns(
        sequences.select(F.transform("zones", lambda zone: F.array(zone)).alias("sequence")))
    routes = found.select(F.flatten("sequence").alias("zones"), F.col("freq").alias("sequences"))
    starts = routes.select(F.col("zones").alias("start"), F.col("sequences").alias("started"))
    return (routes.where(F.size("zones") > 1).withColumn("start", F.slice("zones", 1, F.size("zones") - 1))
            .join(starts, "start").select("zones", "sequences", (F.col("sequences") / total).alias("share"),
                                          (F.col("sequences") / F.col("started")).alias("follow_share")))
