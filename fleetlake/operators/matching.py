"""Points of two sources that report the same vehicle at about the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CELL_REACHES = 12


def nearest_in_time(points: DataFrame, others: DataFrame, seconds: int) -> DataFrame:
    """``points`` with ``match``: the nearest of ``others`` of the same vin, at most ``seconds`` away, or null.

    Both have vin, event_timestamp, latitude and longitude. Ties go to the earlier time,
    then to the lowest latitude and longitude. Times are cut into cells, and each of the
    others is copied to every cell within its reach. A point then only looks at the last
    one before it and the first one after it in its cell: no pairs are formed, and a busy
    vehicle spreads over its cells.
    """
    reach, size = seconds * 1_000_000, seconds * _CELL_REACHES * 1_000_000
    at = F.unix_micros("event_timestamp")
    place = F.struct(F.col("event_timestamp"), F.col("latitude"), F.col("longitude"))
    # One candidate per instant keeps the ties by place out of the search by time.
    known = (others.groupBy("vin", "event_timestamp").agg(F.min(place).alias("other"))
             .withColumn("cell", F.explode(F.sequence(F.floor((at - reach) / size), F.floor((at + reach) / size)))))
    asked = points.select("vin", "event_timestamp", F.floor(at / size).alias("cell"), F.struct(*points.columns).alias("point"))
    both = asked.unionByName(known, allowMissingColumns=True)
    cell = Window.partitionBy("vin", "cell")
    # At one instant the others come first in both directions.
    before = F.last("other", ignorenulls=True).over(cell.orderBy("event_timestamp", F.col("other").isNull())
                                                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.last("other", ignorenulls=True).over(cell.orderBy(F.desc("event_timestamp"), F.col("other").isNull())
                                                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def option(other: str) -> Column:
        gap = F.abs(F.unix_micros(f"{other}.event_timestamp") - at)
        return F.when(gap <= reach, F.struct(gap.alias("gap"), F.col(other).alias("place")))

    return (both.withColumns({"before": before, "after": after}).where("point is not null")
            .select("point.*", F.least(option("before"), option("after")).alias("match")))
