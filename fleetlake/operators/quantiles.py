"""Exact medians without holding a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer. Here the values are first counted per (group, coarse bin) with
map-side combining, running counts over the bins locate the one or two bins
holding the middle ranks, and only the distinct values of those bins are
ranked. Values must be integers (for example microseconds); a bin of width
``bin_width`` then holds at most ``bin_width`` distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, groups: Sequence[str], value: Column,
                 bin_width: int = 1_000_000) -> DataFrame:
    """Per group, the median of an integer-valued ``value`` (mean of the two
    middle values for an even count) as a double; nulls are ignored."""
    groups = list(groups)
    v = df.select(*groups, value.cast("bigint").alias("_v")).where(F.col("_v").isNotNull())
    v = v.withColumn("_bin", F.floor(F.col("_v") / F.lit(bin_width)))
    bins = v.groupBy(*groups, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*groups).orderBy("_bin")
    bins = bins.select(*groups, "_bin", "_c",
                       (F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                        - F.col("_c")).alias("_before"),
                       F.sum("_c").over(Window.partitionBy(*groups)).alias("_n"))
    # 0-based ranks of the two middle values.
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.floor(F.col("_n") / 2)
    def holds(r: Column) -> Column:
        return (F.col("_before") <= r) & (r < F.col("_before") + F.col("_c"))

    wanted = bins.where(holds(lo) | holds(hi)).select(*groups, "_bin", "_before", lo.alias("_lo"),
                                                      hi.alias("_hi"))
    distinct = (v.join(wanted.select(*groups, "_bin"), groups + ["_bin"], "left_semi")
                .groupBy(*groups, "_bin", "_v").agg(F.count(F.lit(1)).alias("_k")))
    wv = Window.partitionBy(*groups, "_bin").orderBy("_v")
    ranked = (distinct.join(wanted, groups + ["_bin"])
              .withColumn("_end", F.col("_before") + F.sum("_k").over(
                  wv.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    first = F.col("_end") - F.col("_k")

    def covers(r: Column) -> Column:
        return (first <= r) & (r < F.col("_end"))

    picked = ranked.select(*groups, F.when(covers(F.col("_lo")), F.col("_v")).alias("_a"),
                           F.when(covers(F.col("_hi")), F.col("_v")).alias("_b"))
    return (picked.groupBy(*groups)
            .agg(((F.max("_a").cast("double") + F.max("_b").cast("double")) / 2).alias("median")))
