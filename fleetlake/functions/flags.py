"""Speed and violation flags with Spark's three-valued logic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPEED_LIMIT_KMPH = 110.0


def is_overspeeding(speed: Column, limit: float | Column = SPEED_LIMIT_KMPH) -> Column:
    """speed > limit. Exactly the limit is legal, NaN ranks above every number
    (so it counts as over) and a null speed gives null."""
    return speed > F.lit(limit).cast("double")


def non_nan(x: Column) -> Column:
    """x, with NaN turned into null so that max/min skip it."""
    return F.when(~F.isnan(x), x)


def count_true(flag: Column) -> Column:
    return F.count(F.when(flag, F.lit(1)))
