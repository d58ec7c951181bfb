"""Fuel figures at the close of each month against the monthly report over what had landed by then."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import functions as F

from fleetlake.operators.fuel import dedup_fills, monthly_cost, restated_months


def test_restated_months_equal_two_runs_of_the_monthly_report(spark, data_dir):
    fills = spark.read.parquet(f"{data_dir}/fuel_fills.parquet")
    ends = [dt.date(2026 + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in range(1, 14)]
    figures = lambda rows, name: rows.select("vin", "month", F.struct("fills", "litres", "cost").alias(name))
    closed = reduce(lambda a, b: a.union(b), [monthly_cost(dedup_fills(fills.where(F.col("dt") <= end))).where(
        F.last_day("month") == end) for end in ends])
    both = figures(closed, "a").join(figures(monthly_cost(dedup_fills(fills)), "b"), ["vin", "month"], "full").collect()
    none, want = (0, 0.0, 0.0), {}
    for r in both:
        a, b = tuple(r.a or none), tuple(r.b or none)
        if a[0] != b[0] or abs(a[1] - b[1]) >= 0.005 or abs(a[2] - b[2]) >= 0.005:
            want[r.vin, r.month] = [round(x, 3) for pair in zip(a, b) for x in pair]
    found = {(r.vin, r.month): [round(x, 3) for x in r[2:]] for r in restated_months(fills).collect()}
    assert found == want and len(want) > 5


def test_landing_a_fill_again_unchanged_restates_nothing(spark, small_dir):
    fills = spark.read.parquet(f"{small_dir}/fuel_fills.parquet")
    again = dedup_fills(fills).withColumn("dt", F.lit(dt.date(2027, 3, 1))).select(*fills.columns)
    assert restated_months(fills.union(again)).exceptAll(restated_months(fills)).isEmpty()
