"""History invariants that hold whatever the input order."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlake.operators.history import asset_history, changes_as_rows, merge_versions, parse_assignments


def test_rebuild_ignores_input_order(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/daily_assignments.parquet")
    a = asset_history(parse_assignments(raw))
    b = asset_history(parse_assignments(raw.orderBy(F.rand(11)).repartition(7)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    open_per_vin = a.groupBy("vin").agg(F.count(F.when(F.col("status") == "IN-TRANSIT", 1)).alias("n"))
    assert open_per_vin.where(F.col("n") != 1).count() == 0


def test_merged_versions_never_overlap(spark, data_dir):
    rows = changes_as_rows(spark.read.parquet(f"{data_dir}/assignment_changes.parquet"))
    merged = merge_versions(rows)
    shuffled = merge_versions(rows.orderBy(F.rand(5)).repartition(5))
    assert merged.exceptAll(shuffled).count() == 0
    w = Window.partitionBy("vin").orderBy("start_timestamp")
    nxt = merged.withColumn("next_start", F.lead("start_timestamp").over(w))
    assert nxt.where(F.col("next_start").isNotNull()
                     & (F.col("end_timestamp").isNull() | (F.col("end_timestamp") > F.col("next_start")))).count() == 0
    assert merged.where(F.col("end_timestamp") <= F.col("start_timestamp")).count() == 0
    again = merge_versions(merged.drop("status").unionByName(rows.select(*merged.drop("status").columns)))
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0
