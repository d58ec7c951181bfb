"""The history replayed by landing date equals one merge of all dates applied so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.operators.history import changes_as_rows, merge_versions
from fleetlake.plans.history import replay_history, rows_landed


def _check(got, landed):
    want = merge_versions(changes_as_rows(landed))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_runs_that_gain_dates_and_a_late_one(spark, small_dir, tmp_path):
    changes = spark.read.parquet(f"{small_dir}/assignment_changes.parquet")
    dates = [r.dt for r in changes.select("dt").distinct().orderBy("dt").limit(20).collect()]
    folder = str(tmp_path / "history")
    late = dates.pop(4)
    for landed in (dates[:9], dates, dates + [late]):
        rows = changes.where(F.col("dt").isin(landed))
        _check(replay_history(spark, rows, folder, dates_per_job=8), rows)
    # Only the new date has to be given; what earlier ones brought is kept.
    new = changes.select("dt").where(~F.col("dt").isin(dates + [late])).agg(F.min("dt")).first()[0]
    got = replay_history(spark, changes.where(F.col("dt") == new), folder)
    _check(got, changes.where(F.col("dt").isin(dates + [late, new])))


def test_version_taken_back_and_null_keys(spark, tmp_path):
    # Made-up changes: V1's only version is closed at its own start on the second date.
    schema = ("vin string, driver_id string, start_timestamp bigint, end_timestamp bigint, daily_rate double, "
              "region string, dt date")
    rows = spark.createDataFrame([("V1", "D1", 86400, None, 5.0, "N"), (None, "D2", 86400, None, None, None),
                                  ("V1", "D1", 86400, 86400, 5.0, "N"), ("V2", "D3", 0, None, 1.0, "S")],
                                 schema.removesuffix(", dt date"))
    rows = rows.withColumn("dt", F.when(F.col("vin") == "V2", None).when(F.col("end_timestamp").isNull(),
                                                                          F.lit("2026-01-01"))
                           .otherwise(F.lit("2026-01-02")).cast("date"))
    got = replay_history(spark, rows, str(tmp_path / "history"), dates_per_job=1)
    _check(got, rows)
    assert {r.vin for r in got.collect()} == {None, "V2"}


def test_a_replay_reads_only_the_dates_it_applies(spark, tmp_path):
    days = [dt.date(2026, 1, d) for d in range(1, 6)]
    spark.createDataFrame([("V", d) for d in days] + [("W", None)], "vin string, dt date").write.partitionBy(
        "dt").parquet(f"{tmp_path}/changes")
    changes = spark.read.parquet(f"{tmp_path}/changes")
    found = rows_landed(changes, [(7, days[1]), (8, None)])
    assert sorted((r.vin, r.step) for r in found.collect()) == [("V", 7), ("W", 8)]
    assert len([line for line in found._jdf.queryExecution().toString().split("\n")
                if "PartitionFilters: [" in line and "2026-01-02" in line]) >= 1
