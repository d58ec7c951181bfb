"""Operators against straightforward computations on made-up rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlake.operators.quantiles import exact_median
from fleetlake.operators.sequence import with_carried, with_neighbor, with_running_sum
from fleetlake.sources.zones_json import read_zones, write_zones


def _sequence_rows(spark):
    rnd = random.Random(7)
    rows = [("hot", t, rnd.random() < 0.5, float(rnd.randint(0, 9))) for t in range(3000)]
    rows += [(f"k{rnd.randint(0, 20)}", rnd.randint(0, 3000), rnd.random() < 0.5, float(rnd.randint(0, 9)))
             for _ in range(1500)]
    rows = list({(k, t): (k, t, p, v) for k, t, p, v in rows}.values())
    return spark.createDataFrame(rows, "k string, t int, p boolean, v double")


def test_bucketed_helpers_equal_plain_windows(spark):
    df = _sequence_rows(spark)
    bucket = F.floor(F.col("t") / 100)
    w = Window.partitionBy("k").orderBy("t")
    plain = df.select("k", "t", F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"),
                      F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                      F.last(F.when(F.col("p"), F.col("v")), ignorenulls=True)
                      .over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("last_v"))
    ours = with_neighbor(df, ["k"], ["t"], ["v"], bucket)
    ours = with_neighbor(ours, ["k"], ["t"], ["v"], bucket, prefix="next_", reverse=True)
    ours = with_running_sum(ours, ["k"], ["t"], {"cum": F.col("v")}, bucket)
    ours = with_carried(ours, ["k"], ["t"], ["v"], F.col("p"), bucket, prefix="last_")
    ours = ours.select("k", "t", "prev_v", "next_v", "cum", "last_v")
    assert ours.count() == plain.count()
    assert ours.exceptAll(plain).count() == 0


def test_exact_median_matches_numpy(spark):
    rnd = random.Random(3)
    rows = [(g, rnd.randint(-5_000_000, 50_000_000)) for g in range(4) for _ in range(rnd.randint(1, 400))]
    rows += [(9, 5), (9, 5), (9, 5)]
    df = spark.createDataFrame(rows, "g int, v bigint")
    got = {r.g: r.median for r in exact_median(df, ["g"], F.col("v"), bin_width=1000).collect()}
    for g in {r[0] for r in rows}:
        assert got[g] == float(np.median([v for gg, v in rows if gg == g]))


def test_zone_file_round_trip(spark, tmp_path):
    zones = spark.createDataFrame(
        [(0, "Ümit  ", 1.5, 2.5, -3.25, 4.0), (1, None, None, 0.1, 0.2, 0.30000000000000004),
         (2, "x" * 200, 1e-7, 1e300, -180.0, 180.0)],
        "zone_ord int, zone_name string, min_lat double, max_lat double, min_long double, max_long double")
    path = str(tmp_path / "zones")
    write_zones(zones, path, pretty=True)
    back = read_zones(spark, path)
    assert back.exceptAll(zones).count() == 0 and zones.exceptAll(back).count() == 0
