"""Landing, publishing and the two zone-lookup forms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.operators.decode import decode_gps
from fleetlake.operators.zones import tag_zones, tag_zones_inline
from fleetlake.plans.publishing import publish_day
from fleetlake.sources.landing import land, read_landed


def test_landing_replaces_only_its_date(spark, data_dir, tmp_path):
    fills = spark.read.parquet(f"{data_dir}/fuel_fills.parquet")
    root = str(tmp_path / "landing")
    land(fills, root, "fuel_fills")
    before = read_landed(spark, root, "fuel_fills").count()
    day = dt.date(2026, 3, 15)
    land(fills.where(F.col("dt") == F.lit(day)), root, "fuel_fills")
    assert read_landed(spark, root, "fuel_fills").count() == before
    land(fills.where(F.col("dt") == F.lit(day)).limit(1), root, "fuel_fills", day)
    assert read_landed(spark, root, "fuel_fills", day).count() == 1
    others = fills.where(F.col("dt") != F.lit(day)).count()
    assert read_landed(spark, root, "fuel_fills").where(F.col("dt") != F.lit(day)).count() == others
    land(fills.limit(0), root, "fuel_fills", day)
    assert read_landed(spark, root, "fuel_fills", day).count() == 0


def test_publishing_a_date_twice_gives_identical_tables(spark, data_dir, tmp_path):
    root = str(tmp_path / "published")
    day = dt.date(2026, 1, 1)
    first = sorted(publish_day(spark, data_dir, root, day).collect())
    snap1 = {f: sorted(read_landed(spark, root, f, day).collect()) for f, _d, _n in first}
    second = sorted(publish_day(spark, data_dir, root, day).collect())
    snap2 = {f: sorted(read_landed(spark, root, f, day).collect()) for f, _d, _n in second}
    assert first == second and snap1 == snap2
    assert {f for f, _d, _n in first} == {"vehicle_registry", "assignment_changes", "fuel_fills",
                                          "maintenance_services"}
    assert all(n == len(snap1[f]) for f, _d, n in first)


def test_inline_and_grid_zone_forms_agree(spark, small_dir):
    pts = decode_gps(spark.read.parquet(f"{small_dir}/gps_messages.parquet")).select(
        "partition", "offset", "latitude", "longitude")
    zones = spark.read.parquet(f"{small_dir}/restricted_zones.parquet").where(F.col("zone_ord") < 60)
    grid = tag_zones(pts, zones)
    inline = tag_zones_inline(pts, zones)
    assert grid.exceptAll(inline).count() == 0 and inline.exceptAll(grid).count() == 0
