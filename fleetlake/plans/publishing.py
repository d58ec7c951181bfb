"""Publishing jobs: dated landing, the daily publish and landing audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.history import emit_changes
from fleetlake.operators.maintenance import maintenance_calendar
from fleetlake.operators.registry import registry_snapshot
from fleetlake.plans.history import merged_history
from fleetlake.session import run_folder, use_utc
from fleetlake.sources.landing import land, land_counted, read_landed
from fleetlake.sources.tables import read_table
from fleetlake.sources.zones_json import write_zones, zones_json

LANDED_FEEDS = ["vehicle_registry", "assignment_changes", "fuel_fills", "maintenance_services"]
READ_BACK_DATE = dt.date(2026, 3, 15)
PUBLISH_DATE = dt.date(2026, 1, 1)


def dated_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land every fuel fill under its own dt and read one date back."""
    use_utc(spark)
    fills = read_table(spark, root, "fuel_fills")
    landing = run_folder(spark, "landing")
    land(fills, landing, "fuel_fills")
    return read_landed(spark, landing, "fuel_fills", READ_BACK_DATE, schema=fills.schema).select(*fills.columns)


def publish_day(spark: SparkSession, root: str, landing: str, run_date: dt.date,
                force_maintenance: bool = False, with_zones: bool = False) -> DataFrame:
    """Publish one day's feeds under ``dt = run_date`` and return rows per feed.

    Registry snapshot (rows landed up to the date) and that day's fuel fills
    always; the day's assignment change feed; the year's maintenance
    calendar on 1 January or when forced; the zone list on request. Each feed
    replaces its date only, an empty feed clears it, and publishing the same
    date twice gives the same tables.
    """
    use_utc(spark)
    registry = read_table(spark, root, "vehicle_registry").where(F.col("dt") <= F.lit(run_date))
    feeds = {
        "vehicle_registry": registry_snapshot(registry, read_table(spark, root, "vehicle_models")),
        "assignment_changes": emit_changes(merged_history(spark, root), run_date),
        "fuel_fills": read_table(spark, root, "fuel_fills").where(F.col("dt") == F.lit(run_date))
        .drop("dt").distinct(),
    }
    if force_maintenance or (run_date.month == 1 and run_date.day == 1):
        feeds["maintenance_services"] = maintenance_calendar(read_table(spark, root, "maintenance_services"),
                                                             run_date.year)
    if with_zones:
        write_zones(read_table(spark, root, "restricted_zones"), f"{landing}/restricted_zones")
    counts = [(name, run_date, land_counted(df, landing, name, run_date)) for name, df in feeds.items()]
    return spark.createDataFrame(counts, "feed string, dt date, rows bigint")


def daily_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish 1 January's feeds and report rows written per feed."""
    return publish_day(spark, root, run_folder(spark, "landing"), PUBLISH_DATE)


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per landed feed and landing date."""
    parts = [read_table(spark, root, f).groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(f).alias("feed"), "dt", "rows") for f in LANDED_FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def zones_export(spark: SparkSession, root: str) -> DataFrame:
    """The zone list as one ordered JSON array, also written as one text file."""
    zones = read_table(spark, root, "restricted_zones")
    write_zones(zones, run_folder(spark, "zones_export"), pretty=False)
    return zones_json(zones)


# DuckDB statements of what the jobs above return, over the tables as views.

ROW_COUNTS_SQL = """
SELECT 'vehicle_registry' AS feed, dt, count(*) AS rows FROM vehicle_registry GROUP BY dt
UNION ALL SELECT 'assignment_changes', dt, count(*) FROM assignment_changes GROUP BY dt
UNION ALL SELECT 'fuel_fills', dt, count(*) FROM fuel_fills GROUP BY dt
UNION ALL SELECT 'maintenance_services', dt, count(*) FROM maintenance_services GROUP BY dt
"""

DATED_LANDING_SQL = "SELECT * FROM fuel_fills WHERE dt = DATE '2026-03-15'"
