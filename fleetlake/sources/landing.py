"""Dated landing: feeds stored under ``<root>/<asset>/dt=<date>/``.

Landing a DataFrame that spans several dates replaces exactly those dates
(dynamic partition overwrite); landing one run date replaces that date's
folder even when the feed is empty, so a rerun never leaves stale rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def asset_path(root: str, asset: str) -> str:
    return f"{root.rstrip('/')}/{asset}"


def land(df: DataFrame, root: str, asset: str, run_date: dt.date | None = None) -> DataFrame:
    """Write ``df`` under its dates and return it unchanged.

    With ``run_date`` the rows (without a ``dt`` column) are the complete
    content of that date. Without it, ``df`` must carry ``dt`` and each of its
    dates is replaced.
    """
    if run_date is not None:
        body = df.drop("dt") if "dt" in df.columns else df
        (body.write.mode("overwrite").parquet(f"{asset_path(root, asset)}/dt={run_date.isoformat()}"))
        return df
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").parquet(asset_path(root, asset)))
    return df


def land_counted(df: DataFrame, root: str, asset: str, run_date: dt.date) -> int:
    """Land one run date (see :func:`land`) and return the rows written,
    counted by an observation during the write instead of a second pass."""
    seen = Observation(f"landed_{asset}")
    land(df.observe(seen, F.count(F.lit(1)).alias("rows")), root, asset, run_date)
    return int(seen.get.get("rows", 0))


def read_landed(spark: SparkSession, root: str, asset: str, run_date: dt.date | None = None,
                schema: str | StructType | None = None) -> DataFrame:
    """Read a landed asset, optionally one date only (a partition filter, so
    other dates are never listed or scanned). ``dt`` is the last column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(asset_path(root, asset))
    if run_date is not None:
        df = df.where(F.col("dt") == F.lit(run_date))
    return df
