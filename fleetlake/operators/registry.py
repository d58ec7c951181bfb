"""Vehicle registry: current snapshot, attribute history and quality checks.

The model lookup (``vehicle_models``) is a small dimension; it is broadcast
only after its size is checked against a limit, otherwise joined by
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOOKUP_BROADCAST_MAX_BYTES = 16 << 20
MIN_YEAR, MAX_YEAR = 1990, 2027


def checked_broadcast(df: DataFrame, max_bytes: int = LOOKUP_BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when its rows take at most ``max_bytes`` as text, else ``df``."""
    size = df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def _attrs_key():
    return F.struct(F.col("model").isNull().alias("a"), F.col("model").alias("b"),
                    F.col("mfg_year").isNull().alias("c"), F.col("mfg_year").alias("d"),
                    F.col("fuel_type").isNull().alias("e"), F.col("fuel_type").alias("f"))


def registry_snapshot(registry: DataFrame, models: DataFrame) -> DataFrame:
    """Each vehicle's latest landed row (greatest dt; ties to the smallest
    model, year, fuel type, nulls last) with the model's fuel type and
    baseline km per litre, looked up by exact model text."""
    latest = F.min(F.struct((-F.unix_date("dt")).alias("d"), _attrs_key().alias("k"),
                            "model", "mfg_year", "fuel_type", "dt"))
    snap = (registry.groupBy("vin").agg(latest.alias("r"))
            .select("vin", "r.model", "r.mfg_year", "r.fuel_type", F.col("r.dt").alias("snapshot_dt")))
    lookup = checked_broadcast(models.select(F.col("model").alias("_m_model"),
                                             F.col("fuel_type").alias("_m_fuel"),
                                             F.col("baseline_kmpl").alias("_m_base")))
    return (snap.join(lookup, snap["model"] == lookup["_m_model"], "left")
            .select("vin", "model", "mfg_year",
                    F.coalesce(F.col("fuel_type"), F.col("_m_fuel")).alias("fuel_type"),
                    F.col("_m_base").alias("baseline_kmpl"), "snapshot_dt"))


def registry_history(registry: DataFrame) -> DataFrame:
    """Versions of each vehicle's (model, mfg_year, fuel_type) across landing
    dates: a version starts at the first date and wherever the tuple differs
    from the previous date's."""
    per_day = (registry.groupBy("vin", "dt")
               .agg(F.min(F.struct(_attrs_key().alias("k"), "model", "mfg_year", "fuel_type")).alias("r"))
               .select("vin", "dt", "r.model", "r.mfg_year", "r.fuel_type"))
    by_date = Window.partitionBy("vin").orderBy("dt")
    prev = per_day.select("*", *[F.lag(c).over(by_date).alias(f"prev_{c}") for c in per_day.columns[1:]])
    same = (F.col("model").eqNullSafe(F.col("prev_model")) & F.col("mfg_year").eqNullSafe(F.col("prev_mfg_year"))
            & F.col("fuel_type").eqNullSafe(F.col("prev_fuel_type")))
    starts = prev.where(F.col("prev_dt").isNull() | ~same).select("vin", "dt", "model", "mfg_year", "fuel_type")
    nxt = starts.withColumn("next_dt", F.lead("dt").over(by_date))
    return nxt.select("vin", F.col("dt").alias("valid_from"), F.col("next_dt").alias("valid_to"),
                      "model", "mfg_year", "fuel_type", F.col("next_dt").isNull().alias("is_current"))


def registry_quality(registry: DataFrame, models: DataFrame) -> DataFrame:
    """One row per (registry row, failed check): unknown_model, null_year,
    year_out_of_range, null_fuel_type, fuel_mismatch."""
    # A model listed twice would duplicate rows; the lookup is unique by model.
    lookup = checked_broadcast(models.select(F.col("model").alias("_m_model"), F.col("fuel_type").alias("_m_fuel"))
                               .dropDuplicates(["_m_model"]))
    j = registry.join(lookup, registry["model"] == lookup["_m_model"], "left")
    checks = F.array(
        F.when(F.col("_m_model").isNull(), F.lit("unknown_model")),
        F.when(F.col("mfg_year").isNull(), F.lit("null_year")),
        F.when((F.col("mfg_year") < MIN_YEAR) | (F.col("mfg_year") > MAX_YEAR), F.lit("year_out_of_range")),
        F.when(F.col("fuel_type").isNull(), F.lit("null_fuel_type")),
        F.when(F.col("fuel_type").isNotNull() & F.col("_m_fuel").isNotNull()
               & (F.col("fuel_type") != F.col("_m_fuel")), F.lit("fuel_mismatch")))
    return (j.select("vin", "dt", F.explode(checks).alias("check"), "model", "mfg_year", "fuel_type")
            .where(F.col("check").isNotNull()))


def orphan_vehicles(registry: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """(vin, source, rows) for vins used by a source but absent from every
    registry row. ``sources`` maps a source name to a DataFrame with ``vin``."""
    used = None
    for name, df in sources.items():
        part = (df.where(F.col("vin").isNotNull()).groupBy("vin").agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("source", F.lit(name)))
        used = part if used is None else used.unionByName(part)
    known = registry.select("vin").distinct()
    return used.join(known, "vin", "left_anti").select("vin", "source", "rows")


def vehicle_limits(snapshot: DataFrame, model_limits: DataFrame) -> DataFrame:
    """(vin, speed_limit_kmph) for each vehicle whose model has a limit.

    Model names match whatever their case and surrounding spaces; of several limits
    the lowest holds.
    """
    folded = lambda name: F.lower(F.upper(F.regexp_replace(name, r"^\s+|\s+$", "")))
    limits = (model_limits.where("model is not null and speed_limit_kmph is not null")
              .groupBy(folded("model").alias("name")).agg(F.min("speed_limit_kmph").alias("speed_limit_kmph")))
    return snapshot.where("vin is not null").select("vin", folded("model").alias("name")).join(
        checked_broadcast(limits), "name").select("vin", "speed_limit_kmph")
