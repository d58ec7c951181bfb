"""Fuel transactions: deduplication, quality checks and efficiency.

Efficiency compares the distance since the previous fill with the litres
taken. Kilometres, litres and baselines are compared as decimals (0.1 km,
0.01 L, 0.1 km/L) so that a fill exactly 12 % below its baseline is not
flagged by a floating-point accident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.flags import count_true

FILL_COLUMNS = ["transaction_id", "vin", "fueled_at", "fuel_liters", "fuel_cost", "odometer_km", "dt"]
TOLERANCE = "0.12"
ROLLING_FILLS = 5
ODOMETER_JUMP_KM = 3000


def _desc_nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNotNull().alias(f"n_{c}"), F.col(c).alias(f"v_{c}")]


def _landing_order() -> Column:
    """What decides between landings of one transaction; the greatest wins."""
    return F.struct(F.col("dt").alias("dt"), *_desc_nulls_last("fuel_liters"),
                    *_desc_nulls_last("odometer_km"), *_desc_nulls_last("fuel_cost"),
                    *_desc_nulls_last("fueled_at"), F.col("vin").alias("tie"))


def dedup_fills(fills: DataFrame) -> DataFrame:
    """One row per transaction_id: the latest landing wins, then the greatest
    litres, odometer, cost and time (nulls last); the row is kept unchanged."""
    best = F.max(F.struct(_landing_order().alias("k"), *[F.col(c) for c in FILL_COLUMNS if c != "transaction_id"]))
    return (fills.groupBy("transaction_id").agg(best.alias("r"))
            .select("transaction_id", *[F.col(f"r.{c}").alias(c) for c in FILL_COLUMNS
                                        if c != "transaction_id"]))


# A vehicle fills at most a few times a day, so one task can hold its fills in order.
IN_ORDER = ("fueled_at", "transaction_id")


def with_previous_fill(fills: DataFrame, carry: list[str]) -> DataFrame:
    """Previous fill of the same vehicle in (fueled_at, transaction_id) order."""
    in_order = Window.partitionBy("vin").orderBy(*IN_ORDER)
    return fills.select("*", *[F.lag(c).over(in_order).alias(f"prev_{c}") for c in carry])


def fuel_efficiency(fills: DataFrame, snapshot: DataFrame, tolerance: str = TOLERANCE) -> DataFrame:
    """Deduplicated fills with a time -> km since the previous fill, km per
    litre and the below-baseline flag.

    is_flagged is true when ``distance < (1 - tolerance) * baseline * litres``
    and null for a first fill, an unknown or negative distance, no fuel or no
    baseline.
    """
    timed = fills.where(F.col("fueled_at").isNotNull())
    prev = with_previous_fill(timed, ["odometer_km"])
    distance = F.round(F.col("odometer_km").cast("decimal(20,6)")
                       - F.col("prev_odometer_km").cast("decimal(20,6)"), 1)
    base = snapshot.select(F.col("vin").alias("_s_vin"), F.col("baseline_kmpl").alias("baseline_kmpl"))
    j = (prev.withColumn("_dist", distance)
         .join(base, F.col("vin") == F.col("_s_vin"), "left"))
    litres = F.col("fuel_liters").cast("decimal(12,2)")
    measurable = (F.col("_dist") >= 0) & (F.col("fuel_liters") > 0)
    limit = (F.lit(1) - F.lit(tolerance).cast("decimal(4,2)")) * F.col("baseline_kmpl").cast("decimal(8,1)") * litres
    flag = F.when(measurable & F.col("baseline_kmpl").isNotNull(), F.col("_dist") < limit)
    return j.select(
        "transaction_id", "vin", "fueled_at", "odometer_km", "fuel_liters",
        F.col("_dist").cast("double").alias("distance_km"),
        F.when(measurable, F.col("_dist").cast("double") / F.col("fuel_liters")).alias("km_per_litre"),
        "baseline_kmpl", flag.alias("is_flagged"))


def rolling_efficiency(efficiency: DataFrame, fills: int = ROLLING_FILLS) -> DataFrame:
    """km per litre over each fill and up to ``fills - 1`` measurable fills
    before it: sum of distance over sum of litres, both as exact decimals."""
    recent = Window.partitionBy("vin").orderBy(*IN_ORDER).rowsBetween(1 - fills, Window.currentRow)
    distance = F.sum(F.col("distance_km").cast("decimal(20,1)")).over(recent)
    litres = F.sum(F.col("fuel_liters").cast("decimal(20,2)")).over(recent)
    return efficiency.where(F.col("km_per_litre").isNotNull()).select(
        "transaction_id", "vin", "fueled_at", F.count(F.lit(1)).over(recent).cast("int").alias("fills_in_window"),
        (distance.cast("double") / litres.cast("double")).alias("rolling_kmpl"))


def fuel_quarantine(fills: DataFrame) -> DataFrame:
    """One row per (deduplicated transaction, failed check): null_time,
    no_fuel, null_odometer, null_cost, odometer_fell."""
    ordered = fills.where(F.col("fueled_at").isNotNull() & F.col("odometer_km").isNotNull())
    prev = with_previous_fill(ordered, ["odometer_km"]).select(
        F.col("transaction_id").alias("_p_id"),
        (F.col("odometer_km") < F.col("prev_odometer_km")).alias("_fell"))
    j = fills.join(prev, F.col("transaction_id") == F.col("_p_id"), "left")
    checks = F.array(
        F.when(F.col("fueled_at").isNull(), F.lit("null_time")),
        F.when(F.col("fuel_liters").isNull() | ~(F.col("fuel_liters") > 0), F.lit("no_fuel")),
        F.when(F.col("odometer_km").isNull(), F.lit("null_odometer")),
        F.when(F.col("fuel_cost").isNull(), F.lit("null_cost")),
        F.when(F.col("_fell"), F.lit("odometer_fell")))
    return (j.select("transaction_id", "vin", F.explode(checks).alias("check"))
            .where(F.col("check").isNotNull()))


def km_between(earlier: str, later: str) -> Column:
    """The difference of two odometer readings, exact to 0.1 km."""
    return F.round(F.col(later).cast("decimal(20,6)") - F.col(earlier).cast("decimal(20,6)"), 1).cast("double")


def odometer_steps(fills: DataFrame) -> DataFrame:
    """Fills with a time and a reading, each with the reading and time of the
    one before (``prev_``) and ``delta_km`` between them, null for the first."""
    ordered = fills.where(F.col("fueled_at").isNotNull() & F.col("odometer_km").isNotNull())
    return (with_previous_fill(ordered, ["odometer_km", "fueled_at"])
            .withColumn("delta_km", km_between("prev_odometer_km", "odometer_km")))


def monthly_distance(fills: DataFrame) -> DataFrame:
    """Odometer km per (vin, UTC month); a distance counts in the month of the
    later fill, and a reading that fell takes its distance back."""
    return (odometer_steps(fills).groupBy("vin", F.trunc(F.to_date("fueled_at"), "month").alias("month"))
            .agg(F.sum(F.col("delta_km").cast("decimal(20,1)")).cast("double").alias("distance_km")))


def odometer_anomalies(fills: DataFrame, jump_km: float = ODOMETER_JUMP_KM) -> DataFrame:
    """Fills whose odometer fell ('fell') or rose by more than ``jump_km``
    ('jump') since the vehicle's previous fill with a reading."""
    d = odometer_steps(fills)
    kind = F.when(F.col("delta_km") < 0, F.lit("fell")).when(F.col("delta_km") > jump_km, F.lit("jump"))
    return (d.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("transaction_id", "vin", "fueled_at",
                    F.col("prev_odometer_km").alias("previous_odometer_km"), "odometer_km", "delta_km",
                    "kind"))


def monthly_cost(fills: DataFrame) -> DataFrame:
    """Volume and spend per (vin, UTC month) with the average price per litre
    over fills that have both a cost and positive litres."""
    priced = F.col("fuel_cost").isNotNull() & (F.col("fuel_liters") > 0)
    return (fills.where(F.col("fueled_at").isNotNull())
            .groupBy("vin", F.trunc(F.to_date("fueled_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("fills"),
                 F.coalesce(F.sum("fuel_liters"), F.lit(0.0)).alias("litres"),
                 F.coalesce(F.sum("fuel_cost"), F.lit(0.0)).alias("cost"),
                 F.try_divide(F.sum(F.when(priced, F.col("fuel_cost"))),
                              F.sum(F.when(priced, F.col("fuel_liters")))).alias("cost_per_litre")))


def restated_months(fills: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Months per vehicle whose fills, litres or cost are no longer those known when the month closed.

    A landing counted at the close of its month if it had landed by the month's last day
    and the next landing of its transaction had not. It counts now if it is the last one.
    """
    later = Window.partitionBy("transaction_id").orderBy(_landing_order())
    landings = (fills.withColumn("next_dt", F.lead("dt").over(later)).where("fueled_at is not null")
                .withColumn("month", F.trunc(F.to_date("fueled_at"), "month")))
    closed = F.last_day("month")
    at_close = (F.col("dt") <= closed) & (F.col("next_dt").isNull() | (F.col("next_dt") > closed))
    figures = []
    for name, counts in (("at_close", at_close), ("now", F.col("next_dt").isNull())):
        figures += [count_true(counts).alias(f"fills_{name}"),
                    F.coalesce(F.sum(F.when(counts, F.col("fuel_liters"))), F.lit(0.0)).alias(f"litres_{name}"),
                    F.coalesce(F.sum(F.when(counts, F.col("fuel_cost"))), F.lit(0.0)).alias(f"cost_{name}")]

    def differs(name: str) -> Column:
        before, now = F.col(f"{name}_at_close"), F.col(f"{name}_now")
        return ~before.eqNullSafe(now) & (F.abs(before - now) >= tolerance)

    return (landings.groupBy("vin", "month").agg(*figures).where(differs("fills") | differs("litres") | differs("cost"))
            .select("vin", "month", *[f"{c}_{when}" for c in ("fills", "litres", "cost") for when in ("at_close", "now")]))


def model_monthly_efficiency(efficiency: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Measured km/L per (model, UTC month) against the model baseline."""
    snap = snapshot.where(F.col("model").isNotNull()).select(
        F.col("vin").alias("_s_vin"), "model", F.col("baseline_kmpl").alias("_s_base"))
    m = efficiency.where(F.col("km_per_litre").isNotNull()).join(
        snap, F.col("vin") == F.col("_s_vin"), "inner")
    return (m.groupBy("model", F.trunc(F.to_date("fueled_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("fills"),
                 (F.sum("distance_km") / F.sum("fuel_liters")).alias("avg_kmpl"),
                 F.count(F.when(F.col("is_flagged"), F.lit(1))).alias("flagged"),
                 F.first("_s_base", ignorenulls=True).alias("baseline_kmpl")))


def latest_reading(fills: DataFrame) -> DataFrame:
    """Per vin, the odometer and time of the latest fill with both (latest by
    fueled_at, then transaction_id)."""
    r = fills.where(F.col("fueled_at").isNotNull() & F.col("odometer_km").isNotNull())
    best = F.max_by(F.struct("odometer_km", "fueled_at"), F.struct("fueled_at", "transaction_id"))
    return (r.groupBy("vin").agg(best.alias("r"))
            .select("vin", F.col("r.odometer_km").alias("odometer_km"),
                    F.col("r.fueled_at").alias("last_fill_at")))
