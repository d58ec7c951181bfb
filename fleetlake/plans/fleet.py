"""Registry, fuel, maintenance and vehicle-state jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import fuel as fuel_ops
from fleetlake.operators.maintenance import daily_load, maintenance_calendar, service_intervals, unscheduled_vehicles
from fleetlake.operators.registry import orphan_vehicles, registry_history, registry_quality
from fleetlake.plans.common import fills, gps, snapshot
from fleetlake.plans.history import COVERED_DAYS_SQL, MERGED_HISTORY_SQL, assignment_cost_monthly, merged_history
from fleetlake.session import run_folder, use_utc
from fleetlake.sources.landing import land, read_landed
from fleetlake.sources.tables import read_table

YEAR = 2026
STATE_COLUMNS = ["vin", "driver_id", "daily_rate", "region", "start_timestamp", "odometer_km", "last_fill_at"]


def registry_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's latest registry row with model fuel type and baseline."""
    return snapshot(spark, root)


def registry_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of registry attributes across landed snapshots."""
    use_utc(spark)
    return registry_history(read_table(spark, root, "vehicle_registry"))


def registry_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows failing model, year or fuel-type checks."""
    use_utc(spark)
    return registry_quality(read_table(spark, root, "vehicle_registry"), read_table(spark, root, "vehicle_models"))


def orphan_vehicles_job(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle ids used by pings, assignments or fills but never registered."""
    use_utc(spark)
    return orphan_vehicles(read_table(spark, root, "vehicle_registry"), {
        "gps": gps(spark, root).select("vin"),
        "daily_assignments": read_table(spark, root, "daily_assignments").select("vin"),
        "assignment_changes": read_table(spark, root, "assignment_changes").select("vin"),
        "fuel_fills": read_table(spark, root, "fuel_fills").select("vin"),
    })


def fuel_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per fuel transaction (latest landing wins), written as a table."""
    table = run_folder(spark, "fuel_dedup")
    fills(spark, root).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table).select(*fuel_ops.FILL_COLUMNS)


def fuel_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Fuel transactions unfit for efficiency checks, written to a quarantine."""
    table = run_folder(spark, "fuel_quarantine")
    fuel_ops.fuel_quarantine(fills(spark, root)).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def efficiency(spark: SparkSession, root: str) -> DataFrame:
    return fuel_ops.fuel_efficiency(fills(spark, root), snapshot(spark, root))


def fuel_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """km per litre between fills, flagged when more than 12 % below baseline."""
    return efficiency(spark, root)


def fuel_efficiency_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Efficiency over each fill and the four measurable fills before it."""
    return fuel_ops.rolling_efficiency(efficiency(spark, root))


def fuel_cost_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Litres, spend and price per litre per vehicle and month."""
    return fuel_ops.monthly_cost(fills(spark, root))


def fuel_month_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fuel figures that changed after the month was closed."""
    use_utc(spark)
    return fuel_ops.restated_months(read_table(spark, root, "fuel_fills"))


def model_efficiency_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Measured efficiency per model and month against the model baseline."""
    return fuel_ops.model_monthly_efficiency(efficiency(spark, root), snapshot(spark, root))


def odometer_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Fills whose odometer fell or jumped more than 3000 km."""
    return fuel_ops.odometer_anomalies(fills(spark, root))


def calendar(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    use_utc(spark)
    return maintenance_calendar(read_table(spark, root, "maintenance_services"), year)


def maintenance_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    """The year's maintenance calendar, published dated 1 January."""
    day = dt.date(YEAR, 1, 1)
    landing = run_folder(spark, "landing")
    land(calendar(spark, root), landing, "maintenance_services", day)
    return read_landed(spark, landing, "maintenance_services", day).drop("dt")


def maintenance_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled services per day and type."""
    return daily_load(calendar(spark, root))


def maintenance_overdue(spark: SparkSession, root: str) -> DataFrame:
    """Registered vehicles with no service scheduled in the year."""
    return unscheduled_vehicles(snapshot(spark, root), calendar(spark, root))


def service_intervals_km(spark: SparkSession, root: str) -> DataFrame:
    """Odometer at each scheduled service and km since the one before."""
    return service_intervals(calendar(spark, root), fills(spark, root))


def vehicle_running_cost_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Assignment and fuel cost per vehicle and month, and per odometer km."""
    parts = [assignment_cost_monthly(spark, root).select("vin", "month", F.col("cost").alias("assignment_cost")),
             fuel_cost_monthly(spark, root).select("vin", "month", F.col("cost").alias("fuel_cost")),
             fuel_ops.monthly_distance(fills(spark, root))]
    # Each part gets tasks of its own; in one stage the smallest part would be left to a single task.
    parts = [part.repartition("vin", "month") for part in parts]
    every = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    total = (F.col("assignment_cost") + F.col("fuel_cost")) / F.col("distance_km")
    return (every.groupBy("vin", "month")
            .agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("assignment_cost", "fuel_cost", "distance_km")])
            .withColumn("cost_per_km", F.when(F.col("distance_km") > 0, total)))


def vehicle_state_of(spark: SparkSession, root: str) -> DataFrame:
    current = merged_history(spark, root).where(F.col("end_timestamp").isNull())
    reading = fuel_ops.latest_reading(fills(spark, root))
    return current.join(reading, "vin", "left").select(*STATE_COLUMNS)


def vehicle_state(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's current driver, rate, region, start and latest odometer."""
    return vehicle_state_of(spark, root)


def state_seed(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle state plus opening rows for registered vehicles without one,
    written to a new location."""
    state = vehicle_state_of(spark, root)
    registered = read_table(spark, root, "vehicle_registry").select("vin").distinct()
    reading = fuel_ops.latest_reading(fills(spark, root))
    openings = (registered.join(state.select("vin"), "vin", "left_anti").join(reading, "vin", "left")
                .select("vin", F.lit(None).cast("string").alias("driver_id"),
                        F.lit(None).cast("double").alias("daily_rate"), F.lit(None).cast("string").alias("region"),
                        F.lit(None).cast("timestamp").alias("start_timestamp"), "odometer_km", "last_fill_at",
                        F.lit(True).alias("seeded")))
    seeded = state.withColumn("seeded", F.lit(False)).unionByName(openings)
    target = run_folder(spark, "vehicle_state")
    seeded.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# DuckDB statements of what the jobs above return, over the tables as views.

SNAPSHOT_SQL = """
  snap AS (
    SELECT vin, model, mfg_year, fuel_type, dt FROM (
      SELECT *, row_number() OVER (PARTITION BY vin ORDER BY dt DESC, model ASC NULLS LAST,
                                   mfg_year ASC NULLS LAST, fuel_type ASC NULLS LAST) AS rn
      FROM vehicle_registry) WHERE rn = 1),
  snapshot AS (
    SELECT s.vin, s.model, s.mfg_year, coalesce(s.fuel_type, m.fuel_type) AS fuel_type,
           m.baseline_kmpl, s.dt AS snapshot_dt
    FROM snap s LEFT JOIN vehicle_models m ON s.model = m.model)
"""

REGISTRY_SNAPSHOT_SQL = "WITH" + SNAPSHOT_SQL + "SELECT * FROM snapshot"

REGISTRY_HISTORY_SQL = """
WITH per_day AS (
  SELECT vin, dt, model, mfg_year, fuel_type FROM (
    SELECT *, row_number() OVER (PARTITION BY vin, dt ORDER BY model ASC NULLS LAST, mfg_year ASC NULLS LAST,
                                 fuel_type ASC NULLS LAST) AS rn FROM vehicle_registry) WHERE rn = 1),
prev AS (
  SELECT *, lag(dt) OVER w AS pdt, lag(model) OVER w AS pm, lag(mfg_year) OVER w AS py, lag(fuel_type) OVER w AS pf
  FROM per_day WINDOW w AS (PARTITION BY vin ORDER BY dt)),
starts AS (
  SELECT * FROM prev WHERE pdt IS NULL OR pm IS DISTINCT FROM model OR py IS DISTINCT FROM mfg_year
                           OR pf IS DISTINCT FROM fuel_type)
SELECT vin, dt AS valid_from, lead(dt) OVER (PARTITION BY vin ORDER BY dt) AS valid_to, model, mfg_year, fuel_type,
       lead(dt) OVER (PARTITION BY vin ORDER BY dt) IS NULL AS is_current
FROM starts
"""

REGISTRY_QUALITY_SQL = """
WITH j AS (SELECT r.*, m.model AS mm, m.fuel_type AS mf FROM vehicle_registry r LEFT JOIN vehicle_models m ON r.model = m.model),
c AS (SELECT *, unnest([
  CASE WHEN mm IS NULL THEN 'unknown_model' END,
  CASE WHEN mfg_year IS NULL THEN 'null_year' END,
  CASE WHEN mfg_year < 1990 OR mfg_year > 2027 THEN 'year_out_of_range' END,
  CASE WHEN fuel_type IS NULL THEN 'null_fuel_type' END,
  CASE WHEN fuel_type IS NOT NULL AND mf IS NOT NULL AND fuel_type <> mf THEN 'fuel_mismatch' END]) AS "check" FROM j)
SELECT vin, dt, "check", model, mfg_year, fuel_type FROM c WHERE "check" IS NOT NULL
"""

DEDUP_SQL = """
  dedup AS (
    SELECT transaction_id, vin, fueled_at, fuel_liters, fuel_cost, odometer_km, dt FROM (
      SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY dt DESC, fuel_liters DESC NULLS LAST,
                                   odometer_km DESC NULLS LAST, fuel_cost DESC NULLS LAST,
                                   fueled_at DESC NULLS LAST, vin DESC) AS rn
      FROM fuel_fills) WHERE rn = 1)
"""

FUEL_DEDUP_SQL = "WITH" + DEDUP_SQL + "SELECT * FROM dedup"

EFFICIENCY_SQL = DEDUP_SQL + "," + SNAPSHOT_SQL + """,
  ordered AS (
    SELECT *, lag(odometer_km) OVER (PARTITION BY vin ORDER BY fueled_at, transaction_id) AS prev_odo
    FROM dedup WHERE fueled_at IS NOT NULL),
  dist AS (
    SELECT *, round(CAST(odometer_km AS DECIMAL(20, 6)) - CAST(prev_odo AS DECIMAL(20, 6)), 1) AS d FROM ordered),
  eff AS (
    SELECT o.transaction_id, o.vin, o.fueled_at, o.odometer_km, o.fuel_liters, CAST(o.d AS DOUBLE) AS distance_km,
           CASE WHEN o.d >= 0 AND o.fuel_liters > 0 THEN CAST(o.d AS DOUBLE) / o.fuel_liters END AS km_per_litre,
           s.baseline_kmpl,
           CASE WHEN o.d >= 0 AND o.fuel_liters > 0 AND s.baseline_kmpl IS NOT NULL
                THEN o.d < 0.88 * CAST(s.baseline_kmpl AS DECIMAL(8, 1)) * CAST(o.fuel_liters AS DECIMAL(12, 2)) END
             AS is_flagged
    FROM dist o LEFT JOIN snapshot s ON o.vin = s.vin)
"""

FUEL_EFFICIENCY_SQL = "WITH" + EFFICIENCY_SQL + "SELECT * FROM eff"

FUEL_EFFICIENCY_ROLLING_SQL = "WITH" + EFFICIENCY_SQL + """
SELECT transaction_id, vin, fueled_at, CAST(count(*) OVER w AS INT) AS fills_in_window,
       sum(distance_km) OVER w / sum(fuel_liters) OVER w AS rolling_kmpl
FROM eff WHERE km_per_litre IS NOT NULL
WINDOW w AS (PARTITION BY vin ORDER BY fueled_at, transaction_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

FUEL_COST_MONTHLY_SQL = "WITH" + DEDUP_SQL + """
SELECT vin, CAST(date_trunc('month', timezone('UTC', fueled_at)) AS DATE) AS month, count(*) AS fills,
       coalesce(sum(fuel_liters), 0) AS litres, coalesce(sum(fuel_cost), 0) AS cost,
       sum(CASE WHEN fuel_cost IS NOT NULL AND fuel_liters > 0 THEN fuel_cost END)
         / sum(CASE WHEN fuel_cost IS NOT NULL AND fuel_liters > 0 THEN fuel_liters END) AS cost_per_litre
FROM dedup WHERE fueled_at IS NOT NULL GROUP BY ALL
"""

FUEL_QUARANTINE_SQL = "WITH" + DEDUP_SQL + """,
  ordered AS (
    SELECT transaction_id, odometer_km < lag(odometer_km) OVER (PARTITION BY vin ORDER BY fueled_at, transaction_id) AS fell
    FROM dedup WHERE fueled_at IS NOT NULL AND odometer_km IS NOT NULL),
  c AS (
    SELECT d.transaction_id, d.vin, unnest([
      CASE WHEN fueled_at IS NULL THEN 'null_time' END,
      CASE WHEN fuel_liters IS NULL OR NOT fuel_liters > 0 THEN 'no_fuel' END,
      CASE WHEN odometer_km IS NULL THEN 'null_odometer' END,
      CASE WHEN fuel_cost IS NULL THEN 'null_cost' END,
      CASE WHEN o.fell THEN 'odometer_fell' END]) AS "check"
    FROM dedup d LEFT JOIN ordered o ON d.transaction_id = o.transaction_id)
SELECT * FROM c WHERE "check" IS NOT NULL
"""

ODOMETER_ANOMALIES_SQL = "WITH" + DEDUP_SQL + """,
  o AS (
    SELECT *, lag(odometer_km) OVER (PARTITION BY vin ORDER BY fueled_at, transaction_id) AS p
    FROM dedup WHERE fueled_at IS NOT NULL AND odometer_km IS NOT NULL),
  d AS (SELECT *, CAST(round(CAST(odometer_km AS DECIMAL(20, 6)) - CAST(p AS DECIMAL(20, 6)), 1) AS DOUBLE) AS delta_km FROM o)
SELECT transaction_id, vin, fueled_at, p AS previous_odometer_km, odometer_km, delta_km,
       CASE WHEN delta_km < 0 THEN 'fell' ELSE 'jump' END AS kind
FROM d WHERE delta_km < 0 OR delta_km > 3000
"""

MODEL_EFFICIENCY_MONTHLY_SQL = "WITH" + EFFICIENCY_SQL + """
SELECT s.model, CAST(date_trunc('month', timezone('UTC', e.fueled_at)) AS DATE) AS month, count(*) AS fills,
       sum(e.distance_km) / sum(e.fuel_liters) AS avg_kmpl, count(*) FILTER (WHERE e.is_flagged) AS flagged,
       any_value(s.baseline_kmpl) AS baseline_kmpl
FROM eff e JOIN snapshot s ON e.vin = s.vin
WHERE e.km_per_litre IS NOT NULL AND s.model IS NOT NULL GROUP BY ALL
"""

CALENDAR_SQL = r"""
  cal AS (
    SELECT vin, service_date, min(CASE WHEN t <> '' THEN t END) AS service_type FROM (
      SELECT vin, service_date, regexp_replace(service_type, '^\s+|\s+$', '', 'g') AS t FROM maintenance_services
      WHERE service_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31')
    GROUP BY vin, service_date)
"""

MAINTENANCE_CALENDAR_SQL = "WITH" + CALENDAR_SQL + "SELECT * FROM cal"

MAINTENANCE_DAILY_LOAD_SQL = "WITH" + CALENDAR_SQL + """
SELECT service_date, service_type, count(*) AS vehicles FROM cal GROUP BY ALL
"""

MAINTENANCE_OVERDUE_SQL = "WITH" + CALENDAR_SQL + "," + SNAPSHOT_SQL + """
SELECT vin, model, mfg_year FROM snapshot WHERE vin NOT IN (SELECT vin FROM cal)
"""

SERVICE_INTERVALS_SQL = "WITH" + CALENDAR_SQL + "," + DEDUP_SQL + """,
  read AS (
    SELECT vin, service_date, any_value(service_type) AS service_type,
           arg_max(odometer_km, (fueled_at, transaction_id)) FILTER (WHERE odometer_km IS NOT NULL) AS km,
           max(fueled_at) FILTER (WHERE odometer_km IS NOT NULL) AS read_at
    FROM cal LEFT JOIN (SELECT vin AS v, fueled_at, transaction_id, odometer_km FROM dedup) f
      ON vin = v AND fueled_at < CAST(service_date AS TIMESTAMPTZ) AND odometer_km IS NOT NULL
    GROUP BY vin, service_date)
SELECT vin, service_date, service_type, km AS odometer_km, read_at, lag(service_date) OVER w AS previous_service_date,
       round(CAST(km AS DECIMAL(20, 6)) - CAST(lag(km) OVER w AS DECIMAL(20, 6)), 1) AS km_since_previous
FROM read WINDOW w AS (PARTITION BY vin ORDER BY service_date)
"""

RUNNING_COST_SQL = COVERED_DAYS_SQL + "," + DEDUP_SQL + """,
  assigned AS (
    SELECT vin, CAST(date_trunc('month', d) AS DATE) AS month, coalesce(sum(daily_rate), 0) AS cost
    FROM covered GROUP BY ALL),
  steps AS (
    SELECT transaction_id AS id, round(CAST(odometer_km AS DECIMAL(20, 6)) - CAST(lag(odometer_km) OVER (
             PARTITION BY vin ORDER BY fueled_at, transaction_id) AS DECIMAL(20, 6)), 1) AS km
    FROM dedup WHERE fueled_at IS NOT NULL AND odometer_km IS NOT NULL),
  fuel AS (
    SELECT vin, CAST(date_trunc('month', timezone('UTC', fueled_at)) AS DATE) AS month,
           coalesce(sum(fuel_cost), 0) AS cost, coalesce(sum(km), 0) AS km
    FROM dedup LEFT JOIN steps ON transaction_id = id WHERE fueled_at IS NOT NULL GROUP BY ALL)
SELECT vin, month, coalesce(a.cost, 0) AS assignment_cost, coalesce(f.cost, 0) AS fuel_cost,
       coalesce(f.km, 0) AS distance_km,
       CASE WHEN f.km > 0 THEN (coalesce(a.cost, 0) + f.cost) / CAST(f.km AS DOUBLE) END AS cost_per_km
FROM assigned a FULL JOIN fuel f USING (vin, month)
"""

VEHICLE_STATE_SQL = "WITH" + DEDUP_SQL + "," + MERGED_HISTORY_SQL + """,
  reading AS (
    SELECT vin, arg_max(odometer_km, (fueled_at, transaction_id)) AS odometer_km, max(fueled_at) AS last_fill_at
    FROM dedup WHERE fueled_at IS NOT NULL AND odometer_km IS NOT NULL GROUP BY vin)
SELECT m.vin, m.driver_id, m.daily_rate, m.region, m.start_timestamp, r.odometer_km, r.last_fill_at
FROM merged m LEFT JOIN reading r ON m.vin = r.vin WHERE m.end_timestamp IS NULL
"""
