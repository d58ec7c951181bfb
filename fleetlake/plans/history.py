"""Assignment-history jobs: rebuild, merge, replay, audit and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.operators.history import (HISTORY_COLUMNS, MERGED_COLUMNS, apply_changes, as_of,
                                         asset_history, changes_as_rows, conflict_audit, emit_changes,
                                         differing_drivers, merge_versions, parse_assignments,
                                         quarantine_changes, with_version_at)
from fleetlake.plans.common import gps
from fleetlake.session import run_folder, use_utc
from fleetlake.sources.landing import land, read_landed
from fleetlake.sources.tables import overwrite_table, read_table

YEAR = 2026
EMIT_DATE = dt.date(2026, 6, 1)
AS_OF_INSTANT = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
PREVIEW_ROWS = 50


def assignments(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return parse_assignments(read_table(spark, root, "daily_assignments"))


def rebuilt_history(spark: SparkSession, root: str) -> DataFrame:
    return asset_history(assignments(spark, root))


def preview(df: DataFrame, order: list[Column], n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows in a stable order (a distributed top-k)."""
    return df.orderBy(*order).limit(n)


def asset_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the SCD2 assignment history and replace the history table.

    Shows a 50-row preview of what was written.
    """
    table = run_folder(spark, "asset_history")
    overwrite_table(rebuilt_history(spark, root), table)
    written = spark.read.parquet(table).select(*HISTORY_COLUMNS)
    preview(written, [F.col("vin").asc(), F.col("start_date").asc_nulls_first()]).show(PREVIEW_ROWS,
                                                                                       truncate=False)
    return written


def history_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 50 history rows by vin, then start date (null first)."""
    return preview(rebuilt_history(spark, root), [F.col("vin").asc(), F.col("start_date").asc_nulls_first()])


def assignment_conflict_audit(spark: SparkSession, root: str) -> DataFrame:
    """Daily assignment rows the rebuild discards, with the winner and reason."""
    return conflict_audit(assignments(spark, root))


def _covered_months(history: DataFrame, year: int) -> DataFrame:
    """Split each version's covered days within ``year`` by month.

    A version covers [start_date, end_date), or up to the year's last day when
    open. Rows: vin, driver_id, daily_rate, month, days (at most 12 per
    version, so the expansion is bounded).
    """
    first, after = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    lo = F.greatest(F.col("start_date"), F.lit(first))
    hi = F.least(F.coalesce(F.col("end_date"), F.lit(after)), F.lit(after))
    v = history.where(F.col("start_date").isNotNull()).select("vin", "driver_id", "daily_rate",
                                                              lo.alias("_lo"), hi.alias("_hi"))
    v = v.where(F.col("_lo") < F.col("_hi"))
    months = F.sequence(F.trunc("_lo", "month"), F.trunc(F.date_sub("_hi", 1), "month"), F.expr("interval 1 month"))
    m = v.select("*", F.explode(months).alias("month"))
    days = F.datediff(F.least(F.col("_hi"), F.add_months("month", 1)), F.greatest(F.col("_lo"), F.col("month")))
    return m.select("vin", "driver_id", "daily_rate", "month", days.alias("days"))


def assignment_cost_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Assigned days, cost and unpriced days per vin and month of the year."""
    m = _covered_months(rebuilt_history(spark, root), YEAR)
    priced = F.col("daily_rate").isNotNull()
    return (m.groupBy("vin", "month")
            .agg(F.sum("days").cast("int").alias("assigned_days"),
                 F.coalesce(F.sum(F.when(priced, F.col("days") * F.col("daily_rate"))), F.lit(0.0)).alias("cost"),
                 F.coalesce(F.sum(F.when(~priced, F.col("days"))), F.lit(0)).cast("int").alias("unpriced_days")))


def driver_assigned_days(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle-days, distinct vehicles and earnings per driver and month."""
    m = _covered_months(rebuilt_history(spark, root), YEAR).where(F.col("driver_id").isNotNull())
    return (m.groupBy("driver_id", "month")
            .agg(F.sum("days").cast("int").alias("vehicle_days"), F.count_distinct("vin").alias("vehicles"),
                 F.sum(F.col("days") * F.col("daily_rate")).alias("earnings")))


# ------------------------------------------------------------- change feed

def change_rows(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "assignment_changes")


def merged_history(spark: SparkSession, root: str) -> DataFrame:
    """The whole change feed applied to an empty history."""
    return merge_versions(changes_as_rows(change_rows(spark, root)))


def driver_handover_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods without an assigned driver between two versions of a vehicle's history."""
    use_utc(spark)
    in_time = Window.partitionBy("vin").orderBy("start_timestamp")
    following = F.lead(F.struct("start_timestamp", "driver_id")).over(in_time)
    versions = merged_history(spark, root).where("driver_id is not null").withColumn("following", following)
    gap_end = F.col("following.start_timestamp")
    days = (F.unix_micros(gap_end) - F.unix_micros("end_timestamp")) / F.lit(86_400_000_000.0)
    return versions.where(gap_end > F.col("end_timestamp")).select(
        "vin", F.col("end_timestamp").alias("gap_start"), gap_end.alias("gap_end"), days.alias("gap_days"),
        F.col("driver_id").alias("previous_driver_id"), F.col("following.driver_id").alias("next_driver_id"))


def unassigned_driving_daily(spark: SparkSession, root: str) -> DataFrame:
    """Days on which someone other than the assigned driver drove a vehicle."""
    pings = gps(spark, root).where("vin is not null and driver_id is not null and event_timestamp is not null").select(
        "vin", "driver_id", "event_timestamp").distinct()
    driven = with_version_at(merged_history(spark, root), pings, "event_timestamp").withColumn(
        "assigned_driver_id", F.col("version.driver_id"))
    return (driven.where(~F.equal_null("driver_id", "assigned_driver_id"))
            .groupBy("vin", F.to_date("event_timestamp").alias("event_date"), "driver_id", "assigned_driver_id")
            .agg(F.count(F.lit(1)).alias("pings"), F.min("event_timestamp").alias("first_at"),
                 F.max("event_timestamp").alias("last_at")))


def assignment_feeds_compare(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which the daily assignments and the change feed disagree on a vehicle's driver."""
    daily = rebuilt_history(spark, root).select(
        "vin", "driver_id", F.col("start_date").cast("timestamp").alias("starts_at"),
        F.col("end_date").cast("timestamp").alias("ends_at"))
    feed = merged_history(spark, root).select(
        "vin", "driver_id", F.col("start_timestamp").alias("starts_at"), F.col("end_timestamp").alias("ends_at"))
    return differing_drivers(daily, feed)


def history_merge(spark: SparkSession, root: str) -> DataFrame:
    """Apply the change feed to the history table (vehicles in the feed only)
    and write the result to a new location, never over the table it read."""
    feed = changes_as_rows(change_rows(spark, root))
    empty = spark.createDataFrame([], ", ".join([
        "vin string", "driver_id string", "start_timestamp timestamp", "end_timestamp timestamp",
        "daily_rate double", "region string", "status string"]))
    target = run_folder(spark, "history_merged")
    apply_changes(empty, feed).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*MERGED_COLUMNS)


REPLAY_DATES_PER_JOB = 32
STEP_VERSIONS = ("step int, vin string, driver_id string, start_timestamp timestamp, daily_rate double, "
                 "region string, end_timestamp timestamp")


def replay_history(spark: SparkSession, changes: DataFrame, folder: str,
                   dates_per_job: int = REPLAY_DATES_PER_JOB) -> DataFrame:
    """Apply every landing date of ``changes`` that ``folder`` has not seen yet.

    Each date is one step, numbered in the order of application: ascending for
    the dates of one run, while a date that lands late becomes a later step.
    A null date comes first. ``changes`` needs to hold the new dates only, as
    the folder keeps what earlier steps brought:

    * ``versions``: the versions each step restated, with their greatest end,
      before conflicts are settled and ends are cut. A late row can therefore
      still give another version back its own end or its place.
    * ``history``: after each step, the whole history of the vehicles in it.
    * ``applied``: the finished steps and their dates.

    Up to ``dates_per_job`` steps share one Spark job. A run that stops within
    a job starts again with that job's first step and replaces its files.

    Returns the history after the last step.
    """
    spark.createDataFrame([], "step int, dt date").write.mode("ignore").parquet(f"{folder}/applied")
    applied = {r.dt for r in spark.read.parquet(f"{folder}/applied").collect()}
    landed = changes.select("dt").distinct().orderBy(F.asc_nulls_first("dt")).collect()
    steps = list(enumerate((r.dt for r in landed if r.dt not in applied), start=len(applied)))
    for i in range(0, len(steps), dates_per_job):
        _apply_steps(spark, changes, folder, steps[i:i + dates_per_job])
    if not applied and not steps:
        return merge_versions(changes_as_rows(changes.limit(0)))
    last = (_step_versions(spark, folder).groupBy(F.col("vin").alias("_vin"))
            .agg(F.max("step").alias("_step")))
    history = spark.read.parquet(f"{folder}/history")
    return (history.join(last, F.col("vin").eqNullSafe(F.col("_vin")) & (F.col("step") == F.col("_step")))
            .select(*MERGED_COLUMNS))


def _step_versions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(STEP_VERSIONS).parquet(f"{folder}/versions")


def rows_landed(changes: DataFrame, steps: list[tuple[int, dt.date | None]]) -> DataFrame:
    """The changes that landed on the dates of ``steps``, each with its ``step``; other dates are not read."""
    numbered = changes.sparkSession.createDataFrame(steps, "step int, landed date")
    # The scan can skip dates by a plain filter, but not by the join, in which nulls are equal.
    dates = [landed for _, landed in steps if landed is not None]
    wanted = F.col("dt").isin(dates)
    if len(dates) < len(steps):
        wanted = wanted | F.col("dt").isNull()
    return changes.where(wanted).join(numbered, F.col("dt").eqNullSafe(F.col("landed")))


def _apply_steps(spark: SparkSession, changes: DataFrame, folder: str, steps: list[tuple[int, dt.date]]) -> None:
    """Merge the landing dates of consecutive ``steps`` into what ``folder`` keeps."""
    first = steps[0][0]
    rows = rows_landed(changes, steps)
    (rows.select("step", *changes_as_rows(changes).columns)
     .withColumn("start_timestamp", F.timestamp_seconds("start_timestamp"))
     .withColumn("end_timestamp", F.timestamp_seconds("end_timestamp"))
     .groupBy("step", "vin", "driver_id", "start_timestamp", "daily_rate", "region")
     .agg(F.max("end_timestamp").alias("end_timestamp"))
     .write.mode("overwrite").parquet(f"{folder}/versions/job={first}"))
    versions = _step_versions(spark, folder)
    touched = (versions.where(F.col("step") >= first)
               .select(F.col("vin").alias("_vin"), F.col("step").alias("as_of")).distinct())
    known = versions.join(touched, F.col("vin").eqNullSafe(F.col("_vin")) & (F.col("step") <= F.col("as_of")))
    (merge_versions(known, scope=["as_of"]).withColumnRenamed("as_of", "step")
     .write.mode("overwrite").parquet(f"{folder}/history/job={first}"))
    spark.createDataFrame(steps, "step int, dt date").coalesce(1).write.mode("append").parquet(f"{folder}/applied")


def history_replay_daily(spark: SparkSession, root: str) -> DataFrame:
    """The change-feed history built incrementally, one landing date at a time."""
    return replay_history(spark, change_rows(spark, root), run_folder(spark, "history_replay"))


def change_feed_emit(spark: SparkSession, root: str) -> DataFrame:
    """The run date's change feed, landed under that date (replacing only it)."""
    feed = emit_changes(merged_history(spark, root), EMIT_DATE)
    landing = run_folder(spark, "landing")
    land(feed, landing, "assignment_changes", EMIT_DATE)
    return read_landed(spark, landing, "assignment_changes", EMIT_DATE).drop("dt")


def history_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Who drove each vehicle, at what rate and where, at the given instant."""
    return as_of(merged_history(spark, root), AS_OF_INSTANT)


def change_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Set aside failing change rows in a quarantine table and merge the clean
    rows into a history table beside it."""
    failures, clean = quarantine_changes(change_rows(spark, root))
    folder = run_folder(spark, "change_feed_checked")
    failures.write.mode("overwrite").parquet(f"{folder}/quarantine")
    merge_versions(changes_as_rows(clean)).write.mode("overwrite").parquet(f"{folder}/history")
    return spark.read.parquet(f"{folder}/quarantine")


def region_rate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Version counts and rate statistics per region and UTC start month."""
    h = merged_history(spark, root)
    return (h.groupBy("region", F.trunc(F.to_date("start_timestamp"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("versions"), F.count("daily_rate").alias("priced"),
                 F.avg("daily_rate").alias("avg_rate"), F.min("daily_rate").alias("min_rate"),
                 F.max("daily_rate").alias("max_rate")))


def _month(c: str | Column) -> Column:
    return F.trunc(F.to_date(c), "month")


def driver_concurrent_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of overlapping versions of one driver on different vehicles.

    Each version is probed at its start against the versions active in the
    same month of that driver (an equi-join on driver and month, never a
    per-driver cross product); an active version spans at most the months up
    to the latest start in the history.
    """
    h = merged_history(spark, root).where(F.col("driver_id").isNotNull()).select(
        "driver_id", "vin", "start_timestamp", "end_timestamp")
    last_start = h.agg(F.max("start_timestamp")).first()[0]
    active = (h.withColumn("_last", F.lit(last_start))
              .select("driver_id", F.col("vin").alias("u_vin"), F.col("start_timestamp").alias("u_start"),
                      F.col("end_timestamp").alias("u_end"),
                      F.explode(F.sequence(_month("start_timestamp"),
                                           _month(F.least(F.coalesce("end_timestamp", "_last"), F.col("_last"))),
                                           F.expr("interval 1 month"))).alias("month")))
    probes = h.select(F.col("driver_id").alias("v_driver"), F.col("vin").alias("v_vin"),
                      F.col("start_timestamp").alias("v_start"), F.col("end_timestamp").alias("v_end"),
                      _month("start_timestamp").alias("v_month"))
    pairs = active.join(probes, (F.col("driver_id") == F.col("v_driver")) & (F.col("month") == F.col("v_month")))
    pairs = pairs.where((F.col("u_vin") != F.col("v_vin"))
                        & ((F.col("u_start") < F.col("v_start"))
                           | ((F.col("u_start") == F.col("v_start")) & (F.col("u_vin") < F.col("v_vin"))))
                        & (F.col("u_end").isNull() | (F.col("v_start") < F.col("u_end"))))
    a_is_u = F.col("u_vin") < F.col("v_vin")
    return pairs.select(
        "driver_id",
        F.when(a_is_u, F.col("u_vin")).otherwise(F.col("v_vin")).alias("vin_a"),
        F.when(a_is_u, F.col("u_start")).otherwise(F.col("v_start")).alias("start_a"),
        F.when(a_is_u, F.col("v_vin")).otherwise(F.col("u_vin")).alias("vin_b"),
        F.when(a_is_u, F.col("v_start")).otherwise(F.col("u_start")).alias("start_b"),
        F.greatest("u_start", "v_start").alias("overlap_start"),
        F.least("u_end", "v_end").alias("overlap_end"))


# DuckDB statements of what the jobs above return, over the tables as views.

PARSED_ASSIGNMENTS_SQL = r"""
  parsed AS (
    SELECT vin, driver_id, daily_rate,
           CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_cast(printf('%s-%02d-%02d', split_part(s, '-', 1), CAST(split_part(s, '-', 2) AS INT),
                                     CAST(split_part(s, '-', 3) AS INT)) AS DATE) END AS assignment_date
    FROM (SELECT *, regexp_replace(assignment_date, '^\s+|\s+$', '', 'g') AS s FROM daily_assignments)),
  ranked AS (
    SELECT *, row_number() OVER (PARTITION BY vin, assignment_date
                                 ORDER BY daily_rate DESC NULLS LAST, driver_id ASC NULLS LAST) AS rn
    FROM parsed),
  hist AS (
    SELECT vin, driver_id, daily_rate, assignment_date AS start_date,
           lead(assignment_date) OVER (PARTITION BY vin ORDER BY assignment_date ASC NULLS FIRST) AS end_date
    FROM ranked WHERE rn = 1)
"""

ASSET_HISTORY_SQL = "WITH" + PARSED_ASSIGNMENTS_SQL + """
SELECT vin, driver_id, daily_rate, start_date, end_date,
       CASE WHEN end_date IS NULL THEN 'IN-TRANSIT' ELSE 'ARCHIVED' END AS status
FROM hist
"""

HISTORY_PREVIEW_SQL = ASSET_HISTORY_SQL + "ORDER BY vin, start_date ASC NULLS FIRST LIMIT 50"

CONFLICT_AUDIT_SQL = "WITH" + PARSED_ASSIGNMENTS_SQL + """,
  winner AS (SELECT vin, assignment_date, driver_id AS wd, daily_rate AS wr FROM ranked WHERE rn = 1),
  joined AS (
    SELECT p.vin, p.assignment_date, p.driver_id, p.daily_rate, w.wd, w.wr,
           (p.driver_id IS NOT DISTINCT FROM w.wd AND p.daily_rate IS NOT DISTINCT FROM w.wr) AS same
    FROM parsed p JOIN winner w
      ON p.vin IS NOT DISTINCT FROM w.vin AND p.assignment_date IS NOT DISTINCT FROM w.assignment_date),
  numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vin, assignment_date, same ORDER BY driver_id) AS k FROM joined)
SELECT vin, assignment_date, driver_id, daily_rate, wd AS winning_driver_id, wr AS winning_rate,
       CASE WHEN same THEN 'duplicate' WHEN daily_rate IS NULL THEN 'null_rate'
            WHEN daily_rate = wr THEN 'tie' ELSE 'lower_rate' END AS reason
FROM numbered WHERE NOT same OR k > 1
"""

COVERED_DAYS_SQL = "WITH" + PARSED_ASSIGNMENTS_SQL + """,
  days AS (
    SELECT vin, driver_id, daily_rate, CAST(d AS DATE) AS d
    FROM hist, generate_series(CAST(start_date AS TIMESTAMP),
                               CAST(coalesce(end_date - 1, DATE '2026-12-31') AS TIMESTAMP),
                               INTERVAL 1 DAY) AS g(d)
    WHERE start_date IS NOT NULL),
  covered AS (SELECT * FROM days WHERE d BETWEEN DATE '2026-01-01' AND DATE '2026-12-31')
"""

ASSIGNMENT_COST_MONTHLY_SQL = COVERED_DAYS_SQL + """
SELECT vin, CAST(date_trunc('month', d) AS DATE) AS month, CAST(count(*) AS INT) AS assigned_days,
       coalesce(sum(daily_rate), 0) AS cost, CAST(count(*) - count(daily_rate) AS INT) AS unpriced_days
FROM covered GROUP BY ALL
"""

DRIVER_ASSIGNED_DAYS_SQL = COVERED_DAYS_SQL + """
SELECT driver_id, CAST(date_trunc('month', d) AS DATE) AS month, CAST(count(*) AS INT) AS vehicle_days,
       count(DISTINCT vin) AS vehicles, sum(daily_rate) AS earnings
FROM covered WHERE driver_id IS NOT NULL GROUP BY ALL
"""

MERGED_HISTORY_SQL = """
  rows_ AS (
    SELECT vin, driver_id, to_timestamp(start_timestamp) AS s, to_timestamp(end_timestamp) AS e, daily_rate, region
    FROM assignment_changes),
  versions AS (
    SELECT vin, driver_id, s, max(e) AS e, daily_rate, region FROM rows_ GROUP BY vin, driver_id, s, daily_rate, region),
  kept AS (
    SELECT *, row_number() OVER (PARTITION BY vin, s ORDER BY daily_rate DESC NULLS LAST,
                                 driver_id ASC NULLS LAST, region ASC NULLS LAST) AS rn
    FROM versions WHERE e IS NULL OR e > s),
  nexts AS (SELECT *, lead(s) OVER (PARTITION BY vin ORDER BY s) AS ns FROM kept WHERE rn = 1),
  merged AS (
    SELECT vin, driver_id, s AS start_timestamp,
           CASE WHEN e IS NULL THEN ns WHEN ns IS NULL THEN e ELSE least(e, ns) END AS end_timestamp,
           daily_rate, region
    FROM nexts)
"""

HISTORY_MERGE_SQL = "WITH" + MERGED_HISTORY_SQL + """
SELECT *, CASE WHEN end_timestamp IS NULL THEN 'IN-TRANSIT' ELSE 'ARCHIVED' END AS status FROM merged
"""

HISTORY_AS_OF_SQL = "WITH" + MERGED_HISTORY_SQL + """
SELECT vin, driver_id, daily_rate, region, start_timestamp FROM merged
WHERE start_timestamp <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
  AND (end_timestamp IS NULL OR TIMESTAMPTZ '2026-07-01 00:00:00+00' < end_timestamp)
"""

CHANGE_FEED_EMIT_SQL = "WITH" + MERGED_HISTORY_SQL + """
SELECT 'close' AS kind, vin, driver_id, epoch(start_timestamp)::BIGINT AS start_timestamp,
       epoch(end_timestamp)::BIGINT AS end_timestamp, daily_rate, region
FROM merged WHERE end_timestamp >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND end_timestamp < TIMESTAMPTZ '2026-06-02 00:00:00+00'
UNION ALL
SELECT 'open', vin, driver_id, epoch(start_timestamp)::BIGINT, NULL, daily_rate, region
FROM merged WHERE start_timestamp >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND start_timestamp < TIMESTAMPTZ '2026-06-02 00:00:00+00'
"""

FEEDS_COMPARE_SQL = "WITH" + PARSED_ASSIGNMENTS_SQL + "," + MERGED_HISTORY_SQL + """,
  daily AS (
    SELECT vin, driver_id, CAST(start_date AS TIMESTAMPTZ) AS s, CAST(end_date AS TIMESTAMPTZ) AS e
    FROM hist WHERE start_date IS NOT NULL)
SELECT d.vin, greatest(s, start_timestamp) AS overlap_start, least(e, end_timestamp) AS overlap_end,
       d.driver_id AS daily_driver_id, m.driver_id AS feed_driver_id
FROM daily d JOIN merged m ON d.vin = m.vin
WHERE (e IS NULL OR start_timestamp < e) AND (end_timestamp IS NULL OR s < end_timestamp)
  AND d.driver_id IS DISTINCT FROM m.driver_id
"""

REGION_RATE_SUMMARY_SQL = "WITH" + MERGED_HISTORY_SQL + """
SELECT region, CAST(date_trunc('month', timezone('UTC', start_timestamp)) AS DATE) AS month, count(*) AS versions,
       count(daily_rate) AS priced, avg(daily_rate) AS avg_rate, min(daily_rate) AS min_rate, max(daily_rate) AS max_rate
FROM merged GROUP BY ALL
"""

DRIVER_CONCURRENT_VEHICLES_SQL = "WITH" + MERGED_HISTORY_SQL + """
SELECT a.driver_id, a.vin AS vin_a, a.start_timestamp AS start_a, b.vin AS vin_b, b.start_timestamp AS start_b,
       greatest(a.start_timestamp, b.start_timestamp) AS overlap_start,
       CASE WHEN a.end_timestamp IS NULL THEN b.end_timestamp WHEN b.end_timestamp IS NULL THEN a.end_timestamp
            ELSE least(a.end_timestamp, b.end_timestamp) END AS overlap_end
FROM merged a JOIN merged b ON a.driver_id = b.driver_id AND a.vin < b.vin
WHERE (b.end_timestamp IS NULL OR a.start_timestamp < b.end_timestamp)
  AND (a.end_timestamp IS NULL OR b.start_timestamp < a.end_timestamp)
"""

CHANGE_FEED_QUARANTINE_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY vin, driver_id, start_timestamp, end_timestamp, daily_rate, region, dt) AS k
  FROM assignment_changes),
checks AS (
  SELECT *, unnest([
    CASE WHEN driver_id IS NULL THEN 'null_driver' END,
    CASE WHEN daily_rate IS NULL THEN 'null_rate' END,
    CASE WHEN region IS NULL THEN 'null_region' END,
    CASE WHEN end_timestamp IS NOT NULL AND end_timestamp <= start_timestamp THEN 'end_not_after_start' END,
    CASE WHEN k > 1 THEN 'repeated' END,
    CASE WHEN dt > CAST(timezone('UTC', to_timestamp(coalesce(end_timestamp, start_timestamp))) AS DATE) THEN 'late' END]) AS "check"
  FROM n)
SELECT vin, driver_id, start_timestamp, end_timestamp, dt, "check" FROM checks WHERE "check" IS NOT NULL
"""
