"""Versioned (type-2) vehicle-to-driver assignment history.

Two inputs feed it. Daily assignments (vin, driver, rate, day) are rebuilt in
full: per (vin, day) the highest rate wins and each kept row is a version that
ends where the vehicle's next version starts. The landed change feed (close
and open rows in epoch seconds) is merged: a close row overrides its open
copy, zero-length versions vanish, the highest rate wins per (vin, start) and
each version is cut at the next kept start.

Top-1 per group is an aggregation of an ordered struct (``min``), which Spark
pre-aggregates map-side. What is left per vehicle is at most one version per
start, which assignment days bound, so plain per-vehicle windows order them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.parsing import parse_day
from fleetlake.operators.sequence import with_carried
from fleetlake.session import materialize

IN_TRANSIT = "IN-TRANSIT"
ARCHIVED = "ARCHIVED"

HISTORY_COLUMNS = ["vin", "driver_id", "daily_rate", "start_date", "end_date", "status"]
MERGED_COLUMNS = ["vin", "driver_id", "start_timestamp", "end_timestamp", "daily_rate", "region",
                  "status"]


def with_status(versions: DataFrame, end: str) -> DataFrame:
    """IN-TRANSIT for an open version (null end), ARCHIVED otherwise."""
    return versions.withColumn(
        "status", F.when(F.col(end).isNull(), F.lit(IN_TRANSIT)).otherwise(F.lit(ARCHIVED)))


def parse_assignments(raw: DataFrame) -> DataFrame:
    """vin, driver_id, daily_rate, assignment_date (text) -> a real date or null."""
    return raw.select("vin", "driver_id", F.col("daily_rate").cast("double").alias("daily_rate"),
                      parse_day(F.col("assignment_date").cast("string")).alias("assignment_date"))


def _rank_key(*parts: tuple[Column, str]) -> Column:
    """Struct whose ascending order ranks rows: each part is (column, how),
    how in 'desc_nulls_last' (numbers) or 'asc_nulls_last'."""
    fields = []
    for i, (col, how) in enumerate(parts):
        fields.append(col.isNull().alias(f"n{i}"))
        fields.append((-col if how == "desc_nulls_last" else col).alias(f"v{i}"))
    return F.struct(*fields)


def _winner_key() -> Column:
    return _rank_key((F.col("daily_rate"), "desc_nulls_last"), (F.col("driver_id"), "asc_nulls_last"))


def resolve_conflicts(assignments: DataFrame) -> DataFrame:
    """One row per (vin, assignment_date): highest rate, nulls last, then the
    smallest driver_id, nulls last. A null date is a group of its own."""
    best = F.min(F.struct(_winner_key().alias("k"), F.col("driver_id").alias("driver_id"),
                          F.col("daily_rate").alias("daily_rate")))
    return (assignments.groupBy("vin", "assignment_date").agg(best.alias("w"))
            .select("vin", F.col("w.driver_id").alias("driver_id"),
                    F.col("w.daily_rate").alias("daily_rate"), "assignment_date"))


def _next(start: str, *scope: str) -> Column:
    """The vehicle's next start; a null start sorts first."""
    return F.lead(start).over(Window.partitionBy(*scope, "vin").orderBy(F.asc_nulls_first(start)))


def asset_history(assignments: DataFrame) -> DataFrame:
    """Daily assignments (date already parsed) -> the SCD2 history.

    end_date is the vehicle's next start_date (no day subtracted), null for
    the last version; a null start sorts first. Consecutive identical
    assignments stay separate versions.
    """
    kept = resolve_conflicts(assignments).withColumnRenamed("assignment_date", "start_date")
    return with_status(kept.withColumn("end_date", _next("start_date")), "end_date").select(*HISTORY_COLUMNS)


def conflict_audit(assignments: DataFrame) -> DataFrame:
    """Rows the rebuild discards, with the winner and the reason each lost.

    Every row of a (vin, date) group but one copy of the winner is listed;
    reason is duplicate, null_rate, tie or lower_rate, in that order.
    """
    winners = resolve_conflicts(assignments).select(
        F.col("vin").alias("_w_vin"), F.col("assignment_date").alias("_w_date"),
        F.col("driver_id").alias("winning_driver_id"), F.col("daily_rate").alias("winning_rate"))
    numbered = assignments.join(
        winners, F.col("vin").eqNullSafe(F.col("_w_vin"))
        & F.col("assignment_date").eqNullSafe(F.col("_w_date")), "inner") \
        .select("vin", "assignment_date", "driver_id", "daily_rate", "winning_driver_id", "winning_rate")
    is_winner_copy = (F.col("driver_id").eqNullSafe(F.col("winning_driver_id"))
                      & F.col("daily_rate").eqNullSafe(F.col("winning_rate")))
    # Exactly one copy of the winning row survives; the others are duplicates.
    copies = (numbered.where(is_winner_copy)
              .groupBy("vin", "assignment_date", "driver_id", "daily_rate", "winning_driver_id",
                       "winning_rate").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1)
              .select("vin", "assignment_date", "driver_id", "daily_rate", "winning_driver_id",
                      "winning_rate", F.explode(F.sequence(F.lit(2), F.col("n").cast("int"))).alias("_i"))
              .drop("_i").withColumn("reason", F.lit("duplicate")))
    losers = (numbered.where(~is_winner_copy)
              .withColumn("reason", F.when(F.col("daily_rate").isNull(), F.lit("null_rate"))
                          .when(F.col("daily_rate") == F.col("winning_rate"), F.lit("tie"))
                          .otherwise(F.lit("lower_rate"))))
    cols = ["vin", "assignment_date", "driver_id", "daily_rate", "winning_driver_id", "winning_rate",
            "reason"]
    return losers.select(*cols).unionByName(copies.select(*cols))


# ---------------------------------------------------------------- change feed

def changes_as_rows(changes: DataFrame) -> DataFrame:
    """Landed change rows with epoch seconds turned into UTC timestamps."""
    return changes.select(
        "vin", "driver_id",
        F.timestamp_seconds(F.col("start_timestamp")).alias("start_timestamp"),
        F.timestamp_seconds(F.col("end_timestamp")).alias("end_timestamp"),
        "daily_rate", "region")


def merge_versions(rows: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """History rows and change rows (timestamps) -> merged history.

    A version is (vin, driver_id, start, rate, region), nulls matching nulls;
    its end is the greatest non-null end among its rows. Versions ending at or
    before their start vanish; per (vin, start) the highest rate wins (nulls
    last), then the smallest driver_id, then the smallest region (nulls last);
    each end is cut at the next kept start.

    ``scope`` columns split the rows into independent histories merged side
    by side (for example one per as-of date).
    """
    scope = list(scope or [])
    versions = (rows.groupBy(*scope, "vin", "driver_id", "start_timestamp", "daily_rate", "region")
                .agg(F.max("end_timestamp").alias("end_timestamp"))
                .where(F.col("end_timestamp").isNull()
                       | (F.col("end_timestamp") > F.col("start_timestamp"))))
    key = _rank_key((F.col("daily_rate"), "desc_nulls_last"), (F.col("driver_id"), "asc_nulls_last"),
                    (F.col("region"), "asc_nulls_last"))
    best = F.min(F.struct(key.alias("k"), *[F.col(c).alias(c) for c in
                                            ["driver_id", "daily_rate", "region", "end_timestamp"]]))
    kept = (versions.groupBy(*scope, "vin", "start_timestamp").agg(best.alias("w"))
            .select(*scope, "vin", "start_timestamp", "w.driver_id", "w.daily_rate", "w.region",
                    "w.end_timestamp"))
    cut = kept.withColumn("end_timestamp", F.least("end_timestamp", _next("start_timestamp", *scope)))
    return with_status(cut, "end_timestamp").select(*scope, *MERGED_COLUMNS)


def apply_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge change rows (timestamps) into an existing merged history.

    Only vehicles present in the feed are recomputed; the others pass through
    untouched.
    """
    feed_vins = changes.select("vin").distinct()
    untouched = history.join(feed_vins, "vin", "left_anti")
    touched = history.join(feed_vins, "vin", "left_semi").select(
        "vin", "driver_id", "start_timestamp", "end_timestamp", "daily_rate", "region")
    merged = merge_versions(touched.unionByName(changes.select(
        "vin", "driver_id", "start_timestamp", "end_timestamp", "daily_rate", "region")))
    return untouched.select(*MERGED_COLUMNS).unionByName(merged)


def emit_changes(history: DataFrame, run_date: dt.date) -> DataFrame:
    """One day's change feed from a merged history.

    A 'close' row restates each version ending on the run date; an 'open'
    row (null end) announces each version starting on it. Times are epoch
    seconds.
    """
    day_start = F.lit(dt.datetime.combine(run_date, dt.time()).replace(tzinfo=dt.timezone.utc))
    day_end = F.lit(dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time())
                    .replace(tzinfo=dt.timezone.utc))

    def on_day(c: str) -> Column:
        return (F.col(c) >= day_start) & (F.col(c) < day_end)

    cols = ["vin", "driver_id", "start_timestamp", "end_timestamp", "daily_rate", "region"]
    closes = history.where(on_day("end_timestamp")).select(
        F.lit("close").alias("kind"), *[F.col(c) for c in cols])
    opens = history.where(on_day("start_timestamp")).select(
        F.lit("open").alias("kind"), *[F.col(c) for c in cols if c != "end_timestamp"],
        F.lit(None).cast("timestamp").alias("end_timestamp"))
    return (closes.unionByName(opens)
            .select("kind", "vin", "driver_id",
                    F.unix_seconds("start_timestamp").alias("start_timestamp"),
                    F.unix_seconds("end_timestamp").alias("end_timestamp"),
                    "daily_rate", "region"))


def as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The version of each vehicle in force at ``instant``."""
    at = F.lit(instant)
    return (history.where((F.col("start_timestamp") <= at)
                          & (F.col("end_timestamp").isNull() | (at < F.col("end_timestamp"))))
            .select("vin", "driver_id", "daily_rate", "region", "start_timestamp"))


def quarantine_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate landed change rows.

    Returns (failures, clean): one failure row per (row, failed check) among
    null_driver, null_rate, null_region, end_not_after_start, repeated (every
    copy of a row but one) and late (landed after the UTC date of its change
    time: the end for a close row, the start otherwise); ``clean`` holds the
    rows with no failure.
    """
    cols = changes.columns
    counted = changes.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    change_time = F.coalesce(F.col("end_timestamp"), F.col("start_timestamp"))
    checks = F.array(
        F.when(F.col("driver_id").isNull(), F.lit("null_driver")),
        F.when(F.col("daily_rate").isNull(), F.lit("null_rate")),
        F.when(F.col("region").isNull(), F.lit("null_region")),
        F.when(F.col("end_timestamp").isNotNull() & (F.col("end_timestamp") <= F.col("start_timestamp")),
               F.lit("end_not_after_start")),
        F.when(F.col("dt") > F.to_date(F.timestamp_seconds(change_time)), F.lit("late")))
    per_row = counted.withColumn("_failed", F.filter(checks, lambda c: c.isNotNull()))
    # Checks on the row's own values fail for every copy; 'repeated' fails for all copies but one.
    own = (per_row.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_i"),
                          "_failed")
           .select(*cols, F.explode("_failed").alias("check")))
    repeated = (per_row.where(F.col("_copies") > 1)
                .select(*cols, F.explode(F.sequence(F.lit(2), F.col("_copies").cast("int"))).alias("_i"))
                .select(*cols, F.lit("repeated").alias("check")))
    failures = own.unionByName(repeated).select(
        "vin", "driver_id", "start_timestamp", "end_timestamp", "dt", "check")
    clean = per_row.where(F.size("_failed") == 0).select(*cols)
    return failures, clean


def versions_on(history: DataFrame, days: DataFrame) -> DataFrame:
    """The version in force on each (vin, day) of ``days``: vin, day, version.

    ``history`` has the columns of :func:`asset_history`. A version is in force
    from its start date until the day before its end. Days without one are left
    out. A vehicle's versions and days are bounded by the calendar.
    """
    versions = history.where(F.col("start_date").isNotNull()).select(
        "vin", F.col("start_date").alias("day"), F.struct("driver_id", "daily_rate", "end_date").alias("version"))
    asked = days.select("vin", "day").distinct().withColumn(
        "version", F.lit(None).cast(versions.schema["version"].dataType))
    # A version that starts on the day itself sorts before the day's lookup.
    so_far = Window.partitionBy("vin").orderBy("day", F.col("version").isNull())
    latest = (versions.unionByName(asked).withColumn("latest", F.last("version", ignorenulls=True).over(so_far))
              .where(F.col("version").isNull() & F.col("latest").isNotNull()))
    return (latest.where(F.col("latest.end_date").isNull() | (F.col("day") < F.col("latest.end_date")))
            .select("vin", "day", F.col("latest").alias("version")))


def with_version_at(history: DataFrame, facts: DataFrame, at: str) -> DataFrame:
    """``facts`` with ``version``, the version of the merged ``history`` in force at the time ``at``, or null.

    A version is in force from its start until just before its end. Facts and version
    starts are ordered per vehicle and day, so a vehicle with very many facts spreads
    over its days.
    """
    versions = history.where("vin is not null and start_timestamp is not null").select(
        "vin", F.col("start_timestamp").alias(at), F.struct("driver_id", "region", "end_timestamp").alias("version"))
    both = materialize(facts.withColumn("is_fact", F.lit(True)).unionByName(
        versions.withColumn("is_fact", F.lit(False)), allowMissingColumns=True), "facts-and-versions")
    placed = F.col("vin").isNotNull() & F.col(at).isNotNull()
    latest = with_carried(both.where(placed), ["vin"], [at, "is_fact"], ["version"], ~F.col("is_fact"), F.unix_date(F.to_date(at)))
    ended = F.col(at) >= F.col("last_version.end_timestamp")
    found = latest.where("is_fact").select(
        *facts.columns, F.when(~F.coalesce(ended, F.lit(False)), F.col("last_version")).alias("version"))
    return found.unionByName(both.where(~placed).select(*facts.columns, "version"))


def differing_drivers(daily: DataFrame, feed: DataFrame) -> DataFrame:
    """Periods in which two histories name different drivers for a vehicle.

    Both have vin, driver_id, starts_at and ends_at (null: open), and their own
    versions of a vehicle never overlap. Two versions share time from the later
    start on, so every start looks up the version that each history has then.
    """
    version = F.struct("starts_at", "ends_at", "driver_id")
    starts = (daily.select("vin", "starts_at", version.alias("daily"))
              .unionByName(feed.select("vin", "starts_at", version.alias("feed")), allowMissingColumns=True)
              .where(F.col("starts_at").isNotNull()))
    # The default frame holds all rows of the same instant: both see each other.
    so_far = Window.partitionBy("vin").orderBy("starts_at")
    both = starts.select("vin", "starts_at", F.col("daily").isNotNull().alias("is_daily"),
                         *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("daily", "feed")])
    return (both.where(F.col("daily").isNotNull() & F.col("feed").isNotNull()
                       & (F.col("is_daily") | (F.col("daily.starts_at") < F.col("starts_at")))
                       & F.coalesce(F.col("starts_at") < F.least("daily.ends_at", "feed.ends_at"), F.lit(True))
                       & ~F.col("daily.driver_id").eqNullSafe(F.col("feed.driver_id")))
            .select("vin", F.col("starts_at").alias("overlap_start"),
                    F.least("daily.ends_at", "feed.ends_at").alias("overlap_end"),
                    F.col("daily.driver_id").alias("daily_driver_id"),
                    F.col("feed.driver_id").alias("feed_driver_id")))
