"""Meetings of vehicles, limits by model and zone summaries against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.encounters import daily_encounters
from fleetlake.operators.registry import vehicle_limits
from fleetlake.operators.zone_summaries import summarise_days, vehicles_in_periods
from fleetlake.plans import violations
from fleetlake.plans.common import tagged_gps


def km(a, b):
    (la, lo), (lb, lp) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_encounters_equal_a_comparison_of_all_points(spark):
    rng, midnight = random.Random(5), dt.datetime(2026, 3, 1)
    places = [(52.5, 13.4), (0.0, 180.0), (89.999, 10.0), (-33.0, -70.0)]
    rows = []
    for i in range(500):
        lat, lon = rng.choice(places)
        lon += rng.uniform(-0.02, 0.02)
        rows.append((f"V{i % 12}", midnight + dt.timedelta(seconds=rng.randrange(-3600, 3600)),
                     min(lat + rng.uniform(-0.02, 0.02), 90.0), lon - 360 if lon > 180 else lon))
    found = daily_encounters(spark.createDataFrame(
        rows, "vin string, event_timestamp timestamp, latitude double, longitude double")).collect()
    want = defaultdict(list)
    for a in rows:
        for b in rows:
            if a[0] < b[0] and abs(a[1] - b[1]) <= dt.timedelta(minutes=10) and km(a[2:], b[2:]) <= 1:
                want[a[0], b[0], a[1].date()].append((a[1], km(a[2:], b[2:])))
    assert {(r.vin_a, r.vin_b, r.event_date): (r.meetings, r.first_at, r.last_at) for r in found} == {
        k: (len(v), min(v)[0], max(v)[0]) for k, v in want.items()}
    assert all(r.min_distance_km == pytest.approx(min(x for _, x in want[r.vin_a, r.vin_b, r.event_date]), abs=1e-6)
               for r in found)
    assert len(found) > 50


def test_limits_follow_the_model(spark, small_dir):
    fleet = spark.createDataFrame([("a", " Van 1"), ("b", "VAN 1 "), ("c", "Bus"), ("d", None), ("e", "Car")],
                                  "vin string, model string")
    limits = spark.createDataFrame([("van 1", 90.0), ("Van 1", 80.0), ("Bus", None), (None, 5.0)],
                                   "model string, speed_limit_kmph double")
    assert sorted(map(tuple, vehicle_limits(fleet, limits).collect())) == [("a", 80.0), ("b", 80.0)]
    general = violations.violations(spark, small_dir).drop("ingestion_time")
    found = violations.model_limit_violations(spark, small_dir).cache()
    same = lambda df: df.select(*general.columns)
    unlisted = same(found.where("speed_limit_kmph = 110"))
    assert unlisted.exceptAll(general).isEmpty() and not unlisted.isEmpty()
    assert not found.where("speed_kmph between speed_limit_kmph and 110 and speed_kmph > speed_limit_kmph").isEmpty()
    assert found.where("not is_restricted_zone and speed_kmph <= speed_limit_kmph").isEmpty()


def test_periods_add_up_from_daily_summaries(spark, data_dir, tmp_path):
    pings, table = tagged_gps(spark, data_dir).where("zone_ord is not null and event_timestamp is not null").cache(), str(tmp_path)
    summarise_days(pings.where("offset % 2 = 0"), table)
    # The missing messages come late, together with those of the same days again.
    summarise_days(pings, table)
    day, found = F.to_date("event_timestamp"), vehicles_in_periods(spark, table).cache()
    for period in ("month", "quarter", "year"):
        want = pings.groupBy("zone_ord", F.trunc(day, period).alias("period_start")).agg(
            F.count_distinct(day).alias("days"), F.count_distinct("vin").alias("exact"))
        both = want.join(found.where(F.col("period") == period), ["zone_ord", "period_start", "days"])
        assert both.count() == want.count() == found.where(F.col("period") == period).count()
        assert both.where("if(exact <= 100, vehicles_estimate <> exact, abs(vehicles_estimate / exact - 1) > 0.05)").isEmpty()
