"""Ping reports against plain pandas computations on decoded pings."""

from __future__ import annotations

import decimal
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlake.plans import fleet, history, pings, tracks, violations
from fleetlake.plans.common import gps, tagged_gps


@pytest.fixture(scope="module")
def decoded(spark, data_dir):
    return tagged_gps(spark, data_dir).select(
        "partition", "offset", "vin", "driver_id", "latitude", "longitude", "speed_kmph",
        F.col("speed_kmph").isNull().alias("speed_null"), "event_timestamp", "zone_ord", "zone_name").toPandas()


def _over(d: pd.DataFrame) -> pd.Series:
    sp = d.speed_kmph.astype(float)
    return ~d.speed_null & ((sp > 110) | np.isnan(sp))


def test_speed_histogram(spark, data_dir, decoded):
    d = decoded[decoded.event_timestamp.notna() & ~decoded.speed_null & ~np.isnan(decoded.speed_kmph.astype(float))]
    band = (np.floor(d.speed_kmph.astype(float) / 10) * 10).astype(int)
    want = d.groupby([d.event_timestamp.dt.date, band]).size()
    got = {(r.event_date, r.band): r.pings for r in pings.speed_histogram_daily(spark, data_dir).collect()}
    assert got == {k: int(v) for k, v in want.items()}


def test_heatmap_cells(spark, data_dir, decoded):
    d = decoded[decoded.event_timestamp.notna() & np.isfinite(decoded.latitude.astype(float))
                & np.isfinite(decoded.longitude.astype(float))].copy()

    def cell(x: float) -> int:
        return math.floor(decimal.Decimal(repr(x)) * 100)

    d["la"] = d.latitude.map(cell)
    d["lo"] = d.longitude.map(cell)
    d["hour"] = d.event_timestamp.dt.floor("h")
    want = d.groupby(["hour", "la", "lo"]).agg(p=("vin", "size"), v=("vin", "nunique"))
    got = {(pd.Timestamp(r.hour), r.lat_cell, r.long_cell): (r.pings, r.vehicles)
           for r in pings.position_heatmap_hourly(spark, data_dir).collect()}
    assert got == {k: (int(a), int(b)) for k, (a, b) in zip(want.index, want.to_numpy())}


def test_driver_safety_and_zone_daily(spark, data_dir, decoded):
    d = decoded[decoded.driver_id.notna() & decoded.event_timestamp.notna()].copy()
    d["over"] = _over(d)
    d["zone"] = d.zone_ord.notna()
    d["month"] = d.event_timestamp.dt.to_period("M").dt.start_time.dt.date
    want = d.groupby(["driver_id", "month"]).agg(p=("over", "size"), o=("over", "sum"), z=("zone", "sum"),
                                                 v=("over", lambda s: int((s | d.loc[s.index, "zone"]).sum())))
    got = {(r.driver_id, r.month): (r.pings, r.overspeed_pings, r.zone_pings, r.violations)
           for r in pings.driver_safety_monthly(spark, data_dir).collect()}
    assert got == {k: tuple(int(x) for x in row) for k, row in zip(want.index, want.to_numpy())}
    z = decoded[decoded.zone_ord.notna() & decoded.event_timestamp.notna()].copy()
    z["over"] = _over(z)
    zw = z.groupby([z.zone_ord.astype(int), z.event_timestamp.dt.date]).agg(
        p=("over", "size"), v=("vin", "nunique"), o=("over", "sum"))
    zg = {(r.zone_ord, r.event_date): (r.pings, r.distinct_vehicles, r.overspeed_pings)
          for r in violations.zone_violation_daily(spark, data_dir).collect()}
    assert zg == {k: tuple(int(x) for x in row) for k, row in zip(zw.index, zw.to_numpy())}


def test_top_lists(spark, data_dir, decoded):
    d = decoded[decoded.vin.notna()]
    counts = d.groupby("vin").size().reset_index(name="n").sort_values(["n", "vin"], ascending=[False, True])
    got = [(r.rank, r.vin, r.messages_estimate) for r in pings.busiest_vehicles(spark, data_dir).orderBy("rank").collect()]
    assert got == [(i + 1, v, int(n)) for i, (v, n) in enumerate(zip(counts.vin[:20], counts.n[:20]))]
    kept = decoded[_over(decoded) | decoded.zone_ord.notna()]
    kept = kept[kept.driver_id.notna()]
    dc = kept.groupby("driver_id").size().reset_index(name="n").sort_values(["n", "driver_id"], ascending=[False, True])
    got_d = [(r.rank, r.driver_id, r.violations)
             for r in violations.top_violating_drivers(spark, data_dir).orderBy("rank").collect()]
    assert got_d == [(i + 1, v, int(n)) for i, (v, n) in enumerate(zip(dc.driver_id[:10], dc.n[:10]))]


def test_running_odometer(spark, data_dir):
    daily = tracks.gps_daily_distance(spark, data_dir).toPandas().sort_values(["vin", "event_date"])
    daily["cum"] = daily.groupby("vin").distance_km.cumsum()
    got = {(r.vin, r.event_date): r.cumulative_km for r in tracks.running_odometer(spark, data_dir).collect()}
    for r in daily.itertuples():
        assert got[(r.vin, r.event_date)] == pytest.approx(r.cum, rel=1e-9, abs=1e-6)


def test_violation_driver_attribution(spark, data_dir):
    facts = violations.violations(spark, data_dir).where(
        F.col("vin").isNotNull() & F.col("event_timestamp").isNotNull()).toPandas()
    hist = history.rebuilt_history(spark, data_dir).where(F.col("start_date").isNotNull()).toPandas()
    by_vin = {v: g.sort_values("start_date") for v, g in hist.groupby("vin")}
    want = []
    for r in facts.itertuples():
        day = r.event_timestamp.date()
        drv = rate = None
        g = by_vin.get(r.vin)
        if g is not None:
            m = g[(g.start_date <= day) & (g.end_date.isna() | (g.end_date > day))]
            if len(m):
                drv, rate = m.iloc[0].driver_id, m.iloc[0].daily_rate
        want.append((r.vin, r.event_timestamp, drv, None if rate is None or pd.isna(rate) else rate))
    got = [(r.vin, pd.Timestamp(r.event_timestamp), r.assigned_driver_id, r.daily_rate)
           for r in violations.violation_driver_attribution(spark, data_dir).collect()]

    def key(t):
        return (t[0], t[1], t[2] or "", t[3] or 0.0)

    assert sorted(got, key=key) == sorted(want, key=key)


def test_orphans_and_latest_fill(spark, data_dir):
    reg = set(spark.read.parquet(f"{data_dir}/vehicle_registry.parquet").toPandas().vin)
    fills = spark.read.parquet(f"{data_dir}/fuel_fills.parquet").toPandas()
    want = fills[~fills.vin.isin(reg)].groupby("vin").size()
    got = {r.vin: r.rows for r in fleet.orphan_vehicles_job(spark, data_dir).collect() if r.source == "fuel_fills"}
    assert got == {k: int(v) for k, v in want.items()}
    g = gps(spark, data_dir).where(F.col("vin").isNotNull()).toPandas()
    gw = g[~g.vin.isin(reg)].groupby("vin").size()
    gg = {r.vin: r.rows for r in fleet.orphan_vehicles_job(spark, data_dir).collect() if r.source == "gps"}
    assert gg == {k: int(v) for k, v in gw.items()}


def test_fleet_utilization_and_zone_entries(spark, data_dir):
    from fleetlake.plans import tracks as plans_tracks
    entries = plans_tracks.geofence_entries(spark, data_dir).toPandas()
    want = entries.groupby([entries.zone_ord, entries.entered_at.dt.date]).size()
    got = {(r.zone_ord, r.event_date): r.entries for r in plans_tracks.zone_entries_daily(spark, data_dir).collect()}
    assert got == {k: int(v) for k, v in want.items()}
    util = plans_tracks.fleet_utilization_daily(spark, data_dir).collect()
    assert util and all(0 < r.utilization <= 1 and r.active_vehicles <= r.registered_vehicles for r in util)


def test_state_seed(spark, data_dir):
    state = {r.vin: r for r in fleet.vehicle_state(spark, data_dir).collect()}
    seeded = {r.vin: r for r in fleet.state_seed(spark, data_dir).collect()}
    registered = {r.vin for r in spark.read.parquet(f"{data_dir}/vehicle_registry.parquet").select("vin").collect()}
    assert set(seeded) == set(state) | registered
    for vin, r in seeded.items():
        if vin in state:
            assert not r.seeded and r.driver_id == state[vin].driver_id and r.odometer_km == state[vin].odometer_km
        else:
            assert r.seeded and r.driver_id is None and r.start_timestamp is None


def test_vehicle_daily_summary(spark, data_dir, decoded):
    d = decoded[decoded.vin.notna() & decoded.event_timestamp.notna()
                & np.isfinite(decoded.latitude.astype(float)) & np.isfinite(decoded.longitude.astype(float))
                & decoded.latitude.between(-90, 90) & decoded.longitude.between(-180, 180)]
    d = d.drop_duplicates(["vin", "event_timestamp", "latitude", "longitude", "speed_null", "speed_kmph"]).copy()
    d["day"] = d.event_timestamp.dt.date
    d["over"] = _over(d)
    want = d.groupby(["vin", "day"]).agg(points=("over", "size"), over=("over", "sum"),
                                         zone=("zone_ord", lambda s: int(s.notna().sum())),
                                         first=("event_timestamp", "min"), last=("event_timestamp", "max"))
    fills = fleet.fuel_dedup(spark, data_dir).where(F.col("fueled_at").isNotNull()).toPandas()
    fills["day"] = fills.fueled_at.dt.date
    fuel = fills.groupby(["vin", "day"]).agg(n=("fuel_liters", "size"), l=("fuel_liters", "sum"))
    got = {(r.vin, r.event_date): r for r in tracks.vehicle_daily_summary(spark, data_dir).collect()}
    assert set(got) == set(want.index)
    for key, w in want.iterrows():
        g = got[key]
        assert (g.points, g.overspeed_points, g.zone_points) == (w.points, w.over, w.zone)
        assert pd.Timestamp(g.first_seen) == w["first"] and pd.Timestamp(g.last_seen) == w["last"]
        n, litres = (fuel.loc[key].n, fuel.loc[key].l) if key in fuel.index else (0, 0.0)
        assert g.fills == n and g.fuel_litres == pytest.approx(litres)
