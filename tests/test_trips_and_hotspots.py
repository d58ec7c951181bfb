"""Trips, distances between fills, hotspots and the shared violations table against plain computations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.geo import centi_degree_cell
from fleetlake.operators import tracks as operators
from fleetlake.operators.fuel import odometer_steps
from fleetlake.operators.hotspots import hotspots
from fleetlake.operators.violations import FACT_COLUMNS
from fleetlake.plans import history, streams, tracks, violations
from fleetlake.plans.common import fills
from tests.test_tracks_brute_force import hav


@pytest.fixture(scope="module")
def by_vin(spark, small_dir):
    """Each vehicle's points in order, with the km from the point before."""
    found = {}
    for r in tracks.tagged_points(spark, small_dir).collect():
        found.setdefault(r.vin, []).append(r)
    for vin, points in found.items():
        points.sort(key=lambda r: (r.event_timestamp, r.latitude, r.longitude, r._speed_null, r.speed_kmph or 0))
        km = [None] + [hav(a.latitude, a.longitude, b.latitude, b.longitude) for a, b in zip(points, points[1:])]
        found[vin] = list(zip(points, km))
    return found


def _is_over(speed):
    return speed is not None and not speed <= 110


def test_trips(spark, small_dir, by_vin):
    versions = {}
    for r in history.rebuilt_history(spark, small_dir).where("start_date is not null").collect():
        versions.setdefault(r.vin, []).append(r)
    want = {}
    for vin, track in by_vin.items():
        runs = []
        for point, km in track:
            if runs and point.event_timestamp - runs[-1][-1][0].event_timestamp <= dt.timedelta(minutes=30):
                runs[-1].append((point, km))
            else:
                runs.append([(point, 0.0)])
        for run in (r for r in runs if len(r) > 1):
            points = [p for p, _ in run]
            first, last = points[0], points[-1]
            day = first.event_timestamp.date()
            driver = [v.driver_id for v in versions.get(vin, [])
                      if v.start_date <= day and (v.end_date is None or day < v.end_date)]
            speeds = [p.speed_kmph for p in points if p.speed_kmph is not None and p.speed_kmph == p.speed_kmph]
            want[vin, first.event_timestamp] = (
                last.event_timestamp, driver[0] if driver else None, first.latitude, first.longitude, last.latitude,
                last.longitude, len(points), pytest.approx(sum(km for _, km in run), abs=1e-6),
                max(speeds, default=None), sum(_is_over(p.speed_kmph) for p in points),
                sum(p.zone_ord is not None for p in points))
    got = {(r[0], r[1]): tuple(r[2:]) for r in tracks.trip_logbook(spark, small_dir).collect()}
    assert got == want and len(got) > 10


def test_distance_between_fills(spark, small_dir, by_vin):
    got = {r.transaction_id: r for r in tracks.odometer_gps_check(spark, small_dir).collect()}
    periods = odometer_steps(fills(spark, small_dir)).where("prev_fueled_at is not null").collect()
    assert set(got) == {p.transaction_id for p in periods}
    for p in periods:
        inside = [km or 0.0 for r, km in by_vin.get(p.vin, []) if p.prev_fueled_at < r.event_timestamp <= p.fueled_at]
        r = got[p.transaction_id]
        assert (r.gps_points, r.odometer_delta_km) == (len(inside), p.delta_km)
        assert r.gps_km == pytest.approx(sum(inside), abs=1e-6)
        assert r.gps_share == (pytest.approx(sum(inside) / p.delta_km) if p.delta_km > 0 else None)


def test_slices_of_busy_vehicles_change_nothing(spark, small_dir, monkeypatch):
    jobs = (tracks.vehicle_idle_gaps, tracks.zone_dwell_sessions, tracks.geofence_entries)
    whole = [job(spark, small_dir).collect() for job in jobs]
    monkeypatch.setattr(operators, "SLICE_POINTS", 5)
    assert operators.in_slices(tracks.points(spark, small_dir), 5).agg(F.max("slice")).first()[0] > 10
    for job, want in zip(jobs, whole):
        assert set(job(spark, small_dir).collect()) == set(want) and want


def _plain_hotspots(points):
    cells = {}
    for vin, lat, long in points:
        cells.setdefault((lat, long), []).append(vin)
    left = {c for c, vins in cells.items() if len(vins) * len(cells) >= 2 * len(points)}
    found = set()
    while left:
        area, edge = [], [left.pop()]
        while edge:
            lat, long = cell = edge.pop()
            area.append(cell)
            near = {(lat + i, long + k) for i in (-1, 0, 1) for k in (-1, 0, 1)} & left
            left -= near
            edge += near
        vins = [v for c in area for v in cells[c]]
        lats, longs = [c[0] for c in area], [c[1] for c in area]
        found.add((*min(area), len(area), len(vins), len(set(vins)), min(lats) / 100, (max(lats) + 1) / 100,
                   min(longs) / 100, (max(longs) + 1) / 100))
    return found


def test_hotspots_of_made_up_cells(spark):
    # Made up for the test: a diagonal chain, a lone cell at the date line and cold cells.
    hot = [(0, -1), (1, 0), (2, -1), (3, -2), (-5, 17999), (-5, -18000)]
    rows = [(f"V{i % 3}", *c) for c in hot for i in range(9)] + [("V9", 50, 2 * i) for i in range(40)]
    points = spark.createDataFrame(rows, "vin string, lat_cell bigint, long_cell bigint")
    want = _plain_hotspots(rows)
    assert {tuple(r) for r in hotspots(points).collect()} == want and len(want) == 3
    assert hotspots(points.limit(0)).isEmpty()


def test_speeding_hotspots(spark, small_dir, by_vin):
    cells = (tracks.tagged_points(spark, small_dir).where("zone_ord is null and speed_kmph > 110")
             .select("vin", centi_degree_cell(F.col("latitude")), centi_degree_cell(F.col("longitude"))).collect())
    assert {tuple(r) for r in tracks.speeding_hotspots(spark, small_dir).collect()} == _plain_hotspots(
        [tuple(r) for r in cells])


@pytest.mark.parametrize("cut_over", [streams.CUT_OVER, dt.datetime(2026, 2, 3, tzinfo=dt.timezone.utc)])
def test_warehouse_holds_each_fact_once(spark, small_dir, cut_over):
    columns = [c for c in FACT_COLUMNS if c != "ingestion_time"]
    got = streams.violations_warehouse_load(spark, small_dir, cut_over, "orc", {"compression": "zlib"}).select(*columns)
    want = (violations.safety_violations_batch(spark, small_dir)
            .unionByName(violations.telemetry_violations_batch(spark, small_dir)).select(*columns))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not got.isEmpty()
