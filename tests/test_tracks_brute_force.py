"""Track and ping reports against plain pandas computations on decoded pings."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlake.plans import pings, tracks, violations
from fleetlake.plans.common import gps, tagged_gps

R = 6371.0


@pytest.fixture(scope="module")
def decoded(spark, data_dir):
    return gps(spark, data_dir).select("partition", "offset", "vin", "driver_id", "latitude", "longitude",
                                       "speed_kmph", F.col("speed_kmph").isNull().alias("speed_null"),
                                       "event_timestamp", "broker_time").toPandas()


@pytest.fixture(scope="module")
def tagged(spark, data_dir):
    return tagged_gps(spark, data_dir).select("partition", "offset", "zone_ord", "zone_name").toPandas()


def track(decoded: pd.DataFrame, tagged: pd.DataFrame | None = None) -> pd.DataFrame:
    d = decoded
    if tagged is not None:
        d = d.merge(tagged, on=["partition", "offset"])
    ok = (d.vin.notna() & d.event_timestamp.notna() & np.isfinite(d.latitude.astype(float))
          & np.isfinite(d.longitude.astype(float)) & d.latitude.between(-90, 90) & d.longitude.between(-180, 180))
    cols = ["vin", "event_timestamp", "latitude", "longitude", "speed_null", "speed_kmph"]
    t = d[ok].drop_duplicates(cols).copy()
    return t.sort_values(["vin", "event_timestamp", "latitude", "longitude", "speed_null", "speed_kmph"],
                         na_position="last").reset_index(drop=True)


def hav(a1, o1, a2, o2):
    p1, p2 = math.radians(a1), math.radians(a2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(o2 - o1) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, h)))


def test_daily_distance(spark, data_dir, decoded):
    t = track(decoded)
    want = {}
    for vin, g in t.groupby("vin", sort=False):
        prev = None
        for r in g.itertuples():
            day = r.event_timestamp.date()
            pts, km = want.get((vin, day), (0, 0.0))
            if prev is not None:
                km += hav(prev.latitude, prev.longitude, r.latitude, r.longitude)
            want[(vin, day)] = (pts + 1, km)
            prev = r
    got = {(r.vin, r.event_date): (r.points, r.distance_km) for r in tracks.gps_daily_distance(spark, data_dir).collect()}
    assert set(got) == set(want)
    for k, (p, km) in want.items():
        assert got[k][0] == p and got[k][1] == pytest.approx(km, rel=1e-9, abs=1e-9)


def _runs(t: pd.DataFrame, member, joins) -> list[list]:
    out = []
    for _vin, g in t.groupby("vin", sort=False):
        cur, prev = None, None
        for r in g.itertuples():
            if member(r):
                if cur is not None and prev is not None and member(prev) and joins(prev, r):
                    cur.append(r)
                else:
                    cur = [r]
                    out.append(cur)
            else:
                cur = None
            prev = r
    return out


def test_speeding_episodes(spark, data_dir, decoded):
    t = track(decoded)

    def over(r) -> bool:
        return not r.speed_null and (math.isnan(r.speed_kmph) or r.speed_kmph > 110)

    runs = _runs(t, over, lambda a, b: (b.event_timestamp - a.event_timestamp).total_seconds() <= 600)
    want = sorted((run[0].vin, run[0].event_timestamp, run[-1].event_timestamp, len(run)) for run in runs)
    got = sorted((r.vin, pd.Timestamp(r.episode_start), pd.Timestamp(r.episode_end), r.points)
                 for r in tracks.speeding_episodes(spark, data_dir).collect())
    assert got == want


def test_zone_visits_and_entries(spark, data_dir, decoded, tagged):
    t = track(decoded, tagged)

    def inside(r) -> bool:
        return not pd.isna(r.zone_ord)

    runs = _runs(t, inside, lambda a, b: a.zone_ord == b.zone_ord
                 and (b.event_timestamp - a.event_timestamp).total_seconds() <= 1800)
    want = sorted((run[0].vin, int(run[0].zone_ord), run[0].event_timestamp, run[-1].event_timestamp, len(run))
                  for run in runs)
    got = sorted((r.vin, r.zone_ord, pd.Timestamp(r.entered_at), pd.Timestamp(r.left_at), r.points)
                 for r in tracks.zone_dwell_sessions(spark, data_dir).collect())
    assert got == want
    entries = []
    for vin, g in t.groupby("vin", sort=False):
        prev = None
        for r in g.itertuples():
            if inside(r) and (prev is None or pd.isna(prev.zone_ord) or prev.zone_ord != r.zone_ord):
                entries.append((vin, r.event_timestamp, int(r.zone_ord)))
            prev = r
    got_e = sorted((r.vin, pd.Timestamp(r.entered_at), r.zone_ord)
                   for r in tracks.geofence_entries(spark, data_dir).collect())
    assert got_e == sorted(entries)


def test_idle_gaps(spark, data_dir, decoded):
    t = track(decoded)
    want = []
    for vin, g in t.groupby("vin", sort=False):
        ts = list(g.event_timestamp)
        want += [(vin, a, b) for a, b in zip(ts, ts[1:]) if (b - a).total_seconds() > 6 * 3600]
    got = sorted((r.vin, pd.Timestamp(r.gap_start), pd.Timestamp(r.gap_end))
                 for r in tracks.vehicle_idle_gaps(spark, data_dir).collect())
    assert got == sorted(want)


def test_ingest_lag_daily(spark, data_dir, decoded):
    d = decoded[decoded.event_timestamp.notna()].copy()
    d["lag"] = (d.broker_time - d.event_timestamp).dt.total_seconds()
    d["day"] = d.event_timestamp.dt.date
    want = d.groupby("day").agg(messages=("lag", "size"), late=("lag", lambda s: int((s > 3600).sum())),
                                mx=("lag", "max"), med=("lag", "median"))
    got = {r.event_date: r for r in pings.ingest_lag_daily(spark, data_dir).collect()}
    assert set(got) == set(want.index)
    for day, w in want.iterrows():
        g = got[day]
        assert (g.messages, g.late_messages) == (w.messages, w.late)
        assert g.max_lag_seconds == pytest.approx(w.mx, abs=1e-6)
        assert g.median_lag_seconds == pytest.approx(w.med, abs=1e-6)


def test_speed_percentiles_are_close_ranks(spark, data_dir, decoded):
    d = decoded[decoded.driver_id.notna() & decoded.event_timestamp.notna() & decoded.speed_kmph.notna()
                & ~np.isnan(decoded.speed_kmph.astype(float))].copy()
    d["month"] = d.event_timestamp.dt.to_period("M").dt.start_time.dt.date
    groups = {k: np.sort(g.speed_kmph.to_numpy()) for k, g in d.groupby(["driver_id", "month"])}
    for r in pings.speed_percentiles_driver_month(spark, data_dir).collect():
        v = groups[(r.driver_id, r.month)]
        assert r.pings == len(v) and r.p50_speed <= r.p95_speed <= r.p99_speed
        for q, x in ((0.5, r.p50_speed), (0.95, r.p95_speed), (0.99, r.p99_speed)):
            lo, hi = np.searchsorted(v, x, "left"), np.searchsorted(v, x, "right")
            assert lo < hi
            assert lo - 0.01 * len(v) - 1 <= q * len(v) <= hi + 0.01 * len(v) + 1


def test_violation_summaries(spark, data_dir, decoded, tagged):
    d = decoded.merge(tagged, on=["partition", "offset"])
    sp = d.speed_kmph.astype(float)
    over = ~d.speed_null & ((sp > 110) | np.isnan(sp))
    kept = d[over | d.zone_ord.notna()]
    assert violations.violations(spark, data_dir).count() == len(kept)
    v = kept[kept.vin.notna() & kept.event_timestamp.notna()]
    want = v.groupby([v.vin, v.event_timestamp.dt.date]).size()
    got = {(r.vin, r.event_date): r.violations for r in violations.violations_daily_summary(spark, data_dir).collect()}
    assert got == {k: int(n) for k, n in want.items()}
