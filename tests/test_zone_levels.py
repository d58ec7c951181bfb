"""Zone lookup and overlaps with zones of every size, against plain Python.

Zones and points are made up: tiny, city-sized, continental, world-wide and
unbounded boxes, inverted and partly null ones, and points on edges.
"""

from __future__ import annotations

import math
import random

from fleetlake.operators.zones import tag_zones, tag_zones_inline, zone_overlaps

ZSCHEMA = "zone_ord int, zone_name string, min_lat double, max_lat double, min_long double, max_long double"


def _zones(rnd: random.Random) -> list[tuple]:
    zones = []
    for i in range(120):
        size = rnd.choice([0.001, 0.02, 0.05, 0.3, 2.0, 15.0, 70.0, 400.0])
        la, lo = rnd.uniform(-80, 80), rnd.uniform(-170, 170)
        box = [la, la + size * rnd.random(), lo, lo + size * rnd.random()]
        kind = rnd.random()
        if kind < 0.05:
            box = [box[1] + 1, box[0], box[2], box[3]]
        elif kind < 0.08:
            box[rnd.randrange(4)] = None
        elif kind < 0.11:
            box = [-math.inf, math.inf, box[2], box[3]]
        zones.append((i, f"z{i}", *box))
    zones.append((500, "world", -90.0, 90.0, -180.0, 180.0))
    return zones


def _points(rnd: random.Random, zones: list[tuple]) -> list[tuple]:
    pts = []
    for i in range(3000):
        if rnd.random() < 0.3:
            z = rnd.choice(zones)
            if None not in z[2:] and all(math.isfinite(v) for v in z[2:]):
                la = rnd.choice([z[2], z[3], rnd.uniform(min(z[2], z[3]), max(z[2], z[3]))])
                lo = rnd.choice([z[4], z[5], rnd.uniform(min(z[4], z[5]), max(z[4], z[5]))])
                pts.append((i, la, lo))
                continue
        pts.append((i, rnd.uniform(-95, 95), rnd.uniform(-185, 185)))
    pts += [(9001, None, 1.0), (9002, float("nan"), 1.0), (9003, 1.0, float("inf"))]
    return pts


def _contains(z, la, lo) -> bool:
    if la is None or lo is None or None in z[2:]:
        return False
    if any(isinstance(v, float) and math.isnan(v) for v in (la, lo)):
        return False
    return z[2] <= la <= z[3] and z[4] <= lo <= z[5]


def test_grid_levels_match_brute_force(spark):
    rnd = random.Random(23)
    zones = _zones(rnd)
    pts = _points(rnd, zones)
    zdf = spark.createDataFrame(zones, ZSCHEMA)
    pdf = spark.createDataFrame(pts, "id int, latitude double, longitude double")
    got = {r.id: r.zone_ord for r in tag_zones(pdf, zdf).select("id", "zone_ord").collect()}
    want = {}
    for i, la, lo in pts:
        hits = [z[0] for z in zones if _contains(z, la, lo)]
        want[i] = min(hits) if hits else None
    assert got == want
    small = spark.createDataFrame(zones[:40], ZSCHEMA)
    inline = {r.id: r.zone_ord for r in tag_zones_inline(pdf, small).select("id", "zone_ord").collect()}
    grid = {r.id: r.zone_ord for r in tag_zones(pdf, small).select("id", "zone_ord").collect()}
    assert inline == grid


def test_overlaps_match_brute_force(spark):
    rnd = random.Random(29)
    zones = _zones(rnd)
    usable = [z for z in zones if None not in z[2:] and z[2] <= z[3] and z[4] <= z[5]]
    want = set()
    for a in usable:
        for b in usable:
            if a[0] < b[0] and a[2] <= b[3] and b[2] <= a[3] and a[4] <= b[5] and b[4] <= a[5]:
                want.add((a[0], b[0]))
    got = {(r.zone_ord_a, r.zone_ord_b) for r in zone_overlaps(spark.createDataFrame(zones, ZSCHEMA)).collect()}
    assert got == want
