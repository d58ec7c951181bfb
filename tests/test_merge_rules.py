"""The change-feed merge against a plain Python statement of its rules, on
made-up feeds with repeats, conflicts, nulls and zero-length versions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetlake.operators.history import changes_as_rows, merge_versions

SCHEMA = ("vin string, driver_id string, start_timestamp bigint, end_timestamp bigint, daily_rate double, "
          "region string")


def py_merge(rows):
    ends = {}
    for vin, drv, s, e, rate, reg in rows:
        key = (vin, drv, s, rate, reg)
        prev = ends.get(key, "missing")
        ends[key] = e if prev == "missing" else (prev if e is None else e if prev is None else max(prev, e))
    versions = [(k, e) for k, e in ends.items() if e is None or e > k[2]]

    def rank(item):
        (vin, drv, s, rate, reg), _e = item
        return (rate is None, -(rate or 0), drv is None, drv or "", reg is None, reg or "")

    best = {}
    for item in sorted(versions, key=rank):
        best.setdefault((item[0][0], item[0][2]), item)
    out = []
    by_vin = {}
    for (vin, s), item in best.items():
        by_vin.setdefault(vin, []).append((s, item))
    for vin, items in by_vin.items():
        items.sort()
        for i, (s, ((_v, drv, _s, rate, reg), e)) in enumerate(items):
            nxt = items[i + 1][0] if i + 1 < len(items) else None
            end = nxt if e is None else e if nxt is None else min(e, nxt)
            out.append((vin, drv, s, end, rate, reg))
    return sorted(out, key=str)


def _feed(rnd: random.Random):
    rows = []
    for _ in range(400):
        vin = rnd.choice(["A", "B", "C", "D"])
        s = rnd.choice([0, 100, 200, 300, 400])
        e = rnd.choice([None, None, s, s + 50, s + 100, s + 250, s - 10])
        rows.append((vin, rnd.choice(["d1", "d2", None]), s, e, rnd.choice([400.0, 450.0, None]),
                     rnd.choice(["north", "south", None])))
    return rows + rows[:40]


def _merged(spark, rows):
    out = merge_versions(changes_as_rows(spark.createDataFrame(rows, SCHEMA))).select(
        "vin", "driver_id", F.unix_seconds("start_timestamp").alias("s"), F.unix_seconds("end_timestamp").alias("e"),
        "daily_rate", "region").collect()
    return sorted((tuple(r) for r in out), key=str)


def test_merge_matches_rules_and_laws(spark):
    for seed in (1, 2, 3):
        rows = _feed(random.Random(seed))
        want = py_merge(rows)
        assert _merged(spark, rows) == want
        shuffled = rows[:]
        random.Random(seed + 10).shuffle(shuffled)
        assert _merged(spark, shuffled) == want
        assert _merged(spark, rows + rows) == want
