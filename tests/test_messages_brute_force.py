"""Message-level jobs against plain Python on the raw records."""

from __future__ import annotations

import datetime as dt
import json
import math

import pandas as pd
from pyspark.sql import functions as F

from fleetlake.plans import pings


def test_ping_quarantine(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/gps_messages.parquet").toPandas()
    decoded = {(r.partition, r.offset): r for r in pings.gps_decode(spark, data_dir).collect()}
    want = {}
    for r in raw.itertuples():
        text = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        try:
            obj = json.loads(text, parse_constant=lambda c: float(c)) if text else None
        except ValueError:
            obj = None
        d = decoded[(r.partition, r.offset)]
        if not isinstance(obj, dict):
            want[(r.partition, r.offset)] = "malformed"
        elif d.vin is None:
            want[(r.partition, r.offset)] = "no_vin"
        elif d.event_timestamp is None:
            want[(r.partition, r.offset)] = "no_time"
    got = {(r.partition, r.offset): r.reason for r in pings.ping_quarantine_job(spark, data_dir).collect()}
    assert got == want


def _round_half_away(x: float) -> int:
    return int(math.floor(abs(x) + 0.5)) * (1 if x >= 0 else -1)


def test_ping_encode_values(spark, data_dir):
    decoded = pings.gps_decode(spark, data_dir).where(F.col("vin").isNotNull()).select(
        "vin", "driver_id", "speed_kmph", "latitude", "longitude", "event_timestamp").collect()
    encoded = pings.ping_encode(spark, data_dir).collect()
    assert len(encoded) == len(decoded)
    got = sorted((r.key, r.value) for r in encoded)
    objs = [json.loads(v, parse_constant=lambda c: float(c)) for _k, v in got]
    assert all(set(o) == {"vin", "driver_id", "speed", "lat", "long", "event_timestamp"} for o in objs)
    want = []
    for r in decoded:
        s = r.speed_kmph
        speed = None if s is None or math.isnan(s) or abs(s) > 2**31 else _round_half_away(s)
        ts = None if r.event_timestamp is None else (
            r.event_timestamp.replace(tzinfo=dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00")
        want.append((r.vin, r.driver_id, speed, ts))
    have = [(o["vin"], o["driver_id"], o["speed"], o["event_timestamp"]) for o in objs]

    def key(t):
        return tuple("" if x is None else str(x) for x in t)

    assert sorted(have, key=key) == sorted(want, key=key)


def test_latest_position(spark, data_dir):
    u = pings.ping_unified(spark, data_dir).toPandas()
    ok = (u.vin.notna() & u.event_timestamp.notna() & u.latitude.notna() & u.longitude.notna()
          & u.latitude.map(lambda x: math.isfinite(x) if x is not None else False)
          & u.longitude.map(lambda x: math.isfinite(x) if x is not None else False))
    u = u[ok].copy()
    u["src_rank"] = (u.source != "gps").astype(int)
    best = (u.sort_values(["vin", "event_timestamp", "src_rank", "partition", "offset"],
                          ascending=[True, False, True, True, True]).groupby("vin").head(1))
    want = {r.vin: (pd.Timestamp(r.event_timestamp), r.latitude, r.longitude, r.source) for r in best.itertuples()}
    got = {r.vin: (pd.Timestamp(r.event_timestamp), r.latitude, r.longitude, r.source)
           for r in pings.latest_position(spark, data_dir).collect()}
    assert got == want


def test_unified_and_telemetry_violations(spark, data_dir):
    u = pings.ping_unified(spark, data_dir)
    gps_n = spark.read.parquet(f"{data_dir}/gps_messages.parquet").count()
    tel = spark.read.parquet(f"{data_dir}/telemetry_messages.parquet")
    assert u.where(F.col("source") == "gps").count() == gps_n
    assert u.where(F.col("source") == "telemetry").count() == tel.count()
    from fleetlake.plans import violations
    t = u.where(F.col("source") == "telemetry").toPandas()
    facts = violations.telemetry_violations_batch(spark, data_dir)
    over = t.speed_kmph.map(lambda s: s is not None and not math.isnan(s) and s > 110)
    assert facts.where(F.col("is_overspeeding")).count() == int(over.sum())
    assert facts.where(~F.col("is_violation")).count() == 0
