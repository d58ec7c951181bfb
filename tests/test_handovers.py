"""Driver gaps and the telemetry violation stream against plain statements of their rules."""

from __future__ import annotations

from fleetlake.operators.violations import FACT_COLUMNS
from fleetlake.plans import history, streams, violations


def test_gaps_lie_between_consecutive_drivers(spark, small_dir):
    by_vin = {}
    for r in history.merged_history(spark, small_dir).where("driver_id is not null").collect():
        by_vin.setdefault(r.vin, []).append((r.start_timestamp, r.end_timestamp, r.driver_id))
    want = set()
    for vin, versions in by_vin.items():
        versions.sort(key=lambda v: v[0])
        want |= {(vin, a[1], b[0], (b[0] - a[1]).total_seconds() / 86400, a[2], b[2])
                 for a, b in zip(versions, versions[1:]) if a[1] is not None and b[0] > a[1]}
    assert {tuple(r) for r in history.driver_handover_gaps(spark, small_dir).collect()} == want


def test_telemetry_stream_equals_batch(spark, small_dir):
    columns = [c for c in FACT_COLUMNS if c != "ingestion_time"]
    got = streams.telemetry_violations_stream(spark, small_dir).select(*columns)
    want = violations.telemetry_violations_batch(spark, small_dir).select(*columns)
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
