"""Each job against its DuckDB statement on the sf0.01 tables."""

from __future__ import annotations

import pytest

from fleetlake.plans import fleet, history, pings, publishing
from tests.conftest import assert_same_rows

CASES = {
    "asset_history": (history.asset_history_job, history.ASSET_HISTORY_SQL),
    "history_preview": (history.history_preview, history.HISTORY_PREVIEW_SQL),
    "assignment_conflict_audit": (history.assignment_conflict_audit, history.CONFLICT_AUDIT_SQL),
    "assignment_cost_monthly": (history.assignment_cost_monthly, history.ASSIGNMENT_COST_MONTHLY_SQL),
    "driver_assigned_days": (history.driver_assigned_days, history.DRIVER_ASSIGNED_DAYS_SQL),
    "history_merge": (history.history_merge, history.HISTORY_MERGE_SQL),
    "history_as_of": (history.history_as_of, history.HISTORY_AS_OF_SQL),
    "history_replay_daily": (history.history_replay_daily, history.HISTORY_MERGE_SQL),
    "change_feed_emit": (history.change_feed_emit, history.CHANGE_FEED_EMIT_SQL),
    "region_rate_summary": (history.region_rate_summary, history.REGION_RATE_SUMMARY_SQL),
    "driver_concurrent_vehicles": (history.driver_concurrent_vehicles, history.DRIVER_CONCURRENT_VEHICLES_SQL),
    "change_feed_quarantine": (history.change_feed_quarantine, history.CHANGE_FEED_QUARANTINE_SQL),
    "registry_snapshot": (fleet.registry_snapshot_job, fleet.REGISTRY_SNAPSHOT_SQL),
    "registry_history": (fleet.registry_history_job, fleet.REGISTRY_HISTORY_SQL),
    "registry_quality_report": (fleet.registry_quality_report, fleet.REGISTRY_QUALITY_SQL),
    "fuel_dedup": (fleet.fuel_dedup, fleet.FUEL_DEDUP_SQL),
    "fuel_quarantine": (fleet.fuel_quarantine, fleet.FUEL_QUARANTINE_SQL),
    "fuel_efficiency": (fleet.fuel_efficiency, fleet.FUEL_EFFICIENCY_SQL),
    "fuel_efficiency_rolling": (fleet.fuel_efficiency_rolling, fleet.FUEL_EFFICIENCY_ROLLING_SQL),
    "fuel_cost_monthly": (fleet.fuel_cost_monthly, fleet.FUEL_COST_MONTHLY_SQL),
    "model_efficiency_monthly": (fleet.model_efficiency_monthly, fleet.MODEL_EFFICIENCY_MONTHLY_SQL),
    "odometer_anomalies": (fleet.odometer_anomalies, fleet.ODOMETER_ANOMALIES_SQL),
    "maintenance_calendar": (fleet.maintenance_calendar_job, fleet.MAINTENANCE_CALENDAR_SQL),
    "maintenance_daily_load": (fleet.maintenance_daily_load, fleet.MAINTENANCE_DAILY_LOAD_SQL),
    "maintenance_overdue": (fleet.maintenance_overdue, fleet.MAINTENANCE_OVERDUE_SQL),
    "service_intervals_km": (fleet.service_intervals_km, fleet.SERVICE_INTERVALS_SQL),
    "vehicle_running_cost_monthly": (fleet.vehicle_running_cost_monthly, fleet.RUNNING_COST_SQL),
    "assignment_feeds_compare": (history.assignment_feeds_compare, history.FEEDS_COMPARE_SQL),
    "vehicle_state": (fleet.vehicle_state, fleet.VEHICLE_STATE_SQL),
    "row_counts": (publishing.row_counts, publishing.ROW_COUNTS_SQL),
    "dated_landing": (publishing.dated_landing, publishing.DATED_LANDING_SQL),
    "invalid_zones": (pings.invalid_zones_job, pings.INVALID_ZONES_SQL),
    "zone_overlaps": (pings.zone_overlaps_job, pings.ZONE_OVERLAPS_SQL),
    "duplicate_messages": (pings.duplicate_messages, pings.DUPLICATE_MESSAGES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(name, spark, data_dir, duck_con):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), duck_con, sql)


def test_replay_resumes_without_change(spark, data_dir, tmp_path):
    changes = history.change_rows(spark, data_dir)
    folder = str(tmp_path / "replay")
    first = history.replay_history(spark, changes, folder)
    again = history.replay_history(spark, changes, folder)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
