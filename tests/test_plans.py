"""Physical-plan checks: the plans stay JVM-side and free of range joins."""

from __future__ import annotations

from fleetlake.plans import fleet, pings, violations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_violation_plan_is_native_and_parses_once(spark, small_dir):
    plan = _plan(violations.violations(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert plan.count("from_json") == 1


def test_zone_lookup_prunes_columns_and_avoids_range_joins(spark, small_dir):
    df = pings.zone_lookup(spark, small_dir)
    plan = _plan(df)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    scans = [line for line in df._jdf.queryExecution().sparkPlan().toString().split("\n") if "gps_messages" in line]
    assert scans and all("key" not in line.split("ReadSchema")[-1] for line in scans)


def test_track_points_parse_once(spark, small_dir):
    from fleetlake.operators.tracks import track_points
    from fleetlake.plans.common import gps
    assert _plan(track_points(gps(spark, small_dir))).count("from_json") == 1


def test_each_part_of_the_running_cost_has_tasks_of_its_own(spark, small_dir):
    node = fleet.vehicle_running_cost_monthly(spark, small_dir)._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Union":
        node = node.children().head()
    parts = [node.children().apply(i).toString() for i in range(node.children().size())]
    assert len(parts) == 3
    assert all("RepartitionByExpression" in part.split("Aggregate")[0] for part in parts)
