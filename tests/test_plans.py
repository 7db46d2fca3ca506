"""Physical-plan properties that matter at scale."""

from __future__ import annotations

from fleetlens.operators import maintenance
from fleetlens.plans import engines, fleet
from fleetlens.sources.tables import SENSORS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_readings_is_one_partial_aggregation(spark, sf001):
    clean, _ = fleet.clean_readings(fleet.load_telemetry(spark, sf001))
    p = plan_text(clean)
    assert "Window" not in p
    assert "partial_max" in p
    assert p.count("Exchange") == 1
    assert "PythonUDF" not in p and "EvalPython" not in p


def test_engine_scan_is_pruned_and_filtered(spark, sf001):
    p = plan_text(engines.engine_rul_labels(spark, sf001))
    assert "run_set" in p and "EqualTo(run_set,train)" in p
    assert p.count("Exchange hashpartitioning") == 1


def test_sensor_windows_run_on_hourly_rows(spark, sf001):
    t = fleet.load_telemetry(spark, sf001)
    hourly = maintenance.hourly_means(t, ["machine_id"], "reading_time", SENSORS)
    p = plan_text(maintenance.telemetry_features(hourly, ["machine_id"], SENSORS))
    window_at = p.index("Window")
    assert "HashAggregate" in p[window_at:]
    assert "EvalPython" not in p


def test_countdown_join_is_an_equi_join_on_machine_and_day(spark, sf001):
    p = plan_text(fleet.hours_to_failure_rows(spark, sf001))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "__day" in p
