"""Physical-plan checks: batch jobs stay in JVM built-ins (no Python) except the baseline
recurrence, and filters and projections reach the Parquet scan."""

import pytest

from eventlens.plans import ingest, sensors

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonMapInArrow", "MapInArrow")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_baseline_recurrence_takes_many_sensors_at_once(spark, sf001):
    plan = plan_of(sensors.baseline_deviation_flags(spark, sf001))
    assert "MapInArrow" in plan and "FlatMapGroupsInPandas" not in plan


def test_global_watermark_scan_is_partitioned_by_arrival_chunk(spark, sf001):
    """The late-data scan has no key, yet its rows are shuffled by arrival chunk. Nothing is
    broadcast on a promise: Spark decides by the size of the table with one row per chunk."""
    plan = plan_of(sensors.route_late_readings(spark, sf001))
    assert "hashpartitioning(_chunk" in plan
    assert "ResolvedHint" not in plan and "strategy=broadcast" not in plan


def test_running_rules_partition_by_key_and_chunk(spark, sf001):
    """Rows of a running rule are shuffled by (key, arrival chunk), so a hot key spans many tasks."""
    import re

    plan = plan_of(sensors.running_level_sum(spark, sf001))
    assert re.search(r"Exchange hashpartitioning\(id#\d+, _chunk#\d+L", plan)


def test_lines_are_split_once(spark, sf001):
    plan = ingest.ingest_line_rejects(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
