"""Physical-plan checks: rules stay in the JVM, no all-pairs joins, no single-partition steps."""

from __future__ import annotations

import pytest

from vigil.plans import federated, frames, labelling, messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [labelling.detection_labelling, labelling.rule_condition_checks])
def test_labelling_has_no_python_evaluation(spark, sf001_dir, job):
    plan = _plan(job(spark, sf001_dir))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


@pytest.mark.parametrize("job", [labelling.site_status_fusion, labelling.nearest_asof_join, labelling.status_timeline,
                                 frames.alarm_debounce, frames.frame_rate, messages.stale_update_filter,
                                 federated.federated_average])
def test_no_all_pairs_joins_or_single_partition_steps(spark, sf001_dir, job):
    plan = _plan(job(spark, sf001_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, sf001_dir):
    df = frames.frame_rate(spark, sf001_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "pixels" not in text


def test_replay_rate_does_not_join_whole_payloads(spark, sf001_dir):
    plan = _plan(messages.update_replay_rate(spark, sf001_dir)).splitlines()
    joins = [line for line in plan if "Join" in line or "hashpartitioning" in line]
    assert joins and not any("payload" in line for line in joins)
