"""Plans that must hold when no table is small enough to broadcast."""

import os

import pytest
from rulefleet.plans import evaluator_jobs, history_jobs


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("job", [
    evaluator_jobs.restore_after_restart, evaluator_jobs.restore_coverage,
    evaluator_jobs.reload_state_on_change, evaluator_jobs.alert_states_with_restarts,
    history_jobs.overlay_deploys], ids=lambda f: f.__name__)
def test_range_joins_have_keys(spark, data_dir, no_broadcast, capsys, job):
    job(spark, os.path.join(data_dir, "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "NestedLoop" not in plan and "Cartesian" not in plan
