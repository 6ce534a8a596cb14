"""Physical plans of the main jobs: no Python on the default path, no single-task
exchanges or windows, pruned scans, and one shuffle of the pings for trajectories."""

from __future__ import annotations

import pytest

from tessera.operators import mobility as M
from tessera.plans import features, mobility
from tessera.plans.common import indexed_pings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [mobility.cell_mobility_profile, mobility.device_trajectory_summary,
                                 mobility.labelled_cell_mobility, features.normalize_addresses,
                                 features.census_fallback_join, features.cell_anchor_features])
def test_no_python_and_no_single_partition(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("ArrowEvalPython", "BatchEvalPython", "SinglePartition"):
        assert bad not in plan, bad


def test_trajectory_shuffles_pings_once_and_prunes_columns(spark, sf001):
    df = M.dwell_times(indexed_pings(spark, sf001))
    df.collect()
    # Once run, the plan shows which exchanges were reused: all but one of the pings'.
    ran = _plan(df).split("== Initial Plan ==")[0]
    assert "== Final Plan ==" in ran
    assert ran.count("FileScan") == 1
    formatted = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(timestamp), IsNotNull(device_id)]" in formatted
    assert "ReadSchema: struct<device_id:bigint,lat:double,lon:double,timestamp:bigint>" in formatted


def test_visitor_count_reads_only_needed_columns(spark, sf001):
    df = M.cell_visitors(indexed_pings(spark, sf001))
    formatted = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<device_id:bigint,lat:double,lon:double>" in formatted


@pytest.mark.parametrize("job", [features.build_feature_table, features.feature_table_key_check,
                                 features.cell_coverage_report, features.fuzzy_corrections_audit,
                                 mobility.mobility_by_nearest_city])
def test_no_pairwise_joins(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "SinglePartition"):
        assert bad not in plan, bad
