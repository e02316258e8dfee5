"""Plan shape checks: map-side aggregation, pruned and filtered scans, no Python where not needed."""

from __future__ import annotations

import pytest

from admitledger.plans import agent_jobs as aj
from admitledger.plans import extract_jobs as ej
from admitledger.plans import ledger_jobs as lj
from admitledger.plans import report_jobs as rj


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_aggregates_before_the_shuffle(spark, sf001):
    plan = plan_of(rj.dedupe_first_job(spark, sf001))
    assert "partial_min" in plan and "Window" not in plan


def test_fee_metrics_aggregate_before_the_shuffle_and_filter_at_the_scan(spark, sf001):
    plan = plan_of(lj.fee_metrics_job(spark, sf001))
    assert "partial_max" in plan
    pushed = [line for line in plan.split("\n") if "PushedFilters" in line]
    assert any("EqualTo(enrolment_status,EN)" in line for line in pushed)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(lj.fee_net_amount_job(spark, sf001))
    assert "extracted_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("job", [rj.enrolment_report_job, lj.late_ledger_lines_job,
                                 aj.banner_crm_agent_mismatch_job, ej.intake_funnel_job,
                                 ])
def test_no_python_in_sql_only_jobs(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
