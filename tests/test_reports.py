"""Report jobs against independent DuckDB statements, plus the report's laws."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck, spark_rows

from admitledger.plans import report_jobs as rj
from admitledger.plans import report_sql as rs

CASES = [
    ("enrolment_report", rj.enrolment_report_job, rs.ENROLMENT_REPORT_SQL),
    ("enrolment_report_v4", rj.enrolment_report_v4_job, rs.ENROLMENT_REPORT_V4_SQL),
    ("net_fee_report", rj.net_fee_report_job, rs.NET_FEE_REPORT_SQL),
    ("report_summary", rj.report_summary_job, rs.REPORT_SUMMARY_SQL),
    ("dedupe_first", rj.dedupe_first_job, rs.DEDUPE_FIRST_SQL),
    ("join_agents", rj.join_agents_job, rs.JOIN_AGENTS_SQL),
    ("resolve_agent", rj.resolve_agent_job, rs.RESOLVE_AGENT_SQL),
    ("agent_source", rj.agent_source_job, rs.AGENT_SOURCE_SQL),
    ("join_fee_metrics", rj.join_fee_metrics_job, rs.JOIN_FEE_METRICS_SQL),
    ("fill_money_zero", rj.fill_money_zero_job, rs.FILL_MONEY_ZERO_SQL),
    ("join_fee_lines", rj.join_fee_lines_job, rs.JOIN_FEE_LINES_SQL),
    ("stage_counts", rj.stage_counts_job, rs.STAGE_COUNTS_SQL),
    ("column_completeness", rj.column_completeness_job, rs.COLUMN_COMPLETENESS_SQL),
    ("agent_commission_totals", rj.agent_commission_totals_job, rs.AGENT_COMMISSION_TOTALS_SQL),
    ("report_profile_diff", rj.report_profile_diff_job, rs.REPORT_PROFILE_DIFF_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_jobs_match_sql(spark, name, job, sql, folder):
    from conftest import data_root
    import os
    path = os.path.join(data_root(), folder)
    df = job(spark, path)
    assert_same_rows(df, duck(path), sql)


def test_report_keeps_every_application(spark, sf001):
    report = rj.enrolment_report_job(spark, sf001)
    apps = spark.read.parquet(f"{sf001}/applications.parquet")
    assert report.count() == apps.count()
    assert report.where("COMMISSIONABLE_AMOUNT < 0").count() == 0
    for c in ("AGENT_CODE", "AGENT_NAME", "AGENT_SOURCE", "RESIDENCY_DESCRIPTION"):
        assert report.where(f"{c} IS NULL").count() == 0


def test_report_ignores_partitioning(spark, sf001):
    from admitledger.plans.reports import build_enrolment_report
    from admitledger.sources.extracts import read_extracts
    apps, agents, fees = read_extracts(spark, sf001)
    a = build_enrolment_report(apps, agents, fees)
    b = build_enrolment_report(apps.repartition(7), agents.repartition(3, "source_row"),
                               fees.repartition(11))
    assert spark_rows(a) == spark_rows(b)


def test_report_plan_has_no_python_or_cartesian(spark, sf001):
    from admitledger.plans.reports import build_enrolment_report
    from admitledger.sources.extracts import read_extracts
    plan = build_enrolment_report(*read_extracts(spark, sf001))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_stage_counts_law(spark, sf001):
    df = rj.stage_counts_job(spark, sf001)
    counts = {r["stage"]: r["rows"] for r in df.collect()}
    assert counts["report_rows"] == counts["applications_loaded"]


def test_modular_report_under_final_headers(spark, sf001):
    working = rj.enrolment_report_modular_job(spark, sf001)
    mixed, final = rj.enrolment_report_modular_headers_job(spark, sf001), rj.enrolment_report_modular_uploads_job(spark, sf001)
    assert spark_rows(mixed) == spark_rows(working)
    assert {"domicile_desc", "levl_code", "program", "program_description"} == {c for c in mixed.columns if c.islower()} - {"source_file", "source_row"}
    kept = working.drop("domicile_desc", "levl_code")
    assert spark_rows(final) == spark_rows(kept)
    assert set(final.columns) == set(rj.enrolment_report_v4_job(spark, sf001).columns)
