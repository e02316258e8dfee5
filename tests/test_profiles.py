"""The cohort and line-level report profiles against DuckDB statements."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_rows, data_root, duck

from admitledger.plans import profile_reports as pr
from admitledger.sources.extracts import read_extracts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(pr.enrolment_report_cohort_job, pr.COHORT_SQL),
                                     (pr.enrolment_report_lines_job, pr.LINES_SQL)],
                         ids=["cohort", "lines"])
def test_profiles_match_sql(spark, folder, job, sql):
    path = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, path), duck(path), sql)


def test_cohort_needs_its_columns(spark, sf001):
    from admitledger.operators.conform import MissingColumnsError
    from admitledger.sources.extracts import read_extracts
    apps, agents, fees = read_extracts(spark, sf001)
    with pytest.raises(MissingColumnsError):
        pr.build_enrolment_report_cohort(apps.drop("registration_code"), agents, fees)


def test_line_report_leaves_out_absent_columns(spark, sf001):
    apps, agents, fees = read_extracts(spark, sf001)
    full = pr.build_enrolment_report_lines(apps, agents, fees)
    part = pr.build_enrolment_report_lines(apps.drop("agency_code", "faculty_name"), agents.drop("agency_assisting_application"),
                                           fees.drop("sponsor_code"))
    left = [c for c in full.columns if c not in ("Agent_Code_banner", "Faculty", "Agent_Name_crm", "Sponsor_Code")]
    assert part.columns == left and part.count() == full.count()
    assert pr.build_enrolment_report_lines(apps, agents, fees.drop("enrolment_status")).count() > full.count()
